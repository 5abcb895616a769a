"""The per-enrolment feature table: one row per enrolment, 42 columns for the default window.

Enrolments are the driving side. Registration, click and submission features
are each reduced to one row per key before they join, so every join is
one-to-one on the key; the cohort-level due counts (one row per course
presentation) join by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.config import COHORT, DEFAULT_CONFIG, DEMOGRAPHIC_COLUMNS, KEY, FeatureConfig
from earlysignal.functions.joins import broadcast_if_small
from earlysignal.operators.activity import (
    activity_features, activity_features_cte, enrich, enriched_cte, window_dedup_cte, windowed_activity_dedup,
)
from earlysignal.operators.assessments import (
    assessments_due, due_assessments, due_cte, early_submissions, submission_features, submissions_cte,
)
from earlysignal.operators.enrolments import registration_cte, registration_features, with_outcome
from earlysignal.sources.tables import CourseTables


def zero_filled_columns(cfg: FeatureConfig) -> dict[str, object]:
    """Columns filled with 0 for keys without source rows; the rest stay NULL."""
    s = cfg.suffix
    keep_null = {f"first_activity_day{s}", f"days_since_last_activity{s}"}
    fills: dict[str, object] = {"registered_before_start_days": 0.0, "late_registration_flag": 0}
    for c in cfg.activity_columns():
        if c in keep_null:
            continue
        fills[c] = 0.0 if c.startswith(("clicks_per_active_day", "recommended_click_ratio")) else 0
    fills.update({"early_assessment_due_count": 0, f"weighted_due_by{s}": 0.0})
    for c in cfg.submission_columns():
        fills[c] = 0.0 if c.startswith(("mean_submission_delay", "weighted_submitted")) else 0
    return fills


def feature_table(tables: CourseTables, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the feature table for the observation window of ``cfg``.

    Keys present only in clicks, registrations or submissions add no row.
    """
    base = with_outcome(tables.student_info.select(*KEY, *DEMOGRAPHIC_COLUMNS, "final_result"), cfg)
    reg = registration_features(tables.student_registration)
    act = activity_features(tables.student_vle, tables.vle, cfg)
    subs = submission_features(tables.assessments, tables.student_assessment, cfg)
    due = broadcast_if_small(assessments_due(tables.assessments, cfg))
    joined = (
        base.join(reg, list(KEY), "left")
        .join(act, list(KEY), "left")
        .join(due, list(COHORT), "left")
        .join(subs, list(KEY), "left")
    )
    fills = zero_filled_columns(cfg)
    out = []
    for c in cfg.feature_columns():
        if c in fills:
            out.append(F.coalesce(F.col(c), F.lit(fills[c])).cast(joined.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def _on_key(alias: str) -> str:
    return " AND ".join(f"i.{k} = {alias}.{k}" for k in KEY)


def feature_table_sql(cfg: FeatureConfig = DEFAULT_CONFIG) -> str:
    """Reference SQL (DuckDB) of the feature table for ``cfg``'s window."""
    fills = zero_filled_columns(cfg)
    sources = {c: "r" for c in ("date_registration", "registered_before_start_days", "late_registration_flag")}
    sources.update({c: "a" for c in cfg.activity_columns()})
    sources.update({c: "dc" for c in cfg.due_columns()})
    sources.update({c: "sf" for c in cfg.submission_columns()})
    fav = ", ".join(f"'{o}'" for o in cfg.favourable_outcomes)
    cols = [f"i.{c}" for c in (*KEY, *DEMOGRAPHIC_COLUMNS, "final_result")]
    cols.append(f"CASE WHEN i.final_result IN ({fav}) THEN 'Favourable' ELSE 'Unfavourable' END AS binary_target")
    cols.append(f"CAST(CASE WHEN i.final_result IN ({fav}) THEN 1 ELSE 0 END AS INTEGER) AS target")
    for c in cfg.feature_columns()[14:]:
        src = f"{sources[c]}.{c}"
        cols.append(f"coalesce({src}, {fills[c]!r}) AS {c}" if c in fills else f"{src} AS {c}")
    return f"""WITH {registration_cte()}, {window_dedup_cte(cfg)}, {enriched_cte(cfg)}, {activity_features_cte(cfg)},
{due_cte(cfg)}, {submissions_cte(cfg)}
SELECT {', '.join(cols)}
FROM student_info i
LEFT JOIN reg r ON {_on_key('r')}
LEFT JOIN act a ON {_on_key('a')}
LEFT JOIN due_cohort dc ON i.code_module = dc.code_module AND i.code_presentation = dc.code_presentation
LEFT JOIN subf sf ON {_on_key('sf')}"""


FEATURE_TABLE_SQL = feature_table_sql()


def multi_window_features(tables: CourseTables, window_ends=(13, 27, 41, 55), start: int = 0) -> DataFrame:
    """Core engagement counts per enrolment for several windows from one pass over each input.

    Clicks and submissions are read once for the widest window; each narrower
    window is a conditional aggregate, so adding windows adds no scan or shuffle.
    """
    ends = sorted(window_ends)
    widest = FeatureConfig(window_start=start, window_end=ends[-1])
    rows = enrich(windowed_activity_dedup(tables.student_vle, widest), tables.vle, widest)
    act_aggs = []
    for e in ends:
        inside = F.col("date") <= e
        act_aggs += [
            F.sum(F.when(inside, F.col("sum_click")).otherwise(0)).alias(f"c{e}"),
            F.size(F.collect_set(F.when(inside, F.col("date")))).alias(f"d{e}"),
            (F.size(F.collect_set(F.when(inside, F.col("id_site"))))
             + F.max((inside & F.col("id_site").isNull()).cast("int"))).alias(f"s{e}"),
        ]
    act = rows.groupBy(*KEY).agg(*act_aggs)
    due = due_assessments(tables.assessments, widest)
    due_aggs = [F.countDistinct(F.when(F.col("due_day") <= e, F.col("id_assessment"))).alias(f"due{e}") for e in ends]
    due_c = broadcast_if_small(due.groupBy(*COHORT).agg(*due_aggs))
    pairs = early_submissions(tables.assessments, tables.student_assessment, widest)
    sub_aggs = []
    for e in ends:
        inside = (F.col("due_day") <= e) & (F.col("date_submitted") <= e)
        sub_aggs += [
            F.countDistinct(F.when(inside, F.col("id_assessment"))).alias(f"n{e}"),
            F.sum(F.when(inside, F.coalesce(F.col("weight"), F.lit(0.0))).otherwise(0.0)).alias(f"w{e}"),
        ]
    subs = pairs.groupBy(*KEY).agg(*sub_aggs)
    j = (tables.student_info.select(*KEY).join(act, list(KEY), "left").join(due_c, list(COHORT), "left")
         .join(subs, list(KEY), "left"))
    per_window = [
        F.struct(
            F.lit(e).cast("int").alias("window_end"),
            F.coalesce(F.col(f"c{e}"), F.lit(0)).cast("bigint").alias("total_clicks"),
            F.coalesce(F.col(f"d{e}"), F.lit(0)).cast("bigint").alias("active_days"),
            F.coalesce(F.col(f"s{e}"), F.lit(0)).cast("bigint").alias("unique_sites"),
            F.coalesce(F.col(f"due{e}"), F.lit(0)).cast("bigint").alias("early_assessment_due_count"),
            F.coalesce(F.col(f"n{e}"), F.lit(0)).cast("bigint").alias("early_assessment_submitted_count"),
            F.coalesce(F.col(f"w{e}"), F.lit(0.0)).cast("double").alias("weighted_submitted"),
        )
        for e in ends
    ]
    return j.select(*KEY, F.explode(F.array(*per_window)).alias("w")).select(*KEY, "w.*")


def multi_window_features_sql(window_ends=(13, 27, 41, 55)) -> str:
    """Reference SQL (DuckDB): one feature-table build per window, stacked."""
    parts = []
    for e in window_ends:
        cfg = FeatureConfig(window_end=e)
        s = cfg.suffix
        parts.append(f"""SELECT code_module, code_presentation, id_student, CAST({e} AS INTEGER) AS window_end,
  total_clicks{s} AS total_clicks, active_days{s} AS active_days, unique_sites{s} AS unique_sites,
  early_assessment_due_count, early_assessment_submitted_count, weighted_submitted_by{s} AS weighted_submitted
FROM ({feature_table_sql(cfg)})""")
    return " UNION ALL ".join(parts)
