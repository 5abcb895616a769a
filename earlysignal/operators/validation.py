"""Checks and audits of the inputs and the feature table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.config import COHORT, DEFAULT_CONFIG, KEY, KNOWN_OUTCOMES, FeatureConfig
from earlysignal.functions.expressions import is_unparsable_text
from earlysignal.functions.joins import broadcast_if_small
from earlysignal.operators.activity import CLICK_COLUMNS, in_window, windowed_clicks
from earlysignal.operators.assessments import due_assessments, early_submissions
from earlysignal.sources.tables import CourseTables

FATAL_CHECKS = ("duplicate_key", "empty_table", "no_window_clicks")


class FeatureTableError(ValueError):
    """Raised when the feature table breaks a fatal check."""


def _item(name: str, value) -> DataFrame:
    return value.select(F.lit(name).alias("item"), F.col("_v").cast("bigint").alias("rows"))


def row_count_audit(tables: CourseTables, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Thirteen (item, rows) counts of the raw inputs and of each stage of the feature build."""
    parts = [_item(n, df.agg(F.count(F.lit(1)).alias("_v"))) for n, df in tables.as_dict().items()]
    window_rows = windowed_clicks(tables.student_vle, cfg)
    distinct_rows = window_rows.groupBy(*CLICK_COLUMNS).count()
    parts.append(_item("student_vle_in_window", distinct_rows.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("_v"))))
    parts.append(_item("student_vle_repeats_removed",
                       distinct_rows.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("_v"))))
    parts.append(_item("activity_feature_rows",
                       distinct_rows.select(*KEY).distinct().agg(F.count(F.lit(1)).alias("_v"))))
    due = due_assessments(tables.assessments, cfg)
    parts.append(_item("assessments_due", due.agg(F.count(F.lit(1)).alias("_v"))))
    parts.append(_item("cohorts_with_due", due.select(*COHORT).distinct().agg(F.count(F.lit(1)).alias("_v"))))
    pairs = early_submissions(tables.assessments, tables.student_assessment, cfg)
    parts.append(_item("submissions_in_window", pairs.agg(F.count(F.lit(1)).alias("_v"))))
    parts.append(_item("submission_feature_rows", pairs.select(*KEY).distinct().agg(F.count(F.lit(1)).alias("_v"))))
    return reduce(DataFrame.unionByName, parts)


def feature_table_checks(features: DataFrame, tables: CourseTables, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Five (check, violations) rows; the first three are fatal, the other two warnings."""
    per_key = features.groupBy(*KEY).count()
    dup = per_key.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("_v"))
    stats = features.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(KEY[0]).isNull() | F.col(KEY[1]).isNull() | F.col(KEY[2]).isNull()).alias("_nullkey"),
    )
    any_click = tables.student_vle.where(in_window("date", cfg)).select(F.lit(1).alias("_x")).limit(1)
    no_clicks = any_click.agg(F.count(F.lit(1)).alias("_c"))
    res = tables.vle.groupBy(*COHORT, "id_site").count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("_v"))
    rows = [
        dup.select(F.lit("duplicate_key").alias("check"), F.col("_v").cast("bigint").alias("violations")),
        stats.select(F.lit("empty_table"), F.when(F.col("_n") == 0, 1).otherwise(0).cast("bigint")),
        no_clicks.select(F.lit("no_window_clicks"), F.when(F.col("_c") == 0, 1).otherwise(0).cast("bigint")),
        stats.select(F.lit("null_key"), F.col("_nullkey").cast("bigint")),
        res.select(F.lit("repeated_resource_key"), F.col("_v").cast("bigint")),
    ]
    return reduce(DataFrame.union, rows)


def raise_on_fatal(checks: list[tuple[str, int]]) -> None:
    """Raise FeatureTableError when a fatal check has violations."""
    bad = [(c, v) for c, v in checks if c in FATAL_CHECKS and v > 0]
    if bad:
        raise FeatureTableError(f"feature table failed checks: {bad}")


def quarantine_rows(tables: CourseTables) -> DataFrame:
    """Offending input rows as (table_name, reason, row_json, copies).

    ``copies`` is 1, except for exact repeats, where one row stands for all
    copies beyond the first. Reference tables (resources, assessments) join
    by broadcast after a size check; enrolment keys join by shuffle.
    """
    info_keys = tables.student_info.select(*KEY).distinct().withColumn("_enrolled", F.lit(True))
    sites = broadcast_if_small(tables.vle.select(*COHORT, "id_site").distinct().withColumn("_site_known", F.lit(True)))
    assess = broadcast_if_small(
        tables.assessments.select("id_assessment", *COHORT).dropDuplicates(["id_assessment"])
        .withColumn("_assess_known", F.lit(True))
    )

    def flagged(df: DataFrame, name: str, reasons: list[tuple[str, F.Column]], payload: list[str]) -> DataFrame:
        tags = F.array(*[F.when(cond, F.lit(r)) for r, cond in reasons])
        return (
            df.select(F.to_json(F.struct(*payload)).alias("row_json"), F.explode(F.array_compact(tags)).alias("reason"))
            .select(F.lit(name).alias("table_name"), "reason", "row_json", F.lit(1).cast("bigint").alias("copies"))
        )

    def repeats(df: DataFrame, name: str) -> DataFrame:
        cols = df.columns
        g = df.groupBy(*cols).count().where(F.col("count") > 1)
        return g.select(
            F.lit(name).alias("table_name"), F.lit("exact_repeat").alias("reason"),
            F.to_json(F.struct(*cols)).alias("row_json"), (F.col("count") - 1).cast("bigint").alias("copies"),
        )

    vle_cols = tables.student_vle.columns
    clicks = tables.student_vle.join(sites, [*COHORT, "id_site"], "left").join(info_keys, list(KEY), "left")
    parts = [
        flagged(clicks, "student_vle", [
            ("null_site", F.col("id_site").isNull()),
            ("null_clicks", F.col("sum_click").isNull()),
            ("unknown_site", F.col("id_site").isNotNull() & F.col("_site_known").isNull()),
            ("unknown_enrolment", F.col("_enrolled").isNull()),
        ], vle_cols),
        repeats(tables.student_vle, "student_vle"),
    ]
    sa_cols = tables.student_assessment.columns
    subs = tables.student_assessment.join(assess, "id_assessment", "left").join(info_keys, list(KEY), "left")
    parts += [
        flagged(subs, "student_assessment", [
            ("unknown_assessment", F.col("_assess_known").isNull()),
            ("unknown_enrolment", F.col("_assess_known").isNotNull() & F.col("_enrolled").isNull()),
        ], sa_cols),
        repeats(tables.student_assessment, "student_assessment"),
    ]
    reg = tables.student_registration.join(info_keys, list(KEY), "left")
    parts.append(flagged(reg, "student_registration", [
        ("unparsable_date", is_unparsable_text(F.col("date_registration").cast("string"))),
        ("unknown_enrolment", F.col("_enrolled").isNull()),
    ], tables.student_registration.columns))
    parts.append(flagged(tables.assessments, "assessments", [
        ("unparsable_date", is_unparsable_text(F.col("date").cast("string"))),
        ("null_weight", F.col("weight").isNull()),
    ], tables.assessments.columns))
    parts.append(repeats(tables.vle, "vle"))
    parts.append(flagged(tables.student_info, "student_info", [
        ("unknown_outcome", F.col("final_result").isNull() | ~F.col("final_result").isin(*KNOWN_OUTCOMES)),
    ], tables.student_info.columns))
    return reduce(DataFrame.unionByName, parts)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Offending rows per (table_name, reason)."""
    return quarantine.groupBy("table_name", "reason").agg(F.sum("copies").cast("bigint").alias("rows"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

ROW_COUNT_AUDIT_SQL = """
WITH w AS (SELECT * FROM student_vle WHERE date BETWEEN 0 AND 27),
g AS (SELECT code_module, code_presentation, id_student, count(*) AS c FROM w
      GROUP BY code_module, code_presentation, id_student, id_site, date, sum_click),
due AS (SELECT DISTINCT code_module, code_presentation, id_assessment,
          CASE WHEN regexp_full_match(date, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *') THEN CAST(trim(date) AS DOUBLE) END AS d, weight
        FROM assessments),
due_w AS (SELECT * FROM due WHERE d BETWEEN 0 AND 27),
pairs AS (SELECT d.code_module, d.code_presentation, s.id_student FROM student_assessment s
          JOIN due_w d ON s.id_assessment = d.id_assessment WHERE s.date_submitted BETWEEN 0 AND 27)
SELECT 'student_info' AS item, CAST(count(*) AS BIGINT) AS rows FROM student_info
UNION ALL SELECT 'student_registration', count(*) FROM student_registration
UNION ALL SELECT 'vle', count(*) FROM vle
UNION ALL SELECT 'student_vle', count(*) FROM student_vle
UNION ALL SELECT 'assessments', count(*) FROM assessments
UNION ALL SELECT 'student_assessment', count(*) FROM student_assessment
UNION ALL SELECT 'student_vle_in_window', count(*) FROM w
UNION ALL SELECT 'student_vle_repeats_removed', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM g
UNION ALL SELECT 'activity_feature_rows', count(*) FROM (SELECT DISTINCT code_module, code_presentation, id_student FROM g)
UNION ALL SELECT 'assessments_due', count(*) FROM due_w
UNION ALL SELECT 'cohorts_with_due', count(*) FROM (SELECT DISTINCT code_module, code_presentation FROM due_w)
UNION ALL SELECT 'submissions_in_window', count(*) FROM pairs
UNION ALL SELECT 'submission_feature_rows', count(*) FROM (SELECT DISTINCT * FROM pairs)
"""

INPUT_QUARANTINE_SQL = """
WITH num AS (SELECT ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *' AS re),
sv AS (
  SELECT s.*, EXISTS (SELECT 1 FROM vle v WHERE v.code_module = s.code_module AND v.code_presentation = s.code_presentation
                        AND v.id_site = s.id_site) AS site_known,
         EXISTS (SELECT 1 FROM student_info i WHERE i.code_module = s.code_module
                   AND i.code_presentation = s.code_presentation AND i.id_student = s.id_student) AS enrolled
  FROM student_vle s),
sa AS (
  SELECT s.*, a.id_assessment IS NOT NULL AS known,
         EXISTS (SELECT 1 FROM student_info i WHERE i.code_module = a.code_module
                   AND i.code_presentation = a.code_presentation AND i.id_student = s.id_student) AS enrolled
  FROM student_assessment s LEFT JOIN (SELECT DISTINCT id_assessment, code_module, code_presentation FROM assessments) a
    ON s.id_assessment = a.id_assessment),
r AS (
  SELECT 'student_vle' AS table_name, 'null_site' AS reason, count_if(id_site IS NULL) AS n FROM sv
  UNION ALL SELECT 'student_vle', 'null_clicks', count_if(sum_click IS NULL) FROM sv
  UNION ALL SELECT 'student_vle', 'unknown_site', count_if(id_site IS NOT NULL AND NOT site_known) FROM sv
  UNION ALL SELECT 'student_vle', 'unknown_enrolment', count_if(NOT enrolled) FROM sv
  UNION ALL SELECT 'student_vle', 'exact_repeat', (SELECT count(*) FROM student_vle) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_vle))
  UNION ALL SELECT 'student_assessment', 'unknown_assessment', count_if(NOT known) FROM sa
  UNION ALL SELECT 'student_assessment', 'unknown_enrolment', count_if(known AND NOT enrolled) FROM sa
  UNION ALL SELECT 'student_assessment', 'exact_repeat', (SELECT count(*) FROM student_assessment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM student_assessment))
  UNION ALL SELECT 'student_registration', 'unparsable_date',
    count_if(date_registration IS NOT NULL AND trim(date_registration) <> '' AND NOT regexp_full_match(date_registration, (SELECT re FROM num)))
    FROM student_registration
  UNION ALL SELECT 'student_registration', 'unknown_enrolment', count_if(NOT EXISTS (SELECT 1 FROM student_info i
      WHERE i.code_module = g.code_module AND i.code_presentation = g.code_presentation AND i.id_student = g.id_student))
    FROM student_registration g
  UNION ALL SELECT 'assessments', 'unparsable_date',
    count_if(date IS NOT NULL AND trim(date) <> '' AND NOT regexp_full_match(date, (SELECT re FROM num))) FROM assessments
  UNION ALL SELECT 'assessments', 'null_weight', count_if(weight IS NULL) FROM assessments
  UNION ALL SELECT 'vle', 'exact_repeat', (SELECT count(*) FROM vle) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vle))
  UNION ALL SELECT 'student_info', 'unknown_outcome',
    count_if(final_result IS NULL OR final_result NOT IN ('Pass', 'Distinction', 'Fail', 'Withdrawn')) FROM student_info
)
SELECT table_name, reason, CAST(n AS BIGINT) AS rows FROM r WHERE n > 0
"""
