"""Click-log operators: window, de-duplication, resource enrichment and per-enrolment features.

Plan shape. The click log is by far the largest input. The window filter is a
plain range predicate on ``date`` and reaches the Parquet scan. De-duplication
groups on all six click columns, so a heavy student, site or day still spreads
over many tasks, and exact repeats collapse map-side before the shuffle. The
resource table is a fixed course structure and joins by broadcast after a size
check. The per-enrolment aggregate is a single ``groupBy(key)`` whose partial
aggregation runs before the shuffle; distinct days and sites are kept as sets
bounded by the window length and the number of resources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlysignal.config import COHORT, DEFAULT_CONFIG, KEY, FeatureConfig
from earlysignal.functions.expressions import activity_group, non_blank, ratio_or_zero
from earlysignal.functions.joins import broadcast_if_small

CLICK_COLUMNS = (*KEY, "id_site", "date", "sum_click")


def in_window(day: Column | str, cfg: FeatureConfig = DEFAULT_CONFIG) -> Column:
    """Day inside the observation window, both ends included; NULL days are outside."""
    c = F.col(day) if isinstance(day, str) else day
    return c.between(cfg.window_start, cfg.window_end)


def windowed_clicks(student_vle: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Click rows of the window, reduced to the six click columns."""
    return student_vle.select(*CLICK_COLUMNS).where(in_window("date", cfg))


def windowed_activity_dedup(student_vle: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Window click rows with exact repeats on key, site, day and clicks removed; NULL clicks then become 0."""
    distinct = windowed_clicks(student_vle, cfg).dropDuplicates(list(CLICK_COLUMNS))
    return distinct.withColumn("sum_click", F.coalesce(F.col("sum_click"), F.lit(0)).cast("bigint"))


def activity_duplicate_count(student_vle: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: window rows, distinct rows and the surplus repeats de-duplication removes."""
    per_row = windowed_clicks(student_vle, cfg).groupBy(*CLICK_COLUMNS).count()
    return per_row.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("in_window_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("repeats_removed", F.col("in_window_rows") - F.col("distinct_rows"))


def resource_lookup(vle: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per resource row: cohort, site, raw type, activity group and recommended flag.

    A table without a ``recommended`` column flags nothing.
    """
    flag = non_blank("recommended") if "recommended" in vle.columns else F.lit(False)
    return vle.select(
        *COHORT, "id_site", "activity_type",
        activity_group("activity_type", cfg.activity_types).alias("activity_group"),
        flag.alias("recommended_flag"),
    )


def enrich(dedup: DataFrame, vle: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attach resource columns to click rows; unmatched rows keep one row in 'other_activity'."""
    lookup = broadcast_if_small(resource_lookup(vle, cfg))
    joined = dedup.join(lookup, [*COHORT, "id_site"], "left")
    return joined.select(
        *CLICK_COLUMNS, "activity_type",
        F.coalesce(F.col("activity_group"), F.lit("other_activity")).alias("activity_group"),
        F.coalesce(F.col("recommended_flag"), F.lit(False)).alias("recommended_flag"),
    )


def enriched_activity(student_vle: DataFrame, vle: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """De-duplicated window clicks with resource type, activity group and recommended flag."""
    return enrich(windowed_activity_dedup(student_vle, cfg), vle, cfg)


def _group_sums(cfg: FeatureConfig) -> list[Column]:
    s = cfg.suffix
    return [
        F.sum(F.when(F.col("activity_group") == g, F.col("sum_click")).otherwise(F.lit(0))).cast("bigint")
        .alias(f"{g}_clicks{s}")
        for g in cfg.activity_groups
    ]


def activity_features_from_enriched(enriched: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 17 click features per key from enriched window rows."""
    s = cfg.suffix
    agg = enriched.groupBy(*KEY).agg(
        F.sum("sum_click").cast("bigint").alias(f"total_clicks{s}"),
        F.min("date").cast("bigint").alias(f"first_activity_day{s}"),
        F.max("date").cast("bigint").alias("_last_day"),
        F.size(F.collect_set("date")).cast("bigint").alias(f"active_days{s}"),
        (F.size(F.collect_set("id_site")) + F.max(F.col("id_site").isNull().cast("int"))).cast("bigint")
        .alias(f"unique_sites{s}"),
        F.sum(F.when(F.col("recommended_flag"), F.col("sum_click")).otherwise(F.lit(0))).cast("bigint")
        .alias(f"recommended_clicks{s}"),
        *_group_sums(cfg),
    )
    return agg.select(
        *KEY, *[c for c in cfg.activity_columns()[:5]], *[f"{g}_clicks{s}" for g in cfg.activity_groups],
        ratio_or_zero(F.col(f"total_clicks{s}"), F.col(f"active_days{s}")).alias(f"clicks_per_active_day{s}"),
        (F.lit(cfg.window_end) - F.col("_last_day")).cast("bigint").alias(f"days_since_last_activity{s}"),
        ratio_or_zero(F.col(f"recommended_clicks{s}"), F.col(f"total_clicks{s}")).alias(f"recommended_click_ratio{s}"),
    )


def activity_features(student_vle: DataFrame, vle: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seventeen window click features per key with at least one window row (unenrolled students included)."""
    return activity_features_from_enriched(enriched_activity(student_vle, vle, cfg), cfg)


def activity_group_pivot(student_vle: DataFrame, vle: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Window clicks per key in nine fixed activity-group columns, zero-filled.

    Conditional sums give a fixed column list even when a group never occurs,
    which a data-driven ``pivot`` would not.
    """
    return enriched_activity(student_vle, vle, cfg).groupBy(*KEY).agg(*_group_sums(cfg))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), over tables named as the inputs, stating what the
# operators above return for the default window.
# ---------------------------------------------------------------------------

def _groups_sql(cfg: FeatureConfig) -> str:
    return ", ".join(f"'{g}'" for g in cfg.activity_types)


def window_dedup_cte(cfg: FeatureConfig = DEFAULT_CONFIG) -> str:
    return f"""dedup AS (
  SELECT code_module, code_presentation, id_student, id_site, date, CAST(coalesce(sum_click, 0) AS BIGINT) AS sum_click
  FROM (SELECT DISTINCT code_module, code_presentation, id_student, id_site, date, sum_click
        FROM student_vle WHERE date BETWEEN {cfg.window_start} AND {cfg.window_end}) t
)"""


def enriched_cte(cfg: FeatureConfig = DEFAULT_CONFIG) -> str:
    norm = r"regexp_replace(lower(activity_type), '^\s+|\s+$', '', 'g')"
    return rf"""res AS (
  SELECT code_module, code_presentation, id_site, activity_type,
         CASE WHEN {norm} IN ({_groups_sql(cfg)}) THEN {norm} ELSE 'other_activity' END AS activity_group,
         coalesce(regexp_matches(recommended, '\S'), false) AS recommended_flag
  FROM vle
),
enriched AS (
  SELECT d.code_module, d.code_presentation, d.id_student, d.id_site, d.date, d.sum_click, r.activity_type,
         coalesce(r.activity_group, 'other_activity') AS activity_group,
         coalesce(r.recommended_flag, false) AS recommended_flag
  FROM dedup d LEFT JOIN res r
    ON d.code_module = r.code_module AND d.code_presentation = r.code_presentation AND d.id_site = r.id_site
)"""


def group_sums_sql(cfg: FeatureConfig = DEFAULT_CONFIG) -> str:
    return ",\n         ".join(
        f"CAST(sum(CASE WHEN activity_group = '{g}' THEN sum_click ELSE 0 END) AS BIGINT) AS {g}_clicks{cfg.suffix}"
        for g in cfg.activity_groups
    )


def activity_features_cte(cfg: FeatureConfig = DEFAULT_CONFIG) -> str:
    s = cfg.suffix
    return f"""act AS (
  SELECT code_module, code_presentation, id_student,
         CAST(sum(sum_click) AS BIGINT) AS total_clicks{s},
         CAST(min(date) AS BIGINT) AS first_activity_day{s},
         CAST(count(DISTINCT date) AS BIGINT) AS active_days{s},
         CAST(count(DISTINCT id_site) + max(CASE WHEN id_site IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unique_sites{s},
         CAST(sum(CASE WHEN recommended_flag THEN sum_click ELSE 0 END) AS BIGINT) AS recommended_clicks{s},
         {group_sums_sql(cfg)},
         CASE WHEN count(DISTINCT date) > 0 THEN CAST(sum(sum_click) AS DOUBLE) / count(DISTINCT date) ELSE 0.0 END
           AS clicks_per_active_day{s},
         CAST({cfg.window_end} - max(date) AS BIGINT) AS days_since_last_activity{s},
         CASE WHEN sum(sum_click) > 0
              THEN CAST(sum(CASE WHEN recommended_flag THEN sum_click ELSE 0 END) AS DOUBLE) / sum(sum_click)
              ELSE 0.0 END AS recommended_click_ratio{s}
  FROM enriched GROUP BY code_module, code_presentation, id_student
)"""


WINDOWED_ACTIVITY_DEDUP_SQL = f"WITH {window_dedup_cte()} SELECT * FROM dedup"

ACTIVITY_DUPLICATE_COUNT_SQL = """
WITH w AS (SELECT * FROM student_vle WHERE date BETWEEN 0 AND 27),
g AS (SELECT count(*) AS c FROM w GROUP BY code_module, code_presentation, id_student, id_site, date, sum_click)
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS in_window_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(coalesce(sum(c), 0) - count(*) AS BIGINT) AS repeats_removed
FROM g
"""

ENRICHED_ACTIVITY_SQL = f"WITH {window_dedup_cte()}, {enriched_cte()} SELECT * FROM enriched"

ACTIVITY_FEATURES_SQL = f"WITH {window_dedup_cte()}, {enriched_cte()}, {activity_features_cte()} SELECT * FROM act"

ACTIVITY_GROUP_PIVOT_SQL = f"""WITH {window_dedup_cte()}, {enriched_cte()}
SELECT code_module, code_presentation, id_student, {group_sums_sql()}
FROM enriched GROUP BY code_module, code_presentation, id_student"""
