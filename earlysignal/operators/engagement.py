"""Engagement and data-quality views of the click log, enrolments and submissions.

These reports run over the whole course, not just the observation window.
Grouped counts rely on partial aggregation before the shuffle; distinct
counts shuffle on (group, value), so a heavy cohort, day or site spreads over
many tasks. Reference tables join by broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earlysignal.config import COHORT, DEFAULT_CONFIG, KEY, SEGMENT_COLUMNS, FeatureConfig
from earlysignal.functions.expressions import outcome_target, parse_day
from earlysignal.functions.joins import broadcast_if_small
from earlysignal.functions.ranking import running_totals
from earlysignal.operators.activity import CLICK_COLUMNS, in_window, windowed_activity_dedup
from earlysignal.operators.assessments import parsed_assessments


def _clicks() -> F.Column:
    """Click count with NULL as 0."""
    return F.coalesce(F.col("sum_click"), F.lit(0))


def daily_cohort_activity(student_vle: DataFrame) -> DataFrame:
    """Per cohort and day: click rows, clicks (NULL as 0) and distinct active students."""
    return student_vle.where(F.col("date").isNotNull()).groupBy(*COHORT, "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum(_clicks()).cast("bigint").alias("clicks"),
        F.countDistinct("id_student").cast("bigint").alias("active_students"),
    )


def weekly_click_trajectory(student_vle: DataFrame) -> DataFrame:
    """Clicks and active days per key and course week (floor(day / 7)) over all days, after de-duplication.

    The rows of a student's day are shuffled to one place and sorted, where the first of equal rows has its rank as its
    number. Few rows are left for the weeks' shuffle, and a student with many clicks still spreads over the days.
    """
    day = Window.partitionBy("id_student", "date", *COHORT).orderBy("id_site", "sum_click")  # students first: few comparisons tie
    rows = student_vle.select(*CLICK_COLUMNS).where(F.col("date").isNotNull())
    distinct = rows.select("*", F.row_number().over(day).alias("number"), F.rank().over(day).alias("rank")).where("number = rank")
    return distinct.groupBy(*KEY, F.floor(F.col("date") / 7).cast("bigint").alias("week")).agg(
        F.sum(_clicks()).cast("bigint").alias("clicks"),
        F.count_if(F.col("number") == 1).cast("bigint").alias("active_days"),
    )


def top_sites_per_cohort(
    student_vle: DataFrame, vle: DataFrame, n: int = 10, cfg: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The ``n`` most-clicked resources of each cohort in the window, ties by id_site."""
    d = windowed_activity_dedup(student_vle, cfg).where(F.col("id_site").isNotNull())
    per_site = d.groupBy(*COHORT, "id_site").agg(
        F.sum("sum_click").cast("bigint").alias("clicks"), F.countDistinct("id_student").cast("bigint").alias("students")
    )
    # one row per resource of a cohort: bounded by the course structure
    order = Window.partitionBy(*COHORT).orderBy(F.col("clicks").desc(), F.col("id_site").asc())
    top = per_site.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
    types = broadcast_if_small(vle.select(*COHORT, "id_site", "activity_type").dropDuplicates([*COHORT, "id_site"]))
    return top.join(types, [*COHORT, "id_site"], "left").select(
        *COHORT, "rank", "id_site", "activity_type", "clicks", "students")


def inactive_enrolments(student_info: DataFrame, student_vle: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Enrolments without any click row in the window, with outcome and whether they clicked on other days."""
    seen = student_vle.groupBy(*KEY).agg(F.max(in_window("date", cfg).cast("int")).alias("_in_window"))
    j = student_info.select(*KEY, "final_result").join(seen, list(KEY), "left")
    return j.where(F.coalesce(F.col("_in_window"), F.lit(0)) == 0).select(
        *KEY, "final_result", F.col("_in_window").isNotNull().alias("any_activity"))


def unknown_site_clicks(student_vle: DataFrame, vle: DataFrame) -> DataFrame:
    """Per cohort: rows, clicks, sites and students of click rows on resources missing from the resource table."""
    known = broadcast_if_small(vle.select(*COHORT, "id_site").distinct())
    unknown = student_vle.where(F.col("id_site").isNotNull()).join(known, [*COHORT, "id_site"], "left_anti")
    return unknown.groupBy(*COHORT).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum(_clicks()).cast("bigint").alias("clicks"),
        F.countDistinct("id_site").cast("bigint").alias("sites"),
        F.countDistinct("id_student").cast("bigint").alias("students"),
    )


def unenrolled_activity(student_vle: DataFrame, student_info: DataFrame) -> DataFrame:
    """Per key without an enrolment in that cohort: rows, clicks, first and last day."""
    orphan = student_vle.join(student_info.select(*KEY), list(KEY), "left_anti")
    return orphan.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum(_clicks()).cast("bigint").alias("clicks"),
        F.min("date").cast("bigint").alias("first_date"), F.max("date").cast("bigint").alias("last_date"),
    )


def outcome_rates_by_segment(student_info: DataFrame, dimensions=SEGMENT_COLUMNS) -> DataFrame:
    """Favourable-outcome rate per value of each demographic column; NULL is its own value."""
    t = student_info.select(*[F.col(c).cast("string").alias(c) for c in dimensions],
                            outcome_target("final_result").alias("target"))
    long = t.unpivot(["target"], list(dimensions), "dimension", "value")
    g = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolments"), F.sum("target").cast("bigint").alias("favourable"))
    return g.withColumn("favourable_rate", F.col("favourable") / F.col("enrolments"))


def approx_click_quantiles(features: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, accuracy: int = 10_000) -> DataFrame:
    """Per cohort: exact rows and approximate median, 90th and 99th percentile of window clicks."""
    col = f"total_clicks{cfg.suffix}"
    q = F.percentile_approx(col, [0.5, 0.9, 0.99], accuracy)
    g = features.groupBy(*COHORT).agg(F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q"))
    return g.select(*COHORT, "rows", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("q50", "q90", "q99"))])


def approx_distinct_students_per_site(student_vle: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per resource: exact row count and a HyperLogLog++ count of distinct students (relative SD ``rsd``)."""
    return student_vle.where(F.col("id_site").isNotNull()).groupBy("id_site").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("id_student", rsd).cast("bigint").alias("students"),
    )


def engagement_percentile_rank(features: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Percentile rank of window clicks within the cohort: (r - 1) / (n - 1), ties sharing r."""
    col = f"total_clicks{cfg.suffix}"
    counts = features.groupBy(*COHORT, col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, list(COHORT), [col], ["_n"])
    sizes = counts.groupBy(*COHORT).agg(F.sum("_n").alias("_size"))
    pct = ranked.join(sizes, list(COHORT)).select(
        *COHORT, col,
        F.when(F.col("_size") > 1, F.col("before__n") / (F.col("_size") - 1)).otherwise(F.lit(0.0)).alias("pct_rank"),
    )
    # many inactive students of a cohort share one number of clicks, so their rows should stay where they are
    return features.select(*KEY, col).join(broadcast_if_small(pct), [*COHORT, col], "left").select(*KEY, col, "pct_rank")


def cohort_engagement_summary(features: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per cohort: enrolments, favourable rate, mean clicks, inactive share, mean submissions, due count."""
    s = cfg.suffix
    return features.groupBy(*COHORT).agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolments"),
        F.avg("target").cast("double").alias("favourable_rate"),
        F.avg(f"total_clicks{s}").cast("double").alias("mean_clicks"),
        F.avg((F.col(f"active_days{s}") == 0).cast("double")).alias("inactive_share"),
        F.avg("early_assessment_submitted_count").cast("double").alias("mean_submitted"),
        F.max("early_assessment_due_count").cast("bigint").alias("due_count"),
    )


def submission_timeliness_by_assessment(assessments: DataFrame, student_assessment: DataFrame) -> DataFrame:
    """Per assessment with a readable due day: submissions, students, on-time share and mean delay (all days)."""
    parsed = parsed_assessments(assessments).where(F.col("due_day").isNotNull()).dropDuplicates(["id_assessment"])
    if "assessment_type" not in parsed.columns:
        parsed = parsed.withColumn("assessment_type", F.lit(None).cast("string"))
    due = broadcast_if_small(parsed.select("id_assessment", "due_day"))
    subs = student_assessment.select("id_assessment", "id_student", "date_submitted").join(due, "id_assessment")
    delay = F.col("date_submitted").cast("double") - F.col("due_day")
    per = subs.groupBy("id_assessment").agg(
        F.count(F.lit(1)).cast("bigint").alias("submissions"),
        F.countDistinct("id_student").cast("bigint").alias("students"),
        F.avg((delay <= 0).cast("double")).alias("on_time_share"),
        F.avg(delay).alias("mean_delay_days"),
    )
    return parsed.join(per, "id_assessment", "left").select(
        *COHORT, "id_assessment", "assessment_type", "due_day",
        F.coalesce(F.col("submissions"), F.lit(0)).cast("bigint").alias("submissions"),
        F.coalesce(F.col("students"), F.lit(0)).cast("bigint").alias("students"),
        "on_time_share", "mean_delay_days",
    )


def registration_timing_by_cohort(
    student_info: DataFrame, student_registration: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per cohort: enrolments, missing dates, mean days registered early, late and after-window registrations."""
    d = parse_day("date_registration", student_registration.schema["date_registration"])
    reg = student_registration.select(*KEY, d.alias("d"))
    j = student_info.select(*KEY).join(reg, list(KEY), "left")
    early = F.when(F.col("d") < 0, -F.col("d")).otherwise(F.lit(0.0))
    return j.groupBy(*COHORT).agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolments"),
        F.count_if(F.col("d").isNull()).cast("bigint").alias("missing_date"),
        F.avg(early).alias("mean_days_early"),
        F.count_if(F.col("d") > 0).cast("bigint").alias("late_registrations"),
        F.count_if(F.col("d") > cfg.window_end).cast("bigint").alias("after_window"),
    )


def repeat_enrolment_history(student_info: DataFrame) -> DataFrame:
    """Students enrolled in two or more presentations, with outcomes and sorted 'module/presentation' list."""
    cohort = F.concat_ws("/", "code_module", "code_presentation")
    g = student_info.groupBy("id_student").agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolments"),
        F.sum(outcome_target("final_result")).cast("bigint").alias("favourable"),
        F.array_sort(F.collect_list(cohort)).alias("cohorts"),  # one entry per presentation taken
    )
    return g.where(F.col("enrolments") >= 2)


# A click row counts as late when it lands more than this long after the first row of its cohort and day.
LATE_AFTER_SECONDS = 2 * 86_400


def late_arrival_audit(student_vle: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per cohort: rows, late rows, late share and greatest lag in days, to choose a lateness allowance.

    A row's lag is its load time minus the earliest load time of its cohort and
    day. The earliest times form one row per cohort and day, a table bounded by
    the course calendar; it is broadcast after a size check, so the click rows
    never shuffle and a heavy day is not gathered into one task.
    """
    rows = student_vle.select(*COHORT, "date", F.unix_micros("load_ts").alias("_ts"))
    first = broadcast_if_small(rows.groupBy(*COHORT, "date").agg(F.min("_ts").alias("_first")).select(
        *[F.col(c).alias(f"_f_{c}") for c in (*COHORT, "date")], "_first"))
    on = [rows[c].eqNullSafe(first[f"_f_{c}"]) for c in (*COHORT, "date")]
    lag = rows.join(first, on).select(*COHORT, (F.col("_ts") - F.col("_first")).alias("_lag"))
    late = F.when(F.col("_lag") > late_after_seconds * 1_000_000, 1).otherwise(0)
    return lag.groupBy(*COHORT).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum(late).cast("bigint").alias("late_rows"),
        (F.sum(late) / F.count(F.lit(1))).cast("double").alias("late_share"),
        (F.max("_lag") / 86_400_000_000).cast("double").alias("max_lag_days"),
    )

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

DAILY_COHORT_ACTIVITY_SQL = """SELECT code_module, code_presentation, date, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(coalesce(sum_click, 0)) AS BIGINT) AS clicks, CAST(count(DISTINCT id_student) AS BIGINT) AS active_students
FROM student_vle WHERE date IS NOT NULL GROUP BY code_module, code_presentation, date"""

WEEKLY_CLICK_TRAJECTORY_SQL = """SELECT code_module, code_presentation, id_student, CAST(floor(date / 7) AS BIGINT) AS week,
  CAST(sum(coalesce(sum_click, 0)) AS BIGINT) AS clicks, CAST(count(DISTINCT date) AS BIGINT) AS active_days
FROM (SELECT DISTINCT code_module, code_presentation, id_student, id_site, date, sum_click FROM student_vle
      WHERE date IS NOT NULL) d
GROUP BY code_module, code_presentation, id_student, floor(date / 7)"""

TOP_SITES_PER_COHORT_SQL = """WITH d AS (SELECT DISTINCT code_module, code_presentation, id_student, id_site, date, sum_click
           FROM student_vle WHERE date BETWEEN 0 AND 27 AND id_site IS NOT NULL),
s AS (SELECT code_module, code_presentation, id_site, CAST(sum(coalesce(sum_click, 0)) AS BIGINT) AS clicks,
             CAST(count(DISTINCT id_student) AS BIGINT) AS students
      FROM d GROUP BY code_module, code_presentation, id_site),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY code_module, code_presentation ORDER BY clicks DESC, id_site)
                     AS INTEGER) AS rank FROM s),
v AS (SELECT code_module, code_presentation, id_site, min(activity_type) AS activity_type FROM vle
      GROUP BY code_module, code_presentation, id_site)
SELECT r.code_module, r.code_presentation, r.rank, r.id_site, v.activity_type, r.clicks, r.students
FROM r LEFT JOIN v ON r.code_module = v.code_module AND r.code_presentation = v.code_presentation AND r.id_site = v.id_site
WHERE r.rank <= 10"""

INACTIVE_ENROLMENTS_SQL = """WITH seen AS (SELECT code_module, code_presentation, id_student,
    max(CASE WHEN date BETWEEN 0 AND 27 THEN 1 ELSE 0 END) AS w FROM student_vle GROUP BY ALL)
SELECT i.code_module, i.code_presentation, i.id_student, i.final_result, s.w IS NOT NULL AS any_activity
FROM student_info i LEFT JOIN seen s
  ON i.code_module = s.code_module AND i.code_presentation = s.code_presentation AND i.id_student = s.id_student
WHERE coalesce(s.w, 0) = 0"""

UNKNOWN_SITE_CLICKS_SQL = """SELECT code_module, code_presentation, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(coalesce(sum_click, 0)) AS BIGINT) AS clicks, CAST(count(DISTINCT id_site) AS BIGINT) AS sites,
  CAST(count(DISTINCT id_student) AS BIGINT) AS students
FROM student_vle s WHERE id_site IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vle v WHERE v.code_module = s.code_module
  AND v.code_presentation = s.code_presentation AND v.id_site = s.id_site)
GROUP BY code_module, code_presentation"""

UNENROLLED_ACTIVITY_SQL = """SELECT code_module, code_presentation, id_student, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(coalesce(sum_click, 0)) AS BIGINT) AS clicks, min(date) AS first_date, max(date) AS last_date
FROM student_vle s WHERE NOT EXISTS (SELECT 1 FROM student_info i WHERE i.code_module = s.code_module
  AND i.code_presentation = s.code_presentation AND i.id_student = s.id_student)
GROUP BY code_module, code_presentation, id_student"""

OUTCOME_RATES_BY_SEGMENT_SQL = " UNION ALL ".join(
    f"""SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS enrolments,
  CAST(count_if(final_result IN ('Pass', 'Distinction')) AS BIGINT) AS favourable,
  count_if(final_result IN ('Pass', 'Distinction')) / count(*) AS favourable_rate
FROM student_info GROUP BY {d}""" for d in SEGMENT_COLUMNS
)


def engagement_percentile_rank_sql(feature_sql: str) -> str:
    return f"""WITH ft AS ({feature_sql})
SELECT code_module, code_presentation, id_student, total_clicks_w4,
  CASE WHEN count(*) OVER c > 1 THEN (rank() OVER o - 1) / (count(*) OVER c - 1) ELSE 0.0 END AS pct_rank
FROM ft WINDOW c AS (PARTITION BY code_module, code_presentation),
               o AS (PARTITION BY code_module, code_presentation ORDER BY total_clicks_w4)"""


def cohort_engagement_summary_sql(feature_sql: str) -> str:
    return f"""WITH ft AS ({feature_sql})
SELECT code_module, code_presentation, CAST(count(*) AS BIGINT) AS enrolments, avg(target) AS favourable_rate,
  avg(total_clicks_w4) AS mean_clicks, avg(CASE WHEN active_days_w4 = 0 THEN 1.0 ELSE 0.0 END) AS inactive_share,
  avg(early_assessment_submitted_count) AS mean_submitted, max(early_assessment_due_count) AS due_count
FROM ft GROUP BY code_module, code_presentation"""


SUBMISSION_TIMELINESS_BY_ASSESSMENT_SQL = """WITH a AS (
  SELECT DISTINCT code_module, code_presentation, id_assessment, assessment_type,
    CASE WHEN regexp_full_match(date, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *') THEN CAST(trim(date) AS DOUBLE) END AS due_day
  FROM assessments),
p AS (SELECT * FROM a WHERE due_day IS NOT NULL)
SELECT p.code_module, p.code_presentation, p.id_assessment, p.assessment_type, p.due_day,
  CAST(count(s.id_assessment) AS BIGINT) AS submissions, CAST(count(DISTINCT s.id_student) AS BIGINT) AS students,
  avg(CASE WHEN s.id_assessment IS NULL THEN NULL WHEN s.date_submitted <= p.due_day THEN 1.0 ELSE 0.0 END) AS on_time_share,
  avg(s.date_submitted - p.due_day) AS mean_delay_days
FROM p LEFT JOIN student_assessment s ON s.id_assessment = p.id_assessment
GROUP BY p.code_module, p.code_presentation, p.id_assessment, p.assessment_type, p.due_day"""

REGISTRATION_TIMING_BY_COHORT_SQL = """WITH r AS (
  SELECT code_module, code_presentation, id_student,
    CASE WHEN regexp_full_match(date_registration, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *')
         THEN CAST(trim(date_registration) AS DOUBLE) END AS d
  FROM student_registration),
j AS (SELECT i.code_module, i.code_presentation, r.d FROM student_info i LEFT JOIN r
      ON i.code_module = r.code_module AND i.code_presentation = r.code_presentation AND i.id_student = r.id_student)
SELECT code_module, code_presentation, CAST(count(*) AS BIGINT) AS enrolments,
  CAST(count_if(d IS NULL) AS BIGINT) AS missing_date, avg(CASE WHEN d < 0 THEN -d ELSE 0.0 END) AS mean_days_early,
  CAST(count_if(d > 0) AS BIGINT) AS late_registrations, CAST(count_if(d > 27) AS BIGINT) AS after_window
FROM j GROUP BY code_module, code_presentation"""

REPEAT_ENROLMENT_HISTORY_SQL = """SELECT id_student, CAST(count(*) AS BIGINT) AS enrolments,
  CAST(count_if(final_result IN ('Pass', 'Distinction')) AS BIGINT) AS favourable,
  list_sort(list(code_module || '/' || code_presentation)) AS cohorts
FROM student_info GROUP BY id_student HAVING count(*) >= 2"""

LATE_ARRIVAL_AUDIT_SQL = """WITH l AS (SELECT code_module, code_presentation,
  epoch_us(load_ts) - min(epoch_us(load_ts)) OVER (PARTITION BY code_module, code_presentation, date) AS lag
  FROM student_vle)
SELECT code_module, code_presentation, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN lag > 172800000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  CAST(sum(CASE WHEN lag > 172800000000 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS late_share,
  max(lag) / 86400000000.0 AS max_lag_days
FROM l GROUP BY code_module, code_presentation"""
