"""Assessment operators: what is due in the window and what was handed in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.config import COHORT, DEFAULT_CONFIG, KEY, FeatureConfig
from earlysignal.functions.expressions import parse_day
from earlysignal.functions.joins import broadcast_if_small
from earlysignal.operators.activity import in_window


def parsed_assessments(assessments: DataFrame) -> DataFrame:
    """Assessments with the due day parsed from text (NULL when unreadable)."""
    cols = [*COHORT, "id_assessment", parse_day("date", assessments.schema["date"]).alias("due_day"), "weight"]
    if "assessment_type" in assessments.columns:
        cols.insert(3, "assessment_type")
    return assessments.select(*cols)


def due_assessments(assessments: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct assessments whose due day lies in the window."""
    parsed = parsed_assessments(assessments).select(*COHORT, "id_assessment", "due_day", "weight")
    return parsed.where(in_window("due_day", cfg)).dropDuplicates()


def assessments_due(assessments: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per cohort with anything due: distinct assessments due and their summed weight (NULL as 0)."""
    s = cfg.suffix
    return due_assessments(assessments, cfg).groupBy(*COHORT).agg(
        F.countDistinct("id_assessment").cast("bigint").alias("early_assessment_due_count"),
        F.coalesce(F.sum(F.coalesce(F.col("weight"), F.lit(0.0))), F.lit(0.0)).cast("double").alias(f"weighted_due_by{s}"),
    )


def early_submissions(
    assessments: DataFrame, student_assessment: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Window submissions to window-due assessments, with delay and on-time/late flags.

    The assessment table is a course structure of bounded size and joins by
    broadcast after a size check; repeated submissions stay repeated.
    """
    due = broadcast_if_small(due_assessments(assessments, cfg))
    subs = student_assessment.select(
        "id_assessment", "id_student", F.col("date_submitted").cast("bigint").alias("date_submitted")
    ).where(in_window("date_submitted", cfg))
    pairs = subs.join(due, "id_assessment", "inner")
    delay = F.col("date_submitted").cast("double") - F.col("due_day")
    on_time = F.when(delay <= 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return pairs.select(
        *KEY, "id_assessment", "due_day", "date_submitted", "weight",
        delay.alias("delay_days"), on_time.alias("on_time"), (F.lit(1) - on_time).cast("int").alias("late"),
    )


def submission_features_from_pairs(pairs: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    s = cfg.suffix
    return pairs.groupBy(*KEY).agg(
        F.countDistinct("id_assessment").cast("bigint").alias("early_assessment_submitted_count"),
        F.sum("on_time").cast("bigint").alias("on_time_submission_count"),
        F.sum("late").cast("bigint").alias("late_submission_count"),
        F.avg("delay_days").cast("double").alias("mean_submission_delay_days"),
        F.sum(F.coalesce(F.col("weight"), F.lit(0.0))).cast("double").alias(f"weighted_submitted_by{s}"),
        F.lit(1).cast("int").alias("submitted_any_early_assessment"),
    )


def submission_features(
    assessments: DataFrame, student_assessment: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Six early-submission features per key found among the window submissions."""
    return submission_features_from_pairs(early_submissions(assessments, student_assessment, cfg), cfg)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default window.
# ---------------------------------------------------------------------------

def duck_day(col: str) -> str:
    """DuckDB expression parsing day text as ``parse_day`` does."""
    return (f"CASE WHEN regexp_full_match({col}, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *') "
            f"THEN CAST(trim({col}) AS DOUBLE) END")


def due_cte(cfg: FeatureConfig = DEFAULT_CONFIG) -> str:
    s = cfg.suffix
    return f"""due AS (
  SELECT DISTINCT code_module, code_presentation, id_assessment, {duck_day('date')} AS due_day, weight
  FROM assessments WHERE {duck_day('date')} BETWEEN {cfg.window_start} AND {cfg.window_end}
),
due_cohort AS (
  SELECT code_module, code_presentation, CAST(count(DISTINCT id_assessment) AS BIGINT) AS early_assessment_due_count,
         CAST(coalesce(sum(coalesce(weight, 0.0)), 0.0) AS DOUBLE) AS weighted_due_by{s}
  FROM due GROUP BY code_module, code_presentation
)"""


def submissions_cte(cfg: FeatureConfig = DEFAULT_CONFIG) -> str:
    s = cfg.suffix
    return f"""pairs AS (
  SELECT d.code_module, d.code_presentation, s.id_student, s.id_assessment, d.due_day, s.date_submitted, d.weight,
         s.date_submitted - d.due_day AS delay_days,
         CAST(CASE WHEN s.date_submitted - d.due_day <= 0 THEN 1 ELSE 0 END AS INTEGER) AS on_time,
         CAST(CASE WHEN s.date_submitted - d.due_day <= 0 THEN 0 ELSE 1 END AS INTEGER) AS late
  FROM student_assessment s JOIN due d ON s.id_assessment = d.id_assessment
  WHERE s.date_submitted BETWEEN {cfg.window_start} AND {cfg.window_end}
),
subf AS (
  SELECT code_module, code_presentation, id_student,
         CAST(count(DISTINCT id_assessment) AS BIGINT) AS early_assessment_submitted_count,
         CAST(sum(on_time) AS BIGINT) AS on_time_submission_count,
         CAST(sum(late) AS BIGINT) AS late_submission_count,
         CAST(avg(delay_days) AS DOUBLE) AS mean_submission_delay_days,
         CAST(sum(coalesce(weight, 0.0)) AS DOUBLE) AS weighted_submitted_by{s},
         CAST(1 AS INTEGER) AS submitted_any_early_assessment
  FROM pairs GROUP BY code_module, code_presentation, id_student
)"""


ASSESSMENTS_DUE_SQL = f"WITH {due_cte()} SELECT * FROM due_cohort"
EARLY_SUBMISSIONS_SQL = f"WITH {due_cte()}, {submissions_cte()} SELECT * FROM pairs"
SUBMISSION_FEATURES_SQL = f"WITH {due_cte()}, {submissions_cte()} SELECT * FROM subf"
