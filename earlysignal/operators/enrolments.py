"""Enrolment outcomes and registration timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.config import DEFAULT_CONFIG, KEY, FeatureConfig
from earlysignal.functions.expressions import outcome_class, outcome_target, parse_day
from earlysignal.operators.assessments import duck_day


def with_outcome(df: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add binary_target ('Favourable'/'Unfavourable') and target (1/0) from final_result.

    Matching is exact: 'pass', ' Pass' and NULL are unfavourable.
    """
    target = outcome_target("final_result", cfg.favourable_outcomes)
    return df.withColumn("binary_target", outcome_class(target)).withColumn("target", target)


def outcome_label(student_info: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Key, final_result, binary_target and target per enrolment."""
    return with_outcome(student_info.select(*KEY, "final_result"), cfg)


def registration_features(student_registration: DataFrame) -> DataFrame:
    """Parsed registration day, days registered before start and a late-registration flag.

    No window applies to registration: a day after the window still counts as late.
    """
    d = parse_day("date_registration", student_registration.schema["date_registration"])
    return student_registration.select(*KEY, d.alias("date_registration")).select(
        *KEY,
        "date_registration",
        # negate only true negatives so day 0 stays +0.0
        F.when(F.col("date_registration") < 0, -F.col("date_registration")).otherwise(F.lit(0.0))
        .alias("registered_before_start_days"),
        F.when(F.col("date_registration") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("late_registration_flag"),
    )


# Reference SQL (DuckDB) for outcome_label over table student_info.
OUTCOME_LABEL_SQL = """
SELECT code_module, code_presentation, id_student, final_result,
       CASE WHEN final_result IN ('Pass', 'Distinction') THEN 'Favourable' ELSE 'Unfavourable' END AS binary_target,
       CAST(CASE WHEN final_result IN ('Pass', 'Distinction') THEN 1 ELSE 0 END AS INTEGER) AS target
FROM student_info
"""

def registration_cte() -> str:
    return f"""reg AS (
  SELECT code_module, code_presentation, id_student, d AS date_registration,
         CASE WHEN d < 0 THEN -d ELSE 0.0 END AS registered_before_start_days,
         CAST(CASE WHEN d > 0 THEN 1 ELSE 0 END AS INTEGER) AS late_registration_flag
  FROM (SELECT code_module, code_presentation, id_student, {duck_day('date_registration')} AS d
        FROM student_registration) t
)"""


REGISTRATION_FEATURES_SQL = f"WITH {registration_cte()} SELECT * FROM reg"
