"""Feature-build jobs over a folder of course tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earlysignal.config import DEFAULT_CONFIG, FeatureConfig
from earlysignal.operators import activity, assessments, enrolments, features, validation
from earlysignal.sources import load_course_tables, new_run_dir
from earlysignal.sources.tables import CourseTables, load_table


def build_feature_store(
    spark: SparkSession, folder: str, out_dir: str, cfg: FeatureConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the feature table, write it with its row-count audit and checks, and fail on a fatal check.

    Returns (stored features, audit, checks), all read back from ``out_dir``.
    """
    tables = load_course_tables(spark, folder)
    features.feature_table(tables, cfg).write.mode("overwrite").parquet(f"{out_dir}/features")
    stored = spark.read.parquet(f"{out_dir}/features")
    validation.row_count_audit(tables, cfg).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/row_counts")
    checks = validation.feature_table_checks(stored, tables, cfg)
    checks.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/checks")
    checks = spark.read.parquet(f"{out_dir}/checks")
    validation.raise_on_fatal([(r["check"], r["violations"]) for r in checks.collect()])
    return stored, spark.read.parquet(f"{out_dir}/row_counts"), checks


def early_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The validated 42-column feature table, stored as Parquet in a fresh run folder."""
    stored, _, _ = build_feature_store(spark, folder, new_run_dir(spark, "early_feature_table"))
    return stored


def feature_table_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The five feature-table checks; raises after writing them if a fatal check fails."""
    tables = load_course_tables(spark, folder)
    out = new_run_dir(spark, "feature_table_validation")
    validation.feature_table_checks(features.feature_table(tables), tables).coalesce(1).write.parquet(out)
    checks = spark.read.parquet(out)
    validation.raise_on_fatal([(r["check"], r["violations"]) for r in checks.collect()])
    return checks


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    return validation.row_count_audit(load_course_tables(spark, folder))


def input_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Writes offending rows with their reasons, partitioned by table, and returns counts per table and reason."""
    out = new_run_dir(spark, "input_quarantine")
    return quarantine_inputs(spark, load_course_tables(spark, folder), out)


def quarantine_inputs(spark: SparkSession, tables: CourseTables, out: str) -> DataFrame:
    """Write the offending rows of ``tables`` to ``out`` and count them; clean tables give no rows."""
    bad = validation.quarantine_rows(tables)
    bad.write.partitionBy("table_name").parquet(out)
    return validation.quarantine_summary(spark.read.schema(bad.schema).parquet(out))


def outcome_label(spark: SparkSession, folder: str) -> DataFrame:
    return enrolments.outcome_label(load_table(spark, folder, "student_info"))


def registration_features(spark: SparkSession, folder: str) -> DataFrame:
    return enrolments.registration_features(load_table(spark, folder, "student_registration"))


def windowed_activity_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return activity.windowed_activity_dedup(load_table(spark, folder, "student_vle"))


def activity_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return activity.activity_duplicate_count(load_table(spark, folder, "student_vle"))


def enriched_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.enriched_activity(load_table(spark, folder, "student_vle"), load_table(spark, folder, "vle"))


def activity_features(spark: SparkSession, folder: str) -> DataFrame:
    return activity.activity_features(load_table(spark, folder, "student_vle"), load_table(spark, folder, "vle"))


def activity_group_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return activity.activity_group_pivot(load_table(spark, folder, "student_vle"), load_table(spark, folder, "vle"))


def assessments_due(spark: SparkSession, folder: str) -> DataFrame:
    return assessments.assessments_due(load_table(spark, folder, "assessments"))


def early_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return assessments.early_submissions(load_table(spark, folder, "assessments"),
                                         load_table(spark, folder, "student_assessment"))


def submission_features(spark: SparkSession, folder: str) -> DataFrame:
    return assessments.submission_features(load_table(spark, folder, "assessments"),
                                           load_table(spark, folder, "student_assessment"))


def multi_window_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.multi_window_features(load_course_tables(spark, folder))
