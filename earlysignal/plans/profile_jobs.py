"""Profiling, sampling and course-view jobs: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.config import KEY
from earlysignal.operators import activity, catalog, engagement, features, preprocess, profiling, sampling
from earlysignal.sources import load_course_tables
from earlysignal.sources.tables import load_table


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_table(load_course_tables(spark, folder))


def _stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table written once, for profiles that pass over it several times."""
    return _features(spark, folder).checkpoint()


def missing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_value_counts(_features(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.class_balance(_features(spark, folder))


def signal_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.signal_summary(_features(spark, folder))


def iqr_outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.iqr_outlier_counts(_stored_features(spark, folder))


def feature_drift_by_presentation(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.feature_drift_by_presentation(_features(spark, folder))


def feature_catalog(spark: SparkSession, folder: str) -> DataFrame:
    tables = load_course_tables(spark, folder)
    return catalog.feature_catalog(features.feature_table(tables).checkpoint(), activity.activity_duplicate_count(tables.student_vle))


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.class_histogram(_features(spark, folder))


def activity_group_means(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.activity_group_means(_features(spark, folder))


def class_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.class_box_stats(_stored_features(spark, folder))


def feature_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.feature_preview(_features(spark, folder))


def model_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.model_column_roles(_features(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.stratified_split(_features(spark, folder))


def _train_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.stratified_split(_features(spark, folder)).where(F.col("split") == "train")


def calibration_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.calibration_holdout(_train_rows(spark, folder))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.stratified_folds(_train_rows(spark, folder))


def numeric_preprocessing_stats(spark: SparkSession, folder: str) -> DataFrame:
    ft = _stored_features(spark, folder)
    return preprocess.fit_numeric(ft, preprocess.DEFAULT_CONFIG.numeric_model_columns()).to_frame(spark)


def categorical_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    ft = _features(spark, folder)
    return preprocess.fit_categories(ft, preprocess.DEFAULT_CONFIG.categorical_model_columns()).to_frame(spark)


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    ft = _stored_features(spark, folder)
    num, cat = preprocess.fit_preprocessing(ft)
    return preprocess.design_matrix(ft, num, cat, (*KEY, "target"))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return preprocess.class_weights(_features(spark, folder))


def approx_click_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.approx_click_quantiles(_features(spark, folder))


def engagement_percentile_rank(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.engagement_percentile_rank(_features(spark, folder))


def cohort_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.cohort_engagement_summary(_features(spark, folder))


def daily_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.daily_cohort_activity(load_table(spark, folder, "student_vle"))


def weekly_click_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.weekly_click_trajectory(load_table(spark, folder, "student_vle"))


def top_sites_per_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.top_sites_per_cohort(load_table(spark, folder, "student_vle"), load_table(spark, folder, "vle"))


def inactive_enrolments(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.inactive_enrolments(load_table(spark, folder, "student_info"),
                                          load_table(spark, folder, "student_vle"))


def unknown_site_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.unknown_site_clicks(load_table(spark, folder, "student_vle"), load_table(spark, folder, "vle"))


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.late_arrival_audit(load_table(spark, folder, "student_vle"))


def unenrolled_activity(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.unenrolled_activity(load_table(spark, folder, "student_vle"),
                                          load_table(spark, folder, "student_info"))


def outcome_rates_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.outcome_rates_by_segment(load_table(spark, folder, "student_info"))


def approx_distinct_students_per_site(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.approx_distinct_students_per_site(load_table(spark, folder, "student_vle"))


def submission_timeliness_by_assessment(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.submission_timeliness_by_assessment(load_table(spark, folder, "assessments"),
                                                          load_table(spark, folder, "student_assessment"))


def registration_timing_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.registration_timing_by_cohort(load_table(spark, folder, "student_info"),
                                                    load_table(spark, folder, "student_registration"))


def repeat_enrolment_history(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.repeat_enrolment_history(load_table(spark, folder, "student_info"))
