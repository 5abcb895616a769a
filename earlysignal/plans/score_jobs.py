"""Evaluation jobs over logged model scores: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.config import DEFAULT_CONFIG
from earlysignal.operators import evaluation as ev
from earlysignal.operators import fairness, features, sampling, validation
from earlysignal.operators.intervals import metric_intervals
from earlysignal.sources import load_course_tables
from earlysignal.sources.tables import load_table


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return ev.labelled_scores(load_table(spark, folder, "score_log"), load_table(spark, folder, "student_info"))


def _sweep_best(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    sweep = ev.threshold_sweep(scores)
    return sweep, ev.best_threshold(sweep)


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_counts(_scores(spark, folder))


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ev.threshold_metrics(_scores(spark, folder))


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    return ev.log_loss(_scores(spark, folder))


def metric_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap intervals of the test metrics of the four tested configurations."""
    scores = _scores(spark, folder)
    return metric_intervals(scores, _sweep_best(scores)[1])


def model_auc_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Whether one model ranks the test students better than another, with a confidence interval."""
    return ev.auc_differences(ev.latest_scores(load_table(spark, folder, "score_log"), load_table(spark, folder, "student_info")))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_auc(_scores(spark, folder))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return ev.approx_roc_auc(_scores(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.roc_curve(_scores(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return ev.threshold_sweep(_scores(spark, folder))


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return _sweep_best(_scores(spark, folder))[1]


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    s = _scores(spark, folder)
    return ev.model_comparison(s, _sweep_best(s)[1])


def calibration_delta(spark: SparkSession, folder: str) -> DataFrame:
    return ev.calibration_delta(_scores(spark, folder))


def score_log_calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    return ev.calibration_bins(_scores(spark, folder))


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ev.cv_summary(ev.fold_metrics(_scores(spark, folder)))


def metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    s = _scores(spark, folder)
    sweep, best = _sweep_best(s)
    return ev.metrics_long(sweep, ev.model_comparison(s, best))


def configuration_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _scores(spark, folder)
    return ev.configuration_report(ev.model_comparison(s, _sweep_best(s)[1]))


def threshold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return ev.threshold_predictions(load_table(spark, folder, "score_log"))


def metrics_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return ev.metrics_by_cohort(_scores(spark, folder))


def at_risk_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    s = _scores(spark, folder)
    return ev.at_risk_watchlist(s, _sweep_best(s)[1])


def fairness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missed students and false alarms of the tuned models per value of each sensitive attribute."""
    s = _scores(spark, folder)
    return fairness.fairness_audit(s, load_table(spark, folder, "student_info"), _sweep_best(s)[1])


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, split sizes, feature count, chosen thresholds and validation losses as (item, value)."""
    tables = load_course_tables(spark, folder)
    ft = features.feature_table(tables)
    audit = validation.row_count_audit(tables).select("item", F.col("rows").cast("double").alias("value"))
    sizes = ft.agg(F.count(F.lit(1)).cast("double").alias("feature_rows"))
    split = sampling.stratified_split(ft).groupBy().agg(*[
        F.count_if(F.col("split") == s).cast("double").alias(f"{s}_rows") for s in ("train", "validation", "test")])
    s = _scores(spark, folder)
    best = _sweep_best(s)[1].agg(
        F.max(F.when(F.col("model") == ev.LOGISTIC, F.col("threshold"))).alias("logistic_threshold"),
        F.max(F.when(F.col("model") == ev.BOOSTED_CALIBRATED, F.col("threshold"))).alias("calibrated_threshold"))
    delta = ev.calibration_delta(s).select(
        F.col("raw_log_loss").alias("raw_validation_log_loss"),
        F.col("calibrated_log_loss").alias("calibrated_validation_log_loss"), F.col("delta").alias("calibration_delta"))
    n_model = len(DEFAULT_CONFIG.model_columns())
    model_features = sizes.select(F.lit(float(n_model)).alias("model_features"))

    def long(df: DataFrame) -> DataFrame:
        return df.unpivot([], df.columns, "item", "value").select("item", F.col("value").cast("double"))

    return reduce(DataFrame.unionByName, [audit, long(sizes), long(split), long(model_features), long(best), long(delta)])
