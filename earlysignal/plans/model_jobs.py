"""Model jobs: training, scoring, calibration, cross-validation and the full report.

Each job builds the feature table from the course tables, trains as its
description says, writes fitted statistics, models and scores into a fresh
run folder under the session's checkpoint folder and returns a DataFrame.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlysignal.config import KEY
from earlysignal.operators import evaluation as ev
from earlysignal.operators import activity, catalog, features, profiling, validation
from earlysignal.operators.explanations import explain_scores
from earlysignal.operators.models import fit_boosted
from earlysignal.plans import modeling
from earlysignal.sources import load_course_tables, new_run_dir

ROUNDS = modeling.DEFAULT_ROUNDS


def _trained(spark: SparkSession, folder: str, out: str) -> modeling.TrainedModels:
    tables = load_course_tables(spark, folder)
    tm = modeling.train_models(features.feature_table(tables), max_rounds=ROUNDS)
    tm.logistic.model.write().overwrite().save(f"{out}/logistic_model")
    tm.logistic.numeric.to_frame(spark).write.mode("overwrite").parquet(f"{out}/logistic_numeric_stats")
    tm.logistic.categories.to_frame(spark).write.mode("overwrite").parquet(f"{out}/logistic_categories")
    tm.logistic.coefficients().write.mode("overwrite").parquet(f"{out}/logistic_coefficients")
    tm.boosted.save(f"{out}/boosted_model")
    tm.scores.write.mode("overwrite").parquet(f"{out}/scores")
    return tm


def logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic probabilities for validation and test keys; statistics and coefficients are kept as tables."""
    out = new_run_dir(spark, "logistic_model")
    fit, scores = modeling.train_logistic_only(features.feature_table(load_course_tables(spark, folder)))
    fit.numeric.to_frame(spark).write.parquet(f"{out}/numeric_stats")
    fit.categories.to_frame(spark).write.parquet(f"{out}/categories")
    fit.coefficients().write.parquet(f"{out}/coefficients")
    scores.write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores").select(*KEY, "split", "target", "probability")


def _boosted(spark: SparkSession, folder: str, out: str):
    boosted, sigmoid, raw, calibrated = modeling.train_boosted_only(
        features.feature_table(load_course_tables(spark, folder)), max_rounds=ROUNDS)
    boosted.save(f"{out}/boosted_model")
    spark.createDataFrame([(sigmoid.a, sigmoid.b)], "a DOUBLE, b DOUBLE").write.parquet(f"{out}/sigmoid")
    return boosted, raw, calibrated


def boosted_model(spark: SparkSession, folder: str) -> DataFrame:
    """Uncalibrated boosted probabilities for validation and test keys, with the round count kept."""
    out = new_run_dir(spark, "boosted_model")
    boosted, raw, _ = _boosted(spark, folder, out)
    return raw.select(*KEY, "split", "target", "probability",
                      F.lit(boosted.rounds).cast("int").alias("rounds_used"))


def boosted_model_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """How much each model input moves the boosted model's log-odds, for every validation and test key."""
    out = new_run_dir(spark, "boosted_model_explanations")
    inputs = modeling.model_inputs(features.feature_table(load_course_tables(spark, folder)))
    core, calibration = (inputs.where((F.col("split") == "train") & (F.col("part") == p)) for p in ("core", "calibration"))
    fit = fit_boosted(core, calibration, max_rounds=ROUNDS)
    fit.save(f"{out}/boosted_model")
    return explain_scores(spark, fit, f"{out}/boosted_model", inputs.where(F.col("split").isin("validation", "test")))


def sigmoid_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated boosted probabilities for validation and test keys."""
    out = new_run_dir(spark, "sigmoid_calibration")
    _, _, calibrated = _boosted(spark, folder, out)
    return calibrated.select(*KEY, "split", "target", "probability")


def score_models(spark: SparkSession, folder: str) -> DataFrame:
    """Validation and test scores of the three models, written as a table."""
    out = new_run_dir(spark, "score_models")
    _trained(spark, folder, out)
    return spark.read.parquet(f"{out}/scores").select("model", "split", *KEY, "target", "probability")


def cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and log loss of logistic and boosted refits on each of five training folds."""
    out = new_run_dir(spark, "cross_validation")
    tables = load_course_tables(spark, folder)
    inputs = modeling.model_inputs(features.feature_table(tables))
    scores, folds = modeling.cross_validate(inputs, max_rounds=ROUNDS)
    scores.write.mode("overwrite").parquet(f"{out}/fold_scores")
    folds.write.mode("overwrite").parquet(f"{out}/fold_metrics")
    return spark.read.parquet(f"{out}/fold_metrics")


def cohort_cv(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and log loss of logistic refits that each score one whole presentation unseen in training."""
    out = new_run_dir(spark, "cohort_cv")
    scores, metrics = modeling.presentation_cv(features.feature_table(load_course_tables(spark, folder)))
    scores.write.mode("overwrite").parquet(f"{out}/held_out_scores")
    metrics.write.mode("overwrite").parquet(f"{out}/presentation_metrics")
    return spark.read.parquet(f"{out}/presentation_metrics")


def model_training_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Validation sweep of logistic and calibrated trees, then four test configurations: 22 metric rows."""
    out = new_run_dir(spark, "model_training_evaluation")
    tm = _trained(spark, folder, out)
    sweep, _, comparison = modeling.evaluate_trained(tm.scores)
    sweep.write.mode("overwrite").parquet(f"{out}/threshold_sweep")
    comparison.write.mode("overwrite").parquet(f"{out}/model_comparison")
    return modeling.training_report(spark.read.parquet(f"{out}/threshold_sweep"),
                                    spark.read.parquet(f"{out}/model_comparison"))


def submission_report(spark: SparkSession, folder: str) -> DataFrame:
    """Runs training, evaluation and cross-validation and writes every report table.

    Returns one row per written table: (table_name, rows, path).
    """
    out = new_run_dir(spark, "submission_report")
    tables = load_course_tables(spark, folder)
    stored_dir = f"{out}/feature_store"
    features.feature_table(tables).write.mode("overwrite").parquet(f"{stored_dir}/features")
    ft = spark.read.parquet(f"{stored_dir}/features")
    inputs = modeling.model_inputs(ft)
    with ThreadPoolExecutor(max_workers=1) as pool:  # the folds are fitted beside the main models
        folds = pool.submit(modeling.cross_validate, inputs, max_rounds=ROUNDS)
        tm = modeling.train_models(ft, max_rounds=ROUNDS, inputs=inputs)
        _, fold_metrics = folds.result()
    fold_metrics.write.parquet(f"{out}/fold_metrics")
    fold_metrics = spark.read.parquet(f"{out}/fold_metrics")
    sweep, best, comparison = modeling.evaluate_trained(tm.scores)
    report = {
        "class_balance": profiling.class_balance(ft),
        "row_count_audit": validation.row_count_audit(tables),
        "missing_value_counts": profiling.missing_value_counts(ft),
        "feature_catalog": catalog.feature_catalog(ft, activity.activity_duplicate_count(tables.student_vle)),
        "model_comparison": comparison,
        "configuration_report": ev.configuration_report(comparison),
        "threshold_sweep": sweep,
        "best_threshold": best,
        "cross_validation": fold_metrics,
        "cv_summary": ev.cv_summary(fold_metrics),
        "calibration_delta": ev.calibration_delta(tm.scores),
        "scores": tm.scores,
    }
    rows = []
    for name, df in report.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "table_name STRING, rows BIGINT, path STRING")
