"""Training, scoring and cross-validation over the feature table.

The model input table (features plus split and hold-out part) is written to
the session's checkpoint folder once and read back, so the iterative fits
never recompute the feature build and survive lost executors.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.config import DEFAULT_CONFIG, DEFAULT_SEED, KEY, FeatureConfig
from earlysignal.operators import evaluation as ev
from earlysignal.operators.models import BoostedFit, LogisticFit, SigmoidFit, fit_boosted, fit_logistic, fit_sigmoid
from earlysignal.operators.sampling import calibration_holdout, stratified_folds, stratified_split

DEFAULT_ROUNDS = 500


def model_inputs(features: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Feature rows with ``split`` (train/validation/test) and, for train rows, ``part`` (core/calibration)."""
    split = stratified_split(features, seed)
    hold = calibration_holdout(split.where(F.col("split") == "train"), seed)
    joined = (features.join(split.select(*KEY, "split"), list(KEY), "inner")
              .join(hold.select(*KEY, "part"), list(KEY), "left"))
    return joined.checkpoint()


@dataclass
class TrainedModels:
    inputs: DataFrame
    logistic: LogisticFit
    boosted: BoostedFit
    sigmoid: SigmoidFit
    scores: DataFrame

    def score_table(self) -> DataFrame:
        return self.scores


def train_models(
    features: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, seed: int = DEFAULT_SEED, max_rounds: int = DEFAULT_ROUNDS,
    inputs: DataFrame | None = None,
) -> TrainedModels:
    """Fit logistic (train rows), boosted trees (core rows) and the sigmoid (calibration rows); score validation and test.

    ``inputs`` may hold the result of ``model_inputs`` where other fits share it.
    """
    inputs = model_inputs(features, seed) if inputs is None else inputs
    train = inputs.where(F.col("split") == "train")
    evaluated = inputs.where(F.col("split").isin("validation", "test"))
    core, cal = train.where(F.col("part") == "core"), train.where(F.col("part") == "calibration")
    with ThreadPoolExecutor(max_workers=2) as pool:  # the two fits run side by side
        lg_future = pool.submit(fit_logistic, train, cfg)
        boosted = fit_boosted(core, cal, cfg, max_rounds=max_rounds, seed=seed)
        logistic = lg_future.result()
    sigmoid = fit_sigmoid(boosted.score(cal))
    keep = (*KEY, "split", "target")
    lg = logistic.score(evaluated, keep).withColumn("model", F.lit(ev.LOGISTIC))
    raw = boosted.score(evaluated, keep).checkpoint()  # both boosted models' scores come from it
    cal_scores = sigmoid.apply(raw).withColumn("model", F.lit(ev.BOOSTED_CALIBRATED))
    raw = raw.withColumn("model", F.lit(ev.BOOSTED_RAW))
    cols = ["model", "split", *KEY, "target", "probability"]
    scores = lg.select(*cols).unionByName(raw.select(*cols)).unionByName(cal_scores.select(*cols)).checkpoint()
    return TrainedModels(inputs, logistic, boosted, sigmoid, scores)


def train_logistic_only(features: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, seed: int = DEFAULT_SEED):
    """Logistic fit on train rows and its validation and test scores."""
    inputs = model_inputs(features, seed)
    fit = fit_logistic(inputs.where(F.col("split") == "train"), cfg)
    scores = fit.score(inputs.where(F.col("split").isin("validation", "test")), (*KEY, "split", "target"))
    return fit, scores


def train_boosted_only(
    features: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, seed: int = DEFAULT_SEED, max_rounds: int = DEFAULT_ROUNDS,
):
    """Boosted fit on core rows, sigmoid on calibration rows; raw and calibrated validation and test scores."""
    inputs = model_inputs(features, seed)
    train = inputs.where(F.col("split") == "train")
    core, cal = train.where(F.col("part") == "core"), train.where(F.col("part") == "calibration")
    boosted = fit_boosted(core, cal, cfg, max_rounds=max_rounds, seed=seed)
    sigmoid = fit_sigmoid(boosted.score(cal))
    raw = boosted.score(inputs.where(F.col("split").isin("validation", "test")), (*KEY, "split", "target")).checkpoint()
    return boosted, sigmoid, raw, sigmoid.apply(raw)


def evaluate_trained(scores: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validation sweep, best thresholds and test comparison of fresh scores."""
    sweep = ev.threshold_sweep(scores)
    best = ev.best_threshold(sweep)
    comparison = ev.model_comparison(scores, best)
    return sweep, best, comparison


def training_report(sweep: DataFrame, comparison: DataFrame) -> DataFrame:
    """The 22 metric rows: 18 validation sweep rows, then the 4 test configurations named as models."""
    cols = ["model", "split", *ev.METRIC_COLUMNS]
    comp = comparison.withColumn("model", F.col("configuration")).select(*cols)
    return sweep.select(*cols).unionByName(comp)


def cross_validate(
    inputs: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, k: int = 5, seed: int = DEFAULT_SEED,
    max_rounds: int = DEFAULT_ROUNDS, parallelism: int = 5,
) -> tuple[DataFrame, DataFrame]:
    """Refit logistic and boosted models per fold of the train rows; return (fold scores, fold metrics).

    The boosted round count is chosen on a hold-out inside the training folds,
    never on the scored fold. Folds are fitted concurrently from
    ``parallelism`` driver threads (as MLlib's CrossValidator does), so the
    cluster runs the fits' jobs side by side.
    """
    train = inputs.where(F.col("split") == "train").drop("part")
    folds = stratified_folds(train, k, seed)
    with_fold = train.join(folds.select(*KEY, "fold"), list(KEY), "inner").checkpoint()
    keep = (*KEY, "fold", "target")

    def fit_fold(f: int) -> list[DataFrame]:
        fit_rows = with_fold.where(F.col("fold") != f)
        held = with_fold.where(F.col("fold") == f)
        lg = fit_logistic(fit_rows, cfg).score(held, keep).withColumn("model", F.lit(ev.LOGISTIC))
        hold = calibration_holdout(fit_rows, seed + f)
        tagged = fit_rows.join(hold.select(*KEY, "part"), list(KEY), "inner")
        boosted = fit_boosted(tagged.where(F.col("part") == "core"), tagged.where(F.col("part") == "calibration"),
                              cfg, max_rounds=max_rounds, seed=seed)
        return [lg, boosted.score(held, keep).withColumn("model", F.lit(ev.BOOSTED_RAW))]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = [p for fold_parts in pool.map(fit_fold, range(1, k + 1)) for p in fold_parts]
    cols = ["model", F.lit("cv").alias("split"), "fold", *KEY, "target", "probability"]
    scores = reduce(DataFrame.unionByName, [p.select(*cols) for p in parts]).checkpoint()
    return scores, ev.fold_metrics(scores)


def presentation_cv(
    features: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, parallelism: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """Logistic refits that each hold out one presentation; return (held-out scores, per-presentation metrics).

    Every fit sees all modules' enrolments of the other presentations and scores
    every enrolment of the held-out one, so the metrics measure how a model
    trained on earlier runs transfers to a run it has never seen, which random
    folds (sharing runs between fit and score) overstate. Preprocessing is fitted
    inside each refit. Only the list of presentation codes reaches the driver;
    the fits run concurrently from ``parallelism`` driver threads.
    """
    rows = features.where(F.col("target").isNotNull()).checkpoint()
    runs = sorted(r[0] for r in rows.select("code_presentation").distinct().collect())
    keep = (*KEY, "target")

    def fit_one(run: str) -> DataFrame:
        fit_rows = rows.where(F.col("code_presentation") != run)
        held = rows.where(F.col("code_presentation") == run)
        scored = fit_logistic(fit_rows, cfg).score(held, keep)
        return scored.withColumn("model", F.lit(ev.LOGISTIC)).withColumn("train_rows", F.lit(fit_rows.count()))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(fit_one, runs))
    cols = ["model", F.col("code_presentation").alias("held_out_presentation"), *KEY, "target", "probability",
            F.col("train_rows").cast("bigint")]
    scores = reduce(DataFrame.unionByName, [p.select(*cols) for p in parts]).checkpoint()
    g = ["model", "held_out_presentation"]
    fit_sizes = scores.groupBy(*g).agg(F.first("train_rows").alias("train_rows"))
    metrics = fit_sizes.join(ev.log_loss(scores, g), g).join(ev.roc_auc(scores, g), g)
    return scores, metrics.select(*g, "train_rows", "rows", "positives", "roc_auc", "log_loss")
