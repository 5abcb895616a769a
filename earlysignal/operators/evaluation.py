"""Evaluation of probability scores: confusion cells, threshold metrics, log loss, exact AUC and ROC.

Every operator takes a scores table with a 0/1 ``target`` and a
``probability`` column plus a list of group columns, so the same code
evaluates fresh model scores and logged scores of earlier runs.

Rank-based metrics never sort a whole group in one task: scores are first
reduced to one row per distinct value, and running totals are computed per
order-preserving bucket (see ``earlysignal.functions.ranking``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earlysignal.config import DEFAULT_SEED, FAVOURABLE_OUTCOMES, KEY
from earlysignal.functions.expressions import divide_or_zero, outcome_target
from earlysignal.functions.joins import broadcast_if_small
from earlysignal.functions.ranking import add_order_buckets, running_totals

EPSILON = 2.220446049250313e-16  # machine epsilon of IEEE double, the probability clip for log loss
SWEEP_THRESHOLDS = tuple(i / 10 for i in range(1, 10))  # 0.1 ... 0.9 as exact decimal literals
GROUPS = ("model", "split")
LOGISTIC, BOOSTED_RAW, BOOSTED_CALIBRATED = "logistic", "boosted_raw", "boosted_calibrated"
METRIC_COLUMNS = (
    "threshold", "accuracy", "log_loss", "precision", "recall", "specificity", "fpr", "f1", "roc_auc",
    "tn", "fp", "fn", "tp",
)


def labelled_scores(score_log: DataFrame, student_info: DataFrame, favourable=FAVOURABLE_OUTCOMES) -> DataFrame:
    """Logged scores with non-NULL probability joined to the enrolment outcome (unknown keys dropped)."""
    labels = student_info.select(*KEY, outcome_target("final_result", favourable).alias("target"))
    scores = score_log.where(F.col("probability").isNotNull()).drop("scored_at")
    return scores.join(labels, list(KEY), "inner")


def confusion_cells(scores: DataFrame, threshold: float = 0.5, groups: Sequence[str] = GROUPS) -> DataFrame:
    """tn, fp, fn and tp per group at ``threshold`` (predicted 1 when probability >= threshold)."""
    pred = F.col("probability") >= F.lit(threshold)
    pos = F.col("target") == 1
    return scores.groupBy(*groups).agg(
        F.count_if(~pos & ~pred).alias("tn"), F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(pos & pred).alias("tp"),
    )


def confusion_counts(scores: DataFrame, threshold: float = 0.5, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Long form of the confusion matrix: (groups, actual, predicted, rows), four rows per group."""
    cells = confusion_cells(scores, threshold, groups)
    return cells.select(*groups, F.explode(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")),
    )).alias("c")).select(*groups, "c.actual", "c.predicted", F.col("c.rows").cast("bigint").alias("rows"))


def log_loss(scores: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Rows and mean negative log-likelihood per group, probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col("probability"), F.lit(EPSILON)), F.lit(1.0 - EPSILON))
    y = F.col("target").cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return scores.groupBy(*groups).agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(loss).alias("log_loss"))


def _score_counts(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    return scores.groupBy(*groups, "probability").agg(
        F.count_if(F.col("target") == 1).alias("pos"), F.count_if(F.col("target") != 1).alias("neg")
    )


def _auc_from(counts: DataFrame, groups: Sequence[str], before: str) -> DataFrame:
    return _auc_of_won(counts.select(*groups, "pos", "neg", (F.col("pos") * (F.col(before) + F.col("neg") * 0.5)).alias("won")), groups)


def _auc_of_won(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """AUC from parts of a group, each with its classes' rows and the pairs ``won`` by its positives."""
    agg = counts.groupBy(*groups).agg(
        F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"),
        F.sum("won").cast("double").alias("_u"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*groups, "positives", "negatives", auc.alias("roc_auc"))


def roc_auc(scores: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Exact AUC per group: P(positive scores higher) with ties counting half; NULL without both classes."""
    counts = running_totals(_score_counts(scores, groups), groups, ["probability"], ["neg"])
    return _auc_from(counts, groups, "before_neg")


def bucketed_roc_auc(scores: DataFrame, groups: Sequence[str], bucket: str) -> DataFrame:
    """As ``roc_auc``, for scores that already have a ``bucket`` that never decreases as the probability grows.

    The rows are shuffled once, and only one row per group and bucket is left to add up.
    """
    cells = [*groups, bucket]
    counts = _score_counts(scores.repartition(*cells), cells)
    lower = Window.partitionBy(*cells).orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("pos") * (F.col("_lower") + F.col("neg") * 0.5)
    totals = counts.withColumn("_lower", F.coalesce(F.sum("neg").over(lower), F.lit(0))).groupBy(*cells).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum(won).alias("won"))
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("neg").over(earlier), F.lit(0))
    return _auc_of_won(totals.select(*groups, "pos", "neg", (F.col("won") + F.col("pos") * before).alias("won")), groups)


def approx_roc_auc(scores: DataFrame, groups: Sequence[str] = GROUPS, buckets: int = 1000) -> DataFrame:
    """AUC from equal-depth score buckets in one aggregation pass.

    Pairs inside one bucket count half. A value holding many rows becomes a
    bucket of its own, so the error stays below about 1 / ``buckets``.
    """
    b = add_order_buckets(scores, groups, "probability", buckets)
    counts = b.groupBy(*groups, "_bucket").agg(
        F.count_if(F.col("target") == 1).alias("pos"), F.count_if(F.col("target") != 1).alias("neg")
    )
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("neg").over(earlier), F.lit(0)))
    return _auc_from(counts, groups, "_before")


MODEL_PAIRS = ((LOGISTIC, BOOSTED_RAW), (LOGISTIC, BOOSTED_CALIBRATED), (BOOSTED_RAW, BOOSTED_CALIBRATED))
#: Standard errors on each side of a 95% interval.
NORMAL_95 = 1.959964


def latest_scores(score_log: DataFrame, student_info: DataFrame, split: str = "test") -> DataFrame:
    """One probability per model and enrolment of ``split``: the last one written, the highest if several were written then."""
    scores = score_log.where((F.col("split") == split) & F.col("probability").isNotNull())
    last = scores.groupBy("model", *KEY).agg(F.max(F.struct("scored_at", "probability")).alias("last"))
    labels = student_info.select(*KEY, outcome_target("final_result").alias("target"))
    return last.select("model", *KEY, F.col("last.probability").alias("probability")).join(labels, list(KEY))


def auc_differences(scores: DataFrame, pairs: Sequence[tuple[str, str]] = MODEL_PAIRS) -> DataFrame:
    """AUC of both models of each pair on the enrolments that both scored, with a confidence interval for the difference.

    ``scores`` has one row per model and enrolment. The interval follows from
    each row's placement among the rows of the other class: the variance of the
    placements' differences accounts for both models ranking the same students.
    Rows are first summed up per pair of probabilities, so rounded scores cost
    little, and no ranking runs in a single task.
    """
    wide = scores.groupBy(*KEY, "target").agg(*[F.max(F.when(F.col("model") == m, F.col("probability"))).alias(m) for m in sorted({m for p in pairs for m in p})])
    entry = lambda a, b: F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.col(a).alias("p_a"), F.col(b).alias("p_b"))
    both = wide.select("target", F.explode(F.array(*[entry(a, b) for a, b in pairs])).alias("e")).select("target", "e.*").where("p_a IS NOT NULL AND p_b IS NOT NULL")
    pair = ["model_a", "model_b"]
    met = both.groupBy(*pair, "p_a", "p_b").agg(F.count_if(F.col("target") == 1).alias("pos"), F.count_if(F.col("target") != 1).alias("neg")).checkpoint()
    sizes = met.groupBy(*pair).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))  # a row per pair

    side = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"p_{s}").alias("p")) for s in "ab"]))
    values = met.select(*pair, "pos", "neg", side.alias("s")).groupBy(*pair, "s.side", "s.p").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    ranked = running_totals(values, [*pair, "side"], ["p"], ["pos", "neg"]).join(F.broadcast(sizes), pair)
    placed = ranked.select(
        *pair, "side", "p", ((F.col("before_neg") + F.col("neg") / 2) / F.nullif("negatives", F.lit(0))).alias("u"),
        ((F.col("positives") - F.col("before_pos") - F.col("pos") / 2) / F.nullif("positives", F.lit(0))).alias("v"),
    ).checkpoint()
    for s in "ab":
        place = placed.where(F.col("side") == s).select(*pair, F.col("p").alias(f"p_{s}"), F.col("u").alias(f"u_{s}"), F.col("v").alias(f"v_{s}"))
        met = met.join(broadcast_if_small(place), [*pair, f"p_{s}"])

    def spread(weight: str, place: str) -> list:
        d = F.col(f"{place}_a") - F.col(f"{place}_b")
        return [F.sum(F.col(weight) * d).alias(f"{place}1"), F.sum(F.col(weight) * d * d).alias(f"{place}2")]

    sums = met.groupBy(*pair).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), *[F.sum(F.col("pos") * F.col(f"u_{s}")).alias(s) for s in "ab"], *spread("pos", "u"), *spread("neg", "v"))
    listed = scores.sparkSession.createDataFrame(list(pairs), "model_a STRING, model_b STRING")
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("positives", "negatives")}
    auc = {s: F.when((n["positives"] > 0) & (n["negatives"] > 0), F.col(s) / n["positives"]) for s in "ab"}
    part = lambda place, size: F.greatest(F.lit(0.0), F.col(f"{place}2") - F.col(f"{place}1") ** 2 / size) / (size - 1) / size
    error = F.when((n["positives"] > 1) & (n["negatives"] > 1), F.sqrt(part("u", n["positives"]) + part("v", n["negatives"])))
    out = listed.join(F.broadcast(sums), pair, "left").select(*pair, *[c.alias(k) for k, c in n.items()], auc["a"].alias("auc_a"), auc["b"].alias("auc_b"), error.alias("standard_error"))
    difference = F.col("auc_a") - F.col("auc_b")
    return out.select("*", (difference - NORMAL_95 * F.col("standard_error")).alias("ci_low"), (difference + NORMAL_95 * F.col("standard_error")).alias("ci_high"))


def metrics_from_cells(cells: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, specificity, fpr and f1 (0.0 on a zero divisor) to tn/fp/fn/tp."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return cells.withColumns({
        "accuracy": divide_or_zero(tp + tn, tp + tn + fp + fn),
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "specificity": divide_or_zero(tn, tn + fp),
        "fpr": divide_or_zero(fp, fp + tn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    })


def _metric_rows(cells: DataFrame, scores: DataFrame, groups: Sequence[str], out_groups: Sequence[str]) -> DataFrame:
    rank = roc_auc(scores, groups).drop("positives", "negatives")
    loss = log_loss(scores, groups).drop("rows")
    small = loss.join(rank, list(groups), "full")
    m = metrics_from_cells(cells).join(small, list(groups), "left")
    return m.select(
        *out_groups, F.col("threshold").cast("double"), "accuracy", "log_loss", "precision", "recall", "specificity",
        "fpr", "f1", "roc_auc", *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")],
    )


def sweep_cells(scores: DataFrame, thresholds: Sequence[float], groups: Sequence[str] = GROUPS) -> DataFrame:
    """Confusion cells for every group and threshold, from one row per distinct score."""
    counts = _score_counts(scores, groups)
    grid = counts.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    pred = F.col("probability") >= F.col("threshold")
    return grid.groupBy(*groups, "threshold").agg(
        F.sum(F.when(~pred, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(pred, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(pred, F.col("pos")).otherwise(0)).alias("tp"),
    )


def threshold_metrics(scores: DataFrame, threshold: float = 0.5, groups: Sequence[str] = GROUPS) -> DataFrame:
    """The fifteen-column metric row per group at one threshold."""
    return _metric_rows(sweep_cells(scores, [threshold], groups), scores, groups, groups)


def threshold_sweep(
    scores: DataFrame, models: Sequence[str] = (LOGISTIC, BOOSTED_CALIBRATED), split: str = "validation",
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Metric rows at each threshold on one split for the given models."""
    s = scores.where((F.col("split") == split) & F.col("model").isin(*models))
    return _metric_rows(sweep_cells(s, thresholds), s, GROUPS, GROUPS)


def best_threshold(sweep: DataFrame) -> DataFrame:
    """Per model the sweep row with highest f1, then recall, then lowest fpr, then lowest threshold."""
    order = Window.partitionBy("model").orderBy(
        F.col("f1").desc(), F.col("recall").desc(), F.col("fpr").asc(), F.col("threshold").asc()
    )
    return (sweep.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("model", "threshold", "f1", "recall", "fpr"))


def comparison_configurations(best: DataFrame) -> DataFrame:
    """The four tested (configuration, model, threshold) rows; tuned thresholds come from ``best``."""
    t = best.select("model", "threshold")
    fixed = t.sparkSession.createDataFrame(
        [("logistic", LOGISTIC, 0.5), ("boosted_raw", BOOSTED_RAW, 0.5)],
        "configuration STRING, model STRING, threshold DOUBLE",
    )
    tuned = t.where(F.col("model").isin(LOGISTIC, BOOSTED_CALIBRATED)).select(
        F.concat(F.col("model"), F.lit("_tuned")).alias("configuration"), "model", F.col("threshold").cast("double")
    )
    return fixed.unionByName(tuned)


def model_comparison(scores: DataFrame, best: DataFrame, split: str = "test") -> DataFrame:
    """Metric rows of the four configurations on one split."""
    configs = F.broadcast(comparison_configurations(best))  # four rows by construction
    s = scores.where(F.col("split") == split)
    counts = _score_counts(s, GROUPS)
    per = counts.join(configs, "model", "inner")
    pred = F.col("probability") >= F.col("threshold")
    cells = per.groupBy("configuration", *GROUPS, "threshold").agg(
        F.sum(F.when(~pred, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(pred, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pred, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(pred, F.col("pos")).otherwise(0)).alias("tp"),
    )
    return _metric_rows(cells, s, GROUPS, ["configuration", *GROUPS])


def calibration_delta(scores: DataFrame, split: str = "validation") -> DataFrame:
    """Calibrated minus raw boosted log loss on one split; negative means calibration helped."""
    loss = log_loss(scores.where(F.col("split") == split), ["model"])
    one = loss.agg(
        F.max(F.when(F.col("model") == BOOSTED_RAW, F.col("log_loss"))).alias("raw_log_loss"),
        F.max(F.when(F.col("model") == BOOSTED_CALIBRATED, F.col("log_loss"))).alias("calibrated_log_loss"),
    )
    delta = F.col("calibrated_log_loss") - F.col("raw_log_loss")
    return one.select("raw_log_loss", "calibrated_log_loss", delta.alias("delta"), (delta < 0).alias("calibration_helped"))


CALIBRATION_BINS = 10  # equal-width probability bins of the reliability table


def calibration_bins(scores: DataFrame, bins: int = CALIBRATION_BINS, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Reliability table: per group and probability bin, rows, mean probability, observed rate and their gap.

    Bin b holds probabilities in [b / bins, (b + 1) / bins); probability 1 falls
    in the last bin. A well-calibrated model has mean probability close to the
    observed rate in every bin. One grouped aggregate with partial aggregation,
    so a crowded bin never gathers its rows in one task.
    """
    b = F.least(F.floor(F.col("probability") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    g = scores.withColumn("bin", b).groupBy(*groups, "bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("target").cast("double")).alias("observed_rate"),
    )
    return g.select(
        *groups, "bin", (F.col("bin") / F.lit(bins)).alias("lower"), ((F.col("bin") + 1) / F.lit(bins)).alias("upper"),
        "rows", "mean_probability", "observed_rate", (F.col("mean_probability") - F.col("observed_rate")).alias("gap"),
    )


def fold_metrics(scores: DataFrame) -> DataFrame:
    """AUC and log loss per (model, fold) of the cross-validation scores."""
    cv = scores.where(F.col("split") == "cv")
    g = ["model", "fold"]
    return roc_auc(cv, g).join(log_loss(cv, g), g).select(
        "model", F.col("fold").cast("int"), "roc_auc", "log_loss"
    )


def cv_summary(folds: DataFrame) -> DataFrame:
    """Per model: folds, mean and sample SD of fold AUC and log loss, rounded to four decimals."""
    return folds.groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.round(F.avg("roc_auc"), 4).alias("auc_mean"), F.round(F.stddev_samp("roc_auc"), 4).alias("auc_sd"),
        F.round(F.avg("log_loss"), 4).alias("log_loss_mean"),
        F.round(F.stddev_samp("log_loss"), 4).alias("log_loss_sd"),
    )


def metrics_long(sweep: DataFrame, comparison: DataFrame) -> DataFrame:
    """Sweep (precision, recall, f1) and comparison (accuracy, recall, f1, roc_auc) metrics in long form."""
    a = sweep.select(F.lit("sweep").alias("source"), "model", "threshold", "precision", "recall", "f1").unpivot(
        ["source", "model", "threshold"], ["precision", "recall", "f1"], "metric", "value")
    b = comparison.select(F.lit("comparison").alias("source"), F.col("configuration").alias("model"), "threshold",
                          "accuracy", "recall", "f1", "roc_auc").unpivot(
        ["source", "model", "threshold"], ["accuracy", "recall", "f1", "roc_auc"], "metric", "value")
    return a.unionByName(b)


CONFIG_IDS = (
    ("P1", "logistic",
     "one-hot categories after mode fill; median fill and standard scaling of numbers; "
     "L2 logistic regression, C=1, up to 1000 iterations; threshold 0.5"),
    ("P1-T", "logistic_tuned", "as P1, with the threshold tuned on validation F1"),
    ("P2", "boosted_raw",
     "categories indexed with NULL as 'Missing'; gradient-boosted trees, depth 6, learning rate 0.05, "
     "up to 500 rounds, balanced class weights, round count by calibration AUC; threshold 0.5"),
    ("P2-T", "boosted_calibrated_tuned",
     "as P2, with a sigmoid calibration fitted on calibration rows and the threshold tuned on validation F1"),
)


def configuration_report(comparison: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The tested configurations with identifiers, settings, seed, threshold and rounded metrics."""
    ids = F.broadcast(comparison.sparkSession.createDataFrame(
        list(CONFIG_IDS), "config_id STRING, configuration STRING, settings STRING"))
    j = ids.join(comparison, "configuration", "inner")
    metrics = ("accuracy", "precision", "recall", "specificity", "fpr", "f1", "log_loss", "roc_auc")
    return j.select(
        "config_id", "configuration", "settings", F.lit(seed).cast("int").alias("seed"),
        F.col("threshold").alias("chosen_threshold"), *[F.round(m, 4).alias(m) for m in metrics],
    )


def threshold_predictions(score_log: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each logged non-NULL probability with a 0/1 prediction at ``threshold``."""
    s = score_log.where(F.col("probability").isNotNull())
    return s.select(
        "model", "split", "fold", *KEY, "probability",
        F.when(F.col("probability") >= F.lit(threshold), 1).otherwise(0).cast("int").alias("predicted"),
    )


def metrics_by_cohort(scores: DataFrame) -> DataFrame:
    """Per (model, split, cohort): rows, positives, exact AUC and log loss."""
    g = ["model", "split", "code_module", "code_presentation"]
    return roc_auc(scores, g).join(log_loss(scores, g), g).select(
        *g, "rows", "positives", "roc_auc", "log_loss")


def roc_curve(scores: DataFrame, split: str = "test", groups: Sequence[str] = ("model",)) -> DataFrame:
    """ROC points per group on one split: origin, then distinct thresholds descending, collinear inner points dropped."""
    g = list(groups)
    s = scores.where(F.col("split") == split)
    counts = _score_counts(s, g).withColumn("_neg_p", -F.col("probability")).withColumn("_one", F.lit(1))
    c = running_totals(counts, g, ["_neg_p"], ["pos", "neg", "_one"])
    c = c.withColumns({
        "k": F.col("before__one") + 1, "TP": F.col("before_pos") + F.col("pos"), "FP": F.col("before_neg") + F.col("neg"),
    })
    totals = c.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.max("k").alias("m"))
    nxt = c.select(*g, (F.col("k") - 1).alias("k"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    j = c.join(nxt, [*g, "k"], "left").join(totals, g, "inner")
    j = j.where((F.col("P") > 0) & (F.col("N") > 0))
    keep = (F.col("k") == 1) | (F.col("k") == F.col("m")) | ~(
        (F.col("neg") == F.col("next_neg")) & (F.col("pos") == F.col("next_pos")))
    kept = j.where(keep).withColumn("_one", F.lit(1))
    numbered = running_totals(kept.select(*g, "k", "probability", "FP", "TP", "P", "N", "_one"), g, ["k"], ["_one"])
    points = numbered.select(
        *g, (F.col("before__one") + 1).cast("int").alias("point"), F.col("probability").alias("threshold"),
        (F.col("FP") / F.col("N")).alias("fpr"), (F.col("TP") / F.col("P")).alias("tpr"),
    )
    origin = totals.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *g, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def at_risk_watchlist(scores: DataFrame, best: DataFrame, model: str = BOOSTED_CALIBRATED) -> DataFrame:
    """Keys the model predicts unfavourable at its tuned threshold, ranked per cohort from the lowest probability."""
    t = best.where(F.col("model") == model).select(F.col("threshold").alias("_t"))
    s = scores.where((F.col("model") == model) & F.col("split").isin("validation", "test"))
    s = s.join(F.broadcast(t.withColumn("model", F.lit(model))), "model", "inner")  # one row per model
    below = s.where(F.col("probability") < F.col("_t")).groupBy(*KEY).agg(
        F.min("probability").alias("probability"), F.first("_t").alias("threshold"))
    ranked = running_totals(below.withColumn("_one", F.lit(1)), ["code_module", "code_presentation"],
                            ["probability", "id_student"], ["_one"])
    return ranked.select(*KEY, "probability", "threshold", (F.col("before__one") + 1).cast("int").alias("risk_rank"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over score_log and student_info.
# ---------------------------------------------------------------------------

SCORES_CTE = """s AS (
  SELECT l.model, l.split, l.fold, l.code_module, l.code_presentation, l.id_student, l.probability,
         CAST(CASE WHEN i.final_result IN ('Pass', 'Distinction') THEN 1 ELSE 0 END AS INTEGER) AS target
  FROM score_log l JOIN student_info i
    ON l.code_module = i.code_module AND l.code_presentation = i.code_presentation AND l.id_student = i.id_student
  WHERE l.probability IS NOT NULL
)"""


def _loss_sql(group: str, where: str = "TRUE") -> str:
    p = f"least(greatest(probability, {EPSILON!r}), 1.0 - {EPSILON!r})"
    return (f"SELECT {group}, CAST(count(*) AS BIGINT) AS rows, "
            f"avg(-(target * ln({p}) + (1 - target) * ln(1.0 - {p}))) AS log_loss FROM s WHERE {where} GROUP BY {group}")


def _auc_sql(group: str, where: str = "TRUE") -> str:
    return f"""SELECT {group}, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {group} ORDER BY probability
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb
      FROM (SELECT {group}, probability, count_if(target = 1) AS pos, count_if(target <> 1) AS neg
            FROM s WHERE {where} GROUP BY {group}, probability) d) c
GROUP BY {group}"""


def _cells_sql(group: str, thresholds: str, where: str = "TRUE") -> str:
    return f"""SELECT {group}, t.threshold,
  CAST(count_if(target <> 1 AND probability < t.threshold) AS BIGINT) AS tn,
  CAST(count_if(target <> 1 AND probability >= t.threshold) AS BIGINT) AS fp,
  CAST(count_if(target = 1 AND probability < t.threshold) AS BIGINT) AS fn,
  CAST(count_if(target = 1 AND probability >= t.threshold) AS BIGINT) AS tp
FROM s JOIN {thresholds} t ON TRUE WHERE {where} GROUP BY {group}, t.threshold"""


def _metrics_select(prefix: str = "") -> str:
    def d(num: str, den: str) -> str:
        return f"CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / ({den}) ELSE 0.0 END"
    return (f"{prefix}threshold, {d('tp + tn', 'tp + tn + fp + fn')} AS accuracy, log_loss, {d('tp', 'tp + fp')} AS precision, "
            f"{d('tp', 'tp + fn')} AS recall, {d('tn', 'tn + fp')} AS specificity, {d('fp', 'fp + tn')} AS fpr, "
            f"{d('2 * tp', '2 * tp + fp + fn')} AS f1, roc_auc, tn, fp, fn, tp")


_SWEEP_T = "(SELECT CAST(unnest([" + ", ".join(repr(t) for t in SWEEP_THRESHOLDS) + "]) AS DOUBLE) AS threshold)"
_SWEEP_WHERE = "split = 'validation' AND model IN ('logistic', 'boosted_calibrated')"

CONFUSION_COUNTS_SQL = f"""WITH {SCORES_CTE}, c AS ({_cells_sql('model, split', '(SELECT CAST(0.5 AS DOUBLE) AS threshold)')})
SELECT model, split, 0 AS actual, 0 AS predicted, tn AS rows FROM c
UNION ALL SELECT model, split, 0, 1, fp FROM c
UNION ALL SELECT model, split, 1, 0, fn FROM c
UNION ALL SELECT model, split, 1, 1, tp FROM c"""

LOG_LOSS_SQL = f"WITH {SCORES_CTE} {_loss_sql('model, split')}"
ROC_AUC_SQL = f"WITH {SCORES_CTE} {_auc_sql('model, split')}"

THRESHOLD_METRICS_SQL = f"""WITH {SCORES_CTE}, c AS ({_cells_sql('model, split', '(SELECT CAST(0.5 AS DOUBLE) AS threshold)')}),
l AS ({_loss_sql('model, split')}), a AS ({_auc_sql('model, split')})
SELECT c.model, c.split, {_metrics_select('c.')}
FROM c JOIN l USING (model, split) JOIN a USING (model, split)"""

THRESHOLD_SWEEP_SQL = f"""WITH {SCORES_CTE}, c AS ({_cells_sql('model, split', _SWEEP_T, _SWEEP_WHERE)}),
l AS ({_loss_sql('model, split', _SWEEP_WHERE)}), a AS ({_auc_sql('model, split', _SWEEP_WHERE)})
SELECT c.model, c.split, {_metrics_select('c.')}
FROM c JOIN l USING (model, split) JOIN a USING (model, split)"""

BEST_THRESHOLD_SQL = f"""WITH sw AS ({THRESHOLD_SWEEP_SQL})
SELECT model, threshold, f1, recall, fpr FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, recall DESC, fpr ASC, threshold ASC) AS r FROM sw)
WHERE r = 1"""

MODEL_COMPARISON_SQL = f"""WITH {SCORES_CTE}, b AS ({BEST_THRESHOLD_SQL}),
cfg AS (SELECT 'logistic' AS configuration, 'logistic' AS model, CAST(0.5 AS DOUBLE) AS threshold
        UNION ALL SELECT 'logistic_tuned', 'logistic', (SELECT threshold FROM b WHERE model = 'logistic')
        UNION ALL SELECT 'boosted_raw', 'boosted_raw', 0.5
        UNION ALL SELECT 'boosted_calibrated_tuned', 'boosted_calibrated',
                         (SELECT threshold FROM b WHERE model = 'boosted_calibrated')),
c AS (SELECT cfg.configuration, s.model, s.split, cfg.threshold,
        CAST(count_if(target <> 1 AND probability < cfg.threshold) AS BIGINT) AS tn,
        CAST(count_if(target <> 1 AND probability >= cfg.threshold) AS BIGINT) AS fp,
        CAST(count_if(target = 1 AND probability < cfg.threshold) AS BIGINT) AS fn,
        CAST(count_if(target = 1 AND probability >= cfg.threshold) AS BIGINT) AS tp
      FROM s JOIN cfg ON s.model = cfg.model WHERE s.split = 'test' AND cfg.threshold IS NOT NULL
      GROUP BY ALL),
l AS ({_loss_sql('model, split', "split = 'test'")}), a AS ({_auc_sql('model, split', "split = 'test'")})
SELECT c.configuration, c.model, c.split, {_metrics_select('c.')}
FROM c JOIN l USING (model, split) JOIN a USING (model, split)"""

CALIBRATION_DELTA_SQL = f"""WITH {SCORES_CTE}, l AS ({_loss_sql('model', "split = 'validation'")})
SELECT raw AS raw_log_loss, cal AS calibrated_log_loss, cal - raw AS delta, cal - raw < 0 AS calibration_helped
FROM (SELECT max(CASE WHEN model = 'boosted_raw' THEN log_loss END) AS raw,
             max(CASE WHEN model = 'boosted_calibrated' THEN log_loss END) AS cal FROM l)"""

CALIBRATION_BINS_SQL = f"""WITH {SCORES_CTE},
b AS (SELECT *, CAST(least(floor(probability * {CALIBRATION_BINS}), {CALIBRATION_BINS - 1}) AS INTEGER) AS bin FROM s)
SELECT model, split, bin, CAST(bin AS DOUBLE) / {CALIBRATION_BINS} AS lower,
  CAST(bin + 1 AS DOUBLE) / {CALIBRATION_BINS} AS upper,
  CAST(count(*) AS BIGINT) AS rows, avg(probability) AS mean_probability, avg(CAST(target AS DOUBLE)) AS observed_rate,
  avg(probability) - avg(CAST(target AS DOUBLE)) AS gap
FROM b GROUP BY model, split, bin"""

CV_SUMMARY_SQL = f"""WITH {SCORES_CTE}, a AS ({_auc_sql('model, fold', "split = 'cv'")}),
l AS ({_loss_sql('model, fold', "split = 'cv'")})
SELECT model, CAST(count(*) AS INTEGER) AS folds, round(avg(roc_auc), 4) AS auc_mean, round(stddev_samp(roc_auc), 4) AS auc_sd,
       round(avg(log_loss), 4) AS log_loss_mean, round(stddev_samp(log_loss), 4) AS log_loss_sd
FROM a JOIN l USING (model, fold) GROUP BY model"""

METRICS_LONG_SQL = f"""WITH sw AS ({THRESHOLD_SWEEP_SQL}), mc AS ({MODEL_COMPARISON_SQL})
SELECT 'sweep' AS source, model, threshold, 'precision' AS metric, precision AS value FROM sw
UNION ALL SELECT 'sweep', model, threshold, 'recall', recall FROM sw
UNION ALL SELECT 'sweep', model, threshold, 'f1', f1 FROM sw
UNION ALL SELECT 'comparison', configuration, threshold, 'accuracy', accuracy FROM mc
UNION ALL SELECT 'comparison', configuration, threshold, 'recall', recall FROM mc
UNION ALL SELECT 'comparison', configuration, threshold, 'f1', f1 FROM mc
UNION ALL SELECT 'comparison', configuration, threshold, 'roc_auc', roc_auc FROM mc"""

THRESHOLD_PREDICTIONS_SQL = """SELECT model, split, fold, code_module, code_presentation, id_student, probability,
  CAST(CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM score_log WHERE probability IS NOT NULL"""

_COHORT = "model, split, code_module, code_presentation"
METRICS_BY_COHORT_SQL = f"""WITH {SCORES_CTE}, a AS ({_auc_sql(_COHORT)}), l AS ({_loss_sql(_COHORT)})
SELECT model, split, code_module, code_presentation, rows, positives, roc_auc, log_loss
FROM a JOIN l USING (model, split, code_module, code_presentation)"""

ROC_CURVE_SQL = f"""WITH {SCORES_CTE},
d AS (SELECT model, probability, count_if(target = 1) AS pos, count_if(target <> 1) AS neg
      FROM s WHERE split = 'test' GROUP BY model, probability),
c AS (SELECT *, row_number() OVER w AS k, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             lead(pos) OVER w AS npos, lead(neg) OVER w AS nneg,
             count(*) OVER (PARTITION BY model) AS m, sum(pos) OVER (PARTITION BY model) AS p_all,
             sum(neg) OVER (PARTITION BY model) AS n_all
      FROM d WINDOW w AS (PARTITION BY model ORDER BY probability DESC)),
k AS (SELECT * FROM c WHERE p_all > 0 AND n_all > 0 AND (k = 1 OR k = m OR NOT (pos = npos AND neg = nneg)))
SELECT model, CAST(0 AS INTEGER) AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM (SELECT DISTINCT model FROM k)
UNION ALL
SELECT model, CAST(row_number() OVER (PARTITION BY model ORDER BY k) AS INTEGER), probability,
       CAST(fp AS DOUBLE) / n_all, CAST(tp AS DOUBLE) / p_all FROM k"""

AT_RISK_WATCHLIST_SQL = f"""WITH {SCORES_CTE}, b AS ({BEST_THRESHOLD_SQL}),
t AS (SELECT threshold FROM b WHERE model = 'boosted_calibrated'),
r AS (SELECT code_module, code_presentation, id_student, min(probability) AS probability, (SELECT threshold FROM t) AS threshold
      FROM s WHERE model = 'boosted_calibrated' AND split IN ('validation', 'test')
        AND probability < (SELECT threshold FROM t)
      GROUP BY code_module, code_presentation, id_student)
SELECT code_module, code_presentation, id_student, probability, threshold,
       CAST(row_number() OVER (PARTITION BY code_module, code_presentation ORDER BY probability, id_student) AS INTEGER)
         AS risk_rank
FROM r"""

#: Every positive row is held against every negative one.
AUC_DIFFERENCES_SQL = """WITH last AS (
  SELECT model, code_module, code_presentation, id_student, max(probability) AS p FROM score_log s
  WHERE split = 'test' AND probability IS NOT NULL AND scored_at IS NOT DISTINCT FROM (
    SELECT max(scored_at) FROM score_log t WHERE t.split = 'test' AND t.probability IS NOT NULL AND t.model = s.model
      AND t.code_module = s.code_module AND t.code_presentation = s.code_presentation AND t.id_student = s.id_student)
  GROUP BY ALL),
labelled AS (
  SELECT l.*, coalesce(final_result IN ('Pass', 'Distinction'), false) AS good
  FROM last l JOIN student_info USING (code_module, code_presentation, id_student)),
pairs(model_a, model_b) AS (VALUES ('logistic', 'boosted_raw'), ('logistic', 'boosted_calibrated'), ('boosted_raw', 'boosted_calibrated')),
rows_ AS (
  SELECT model_a, model_b, a.code_module, a.code_presentation, a.id_student, a.good, a.p AS pa, b.p AS pb
  FROM pairs JOIN labelled a ON a.model = model_a JOIN labelled b ON b.model = model_b
    AND a.code_module = b.code_module AND a.code_presentation = b.code_presentation AND a.id_student = b.id_student),
duels AS (
  SELECT x.model_a, x.model_b, (x.code_module, x.code_presentation, x.id_student) AS pos, (y.code_module, y.code_presentation, y.id_student) AS neg,
    CASE WHEN x.pa > y.pa THEN 1.0 WHEN x.pa = y.pa THEN 0.5 ELSE 0.0 END AS wa, CASE WHEN x.pb > y.pb THEN 1.0 WHEN x.pb = y.pb THEN 0.5 ELSE 0.0 END AS wb
  FROM rows_ x JOIN rows_ y ON x.model_a = y.model_a AND x.model_b = y.model_b AND x.good AND NOT y.good),
u AS (SELECT model_a, model_b, var_samp(d) / count(*) AS part FROM (SELECT model_a, model_b, avg(wa) - avg(wb) AS d FROM duels GROUP BY model_a, model_b, pos) GROUP BY ALL),
v AS (SELECT model_a, model_b, var_samp(d) / count(*) AS part FROM (SELECT model_a, model_b, avg(wa) - avg(wb) AS d FROM duels GROUP BY model_a, model_b, neg) GROUP BY ALL),
auc AS (SELECT model_a, model_b, avg(wa) AS auc_a, avg(wb) AS auc_b FROM duels GROUP BY ALL),
n AS (SELECT model_a, model_b, count_if(good) AS positives, count_if(NOT good) AS negatives FROM rows_ GROUP BY ALL)
SELECT model_a, model_b, CAST(coalesce(positives, 0) AS BIGINT) AS positives, CAST(coalesce(negatives, 0) AS BIGINT) AS negatives, auc_a, auc_b, sqrt(u.part + v.part) AS standard_error,
  auc_a - auc_b - 1.959964 * sqrt(u.part + v.part) AS ci_low, auc_a - auc_b + 1.959964 * sqrt(u.part + v.part) AS ci_high
FROM pairs LEFT JOIN n USING (model_a, model_b) LEFT JOIN auc USING (model_a, model_b) LEFT JOIN u USING (model_a, model_b) LEFT JOIN v USING (model_a, model_b)"""
