"""Score evaluation against reference SQL and the small metric case."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from earlysignal.operators import evaluation as ev
from earlysignal.sources.tables import load_table
from tests.oracle import assert_matches


def _scores(spark, folder):
    return ev.labelled_scores(load_table(spark, folder, "score_log"), load_table(spark, folder, "student_info"))


def _best(s):
    return ev.best_threshold(ev.threshold_sweep(s))


CASES = [
    ("confusion", lambda s, sl: ev.confusion_counts(s), ev.CONFUSION_COUNTS_SQL),
    ("metrics", lambda s, sl: ev.threshold_metrics(s), ev.THRESHOLD_METRICS_SQL),
    ("log_loss", lambda s, sl: ev.log_loss(s), ev.LOG_LOSS_SQL),
    ("auc", lambda s, sl: ev.roc_auc(s), ev.ROC_AUC_SQL),
    ("roc", lambda s, sl: ev.roc_curve(s), ev.ROC_CURVE_SQL),
    ("sweep", lambda s, sl: ev.threshold_sweep(s), ev.THRESHOLD_SWEEP_SQL),
    ("best", lambda s, sl: _best(s), ev.BEST_THRESHOLD_SQL),
    ("comparison", lambda s, sl: ev.model_comparison(s, _best(s)), ev.MODEL_COMPARISON_SQL),
    ("calibration", lambda s, sl: ev.calibration_delta(s), ev.CALIBRATION_DELTA_SQL),
    ("calibration_bins", lambda s, sl: ev.calibration_bins(s), ev.CALIBRATION_BINS_SQL),
    ("cv_summary", lambda s, sl: ev.cv_summary(ev.fold_metrics(s)), ev.CV_SUMMARY_SQL),
    ("long", lambda s, sl: ev.metrics_long(ev.threshold_sweep(s), ev.model_comparison(s, _best(s))),
     ev.METRICS_LONG_SQL),
    ("predictions", lambda s, sl: ev.threshold_predictions(sl), ev.THRESHOLD_PREDICTIONS_SQL),
    ("by_cohort", lambda s, sl: ev.metrics_by_cohort(s), ev.METRICS_BY_COHORT_SQL),
    ("watchlist", lambda s, sl: ev.at_risk_watchlist(s, _best(s)), ev.AT_RISK_WATCHLIST_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    assert_matches(build(_scores(spark, folder), load_table(spark, folder, "score_log")), sql, folder)


def small_scores(spark, model="logistic", split="validation"):
    target = [1, 1, 0, 1, 0, 1, 0, 0]
    prob = [0.9, 0.8, 0.7, 0.5, 0.5, 0.3, 0.3, 0.1]
    return spark.createDataFrame([(model, split, t, p) for t, p in zip(target, prob)],
                                 "model STRING, split STRING, target INT, probability DOUBLE")


def test_small_metric_case(spark):
    s = small_scores(spark)
    assert ev.roc_auc(s).first().roc_auc == pytest.approx(0.75)
    assert ev.log_loss(s).first().log_loss == pytest.approx(0.573097, abs=1e-6)
    sweep = {r.threshold: r for r in ev.threshold_sweep(s, models=["logistic"]).collect()}
    expect = {0.1: (0, 4, 0, 4), 0.2: (1, 3, 0, 4), 0.3: (1, 3, 0, 4), 0.4: (2, 2, 1, 3), 0.5: (2, 2, 1, 3),
              0.6: (3, 1, 2, 2), 0.7: (3, 1, 2, 2), 0.8: (4, 0, 2, 2), 0.9: (4, 0, 3, 1)}
    for t, cells in expect.items():
        r = sweep[t]
        assert (r.tn, r.fp, r.fn, r.tp) == cells
    assert sweep[0.2].f1 == pytest.approx(0.727273, abs=1e-6)
    best = ev.best_threshold(ev.threshold_sweep(s, models=["logistic"])).first()
    assert best.threshold == 0.2


def test_calibration_bins_small_case(spark):
    s = small_scores(spark).unionByName(spark.createDataFrame(
        [("logistic", "validation", 1, 1.0)], "model STRING, split STRING, target INT, probability DOUBLE"))
    got = {r.bin: r for r in ev.calibration_bins(s).collect()}
    assert sorted(got) == [1, 3, 5, 7, 8, 9]
    assert got[9].rows == 2 and got[9].observed_rate == pytest.approx(1.0)
    assert got[9].mean_probability == pytest.approx(0.95)
    assert got[3].rows == 2 and got[3].observed_rate == pytest.approx(0.5) and got[3].gap == pytest.approx(-0.2)
    assert got[5].lower == pytest.approx(0.5) and got[5].upper == pytest.approx(0.6)
    assert sum(r.rows for r in got.values()) == 9


def test_auc_invariant_under_monotone_map_and_exact_with_ties(spark, sf01):
    s = _scores(spark, sf01)
    a = {(r.model, r.split): r.roc_auc for r in ev.roc_auc(s).collect()}
    b = {(r.model, r.split): r.roc_auc for r in ev.roc_auc(s.withColumn("probability", F.col("probability") ** 3)).collect()}
    for k, v in a.items():
        assert (v is None and b[k] is None) or math.isclose(v, b[k], abs_tol=1e-12)
    approx = {(r.model, r.split): r.roc_auc for r in ev.approx_roc_auc(s).collect()}
    for k, v in a.items():
        assert (v is None and approx[k] is None) or abs(v - approx[k]) <= 0.005


def test_auc_many_buckets_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    rows = [("m", "s", rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "model STRING, split STRING, target INT, probability DOUBLE")
    pos = [p for _, _, t, p in rows if t == 1]
    neg = [p for _, _, t, p in rows if t == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert ev.roc_auc(df).first().roc_auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_one_class_gives_null_auc_and_four_cells(spark):
    s = small_scores(spark).withColumn("target", F.lit(1))
    assert ev.roc_auc(s).first().roc_auc is None
    assert ev.confusion_counts(s).count() == 4
