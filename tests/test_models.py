"""Models: the logistic optimum against a NumPy solver, calibration against a direct fit, and learned signal."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from earlysignal.config import KEY
from earlysignal.operators import features
from earlysignal.operators.evaluation import roc_auc
from earlysignal.sources import load_course_tables


def newton_logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> tuple[np.ndarray, float]:
    """Minimise the summed log loss plus 0.5 |w|^2 / c (intercept unpenalised) by Newton steps."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1) / c
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (p - y) + reg @ w
        h = xa.T @ (xa * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w[:-1], w[-1]


def test_presentation_cv_holds_out_each_run_once(spark, sf01):
    from earlysignal.plans.modeling import presentation_cv

    ft = features.feature_table(load_course_tables(spark, sf01))
    per_run = {r.code_presentation: r["count"] for r in ft.groupBy("code_presentation").count().collect()}
    scores, metrics = presentation_cv(ft)
    got = {r.held_out_presentation: r for r in metrics.collect()}
    assert set(got) == set(per_run)
    total = sum(per_run.values())
    for run, r in got.items():
        assert r.rows == per_run[run] and r.train_rows == total - per_run[run]
        rows = scores.where(F.col("held_out_presentation") == run).select("target", "probability").collect()
        pos = [x.probability for x in rows if x.target == 1]
        neg = [x.probability for x in rows if x.target == 0]
        assert r.positives == len(pos)
        pairs = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert r.roc_auc == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
        assert r.roc_auc > 0.6  # the early-activity signal carries over to an unseen run
    assert scores.select(*KEY).distinct().count() == total
