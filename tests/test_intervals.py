"""Bootstrap intervals against draws of whole students by NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from earlysignal.operators import evaluation as ev
from earlysignal.operators import intervals
from tests.oracle import canonical

BEST = "model STRING, threshold DOUBLE"


@pytest.fixture(scope="module")
def scores(spark):
    random = np.random.default_rng(5)
    rows = []
    for student in range(700):
        for run in range(1 + (student % 10 == 0)):  # some students are enrolled twice
            target = int(random.random() < 0.6)
            p = float(np.clip(random.normal(0.4 + 0.25 * target, 0.2), 0, 1))
            rows += [(m, "test", "A", f"P{run}", student, p, target) for m in (ev.LOGISTIC, ev.BOOSTED_RAW, ev.BOOSTED_CALIBRATED)]
    return spark.createDataFrame(rows, "model STRING, split STRING, code_module STRING, code_presentation STRING, id_student LONG, probability DOUBLE, target INT"), rows


def test_intervals_agree_with_drawn_students(spark, scores):
    df, rows = scores
    best = spark.createDataFrame([(ev.LOGISTIC, 0.4), (ev.BOOSTED_CALIBRATED, 0.6)], BEST)
    got = {(r.configuration, r.metric): r for r in intervals.metric_intervals(df, best).collect()}
    assert len(got) == 20 and {r.students for r in got.values()} == {700}
    cells = np.zeros((700, 4))
    for _, _, _, _, student, p, target in rows[::3]:
        cells[student, 2 * target + (p >= 0.4)] += 1
    random = np.random.default_rng(6)
    tn, fp, fn, tp = (random.multinomial(700, [1 / 700] * 700, 4000) @ cells).T
    for name, drawn in (("accuracy", (tn + tp) / (tn + fp + fn + tp)), ("precision", tp / (tp + fp)), ("recall", tp / (tp + fn)), ("specificity", tn / (tn + fp)), ("f1", 2 * tp / (2 * tp + fp + fn))):
        low, high = np.quantile(drawn, [0.025, 0.975])
        r = got["logistic_tuned", name]
        assert r.low < r.value < r.high
        assert [r.low, r.high] == pytest.approx([low, high], abs=(high - low) / 10)


def test_repeated_rows_and_partitions_change_nothing(spark, scores):
    df, _ = scores
    best = spark.createDataFrame([(ev.LOGISTIC, 0.4), (ev.BOOSTED_CALIBRATED, 0.6)], BEST)
    once = intervals.metric_intervals(df, best, replicates=50).collect()
    assert canonical(intervals.metric_intervals(df.union(df).repartition(7), best, replicates=50).collect()) == canonical(once)
