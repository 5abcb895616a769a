"""The whole model report with few boosting rounds: every table is written and the metrics agree with each other."""

from __future__ import annotations

import pytest

from earlysignal.operators import features
from earlysignal.plans import model_jobs


def test_submission_report_writes_consistent_tables(spark, sf001, monkeypatch):
    monkeypatch.setattr(model_jobs, "ROUNDS", 3)
    written = {r.table_name: r for r in model_jobs.submission_report(spark, sf001).collect()}
    read = lambda name: spark.read.parquet(written[name].path)
    assert all(r.rows == read(name).count() > 0 for name, r in written.items())
    assert (written["threshold_sweep"].rows, written["model_comparison"].rows, written["cross_validation"].rows) == (18, 4, 10)

    for r in read("threshold_sweep").collect():
        assert r.precision + r.recall == 0 or r.f1 == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall), abs=1e-9)
    scores = read("scores")
    keys = ["model", "code_module", "code_presentation", "id_student"]
    assert scores.count() == scores.select(*keys).distinct().count()
    assert scores.filter("probability is null or probability < 0 or probability > 1").isEmpty()
