"""Values of the report tables, as returned and as written."""

from __future__ import annotations

import tempfile

import pytest

from earlysignal.operators import evaluation as ev
from earlysignal.operators import literature
from earlysignal.operators.features import FEATURE_TABLE_SQL
from earlysignal.plans import score_jobs
from earlysignal.sources.tables import load_table
from tests.oracle import assert_matches, duck_rows


def test_literature_matrix_matches_reference_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        matrix = literature.literature_matrix(load_table(spark, folder, "paper_catalog"), load_table(spark, folder, "paper_text"))
        assert assert_matches(matrix, literature.LITERATURE_MATRIX_SQL, folder) > 0


def test_configuration_report_and_run_summary_repeat_the_metrics(spark, sf01):
    names, rows = duck_rows(ev.MODEL_COMPARISON_SQL, sf01)
    compared = {r["configuration"]: r for r in (dict(zip(names, row)) for row in rows)}
    report = score_jobs.configuration_report(spark, sf01).collect()
    assert {r.configuration for r in report} == set(compared) and len({r.config_id for r in report}) == 4
    for r in report:
        assert r.chosen_threshold == compared[r.configuration]["threshold"]
        for metric in ("accuracy", "precision", "recall", "specificity", "fpr", "f1", "log_loss", "roc_auc"):
            assert r[metric] == pytest.approx(compared[r.configuration][metric], abs=0.5001e-4)

    summary = {r.item: r.value for r in score_jobs.run_summary(spark, sf01).collect()}
    n = load_table(spark, sf01, "student_info").count()
    assert summary["feature_rows"] == n == summary["train_rows"] + summary["validation_rows"] + summary["test_rows"]
    assert summary["model_features"] == 38 and summary["logistic_threshold"] == compared["logistic_tuned"]["threshold"]
    assert summary["calibration_delta"] == pytest.approx(summary["calibrated_validation_log_loss"] - summary["raw_validation_log_loss"])
