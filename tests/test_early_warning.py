"""Scores of the newest presentation: unaware of its outcomes, from kept models, and with late clicks told apart."""

from __future__ import annotations

import datetime as dt
import tempfile
from dataclasses import replace

import pytest
from earlysignal.operators import evaluation as ev
from earlysignal.sources.tables import load_table
from tests.oracle import assert_matches


def test_auc_differences_equal_a_comparison_of_all_pairs(spark, sf01, odd):
    for folder in (sf01, odd):
        scores = ev.latest_scores(load_table(spark, folder, "score_log"), load_table(spark, folder, "student_info"))
        assert assert_matches(ev.auc_differences(scores), ev.AUC_DIFFERENCES_SQL, folder) == 3


def test_auc_differences_without_a_class(spark):
    rows = [("logistic", "A", "P", i, 0.1 * i, 1) for i in range(3)] + [("boosted_raw", "A", "P", i, 0.5, 1) for i in range(3)]
    got = {(r.model_a, r.model_b): r for r in ev.auc_differences(spark.createDataFrame(rows, "model STRING, code_module STRING, code_presentation STRING, id_student LONG, probability DOUBLE, target INT")).collect()}
    assert len(got) == 3 and got["logistic", "boosted_raw"].positives == 3
    assert all(r.auc_a is None and r.standard_error is None and r.ci_low is None for r in got.values())
