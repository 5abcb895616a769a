"""The fairness audit against its reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earlysignal.operators.fairness import FAIRNESS_AUDIT_SQL
from earlysignal.plans.score_jobs import fairness_audit
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_equals_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    audit = fairness_audit(spark, path)
    assert assert_matches(audit, FAIRNESS_AUDIT_SQL, path) > 20
    if folder == "sf001":
        totals = audit.groupBy("model", "attribute").agg(F.sum("rows").alias("n")).groupBy("model").agg(F.count_distinct("n").alias("k")).collect()
        assert [r.k for r in totals] == [1, 1]  # every attribute covers all rows of a model
