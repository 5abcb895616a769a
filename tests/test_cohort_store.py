"""The store rebuilds what changed, leaves the rest, and survives a stop before its manifest."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from earlysignal.operators.features import FEATURE_TABLE_SQL
from earlysignal.plans import cohort_store as cs
from earlysignal.sources import load_course_tables
from tests.oracle import assert_matches


def test_refresh_after_new_clicks(spark, sf001):
    tables, store = load_course_tables(spark, sf001), tempfile.mkdtemp(prefix="cohorts-") + "/store"
    got = {(r.code_module, r.code_presentation): r for r in cs.refresh_after_new_clicks(spark, tables, store, "2023-11-01 00:00:00").collect()}
    late = {tuple(r) for r in tables.student_vle.where("load_ts >= timestamp'2023-11-01 00:00:00+00:00'").select("code_module", "code_presentation").distinct().collect()}
    assert {c for c, r in got.items() if r.refreshed} == late & set(got) and 0 < len(late & set(got)) < len(got)
    assert all(r.refreshed or r.changed_enrolments == 0 for r in got.values())
    assert any(r.changed_enrolments for r in got.values())
    assert_matches(cs.read_cohort_store(spark, store), FEATURE_TABLE_SQL, sf001)
    assert cs.refresh_cohort_store(spark, tables, store).count() == 0


def test_one_changed_click_rebuilds_one_cohort_even_after_a_stop(spark, sf001, monkeypatch):
    tables, store = load_course_tables(spark, sf001), tempfile.mkdtemp(prefix="cohorts-") + "/store"
    cs.refresh_cohort_store(spark, tables, store)
    one = tables.student_vle.where("date = 5").orderBy("code_module", "code_presentation", "id_student", "id_site").limit(1)
    more = replace(tables, student_vle=tables.student_vle.unionByName(one.withColumn("sum_click", F.lit(77).cast("bigint"))).checkpoint())
    with monkeypatch.context() as stopped:
        stopped.setattr(cs, "list_dirs", lambda spark, path, n=[]: (_ for _ in ()).throw(OSError("stopped")) if n else n.append(1) or sorted(["00000000"]))
        with pytest.raises(OSError, match="stopped"):  # the rows are written, the manifest isn't
            cs.refresh_cohort_store(spark, more, store)
    cohort = tuple(one.first())[:2]
    assert [tuple(r) for r in cs.refresh_cohort_store(spark, more, store).collect()] == [cohort]
    assert cs.refresh_cohort_store(spark, more, store).count() == 0
