"""Feature build: reference SQL on the test tables, a small hand-built case and the window laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from earlysignal.config import KEY
from earlysignal.operators import activity, assessments, enrolments, features, validation
from earlysignal.sources import CourseTables, load_course_tables
from tests.oracle import assert_matches, canonical

CASES = [
    ("dedup", lambda t: activity.windowed_activity_dedup(t.student_vle), activity.WINDOWED_ACTIVITY_DEDUP_SQL),
    ("dupcount", lambda t: activity.activity_duplicate_count(t.student_vle), activity.ACTIVITY_DUPLICATE_COUNT_SQL),
    ("enriched", lambda t: activity.enriched_activity(t.student_vle, t.vle), activity.ENRICHED_ACTIVITY_SQL),
    ("activity", lambda t: activity.activity_features(t.student_vle, t.vle), activity.ACTIVITY_FEATURES_SQL),
    ("pivot", lambda t: activity.activity_group_pivot(t.student_vle, t.vle), activity.ACTIVITY_GROUP_PIVOT_SQL),
    ("due", lambda t: assessments.assessments_due(t.assessments), assessments.ASSESSMENTS_DUE_SQL),
    ("pairs", lambda t: assessments.early_submissions(t.assessments, t.student_assessment),
     assessments.EARLY_SUBMISSIONS_SQL),
    ("submissions", lambda t: assessments.submission_features(t.assessments, t.student_assessment),
     assessments.SUBMISSION_FEATURES_SQL),
    ("label", lambda t: enrolments.outcome_label(t.student_info), enrolments.OUTCOME_LABEL_SQL),
    ("registration", lambda t: enrolments.registration_features(t.student_registration),
     enrolments.REGISTRATION_FEATURES_SQL),
    ("features", lambda t: features.feature_table(t), features.FEATURE_TABLE_SQL),
    ("audit", lambda t: validation.row_count_audit(t), validation.ROW_COUNT_AUDIT_SQL),
    ("quarantine", lambda t: validation.quarantine_summary(validation.quarantine_rows(t)),
     validation.INPUT_QUARANTINE_SQL),
    ("multi_window", lambda t: features.multi_window_features(t), features.multi_window_features_sql()),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    assert_matches(build(load_course_tables(spark, folder)), sql, folder)


def small_tables(spark) -> CourseTables:
    """A hand-built course with two cohorts: A = (AAA, 2013J), B = (BBB, 2014B)."""
    A, B = ("AAA", "2013J"), ("BBB", "2014B")
    demo = ("F", "R1", "E1", "B1", "A1", 0, 60, "N")
    info = spark.createDataFrame(
        [(*A, 1, *demo, "Pass"), (*A, 2, *demo, "Withdrawn"), (*A, 3, *demo, "Distinction"),
         (*B, 1, *demo, "Fail"), (*B, 4, *demo, None)],
        "code_module STRING, code_presentation STRING, id_student BIGINT, gender STRING, region STRING, "
        "highest_education STRING, imd_band STRING, age_band STRING, num_of_prev_attempts BIGINT, "
        "studied_credits BIGINT, disability STRING, final_result STRING")
    reg = spark.createDataFrame([(*A, 1, "-30"), (*A, 2, "5"), (*A, 3, "?"), (*B, 1, "0")],
                                "code_module STRING, code_presentation STRING, id_student BIGINT, date_registration STRING")
    vle = spark.createDataFrame([(10, *A, "homepage"), (11, *A, " Quiz "), (12, *A, "glossary"), (20, *B, "forumng")],
                                "id_site BIGINT, code_module STRING, code_presentation STRING, activity_type STRING")
    clicks = [(*A, 1, 10, 0, 3), (*A, 1, 10, 0, 3), (*A, 1, 10, 0, 2), (*A, 1, 11, 27, 4), (*A, 1, 12, 5, 3),
              (*A, 1, 10, -1, 9), (*A, 1, 10, 28, 9), (*A, 2, 99, 3, 6), (*B, 1, 20, 10, 0), (*A, 9, 10, 1, 7)]
    sv = spark.createDataFrame(clicks, "code_module STRING, code_presentation STRING, id_student BIGINT, "
                                       "id_site BIGINT, date BIGINT, sum_click BIGINT")
    ass = spark.createDataFrame(
        [(*A, 100, "10", 10.0), (*A, 101, "27", 20.0), (*A, 102, "28", 30.0), (*A, 103, None, 100.0),
         (*B, 200, "50", 25.0)],
        "code_module STRING, code_presentation STRING, id_assessment BIGINT, date STRING, weight DOUBLE")
    subs = spark.createDataFrame(
        [(100, 1, 10), (101, 1, 25), (100, 2, 12), (100, 2, 14), (101, 2, 28), (100, 3, -1), (102, 3, 20)],
        "id_assessment BIGINT, id_student BIGINT, date_submitted BIGINT")
    return CourseTables(info, reg, vle, sv, ass, subs)


def test_small_case(spark):
    t = small_tables(spark)
    rows = {(r.code_module, r.id_student): r for r in features.feature_table(t).collect()}
    a1, a2, a3, b1, b4 = (rows[k] for k in [("AAA", 1), ("AAA", 2), ("AAA", 3), ("BBB", 1), ("BBB", 4)])
    assert [r.target for r in (a1, a2, a3, b1, b4)] == [1, 0, 1, 0, 0]
    assert (a1.registered_before_start_days, a1.late_registration_flag) == (30.0, 0)
    assert (a2.registered_before_start_days, a2.late_registration_flag) == (0.0, 1)
    assert a3.date_registration is None and b4.date_registration is None
    assert (a1.total_clicks_w4, a1.active_days_w4, a1.unique_sites_w4) == (12, 3, 3)
    assert (a2.total_clicks_w4, a2.active_days_w4, a2.unique_sites_w4) == (6, 1, 1)
    assert (b1.total_clicks_w4, b1.active_days_w4, b1.unique_sites_w4) == (0, 1, 1)
    assert (a1.first_activity_day_w4, a1.days_since_last_activity_w4) == (0, 0)
    assert (a2.first_activity_day_w4, a2.days_since_last_activity_w4) == (3, 24)
    assert (b1.first_activity_day_w4, b1.days_since_last_activity_w4) == (10, 17)
    assert a3.first_activity_day_w4 is None and a3.days_since_last_activity_w4 is None
    assert (a1.clicks_per_active_day_w4, a2.clicks_per_active_day_w4, b1.clicks_per_active_day_w4) == (4.0, 6.0, 0.0)
    assert (a1.homepage_clicks_w4, a1.quiz_clicks_w4, a1.other_activity_clicks_w4) == (5, 4, 3)
    assert a2.other_activity_clicks_w4 == 6
    assert (a1.early_assessment_due_count, a1.weighted_due_by_w4) == (2, 30.0)
    assert (b1.early_assessment_due_count, b1.weighted_due_by_w4) == (0, 0.0)
    assert (a1.early_assessment_submitted_count, a1.on_time_submission_count, a1.late_submission_count) == (2, 2, 0)
    assert (a2.early_assessment_submitted_count, a2.on_time_submission_count, a2.late_submission_count) == (1, 0, 2)
    assert (a1.mean_submission_delay_days, a1.weighted_submitted_by_w4) == (-1.0, 30.0)
    assert (a2.mean_submission_delay_days, a2.weighted_submitted_by_w4) == (3.0, 20.0)
    assert a3.early_assessment_submitted_count == 0
    audit = {r.item: r.rows for r in validation.row_count_audit(t).collect()}
    assert audit["student_vle"] == 10 and audit["student_vle_in_window"] == 8
    assert audit["student_vle_repeats_removed"] == 1
    assert (audit["assessments"], audit["assessments_due"]) == (5, 2)
    assert (audit["student_assessment"], audit["submissions_in_window"]) == (7, 4)


def test_validation_fails_on_fatal_checks(spark):
    t = small_tables(spark)
    ok = {r.check: r.violations for r in validation.feature_table_checks(features.feature_table(t), t).collect()}
    assert ok["duplicate_key"] == ok["empty_table"] == ok["no_window_clicks"] == 0
    repeated = CourseTables(t.student_info, t.student_registration.unionByName(t.student_registration.limit(1)),
                            t.vle, t.student_vle, t.assessments, t.student_assessment)
    checks = [(r.check, r.violations) for r in validation.feature_table_checks(features.feature_table(repeated), repeated).collect()]
    with pytest.raises(validation.FeatureTableError):
        validation.raise_on_fatal(checks)
    no_clicks = CourseTables(t.student_info, t.student_registration, t.vle,
                             t.student_vle.where(F.col("date") > 27), t.assessments, t.student_assessment)
    checks = dict((r.check, r.violations) for r in
                  validation.feature_table_checks(features.feature_table(no_clicks), no_clicks).collect())
    assert checks["no_window_clicks"] == 1
    empty = CourseTables(t.student_info.limit(0), *[getattr(t, n) for n in
                         ("student_registration", "vle", "student_vle", "assessments", "student_assessment")])
    checks = dict((r.check, r.violations) for r in validation.feature_table_checks(features.feature_table(empty), empty).collect())
    assert checks["empty_table"] == 1


def test_window_laws(spark, sf01):
    t = load_course_tables(spark, sf01)
    base = canonical(features.feature_table(t).collect())
    in_window = t.student_vle.where(F.col("date").between(0, 27))
    repeated = in_window.unionByName(in_window.limit(500))
    t2 = CourseTables(t.student_info, t.student_registration, t.vle, repeated, t.assessments, t.student_assessment)
    assert canonical(features.feature_table(t2).collect()) == base
    groups = [f"{g}_clicks_w4" for g in ("forumng", "homepage", "other_activity", "oucontent", "page", "quiz",
                                          "resource", "subpage", "url")]
    bad = features.feature_table(t).where(sum(F.col(g) for g in groups) != F.col("total_clicks_w4")).count()
    assert bad == 0


def test_feature_plan_stays_in_jvm_and_prunes(spark, sf01):
    t = load_course_tables(spark, sf01)
    plan = features.feature_table(t)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    scan = activity.windowed_clicks(t.student_vle)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in scan and "date" in scan
    assert "load_ts" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_keys_unique(spark, sf01):
    ft = features.feature_table(load_course_tables(spark, sf01))
    assert ft.count() == ft.select(*KEY).distinct().count()
