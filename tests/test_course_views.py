"""Course-wide engagement and data-quality views against reference SQL and small known cases."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from earlysignal.operators import engagement
from earlysignal.sources import load_course_tables
from tests.oracle import assert_matches

CASES = [
    ("daily", lambda t: engagement.daily_cohort_activity(t.student_vle), engagement.DAILY_COHORT_ACTIVITY_SQL),
    ("weekly", lambda t: engagement.weekly_click_trajectory(t.student_vle), engagement.WEEKLY_CLICK_TRAJECTORY_SQL),
    ("top_sites", lambda t: engagement.top_sites_per_cohort(t.student_vle, t.vle), engagement.TOP_SITES_PER_COHORT_SQL),
    ("inactive", lambda t: engagement.inactive_enrolments(t.student_info, t.student_vle),
     engagement.INACTIVE_ENROLMENTS_SQL),
    ("unknown_site", lambda t: engagement.unknown_site_clicks(t.student_vle, t.vle), engagement.UNKNOWN_SITE_CLICKS_SQL),
    ("late_arrival", lambda t: engagement.late_arrival_audit(t.student_vle), engagement.LATE_ARRIVAL_AUDIT_SQL),
    ("unenrolled", lambda t: engagement.unenrolled_activity(t.student_vle, t.student_info),
     engagement.UNENROLLED_ACTIVITY_SQL),
    ("segments", lambda t: engagement.outcome_rates_by_segment(t.student_info), engagement.OUTCOME_RATES_BY_SEGMENT_SQL),
    ("timeliness", lambda t: engagement.submission_timeliness_by_assessment(t.assessments, t.student_assessment),
     engagement.SUBMISSION_TIMELINESS_BY_ASSESSMENT_SQL),
    ("registration", lambda t: engagement.registration_timing_by_cohort(t.student_info, t.student_registration),
     engagement.REGISTRATION_TIMING_BY_COHORT_SQL),
    ("repeats", lambda t: engagement.repeat_enrolment_history(t.student_info), engagement.REPEAT_ENROLMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, build, sql):
    folder = request.getfixturevalue(which)
    assert_matches(build(load_course_tables(spark, folder)), sql, folder)


def test_late_arrival_small_case(spark):
    t0 = dt.datetime(2023, 3, 1, 8, 0, 0, tzinfo=dt.timezone.utc)
    rows = [
        # day 5: first row at t0; one row exactly 2 days later (not late), one 2 days and 1 second later (late)
        ("AAA", "2023B", 1, 10, 5, 1, t0),
        ("AAA", "2023B", 2, 10, 5, 1, t0 + dt.timedelta(days=2)),
        ("AAA", "2023B", 3, 11, 5, None, t0 + dt.timedelta(days=2, seconds=1)),
        # a repeated row counts each time
        ("AAA", "2023B", 3, 11, 5, None, t0 + dt.timedelta(days=2, seconds=1)),
        # day 6 lags are measured from day 6's own first row
        ("AAA", "2023B", 1, None, 6, 4, t0 + dt.timedelta(days=9)),
        ("AAA", "2023B", 1, 12, 6, 4, t0 + dt.timedelta(days=10)),
        ("BBB", "2023J", 7, 20, 1, 2, t0),
    ]
    schema = ("code_module STRING, code_presentation STRING, id_student BIGINT, id_site BIGINT, date BIGINT, "
              "sum_click BIGINT, load_ts TIMESTAMP")
    got = {(r.code_module, r.code_presentation): r
           for r in engagement.late_arrival_audit(spark.createDataFrame(rows, schema)).collect()}
    a = got[("AAA", "2023B")]
    assert (a.rows, a.late_rows) == (6, 2)
    assert a.late_share == pytest.approx(2 / 6)
    assert a.max_lag_days == pytest.approx(2 + 1 / 86_400)
    b = got[("BBB", "2023J")]
    assert (b.rows, b.late_rows, b.late_share, b.max_lag_days) == (1, 0, 0.0, 0.0)


def test_weekly_trajectory_counts_repeats_once_and_keeps_days_together(spark):
    rows = [
        ("AAA", "2023B", 1, 10, 0, 3), ("AAA", "2023B", 1, 10, 0, 3),  # a repeated row
        ("AAA", "2023B", 1, 10, 6, 3),  # the same clicks on another day of the week
        ("AAA", "2023B", 1, 10, 0, 4),  # other clicks on the same day
        ("AAA", "2023B", 1, None, 2, 5), ("AAA", "2023B", 1, None, 2, 5),
        ("AAA", "2023B", 1, 10, 7, None), ("AAA", "2023B", 1, 10, 7, 0),
        ("AAA", "2023B", 1, 10, -1, 2), ("AAA", "2023B", 1, 10, -7, 2),
        ("AAA", "2023B", 1, 10, None, 9),
        ("AAA", "2023B", None, 10, 1, 1), (None, "2023B", 1, 10, 1, 1),
    ]
    schema = "code_module STRING, code_presentation STRING, id_student BIGINT, id_site BIGINT, date BIGINT, sum_click BIGINT"
    weekly = engagement.weekly_click_trajectory(spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in weekly.collect()} == {
        ("AAA", "2023B", 1, -1, 4, 2), ("AAA", "2023B", 1, 0, 15, 3), ("AAA", "2023B", 1, 1, 0, 1),
        ("AAA", "2023B", None, 0, 1, 1), (None, "2023B", 1, 0, 1, 1),
    }
    plan = re.sub(r"#\d+L?", "", weekly._jdf.queryExecution().executedPlan().toString())
    assert "hashpartitioning(id_student, date, code_module, code_presentation, " in plan
