"""Jobs over the activity log deal a larger log to more tasks, not to larger ones."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pytest

from coursecast.compare import diff_rows
from coursecast.operators import activity as act
from coursecast.operators import features as fe
from coursecast.operators import reports
from coursecast.plans import activity_jobs, outlook_jobs
from coursecast.sources.tables import CourseTables
from coursecast.streaming import activity_stream as st

START = datetime(2024, 3, 4, 8)


@pytest.fixture
def tables(spark, monkeypatch) -> CourseTables:
    """Two learners in one course, 200 events on one day and every event delivered twice;
    a task takes ten deliveries."""
    monkeypatch.setattr(act, "EVENTS_PER_TASK", 10, raising=False)
    rows = [(i, i % 3, START + timedelta(minutes=i), (" Video", "problem")[i % 2], 1, "web", "app", START)
            for i in range(200)]
    activity = spark.createDataFrame(
        rows + rows, "event_id long, enrollment_id long, ts timestamp_ntz, event string, module_id long, "
        "source string, client string, received_at timestamp_ntz")
    return CourseTables(
        activity=activity,
        enrollments=spark.createDataFrame([(0, 7, 5), (1, 7, 5), (2, 8, 5)],
                                          "enrollment_id long, user_id long, course_id long"),
        modules=spark.createDataFrame([(1, 5, "video")], "module_id long, course_id long, category string"),
        courses=spark.createDataFrame([(5, date(2024, 3, 1), date(2024, 4, 1))],
                                      "course_id long, start_date date, end_date date"),
        outcomes=spark.createDataFrame([(0, 1.0)], "enrollment_id long, label double"))


def test_busy_day_is_ingested_by_several_tasks(spark, tables, tmp_path):
    for _ in range(2):
        events = activity_jobs.ingest_events(spark, tables.activity, tables.enrollments, str(tmp_path / "events"))
        assert sorted(r.event_id for r in events.collect()) == list(range(200))
    assert len(events.inputFiles()) > 1


def test_event_mix_finds_repeats_in_small_tasks(tables):
    assert act.distinct_events(tables.activity).rdd.getNumPartitions() == 40
    mix = reports.event_mix_by_course(tables.activity, tables.enrollments).collect()
    assert sorted(map(tuple, mix)) == [(5, "problem", 100, 3), (5, "video", 100, 3)]


def test_daily_users_are_counted_without_copies_of_the_log(tables):
    daily = reports.daily_active_users(tables.activity, tables.enrollments)
    assert "Expand" not in daily._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in daily.collect()] == [(5, date(2024, 3, 4), 2, 3, 200)]


def test_sessions_are_ordered_in_small_tasks(tables):
    sessions = reports.learning_sessions(tables)
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(enrollment_id#\d+L?, 40\)", plan)
    assert sorted((r.enrollment_id, r.session, r.n_events) for r in sessions.collect()) == [
        (0, 1, 67), (1, 1, 67), (2, 1, 66)]


def test_features_shuffle_the_totals_once(tables):
    p = act.prepare(tables)
    p.totals = p.totals.sparkSession.createDataFrame(p.totals.collect(), p.totals.schema)
    p.modules = p.modules.sparkSession.createDataFrame(p.modules.collect(), p.modules.schema)
    days = fe._rhythm(fe.study_days(p))
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.enrollment_id, r.n_activities, r.touched_video) for r in days.collect()) == [
        (0, 67, 1), (1, 67, 1), (2, 66, 1)]


def test_streamed_features_reach_only_courses_with_new_activity(spark, tables, tmp_path):
    """Course 6 gets activity in the second run; enrollment 3 is entered after its activity."""
    early = tables.enrollments.unionByName(spark.createDataFrame([(4, 9, 6)], tables.enrollments.schema))
    late = early.unionByName(spark.createDataFrame([(3, 9, 6)], tables.enrollments.schema))
    tables.courses = tables.courses.unionByName(spark.createDataFrame(
        [(6, date(2024, 3, 1), date(2024, 4, 1))], tables.courses.schema))
    schema = tables.activity.schema

    def event(number: int, enrollment: int, day: int):
        at = START + timedelta(days=day)
        return spark.createDataFrame([(number, enrollment, at, "video", 1, "web", "app", at)], schema)

    reached = []

    def drained(rows, enrollments):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        return st.enrollment_features_stream(
            spark, st.activity_stream(spark, str(tmp_path / "landing")), enrollments, tables.modules, tables.courses,
            tables.outcomes, str(tmp_path / "table"), str(tmp_path / "checkpoint"),
            follow=lambda changed, _: reached.append(sorted(r[0] for r in changed.select("enrollment_id").collect())))

    first, second = tables.activity.unionByName(event(900, 3, 1)), event(901, 4, 2)
    drained(first, early)
    found = drained(second, late)
    assert reached == [[0, 1, 2, 4], [3, 4]]
    tables.activity, tables.enrollments = first.unionByName(second), late
    assert diff_rows(found.collect(), fe.enrollment_features(act.prepare(tables)).collect()) == []


def test_weeks_of_early_warnings_share_the_totals(tables, monkeypatch):
    joined, join = [], act.within_courses
    monkeypatch.setattr(act, "within_courses", lambda *args: joined.append(1) or join(*args))
    weeks = outlook_jobs.early_warnings(tables, weeks=(1, 2)).collect()
    assert [(r.week, r.n_train + r.n_holdout) for r in weeks] == [(1, 1), (2, 1)]
    assert len(joined) == 1
