"""Operational reports over courses, enrollments and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.joins import broadcast_if_small
from coursecast.operators.activity import (PreparedInputs, course_modules, distinct_events,
                                           distinct_outcomes, enrollment_counts, in_small_tasks,
                                           named_events, within_courses)
from coursecast.sources.tables import CourseTables

# Probabilities reported by the per-course activity quantiles.
ACTIVITY_QUANTILES = [0.5, 0.9, 0.99]


def course_dropout_summary(p: PreparedInputs) -> DataFrame:
    """Per course: enrollments, known outcomes, dropouts, dropout rate, active enrollments."""
    active = p.totals.select("enrollment_id").distinct().withColumn("__active", F.lit(1))
    per = (p.enrollments.join(p.outcomes, "enrollment_id", "left")
           .join(active, "enrollment_id", "left")
           .groupBy("course_id").agg(
               F.count("*").alias("n_enrollments"),
               F.count("label").alias("n_labeled"),
               F.count_if(F.col("label") == 1).alias("n_dropouts"),
               F.count("__active").alias("n_active")))
    out = p.courses.select("course_id").join(per, "course_id", "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
         for c in ("n_enrollments", "n_labeled", "n_dropouts", "n_active")]
    return out.select("course_id", *z).select(
        "course_id", "n_enrollments", "n_labeled", "n_dropouts",
        F.when(F.col("n_labeled") > 0, F.col("n_dropouts") / F.col("n_labeled")).alias("dropout_rate"),
        "n_active")


def event_mix_by_course(activity: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Events of each kind per course and the enrollments producing them."""
    return enrollment_counts(activity, enrollments, "event").groupBy("course_id", "event").agg(
        F.sum("n_events").alias("n_events"), F.count("*").alias("n_enrollments"))


def daily_active_users(activity: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Distinct learners, enrollments and events per course and day."""
    per_user = enrollment_counts(activity, enrollments, "day").groupBy("course_id", "day", "user_id").agg(
        F.count("*").alias("n_enrollments"), F.sum("n_events").alias("n_events"))
    return per_user.groupBy("course_id", "day").agg(
        F.count("user_id").alias("n_users"), F.sum("n_enrollments").alias("n_enrollments"),
        F.sum("n_events").alias("n_events"))


def approx_daily_active_users(activity: DataFrame, enrollments: DataFrame,
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct learners per course and day."""
    return enrollment_counts(activity, enrollments, "day").groupBy("course_id", "day").agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users_approx"))


def top_modules_by_course(activity: DataFrame, enrollments: DataFrame, modules: DataFrame,
                          k: int = 10) -> DataFrame:
    """The k modules of each course touched by the most distinct enrollments."""
    mods = broadcast_if_small(modules)
    usage = (enrollment_counts(activity, enrollments, "module_id")
             .join(mods.select("course_id", "module_id"), ["course_id", "module_id"])
             .groupBy("course_id", "module_id").agg(
                 F.count("*").alias("n_enrollments"), F.sum("n_events").alias("n_events")))
    w = Window.partitionBy("course_id").orderBy(F.col("n_enrollments").desc(), F.col("module_id"))
    ranked = usage.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return (ranked.join(mods.select("module_id", "category"), "module_id", "left")
            .select("course_id", "rank", "module_id", "category", "n_enrollments", "n_events"))


def late_arrival_report(activity: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per arrival day: distinct events, late ones and the largest delay in seconds."""
    delay = F.expr("timestampdiff(SECOND, ts, received_at)")
    late = F.col("received_at") > F.col("ts") + F.make_dt_interval(secs=F.lit(late_after_seconds))
    return (distinct_events(activity)
            .select(F.to_date("received_at").alias("arrival_day"), delay.alias("delay"),
                    late.alias("late"))
            .groupBy("arrival_day").agg(
                F.count("*").alias("n_events"),
                F.count_if("late").alias("n_late"),
                F.max("delay").cast("long").alias("max_delay_seconds")))


def approx_activity_quantiles(base: DataFrame, probabilities=ACTIVITY_QUANTILES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of events per enrollment within each course."""
    q = base.groupBy("course_id").agg(
        F.percentile_approx("e_n_activities", list(probabilities), accuracy).alias("__q"))
    return q.select("course_id", F.posexplode("__q").alias("__i", "value")).select(
        "course_id",
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("__i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"))


def course_retention_curve(p: PreparedInputs) -> DataFrame:
    """``course_id, day, n_started, n_remaining, retention`` for every teaching day.

    An enrollment remains until the day of its last event.  The log shrinks to one
    row per enrollment, then to one per course and last day, before the running
    sum, so its windows hold as many rows as a course has days.
    """
    last = p.totals.groupBy("enrollment_id", "course_id").agg(F.max("day").alias("day"))
    ends = last.groupBy("course_id", "day").agg(F.count("*").alias("n_ended"))
    days = p.courses.select("course_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    onward = Window.partitionBy("course_id").orderBy(F.desc("day"))
    course = Window.partitionBy("course_id")
    return (days.join(ends, ["course_id", "day"], "left").fillna(0, ["n_ended"])
            .withColumn("n_started", F.sum("n_ended").over(course))
            .withColumn("n_remaining", F.sum("n_ended").over(onward))
            .where("n_started > 0")
            .select("course_id", "day", "n_started", "n_remaining",
                    (F.col("n_remaining") / F.col("n_started")).alias("retention")))


def learning_sessions(tables: CourseTables) -> DataFrame:
    """Study sessions of every enrollment: events less than or exactly 30 minutes
    apart, one row per session with its times, events and length.

    Events in the same half hour of a day always share a session, so the log first
    shrinks to one row per enrollment and half hour.  Even the busiest account then
    has at most 48 rows a day to put in order.
    """
    half_hour = F.hour("ts") * 2 + F.floor(F.minute("ts") / 30)
    slots = named_events(tables.activity).groupBy(
        "enrollment_id", "day", half_hour.alias("half_hour")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n"))
    slots = in_small_tasks(within_courses(slots, tables.enrollments, tables.courses),
                           tables.activity.count(), "enrollment_id")
    in_order = Window.partitionBy("enrollment_id").orderBy("first_ts")
    before = F.lag("last_ts").over(in_order)
    opens = before.isNull() | (F.col("first_ts") > before + F.expr("interval 30 minutes"))
    return (slots.withColumn("opens", opens.cast("long"))
            .withColumn("session", F.sum("opens").over(in_order))
            .groupBy("enrollment_id", "session").agg(
                F.min("first_ts").alias("started_at"), F.max("last_ts").alias("ended_at"),
                F.sum("n").alias("n_events"))
            .withColumn("session_seconds", F.expr("timestampdiff(SECOND, started_at, ended_at)")))


def module_exit_points(tables: CourseTables) -> DataFrame:
    """``course_id, module_id, category, n_reached, n_exits, exit_rate``: where in a
    course's material dropouts stop.

    Enrollments with a known outcome reach every module of their course that they touch
    and exit at the one touched last (of events at the same time, the one with the highest
    id).  The log shrinks to one row per enrollment, day and module before it meets other
    tables; the window holds at most as many rows as a course has modules.
    """
    touched = named_events(tables.activity).where("module_id is not null").groupBy(
        "enrollment_id", "day", "module_id").agg(F.max(F.struct("ts", "event_id")).alias("last"))
    modules = broadcast_if_small(course_modules(tables.modules))
    known = distinct_outcomes(tables.outcomes).where(F.col("label").isin(0, 1))
    reached = (within_courses(touched, tables.enrollments, tables.courses)
               .join(modules, ["course_id", "module_id"])
               .groupBy("enrollment_id", "course_id", "module_id", "category")
               .agg(F.max("last").alias("last"))
               .join(known, "enrollment_id")
               .withColumn("final", F.max("last").over(Window.partitionBy("enrollment_id"))))
    exits = (F.col("last") == F.col("final")) & (F.col("label") == 1)
    return (reached.groupBy("course_id", "module_id", "category")
            .agg(F.count("*").alias("n_reached"), F.count_if(exits).alias("n_exits"))
            .withColumn("exit_rate", F.col("n_exits") / F.col("n_reached")))
