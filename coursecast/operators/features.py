"""The 50 behavioural features of an enrollment.

Definitions (all computed over the clean log of ``operators.activity``):

* an *active day* is a distinct date of ``ts``; per-day statistics cover
  active days only;
* *duration* is last active day - first active day + 1;
* a *gap* is the number of days since the previous active day;
* *day seconds* is the whole seconds from a day's first to its last event;
* an enrollment without activity keeps its row with zeros, and counts as 0
  events, days and duration in the course and user roll-ups;
* undefined values (no gap, zero denominator) are 0, so the table has no nulls.

Plan shape: the log is reduced once, to totals per enrollment, day and module,
with partial aggregation before the shuffle, so a hot enrollment collapses to a
few rows per day.  (Enrollment, day) rows and distinct (enrollment, module)
touches follow from those totals.  The enrollment features need one shuffle of the totals by
enrollment: every later step groups or orders rows within an enrollment.  Only their
result is written, to the shared folder.  Where course and user roll-ups need the totals
too, all three tables are checkpointed there.  Rhythm features use windows partitioned by
enrollment, whose partitions hold at most one row per day of the term.  Course and user
roll-ups aggregate the per-enrollment table; course-sized results are joined
through broadcasts whose size is bounded by the course catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursecast.operators.activity import PreparedInputs
from coursecast.schema import COURSE_FEATURES, ENROLLMENT_FEATURES, ID, LABEL, USER_FEATURES
from coursecast.storage import shared_root, stored


#: Categories of modules whose coverage is a feature.
COVERED = ("chapter", "problem", "video")


def _ratio0(num, den) -> F.Column:
    """``num / den`` as double, 0 when ``den`` is 0 or null."""
    return F.coalesce(F.when(den != 0, num.cast("double") / den.cast("double")), F.lit(0.0))


def daily_rollup(totals: DataFrame, *more_counts: str) -> DataFrame:
    """One row per enrollment and active day.

    Columns: ``enrollment_id, day, n_events, first_ts, last_ts, day_seconds``, the day's
    counts by time of day, weekday and event kind, and sums of ``more_counts``.
    """
    counts = ("n_events", "n_morning", "n_evening", "n_night", "n_wiki", "n_discussion", *more_counts)
    return (totals.groupBy("enrollment_id", "day").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *[F.sum(c).alias(c) for c in counts],
    ).withColumn("day_seconds", F.expr("timestampdiff(SECOND, first_ts, last_ts)").cast("long")))


def activity_daily_rollup(p: PreparedInputs) -> DataFrame:
    return daily_rollup(p.totals).select(
        "enrollment_id", "day", "n_events", "first_ts", "last_ts", "day_seconds")


def study_days(p: PreparedInputs) -> DataFrame:
    """``daily_rollup`` with the modules of the enrollment's own course that it touches for
    the first time that day, counted per category (``touched_chapter`` and so on)."""
    # Like all later steps, this one needs the rows of an enrollment together, no more.
    visits = Window.partitionBy("enrollment_id").orderBy("module_id", "day")
    totals = (p.totals.join(p.module_table(), ["module_id", "course_id"], "left")
              .withColumn("again", F.col("module_id").eqNullSafe(F.lag("module_id").over(visits))))
    touched = {f"touched_{c}": F.when(~F.col("again") & (F.col("category") == c), 1).otherwise(0) for c in COVERED}
    return daily_rollup(totals.withColumns(touched), *touched)


def module_touches(p: PreparedInputs) -> DataFrame:
    """Distinct (enrollment, module) pairs where the module belongs to the
    enrollment's course: ``enrollment_id, course_id, module_id, category``."""
    return (p.totals.select("enrollment_id", "course_id", "module_id")
            .where(F.col("module_id").isNotNull())
            .join(p.module_table(), ["module_id", "course_id"])
            .select("enrollment_id", "course_id", "module_id", "category").distinct())


@dataclass
class ActivitySummary:
    """The two tables that course and user features are derived from, written to the shared
    checkpoint folder once, so that later steps start from small tables."""

    daily: DataFrame      # one row per enrollment and active day, see study_days
    touched: DataFrame    # distinct own-course modules per enrollment


def summarize(p: PreparedInputs) -> ActivitySummary:
    """Reduce the log in one scan; everything else reads the stored totals."""
    shared_root(p.totals.sparkSession)
    kept = replace(p, totals=p.totals.checkpoint(eager=True))
    return ActivitySummary(daily=study_days(kept).checkpoint(eager=True),
                           touched=module_touches(kept).checkpoint(eager=True))


def _rhythm(daily: DataFrame) -> DataFrame:
    """Per-enrollment statistics over active days (gaps, streaks, daily counts, modules)."""
    by_day = Window.partitionBy("enrollment_id").orderBy("day")
    d = (daily
         .withColumn("gap", F.datediff("day", F.lag("day").over(by_day)))
         .withColumn("run", F.date_sub("day", F.row_number().over(by_day).cast("int")))
         .withColumn("streak", F.row_number().over(Window.partitionBy("enrollment_id", "run").orderBy("day"))))
    weekday = F.expr("weekday(day)") < 5
    return d.groupBy("enrollment_id").agg(
        F.max("gap").alias("max_gap"), F.min("gap").alias("min_gap"), F.avg("gap").alias("avg_gap"),
        F.min("n_events").alias("min_daily"), F.max("n_events").alias("max_daily"),
        F.avg("n_events").alias("avg_daily"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum("n_events").alias("n_activities"), F.count("*").alias("n_days"),
        F.sum("n_morning").alias("n_morning"), F.sum("n_evening").alias("n_evening"),
        F.sum("n_night").alias("n_night"), F.sum("n_wiki").alias("n_wiki"),
        F.sum("n_discussion").alias("n_discussion"),
        F.sum(F.when(weekday, F.col("n_events")).otherwise(0)).alias("n_weekday"),
        F.sum(F.when(~weekday, F.col("n_events")).otherwise(0)).alias("n_weekend"),
        F.avg("day_seconds").alias("avg_day_seconds"), F.max("day_seconds").alias("max_day_seconds"),
        F.min("day_seconds").alias("min_day_seconds"), F.max("streak").alias("max_streak"),
        *[F.sum(f"touched_{c}").alias(f"touched_{c}") for c in COVERED],
    )


def _course_module_counts(p: PreparedInputs) -> DataFrame:
    return p.modules.groupBy("course_id").agg(
        F.count("*").alias("n_modules"),
        *[F.count_if(F.col("category") == c).alias(f"mods_{c}")
          for c in ("chapter", "problem", "video", "discussion", "peergrading")])


def enrollment_base(p: PreparedInputs, summary: ActivitySummary | None = None) -> DataFrame:
    """Every distinct enrollment with its 26 features (plus user_id, course_id), computed
    once and stored."""
    rhythm = _rhythm(summary.daily if summary else study_days(p))
    course_info = p.per_course(p.courses.join(_course_module_counts(p), "course_id", "left"))
    e = (p.enrollments
         .join(rhythm, "enrollment_id", "left")
         .join(course_info, "course_id", "left"))
    has = F.col("n_days").isNotNull()

    def z(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    cols = {
        "e_max_gap": z("max_gap"), "e_min_gap": z("min_gap"), "e_avg_gap": z("avg_gap"),
        "e_min_daily": z("min_daily"), "e_max_daily": z("max_daily"),
        "e_avg_daily": z("avg_daily"),
        "e_duration": F.when(has, F.datediff("last_day", "first_day") + 1).otherwise(0).cast("double"),
        "e_n_activities": z("n_activities"), "e_n_days": z("n_days"),
        "e_morning_share": _ratio0(F.col("n_morning"), F.col("n_activities")),
        "e_evening_share": _ratio0(F.col("n_evening"), F.col("n_activities")),
        "e_night_share": _ratio0(F.col("n_night"), F.col("n_activities")),
        "e_chapter_coverage": _ratio0(F.col("touched_chapter"), F.col("mods_chapter")),
        "e_problem_coverage": _ratio0(F.col("touched_problem"), F.col("mods_problem")),
        "e_video_coverage": _ratio0(F.col("touched_video"), F.col("mods_video")),
        "e_n_wiki": z("n_wiki"), "e_n_discussion": z("n_discussion"),
        "e_n_weekday": z("n_weekday"), "e_n_weekend": z("n_weekend"),
        "e_start_lag": F.when(has, F.datediff("first_day", "start_date")).otherwise(0).cast("double"),
        "e_max_streak": z("max_streak"),
        "e_avg_day_seconds": z("avg_day_seconds"), "e_max_day_seconds": z("max_day_seconds"),
        "e_min_day_seconds": z("min_day_seconds"),
        "e_end_lag": F.when(has, F.datediff("end_date", "last_day")).otherwise(0).cast("double"),
    }
    rows = stored(e.select("enrollment_id", "user_id", "course_id", *[v.alias(c) for c, v in cols.items()]),
                  "enrollment-features")
    # Course mean of events per enrollment: an aggregate joined back through a
    # checked broadcast, not a window, because one course may hold a large
    # share of all enrollments.
    mean = p.per_course(rows.groupBy("course_id").agg(F.avg("e_n_activities").alias("course_mean_acts")))
    ratio = _ratio0(F.col("e_n_activities"), F.col("course_mean_acts"))
    return (rows.join(mean, "course_id", "left").withColumn("e_activity_ratio", ratio)
            .select("enrollment_id", "user_id", "course_id", *ENROLLMENT_FEATURES))


def enrollment_features(p: PreparedInputs, base: DataFrame | None = None) -> DataFrame:
    base = base if base is not None else enrollment_base(p)
    return base.select(ID, *ENROLLMENT_FEATURES)


def course_features(p: PreparedInputs, base: DataFrame | None = None,
                    summary: ActivitySummary | None = None) -> DataFrame:
    """One row per course of the catalogue with its 14 features."""
    summary = summary or summarize(p)
    base = base if base is not None else enrollment_base(p, summary)
    per_course = base.groupBy("course_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.sum("e_n_activities").alias("acts"),
        F.max("e_duration").alias("max_dur"), F.avg("e_duration").alias("avg_dur"),
        F.min("e_n_days").alias("min_days"), F.avg("e_n_days").alias("avg_days"),
    )
    dropouts = (p.outcomes.join(p.enrollments, "enrollment_id")
                .groupBy("course_id").agg(F.count_if(F.col("label") == 1).alias("dropouts")))
    chapters_touched = (summary.touched.where(F.col("category") == "chapter")
                        .groupBy("course_id").agg(F.count_distinct("module_id").alias("chapters_seen")))
    counts = _course_module_counts(p)

    def z(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    out = (p.courses.select("course_id")
           .join(counts, "course_id", "left").join(per_course, "course_id", "left")
           .join(dropouts, "course_id", "left").join(chapters_touched, "course_id", "left"))
    cols = {
        "c_n_modules": z("n_modules"), "c_n_chapters": z("mods_chapter"),
        "c_n_problems": z("mods_problem"), "c_n_videos": z("mods_video"),
        "c_n_discussions": z("mods_discussion"), "c_n_peergradings": z("mods_peergrading"),
        "c_n_users": z("users"), "c_n_activities": z("acts"),
        "c_chapter_coverage": _ratio0(F.col("chapters_seen"), F.col("mods_chapter")),
        "c_n_dropouts": z("dropouts"), "c_max_duration": z("max_dur"),
        "c_avg_duration": z("avg_dur"), "c_min_days": z("min_days"), "c_avg_days": z("avg_days"),
    }
    return out.select("course_id", *[cols[c].alias(c) for c in COURSE_FEATURES])


def user_features(p: PreparedInputs, base: DataFrame | None = None,
                  summary: ActivitySummary | None = None) -> DataFrame:
    """One row per distinct user with its 10 features."""
    summary = summary or summarize(p)
    base = base if base is not None else enrollment_base(p, summary)
    per_user = base.groupBy("user_id").agg(
        F.count_distinct("course_id").alias("courses"),
        F.max("e_duration").alias("max_dur"), F.min("e_duration").alias("min_dur"),
        F.avg("e_duration").alias("avg_dur"),
        F.max("e_n_days").alias("max_days"), F.min("e_n_days").alias("min_days"),
        F.avg("e_n_days").alias("avg_days"),
    )
    # events per user and day = sum over the user's enrollments active that day
    user_days = (summary.daily.join(base.select("enrollment_id", "user_id"), "enrollment_id")
                 .groupBy("user_id", "day").agg(F.sum("n_events").alias("n")))
    daily = user_days.groupBy("user_id").agg(
        F.min("n").alias("min_daily"), F.max("n").alias("max_daily"), F.avg("n").alias("avg_daily"))

    def z(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    cols = {
        "u_n_courses": z("courses"), "u_min_daily": z("min_daily"), "u_max_daily": z("max_daily"),
        "u_avg_daily": z("avg_daily"), "u_max_duration": z("max_dur"),
        "u_min_duration": z("min_dur"), "u_avg_duration": z("avg_dur"),
        "u_max_days": z("max_days"), "u_min_days": z("min_days"), "u_avg_days": z("avg_days"),
    }
    return (per_user.join(daily, "user_id", "left")
            .select("user_id", *[cols[c].alias(c) for c in USER_FEATURES]))


def feature_matrix(p: PreparedInputs, labeled: bool = True) -> DataFrame:
    """The 50-feature table for labeled (or unlabeled) enrollments.

    Course and user roll-ups cover every enrollment, labeled or not.  An
    enrollment in a course that is not listed has zeros for its course.
    """
    summary = summarize(p)
    base = enrollment_base(p, summary)
    courses = p.per_course(course_features(p, base, summary))
    users = user_features(p, base, summary)
    if labeled:
        rows = base.join(p.outcomes, ID)
    else:
        rows = base.join(p.outcomes.select(ID), ID, "left_anti").withColumn(LABEL, F.lit(None))
    joined = (rows.join(courses, "course_id", "left").fillna(0.0, list(COURSE_FEATURES))
              .join(users, "user_id"))
    cols = [ID, LABEL, *COURSE_FEATURES, *USER_FEATURES, *ENROLLMENT_FEATURES]
    if not labeled:
        cols.remove(LABEL)
    return joined.select(*cols)
