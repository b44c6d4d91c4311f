"""Cleaning the raw activity log.

Raw rows arrive in collector order with repeats (identical rows sharing an
``event_id``), event names in mixed case or with stray spaces, unknown
enrollments and events outside a course's teaching dates.  Two cleaned views
are used:

* ``validated_events``: every distinct event whose name is a known kind and
  whose enrollment exists, at any date (the ingestion output).
* ``clean_log``: the feature input, additionally restricted to the
  enrollment's course dates.

The features start from ``day_totals``: the clean log summed up per
enrollment, day and module before it meets the enrollments.

De-duplication is one shuffle on ``event_id`` (even, since ids are nearly
unique), over as many tasks as the log needs to keep each one small.  Single events
join enrollments through a size-checked broadcast.  The
totals need no such check: partial sums shrink the busiest enrollment (one
scripted account holds a large share of all rows) to a few rows per day before
anything is shuffled by enrollment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.functions.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from coursecast.schema import KNOWN_EVENTS
from coursecast.sources.tables import CourseTables


#: Events that one task compares to find repeated deliveries.
EVENTS_PER_TASK = 250_000

# Hours of the day (inclusive ranges) that make up morning, evening and night.
MORNING_HOURS = (6, 11)
EVENING_HOURS = (18, 23)
NIGHT_HOURS = (0, 5)


def normalized(col: str) -> Column:
    return F.lower(F.trim(F.col(col)))


def distinct_enrollments(enrollments: DataFrame) -> DataFrame:
    return enrollments.select("enrollment_id", "user_id", "course_id").dropDuplicates(["enrollment_id"])


def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("enrollment_id", "label").dropDuplicates(["enrollment_id"])


def course_modules(modules: DataFrame) -> DataFrame:
    """Distinct modules with a trimmed, lower-cased category."""
    return (modules.select("module_id", "course_id", "category").dropDuplicates(["module_id"])
            .withColumn("category", normalized("category")))


def course_dates(courses: DataFrame) -> DataFrame:
    return courses.select("course_id", "start_date", "end_date")


def in_small_tasks(rows: DataFrame, n_events: int, key: str) -> DataFrame:
    """``rows``, at most one per event, dealt out by ``key`` to tasks of bounded size, so that
    the memory of a task does not grow with the log.  Few rows stay as they are."""
    tasks = -(-n_events // EVENTS_PER_TASK)
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(tasks, key)


def distinct_events(activity: DataFrame) -> DataFrame:
    """One row per ``event_id`` (repeated deliveries are identical)."""
    return in_small_tasks(activity, activity.count(), "event_id").dropDuplicates(["event_id"])


def validation_failure(enrollment_known: Column) -> Column:
    """First failing check of a raw event: ``unknown_event``, then ``unknown_enrollment``."""
    event = normalized("event")
    return (F.when(event.isNull() | ~event.isin(*KNOWN_EVENTS), F.lit("unknown_event"))
            .when(~enrollment_known, F.lit("unknown_enrollment")))


def checked_events(events: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Raw events with their course and the first failing check (null if valid)."""
    enr = broadcast_if_small(distinct_enrollments(enrollments).select(
        "enrollment_id", "course_id", F.lit(True).alias("__known")))
    return (events.join(enr, "enrollment_id", "left")
            .withColumn("reason", validation_failure(F.col("__known").isNotNull())).drop("__known"))


def validated_events(activity: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Valid distinct events: ``event_id, enrollment_id, course_id, ts, day, event,
    module_id, source, client, received_at``."""
    checked = checked_events(distinct_events(activity), enrollments)
    return (checked.where(F.col("reason").isNull())
            .select("event_id", "enrollment_id", "course_id", "ts",
                    F.to_date("ts").alias("day"), normalized("event").alias("event"),
                    "module_id", "source", "client", "received_at"))


def enrollment_counts(activity: DataFrame, enrollments: DataFrame, *keys: str) -> DataFrame:
    """Valid distinct events counted by enrollment and ``keys`` (``day``, ``event`` or
    ``module_id``), with the enrollment's ``user_id`` and ``course_id``.

    The log shrinks to these counts before it meets the enrollments."""
    known = (activity.withColumn("event", normalized("event")).where(F.col("event").isin(*KNOWN_EVENTS))
             .withColumn("day", F.to_date("ts")))
    counts = distinct_events(known).groupBy("enrollment_id", *keys).agg(F.count("*").alias("n_events"))
    return counts.join(distinct_enrollments(enrollments), "enrollment_id")


def sorted_events(activity: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Every delivery of an event with ``status`` valid or quarantine, and in the latter
    case the ``reason`` and the event name as delivered."""
    valid = F.col("reason").isNull()
    return checked_events(activity, enrollments).select(
        "event_id", "enrollment_id", "course_id", "ts", F.to_date("ts").alias("day"),
        F.when(valid, normalized("event")).otherwise(F.col("event")).alias("event"),
        "module_id", "source", "client", "received_at", "reason",
        F.when(valid, "valid").otherwise("quarantine").alias("status"))


def quarantined_events(activity: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Distinct raw events that fail validation, with the reason."""
    return (checked_events(distinct_events(activity), enrollments).where(F.col("reason").isNotNull())
            .select("event_id", "enrollment_id", "ts", "event", "module_id", "source",
                    "client", "received_at", "reason"))


@dataclass
class PreparedInputs:
    """De-duplicated inputs shared by every feature and report.

    ``small_courses`` and ``small_modules`` record, once, whether the course
    catalogue and the module list are small enough to broadcast.  Any table
    keyed by course has at most one row per course, so the same check covers
    every course-level result without counting it again.
    """

    enrollments: DataFrame   # enrollment_id, user_id, course_id
    outcomes: DataFrame      # enrollment_id, label
    modules: DataFrame       # module_id, course_id, category
    courses: DataFrame       # course_id, start_date, end_date
    totals: DataFrame        # activity within the courses, see day_totals
    small_courses: bool = False
    small_modules: bool = False

    def per_course(self, df: DataFrame) -> DataFrame:
        """Broadcast hint for a table with at most one row per course, when that is small."""
        return F.broadcast(df) if self.small_courses else df

    def module_table(self) -> DataFrame:
        return F.broadcast(self.modules) if self.small_modules else self.modules


def dimension_sizes(courses: DataFrame, modules: DataFrame,
                    max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[bool, bool]:
    """Whether the course catalogue and the module list are small enough to broadcast."""
    return courses.count() <= max_rows, modules.count() <= max_rows


def clean_log(activity: DataFrame, enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Feature input: distinct events with a non-null name, a known enrollment and
    a date inside the course's teaching dates.

    Columns: ``event_id, enrollment_id, user_id, course_id, ts, day, event,
    module_id, start_date, end_date``.
    """
    enr = broadcast_if_small(distinct_enrollments(enrollments))
    dates = broadcast_if_small(course_dates(courses))
    events = (distinct_events(activity)
              .select("event_id", "enrollment_id", "ts", normalized("event").alias("event"),
                      "module_id")
              .where(F.col("event").isNotNull()))
    return (events.join(enr, "enrollment_id")
            .join(dates, "course_id")
            .withColumn("day", F.to_date("ts"))
            .where(F.col("day").between(F.col("start_date"), F.col("end_date"))))


def named_events(activity: DataFrame) -> DataFrame:
    """Distinct events with a non-null name, and the ``day`` they happened on."""
    return (distinct_events(activity.where(F.col("event").isNotNull()))
            .withColumn("event", normalized("event")).withColumn("day", F.to_date("ts")))


def day_totals(events: DataFrame, *keys: str) -> DataFrame:
    """Events summed up by enrollment, day, module and any further ``keys``.

    ``events`` has ``ts``, ``day``, ``event`` and the keys.  Totals of separate
    parts of a log can be put together in one table: every later sum adds them up.
    """
    hour = F.hour("ts")
    return events.groupBy("enrollment_id", "day", "module_id", *keys).agg(
        F.count("*").alias("n_events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(hour.between(*MORNING_HOURS)).alias("n_morning"),
        F.count_if(hour.between(*EVENING_HOURS)).alias("n_evening"),
        F.count_if(hour.between(*NIGHT_HOURS)).alias("n_night"),
        F.count_if(F.col("event") == "wiki").alias("n_wiki"),
        F.count_if(F.col("event") == "discussion").alias("n_discussion"),
    )


def within_courses(totals: DataFrame, enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Totals of known enrollments on teaching days of their course, with ``course_id``."""
    return (totals.join(distinct_enrollments(enrollments), "enrollment_id")
            .join(course_dates(courses), "course_id")
            .where(F.col("day").between(F.col("start_date"), F.col("end_date")))
            .drop("user_id", "start_date", "end_date"))


def prepare(tables: CourseTables, totals: DataFrame | None = None) -> PreparedInputs:
    """Inputs of the features; ``totals`` replaces the sums of ``tables.activity``."""
    small_courses, small_modules = dimension_sizes(tables.courses, tables.modules)
    totals = day_totals(named_events(tables.activity)) if totals is None else totals
    return PreparedInputs(
        enrollments=distinct_enrollments(tables.enrollments),
        outcomes=distinct_outcomes(tables.outcomes),
        modules=course_modules(tables.modules),
        courses=course_dates(tables.courses),
        totals=within_courses(totals, tables.enrollments, tables.courses),
        small_courses=small_courses,
        small_modules=small_modules,
    )
