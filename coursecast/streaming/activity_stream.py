"""Streaming jobs over activity files landing in arrival order.

* ``ingest_stream``: validated, de-duplicated events appended to the events
  table; invalid rows to the quarantine.  Each micro-batch is anti-joined
  with the events already written, so a repeated delivery, however far apart,
  and a replayed batch both add nothing.
* ``daily_course_counts_stream``: counts per course, day and event kind with
  Spark's stateful aggregation, a 14-day event-time watermark for late rows,
  and de-duplication within the watermark; updated counts are upserted.
* ``enrollment_last_seen_stream``: event count and first/last activity, upserted
  for the enrollments that each micro-batch touches.
* ``enrollment_features_stream``: the 26 enrollment features, upserted for the courses
  that a micro-batch reaches (a new event changes the activity ratio of its whole
  course).  They are computed from those courses' stored totals per enrollment, day and
  module, so a batch costs no more when many courses have ended before.

Repeated deliveries of an event share its time.  A micro-batch is therefore compared
only with stored events of its own days, which file statistics find, and no state
grows with the stream.

All jobs run with ``trigger(availableNow=True)``: they drain what has landed
and stop; the next run resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators import activity as act
from coursecast.operators import features as fe
from coursecast.plans.activity_jobs import ingest_events, ingested_events
from coursecast.schema import ENROLLMENT_FEATURES, ID, KNOWN_EVENTS
from coursecast.streaming.batches import BatchTable, newest

ACTIVITY_SCHEMA = ("event_id long, enrollment_id long, ts timestamp_ntz, event string, "
                   "module_id long, source string, client string, received_at timestamp_ntz")
LATENESS = "14 days"


def activity_stream(spark: SparkSession, landing: str, files_per_batch: int = 7) -> DataFrame:
    """Activity files of ``landing`` as a stream, oldest files first, at most
    ``files_per_batch`` files (arrival days, when files are daily) per micro-batch."""
    return (spark.readStream.schema(ACTIVITY_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def _drain(stream: DataFrame, checkpoint: str, batch: Callable[[DataFrame, str], None],
           mode: str = "append") -> None:
    """Hand every waiting micro-batch to ``batch`` with a key of its own.

    The key names the stream too: a stream that lost its checkpoint numbers its
    batches from 0 again, but they are not the batches committed under those numbers.
    """
    stream_id: Future[str] = Future()
    query = (stream.writeStream.outputMode(mode)
             .foreachBatch(lambda df, number: batch(df, f"{stream_id.result()}-{number}"))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    stream_id.set_result(query.id)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _unseen(log: BatchTable, batch: str, delivered: DataFrame, events: DataFrame) -> DataFrame:
    """``events``, taken from the rows ``delivered`` by a batch, that no other one stored in ``log``."""
    first, last = delivered.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    if first is None:
        return events
    same_days = log.before(batch).where(F.col("day").between(F.lit(first), F.lit(last)))
    return events.join(same_days.select("event_id"), "event_id", "left_anti")


def ingest_stream(spark: SparkSession, stream: DataFrame, enrollments: DataFrame,
                  table: str, checkpoint: str) -> DataFrame:
    """Drain the stream into the cleaned events table; return the table."""
    enr = act.distinct_enrollments(enrollments).persist()

    _drain(stream, checkpoint, lambda df, _: ingest_events(spark, df, enr, table))
    enr.unpersist()
    return ingested_events(spark, table)


def event_time(spark: SparkSession) -> F.Column:
    """``ts`` (a wall-clock time without zone) as a zoned timestamp read as UTC,
    which watermarks require; day boundaries stay at wall-clock midnight."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.from_utc_timestamp(F.col("ts").cast("timestamp"), tz)


def _valid_stream(stream: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Stream-static join with the enrollments; names normalised and checked."""
    enr = act.distinct_enrollments(enrollments).select("enrollment_id", "course_id")
    return (stream.withColumn("event", act.normalized("event"))
            .where(F.col("event").isin(*KNOWN_EVENTS))
            .join(enr, "enrollment_id"))


def daily_course_counts_stream(spark: SparkSession, stream: DataFrame, enrollments: DataFrame,
                               table: str, checkpoint: str) -> DataFrame:
    counts = (_valid_stream(stream, enrollments)
              .withColumn("event_time", event_time(spark))
              .withWatermark("event_time", LATENESS)
              .dropDuplicatesWithinWatermark(["event_id"])
              .groupBy("course_id", F.to_date("ts").alias("day"), "event")
              .agg(F.count("*").alias("n_events")))
    out = BatchTable(spark, table, "course_id long, day date, event string, n_events long")
    _drain(counts, checkpoint, lambda df, batch: out.put(batch, df), mode="update")
    # Counts only grow, so the largest is the newest.
    return out.read().groupBy("course_id", "day", "event").agg(F.max("n_events").alias("n_events"))


def enrollment_last_seen_stream(spark: SparkSession, stream: DataFrame, enrollments: DataFrame,
                                table: str, checkpoint: str) -> DataFrame:
    """Keep each enrollment's event count and first and last activity current."""
    enr = act.distinct_enrollments(enrollments).persist()
    times = "first_ts timestamp_ntz, last_ts timestamp_ntz, last_received_at timestamp_ntz"
    events = BatchTable(spark, f"{table}/events", f"event_id long, {ID} long, day date, {times}")
    out = BatchTable(spark, f"{table}/last_seen", f"{ID} long, n_events long, {times}")

    def summed(rows: DataFrame, count: Column) -> DataFrame:
        return rows.groupBy(ID).agg(
            count.alias("n_events"), F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"), F.max("last_received_at").alias("last_received_at"))

    def batch(df: DataFrame, key: str) -> None:
        valid = act.validated_events(df, enr).select(
            "event_id", ID, "day", F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"),
            F.col("received_at").alias("last_received_at"))
        seen = summed(events.put(key, _unseen(events, key, df, valid)), F.count("*"))
        # An enrollment's count grows with every change, so the largest is the newest.
        before = newest(out.before(key).join(seen.select(ID), ID, "left_semi"), [ID], "n_events")
        out.put(key, summed(seen.unionByName(before), F.sum("n_events")))

    _drain(stream, checkpoint, batch)
    enr.unpersist()
    return newest(out.read().drop("batch"), [ID], "n_events")


def enrollment_features_stream(spark: SparkSession, stream: DataFrame, enrollments: DataFrame,
                               modules: DataFrame, courses: DataFrame, outcomes: DataFrame,
                               table: str, checkpoint: str,
                               follow: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
    """Keep the 26 enrollment features of every enrollment current.

    ``follow`` gets the rows of the courses that each micro-batch reaches, with their
    ``version``, and the batch's key.  It may get a batch again after a failure."""
    enr = act.distinct_enrollments(enrollments).persist()
    mods = act.course_modules(modules).persist()
    dates = act.course_dates(courses).persist()
    small_courses, small_modules = act.dimension_sizes(courses, modules)
    events = BatchTable(spark, f"{table}/events", f"event_id long, {ID} long, day date, ts timestamp_ntz, "
                        "event string, module_id long")
    totals = BatchTable(spark, f"{table}/totals", act.day_totals(events.read()).schema.add("course_id", "long"))
    columns = ", ".join(f"{c} double" for c in ENROLLMENT_FEATURES)
    features = BatchTable(spark, f"{table}/features", f"{ID} long, {columns}, version long")

    def batch(df: DataFrame, key: str) -> None:
        named = act.named_events(df).select("event_id", ID, "day", "ts", "event", "module_id")
        summed = act.day_totals(events.put(key, _unseen(events, key, df, named)))
        added = totals.put(key, summed.join(enr.select(ID, "course_id"), ID, "left"))
        version = features.before(key).agg(F.max("version")).first()[0]
        scope, known = enr, totals.read()
        if version is not None:
            reached = (added.join(dates, "course_id").where(F.expr("day BETWEEN start_date AND end_date"))
                       .select("course_id").distinct())
            reached = F.broadcast(reached) if small_courses else reached
            scope = enr.join(reached, "course_id", "left_semi")
            # Some activity is older than its enrollment.
            known = known.join(reached, "course_id", "left_semi").unionByName(known.where("course_id IS NULL"))
        current = fe.enrollment_features(act.PreparedInputs(
            enrollments=scope, outcomes=act.distinct_outcomes(outcomes), modules=mods, courses=dates,
            totals=act.within_courses(known.drop("batch", "course_id"), scope, dates),
            small_courses=small_courses, small_modules=small_modules))
        stored = features.put(key, current.withColumn("version", F.lit((version or 0) + 1)))
        if follow:
            follow(stored, key)

    _drain(stream, checkpoint, batch)
    for cached in (enr, mods, dates):
        cached.unpersist()
    return newest(features.read(), [ID], "version").select(ID, *ENROLLMENT_FEATURES)
