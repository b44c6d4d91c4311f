"""Jobs over the raw activity log: cleaning and ingestion, the feature
tables, and course reports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators import activity as act
from coursecast.operators import features as fe
from coursecast.operators import reports
from coursecast.schema import ID
from coursecast.sources.tables import load_course_tables
from coursecast.storage import run_folder, stable_folder

INGEST_COLUMNS = ["event_id", "enrollment_id", "course_id", "ts", "day", "event", "module_id",
                  "source", "client", "received_at"]


def prepared(spark: SparkSession, data_dir: str) -> act.PreparedInputs:
    return act.prepare(load_course_tables(spark, data_dir))


def activity_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.activity_daily_rollup(prepared(spark, data_dir))


def course_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.course_features(prepared(spark, data_dir))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.user_features(prepared(spark, data_dir))


def enrollment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.enrollment_features(prepared(spark, data_dir))


def write_keyed(df: DataFrame, path: str, key: str = ID) -> DataFrame:
    """Write a table clustered and sorted by its key; return it read back."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, key).sortWithinPartitions(key).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labeled 50-feature table from the raw log and write it."""
    table = fe.feature_matrix(prepared(spark, data_dir), labeled=True)
    return write_keyed(table, run_folder(spark, "feature_matrix"))


def unlabeled_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 50-feature table of enrollments without an outcome and write it."""
    table = fe.feature_matrix(prepared(spark, data_dir), labeled=False)
    return write_keyed(table, run_folder(spark, "unlabeled_feature_matrix"))


def course_dropout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.course_dropout_summary(prepared(spark, data_dir))


def event_mix_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_course_tables(spark, data_dir)
    return reports.event_mix_by_course(t.activity, t.enrollments)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_course_tables(spark, data_dir)
    return reports.daily_active_users(t.activity, t.enrollments)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_course_tables(spark, data_dir)
    return reports.approx_daily_active_users(t.activity, t.enrollments)


def top_modules_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_course_tables(spark, data_dir)
    return reports.top_modules_by_course(t.activity, t.enrollments, act.course_modules(t.modules))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrival_report(load_course_tables(spark, data_dir).activity)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared(spark, data_dir)
    return reports.approx_activity_quantiles(fe.enrollment_base(p))


def ingest_events(spark: SparkSession, activity: DataFrame, enrollments: DataFrame,
                  table: str) -> DataFrame:
    """Append the checked events that ``table`` does not hold yet, valid ones and
    those in quarantine, each partitioned by day.  Returns the valid events.

    Deliveries of one event share their time, so the log is dealt out by day and event
    once: each task there finds the repeats, also those of stored events, and writes its days.
    Re-running over the same input appends nothing, and an interrupted run leaves no
    partial files behind because Spark commits a write only when all its tasks succeed.
    An event in quarantine whose enrollment turns up later becomes valid then.
    """
    written = f"{table}/checked"
    first, last, n_events = activity.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts")), F.count("*")).first()
    checked = act.sorted_events(activity, enrollments).withColumn("stored", F.lit(False))
    try:
        # Other days need no look.
        seen = (spark.read.schema("event_id long, status string, day date").parquet(written)
                .where(F.col("day").between(F.lit(first), F.lit(last))))
        checked = checked.unionByName(seen.withColumn("stored", F.lit(True)), allowMissingColumns=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # else there is no table yet
    # Cluster rows by day and a hash bucket of the event: a day lands in few
    # files, and with many tasks a busy day still spreads over several of them
    # (buckets per day grow with the number of tasks).
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_events // act.EVENTS_PER_TASK))
    keys = ["status", "day", "bucket", "event_id"]
    rest = [c for c in checked.columns if c not in (*keys, "stored")]
    new = (checked.withColumn("bucket", F.pmod(F.xxhash64("event_id"), F.lit(max(1, n // 8))))
           .repartition(n, "day", "bucket")
           .groupBy(*keys).agg(F.bool_or("stored").alias("stored"), *[F.first(c).alias(c) for c in rest])
           .where(~F.col("stored")))
    new.select(*rest, "event_id", "status", "day").write.mode("append").partitionBy("status", "day").parquet(written)
    return ingested_events(spark, table)


def ingested_events(spark: SparkSession, table: str) -> DataFrame:
    """The valid events of a table written by :func:`ingest_events`."""
    return spark.read.parquet(f"{table}/checked").where("status = 'valid'").select(*INGEST_COLUMNS)


def course_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each course's active enrollments that act on a day or later."""
    t = load_course_tables(spark, data_dir)
    return reports.course_retention_curve(act.prepare(t))


def learning_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enrollment's activity cut into study sessions."""
    return reports.learning_sessions(load_course_tables(spark, data_dir))


def module_exit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in each course's material dropouts stop."""
    return reports.module_exit_points(load_course_tables(spark, data_dir))


def ingest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate the raw log into the events table (idempotent)."""
    t = load_course_tables(spark, data_dir)
    return ingest_events(spark, t.activity, t.enrollments,
                         stable_folder(spark, "ingest_activity", data_dir))
