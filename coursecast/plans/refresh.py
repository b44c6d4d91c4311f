"""Keeping the labeled feature table current as activity arrives.

Activity comes in batches, one per date on which rows reached the collector.  All
deliveries of one event are identical, so they share that date and fall into the
same batch.  A batch is reduced to totals per enrollment, day and module, which are
stored under its arrival date with the number of rows they sum up.  A date whose
number of rows has changed since, because it was still filling up, is summed up
again and replaces itself; other dates are not read again.

The features are then computed from the stored totals, not from the log, and rows
that are new, changed or gone are merged into the stored table.  A late event
changes course and user roll-ups as well as its own enrollment, and so may a new
outcome, enrollment, module or course, so changes are found by comparing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators import activity as act
from coursecast.operators import features as fe
from coursecast.schema import FEATURES, ID, LABEL
from coursecast.sources.tables import CourseTables, load_course_tables
from coursecast.storage import run_folder, shared_root, stored
from coursecast.streaming.batches import BatchTable, newest

_FEATURES = ", ".join([f"{ID} bigint", f"{LABEL} double", *(f"{c} double" for c in FEATURES),
                       "version bigint", "gone boolean"])


def refresh_feature_table(spark: SparkSession, tables: CourseTables, store: str,
                          max_batches: int | None = None) -> DataFrame:
    """Merge every arrival date that is new or has grown, oldest first, into the
    feature table under ``store`` and return it.

    All waiting dates are merged together; run daily, that is one date.
    ``max_batches`` stops after that many; the next call goes on.  A call that was
    stopped between storing totals and merging features is made up for by the next.
    """
    shared_root(spark)
    arrived = tables.activity.withColumn("batch", F.to_date("received_at").cast("string"))
    totals = BatchTable(spark, f"{store}/totals", act.day_totals(act.named_events(tables.activity)).schema
                        .add("n_rows", "long"))
    known = {(r.batch, r.n) for r in totals.read().groupBy("batch").agg(F.max("n_rows").alias("n")).collect()}
    there = arrived.groupBy("batch").agg(F.count("*").alias("n_rows"))
    waiting = sorted((r.batch, r.n_rows) for r in there.collect() if (r.batch, r.n_rows) not in known)[:max_batches]
    if waiting:
        sizes = spark.createDataFrame(waiting, "batch string, n_rows bigint")
        events = act.named_events(arrived.where(F.col("batch").isin([batch for batch, _ in waiting])))
        totals.put_all(act.day_totals(events, "batch").join(F.broadcast(sizes), "batch"))
    table = BatchTable(spark, f"{store}/features", _FEATURES)
    current = stored(fe.feature_matrix(act.prepare(tables, totals.read().drop("batch", "n_rows"))), "current-features")
    version = (table.read().agg(F.max("version")).first()[0] or 0) + 1
    previous = feature_table(table)
    changed = current.subtract(previous).withColumn("gone", F.lit(False))
    gone = previous.join(current.select(ID), ID, "left_anti").withColumn("gone", F.lit(True))
    table.put(version, changed.unionByName(gone).withColumn("version", F.lit(version)))
    return feature_table(table)


def feature_table(table: BatchTable) -> DataFrame:
    """The current row of every labeled enrollment."""
    return newest(table.read(), [ID], "version").where(~F.col("gone")).drop("version", "gone", "batch")


def refresh_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole activity history of ``data_dir`` into a new stored table."""
    return refresh_feature_table(spark, load_course_tables(spark, data_dir),
                                 run_folder(spark, "refresh_feature_table"))
