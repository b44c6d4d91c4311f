"""Mixing sources to target weights along a time-varying curriculum.

A source's share of the training stream changes linearly over training time
t in 0..1: weight * (1 + tilt * (2t - 1)).  The integral of that schedule is the
source's cumulative demand for words.  Its documents stand in a repeatable
random order, each at the running total of words before it, and the inverse of
the demand turns that total into the training time at which the document is
due.  Sources with a target above their size are passed through again.

The words before a document are summed in two steps, over hash ranges of a
source and within one range, so a source that holds a third of all rows spreads
over thousands of groups.

Null sources form a source of their own.  Null or empty texts have no words and
are never taken.  Repeated rows are separate documents.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Hash ranges per source.
RANGES = 4096


def word_count(text: str) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source``, ``source_size`` and ``weight``.
    The targets add up to ``share`` of all words, in proportion to the weights.
    None exceeds ``max_repeats`` times its source; what is cut off goes to the
    other sources by weight.  Sources fill up in the order of limit per weight,
    which settles all rounds of resharing in one sorted pass.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    every = Window.partitionBy()
    fill = Window.partitionBy().orderBy("ratio", F.asc_nulls_last("source"))
    up_to = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("ratio", limit / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(every) * share
                              - F.coalesce(F.sum(limit).over(up_to), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        .withColumn("full", F.col("ratio") <= F.col("level"))
        .withColumn("target", F.when(F.col("full"), limit).otherwise(
            F.col("weight") * F.max(F.when(~F.col("full"), F.col("level"))).over(every)))
        .drop("ratio", "level", "full"))


def due_time(demand: Column, tilt: Column) -> Column:
    """Training time at which the share ``demand`` (0..1) of a source is used up:
    the inverse of t + tilt * (t*t - t)."""
    flat = F.lit(1.0) - tilt
    root = F.sqrt(F.greatest(flat * flat + 4 * tilt * demand, F.lit(0.0)))
    return F.when(demand > 0, 2 * demand / (flat + root)).otherwise(F.lit(0.0))


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: int = 2,
          key: str = "doc_id", seed: int = 17) -> DataFrame:
    """``docs`` with the words the mix takes from each and when they are due.

    ``docs`` needs ``key``, ``source`` and ``size`` (words); ``weights`` has one
    row per source with ``source``, ``weight`` and ``tilt``.  Adds
    ``source_size``, ``target``, ``taken`` (words, repeats counted) and ``due``,
    an array with the training time of each pass that takes the document.  The
    words taken add up to the rounded target: the last document counts with the
    words that still fit.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    rows = docs.withColumn("mix_order", order).withColumn(
        "mix_range", F.shiftrightunsigned(order, 52).cast("int"))
    of_source = Window.partitionBy("source")
    parts = (
        rows.groupBy("source", "mix_range").agg(F.sum("size").alias("words"))
        .withColumn("source_size", F.sum("words").over(of_source))
        .withColumn("before", F.coalesce(F.sum("words").over(
            of_source.orderBy("mix_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    sizes = parts.groupBy("source").agg(F.first("source_size").alias("source_size"))
    w = weights.withColumnRenamed("source", "w_source")
    sized = sizes.join(w, F.col("source").eqNullSafe(F.col("w_source"))).drop("w_source")
    targets = source_targets(sized, share, max_repeats).select(
        F.col("source").alias("t_source"), "target", "tilt")
    parts = parts.join(targets, F.col("source").eqNullSafe(F.col("t_source"))).select(
        F.col("source").alias("p_source"), F.col("mix_range").alias("p_range"),
        "source_size", "before", "target", "tilt")
    within = Window.partitionBy("source", "mix_range").orderBy("mix_order", key, "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        parts, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("mix_range") == F.col("p_range")))
    starts = [F.col("before") + F.col("inner") + p * F.col("source_size") for p in range(max_repeats)]
    words = [F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - s))
             for s in starts]
    due = [F.when(n > 0, due_time(s / F.col("target"), F.col("tilt")))
           for s, n in zip(starts, words, strict=True)]
    return placed.select(*docs.columns, "source_size", "target",
                         sum(words[1:], words[0]).alias("taken"),
                         F.array_compact(F.array(*due)).alias("due"))


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   tilts: tuple[float, ...] = (-0.5, 0.0, 0.5)) -> DataFrame:
    """Weights and tilts dealt to the sources in turn, in code point order with
    null last.  By default heavy sources fade out and light ones grow."""
    turn = (F.row_number().over(Window.partitionBy().orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    return docs.select("source").distinct().select(
        "source",
        F.get(F.array(*map(F.lit, weights)), turn).alias("weight"),
        F.get(F.array(*map(F.lit, tilts)), turn).alias("tilt"))


def training_stream(mix: DataFrame) -> DataFrame:
    """One row per document and pass, range-sorted by due time (column ``time``)."""
    return mix.withColumn("time", F.explode("due")).drop("due").orderBy("time")
