"""Balanced sharding through fixed virtual slots.

Every record hashes to one of a fixed number of slots.  Bytes are summed per
slot, and a small versioned table maps slots to shards, so shards are balanced
by size while a record's slot never changes.  Rebalancing edits the table: a
shard keeps its largest slots up to an equal share, and only the rest move.

Null texts count as empty.  Repeated rows are separate records; rows with the
same key share a slot.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: str | Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, decided by its key alone."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_totals(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and records per slot (columns ``virtual_slot`` and ``size``), one
    row for every slot, also for those without records."""
    sums = records.groupBy("virtual_slot").agg(
        F.sum("size").alias("slot_bytes"), F.count("*").alias("slot_rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(sums, "virtual_slot", "left").fillna(0, ["slot_bytes", "slot_rows"])


def edited_map(totals: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map that balances bytes, moving as few slots as it can.

    Each shard of ``previous`` keeps its largest slots while they fit into an
    equal share.  The others, largest first, go to the shard that is lightest
    at that point.  Without ``previous`` all slots are dealt out that way.
    The table has one row per slot, whatever the number of records.
    """
    weight = F.greatest("slot_bytes", F.lit(1))
    if previous is None:
        slots = totals.withColumn("shard", F.lit(None).cast("int"))
    else:
        held = previous.where(F.col("shard") < shards).select("virtual_slot", "shard")
        slots = totals.join(held, "virtual_slot", "left")
    by_shard = Window.partitionBy("shard").orderBy(F.desc("slot_bytes"), "virtual_slot")
    share = F.sum(weight).over(Window.partitionBy()) / shards
    slots = slots.withColumn("keeps", F.col("shard").isNotNull()
                             & (F.sum(weight).over(by_shard) <= share))
    summed = slots.agg(
        F.array_sort(F.collect_list(F.when(~F.col("keeps"), F.struct(
            (-weight).alias("rank"), "virtual_slot")))).alias("moving"),
        F.collect_list(F.when(F.col("keeps"), F.struct(
            "virtual_slot", "shard", weight.alias("weight")))).alias("kept"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        "kept", F.lit(0).cast("long"),
        lambda total, k: total + F.when(k["shard"] == s, k["weight"]).otherwise(0)))

    def place(state: Column, slot: Column) -> Column:
        lightest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda load, i: load - F.when(
                i == lightest, slot["rank"]).otherwise(0)).alias("loads"),
            F.concat(state["shards"], F.array(lightest)).alias("shards"))

    start = F.struct(F.col("loads"), F.expr("cast(array() as array<int>)").alias("shards"))
    dealt = summed.withColumn("loads", loads).withColumn(
        "shards", F.aggregate("moving", start, place, lambda state: state["shards"]))
    moved = F.transform("moving", lambda m, i: F.struct(
        m["virtual_slot"].alias("virtual_slot"), F.get("shards", i).alias("shard")))
    stayed = F.transform("kept", lambda k: F.struct(
        k["virtual_slot"].alias("virtual_slot"), k["shard"].alias("shard")))
    return dealt.select(F.inline(F.concat(moved, stayed)))


def save_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write one version of a slot map below ``folder`` and read it back.
    Earlier versions stay; writing a version that exists is an error."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return load_map(slot_map.sparkSession, folder, version)


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def to_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with the ``shard`` their ``virtual_slot`` maps to."""
    return records.join(slot_map, "virtual_slot")


def numbered(records: DataFrame, totals: DataFrame, slot_map: DataFrame, order: list[str],
             out: str = "position") -> DataFrame:
    """Records with their shard and gapless place in it, from 0.

    A slot's records follow those of the shard's lower slots, so numbering
    sorts within slots only and no task holds a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard",
        F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(offsets, "virtual_slot")
            .withColumn(out, (F.col("offset") + F.col("place")).cast("long"))
            .drop("offset", "place"))
