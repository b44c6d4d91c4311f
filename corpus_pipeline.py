"""Preparation of a training corpus from raw documents.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data folder) and
returns the documents it keeps; ``run`` writes every stage's result and hands it to
the next.  All stages but the last return the columns they got.

Documents without text are no language and go in the first stage.  Extra columns
pass through unchanged, whatever their names.  Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm import (curriculum, decontamination, language_id, simhash, virtual_slots)
from coursecast.llm.written import spread_key, written
from coursecast.sources.tables import read_table
from coursecast.storage import run_folder

SHARDS = 8


def _renamed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with numbered columns, which clash with no result, and the text's name."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]), f"c{docs.columns.index('text')}"


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language can be told."""
    plain, text = _renamed(docs)
    found = language_id.identified(plain, language_id.trained(docs), text=text)
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*plain.columns).toDF(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group: the one with the smallest id,
    or one without an id if none has any.

    Ids may be missing or repeat, so id and text together name a document.  Rows that
    share both are copies, of which one is kept.
    """
    plain, text = _renamed(docs)
    doc_id = F.col(f"c{docs.columns.index('doc_id')}")
    digest = F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
    keyed = plain.withColumn("document", F.struct(doc_id.isNull().alias("nameless"), doc_id.alias("id"), digest.alias("digest")))
    first = simhash.firsts(keyed.withColumnRenamed(text, "text"), "document", shingle=3, distance=3)
    return (keyed.join(first, "document", "left_semi").dropDuplicates(["document"])
            .select(*plain.columns).toDF(*docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of the benchmark."""
    plain, text = _renamed(docs)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.clean(plain, benchmark, text=text).toDF(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each source to its target weight along the curriculum.  Documents come
    whole and in training order, a second time where the mix passes them again."""
    sized = docs.select(F.struct("*").alias("document"), "source", spread_key().alias("key"),
                        curriculum.word_count("text").alias("size"))
    mix = curriculum.mixed(sized, curriculum.cycled_weights(docs), key="key")
    return curriculum.training_stream(mix.select("document", "due")).select("document.*")


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the ``shard`` of each document; shards hold nearly equal bytes."""
    records = docs.drop("shard", "virtual_slot").withColumn("virtual_slot", virtual_slots.slot_of(spread_key()))
    sizes = records.select("virtual_slot", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    slot_map = virtual_slots.save_map(
        virtual_slots.edited_map(virtual_slots.slot_totals(sizes), SHARDS),
        run_folder(spark, "slot-map"), version=0)
    return virtual_slots.to_shards(records, slot_map)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
