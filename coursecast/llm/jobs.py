"""Jobs over a data folder, one function of (spark, data folder) per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm import (centroid_clusters, curriculum, decontamination, language_id, parsed_repeats,
                            pivot_search, ranked_search, recurring_passages, secrets, simhash, tile_search,
                            virtual_slots)
from coursecast.llm.written import spread_key, written
from coursecast.sources.tables import read_table
from coursecast.storage import run_folder

SHARDS = 8


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with their place in
    the shard (``slot``) and their virtual slot."""
    text = F.coalesce("text", F.lit(""))
    records = written(read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        virtual_slots.slot_of(spread_key()).alias("virtual_slot")), "shard-sizes")
    totals = virtual_slots.slot_totals(records)
    slot_map = virtual_slots.save_map(virtual_slots.edited_map(totals, SHARDS),
                                      run_folder(spark, "slot-map"), version=0)
    placed = virtual_slots.numbered(records, totals, slot_map,
                                    ["doc_id", "size", "text_crc32"], out="slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a curriculum of 150% of all words takes from each document, in
    the order in which the documents are first due."""
    sizes = written(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", curriculum.word_count("text").alias("size"), spread_key().alias("key")), "mix-sizes")
    mix = curriculum.mixed(sizes, curriculum.cycled_weights(sizes), key="key")
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "due").orderBy(
        F.asc_nulls_last(F.get("due", F.lit(0))), "doc_id")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential-like spans of every document, live ones told from examples."""
    return secrets.span_report(secrets.scanned(read_table(spark, data_dir, "documents")))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item."""
    found = decontamination.judged(decontamination.searched(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
        keep=["doc_id"]))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated", "matches")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document.  Every fifth document by hash is held out from
    training, to measure accuracy on."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    models = language_id.trained(docs.where(~F.col("held_out")))
    return language_id.identified(docs, models, keep=["doc_id", "held_out"])


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.grouped(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", pivot_search.whole_numbers("embedding", 256).alias("vector"))
    table, width = pivot_search.pivot_table(vectors)
    return pivot_search.nearest(table, width, F.col("vec_id") % 50 == 0)


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that recur."""
    found = parsed_repeats.without_repeats(read_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that recur."""
    found = recurring_passages.without_repeats(read_table(spark, data_dir, "documents"), length=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 64-component embeddings in 16 clusters after three rounds."""
    return centroid_clusters.clustered(centroid_clusters.whole_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", width=64, scale=64))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings nearest to every hundredth one."""
    return tile_search.nearest(read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").alias("vector")), F.col("vec_id") % 100 == 0)
