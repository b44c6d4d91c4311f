"""Language identification by partial matching.

For each language, contexts of up to three bytes form a tree of variable depth
with the counts of the byte that followed, all 256 values told apart.  A byte costs as many bits as
the deepest known context needs for it; where the byte is new there, an escape
is paid and the next shorter context decides.  The statistics are frozen after
training, so these costs are fixed tables and a text's exact code length is one
lookup per byte and language.  The language with the shortest code wins.

Training counts whole texts of a bounded sample of labelled documents per language,
summed up by Spark; prediction reads whole texts.

Null texts and texts without a letter are ``und`` with score 0, and so is every
text if no document is labelled.  Ties go to the first language in code point
order.  Repeated rows are scored one by one.  Columns named like the results are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from coursecast.llm.text_arrays import pieces, text_bytes
from coursecast.llm.written import with_bounded_batches

UNKNOWN = "und"
#: Training sample: documents per language.
SAMPLE_DOCS = 600
#: Contexts seen less often leave the decision to the next shorter one.
LEAST_SEEN = 4
_ORDERS = 3
_PIECE = 500_000


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, the nearest in the higher places, as one
    number.  Spaces stand before a text."""
    grams = data.astype(np.uint32)
    starts = offsets[:-1][offsets[:-1] < len(data)]
    back = data
    for k in range(1, _ORDERS + 1):
        back = np.concatenate([np.full(1, 32, np.uint8), back[:-1]]) if len(back) else back
        back[starts] = 32
        grams |= back.astype(np.uint32) << np.uint32(8 * k)
    return grams


class Trees:
    """The frozen trees of all languages.

    Byte values that no training text holds cost the same everywhere, so they share
    one symbol, which keeps the tables small without changing any code length."""

    def __init__(self, models: list[bytes]):
        counts = [np.frombuffer(packed, "<i8").reshape(2, -1) for packed in models]
        seen = np.unique(np.concatenate([grams & 255 for grams, _ in counts] + [np.array([32])]))
        self.size = len(seen) + 1
        self.symbol = np.full(256, len(seen), np.int32)
        self.symbol[seen] = np.arange(len(seen))
        self.trees = [self._costs(self.packed(grams), n) for grams, n in counts]

    def packed(self, grams: np.ndarray) -> np.ndarray:
        """The grams with symbols for bytes."""
        out = np.zeros(len(grams), np.int64)
        for k in range(_ORDERS, -1, -1):
            out = out * self.size + self.symbol[(grams >> np.array(8 * k, grams.dtype)) & np.array(255, grams.dtype)]
        return out

    def _costs(self, grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The node of every context, and each node's bits per symbol."""
        size = self.size
        total = np.bincount(grams % size, counts, size)
        novel = max(1, np.count_nonzero(total))
        # The root's escape is shared by the byte values that are new to the language.
        root = np.where(total > 0, total, novel / max(1, 256 - novel)) / (total.sum() + novel)
        tables, nodes, known = [-np.log2(root)[None, :]], np.zeros(1, np.int32), 1
        for k in range(1, _ORDERS + 1):
            shorter = np.tile(nodes, size)
            keys, where = np.unique(grams % size ** (k + 1), return_inverse=True)
            sums = np.bincount(where, counts)
            contexts, row = np.unique(keys // size, return_inverse=True)
            seen = np.bincount(row, sums)
            kept = seen >= LEAST_SEEN
            follow = np.bincount(row)
            every = np.concatenate(tables)
            own = every[shorter[contexts]] - np.log2(follow / (seen + follow))[:, None]
            own[row, keys % size] = -np.log2(sums / (seen + follow)[row])
            nodes = shorter
            nodes[contexts[kept]] = known + np.arange(kept.sum())
            known += int(kept.sum())
            tables.append(own[kept])
        return nodes, np.concatenate(tables).astype(np.float32).ravel()


@lru_cache(maxsize=1)
def _trees(models: tuple[bytes, ...]) -> Trees:
    """The trees, kept for a worker's next batch."""
    return Trees(list(models))


def code_lengths(texts: pa.Array, models: list[bytes]) -> np.ndarray:
    """Bits that each language (columns) needs for each whole text (rows)."""
    data, offsets = text_bytes(texts)
    bits = np.zeros((len(texts), len(models)))
    for a, b in pieces(offsets, _PIECE):
        filled = np.flatnonzero(np.diff(offsets[a : b + 1]))
        if not len(filled) or not models:
            continue
        trees = _trees(tuple(models))
        grams = trees.packed(_grams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
        context, now = np.divmod(grams, trees.size)
        for m, (nodes, costs) in enumerate(trees.trees):
            each = costs[nodes[context] * trees.size + now]
            bits[a + filled, m] = np.add.reduceat(each, offsets[a + filled] - offsets[a], dtype=np.float64)
    return bits


def trained(labelled: DataFrame) -> list[tuple[str, bytes]]:
    """A model per value of ``lang``, from ``doc_id``, ``text`` and ``lang``.

    Takes at most ``SAMPLE_DOCS`` documents per language, in a repeatable random order.
    """
    # A draw by hash leaves about twice the sample before anything is sorted.
    counts = labelled.where("lang is not null").groupBy("lang").agg(F.count("*").alias("labelled"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2.0**40
    draw = share * F.col("labelled") <= 2 * SAMPLE_DOCS
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # The counts have one row per language, like the models, which the driver holds.
    sample = (labelled.where("lang is not null and text is not null")
              .join(F.broadcast(counts), "lang").where(draw)
              .select("lang", "doc_id", "text")
              .withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= SAMPLE_DOCS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                data, offsets = text_bytes(batch.filter(pc.equal(batch.column(0), lang)).column(1))
                for a, b in pieces(offsets, _PIECE):
                    grams, n = np.unique(_grams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]),
                                         return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(n)],
                        ["lang", "gram", "n"])

    counts = (with_bounded_batches(sample).select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "gram"]))
    return [(lang, np.concatenate([rows["gram"], rows["n"]]).astype("<i8").tobytes())
            for lang, rows in counts.groupby("lang")]


def identified(docs: DataFrame, models: list[tuple[str, bytes]], text: str = "text",
               keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``lang_pred`` and
    ``score``, the chosen language's share of the probability of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kept = [c for c in (keep or docs.columns) if c not in ("lang_pred", "score")]
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = with_bounded_batches(docs).select(
        *kept, F.col(text).alias("text to score"), letters.alias("has letters"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(name for name, _ in shared.value), UNKNOWN], object)
        for batch in batches:
            bits = code_lengths(batch.column(len(kept)), [m for _, m in shared.value])
            known = batch.column(len(kept) + 1).to_numpy(zero_copy_only=False).astype(bool)
            if len(names) == 1:
                best, score = np.zeros(len(bits), int), np.zeros(len(bits))
            else:
                least = bits.min(axis=1, keepdims=True)
                best = np.where(known, bits.argmin(axis=1), len(names) - 1)
                score = np.where(known, 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(names[best], pa.string()), pa.array(score)],
                [*kept, "lang_pred", "score"])

    result = StructType([*docs.select(*kept).schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return rows.mapInArrow(predict, result)
