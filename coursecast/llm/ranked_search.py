"""Ranked search of documents with range-maximum tables over posting lists.

Documents are counted once: how often each query term occurs in each.  Tasks then
index a few thousand documents at a time.  A term's posting list holds its impact
in every document, and a sparse table over the list tells the largest impact
between any two documents at once.  The sum of these maxima over an item's terms
bounds every score in an interval of documents.  The search takes the interval
with the highest bound, scores the document of its largest impact, splits the
interval there, and stops when no bound reaches the best scores found so far.

Terms are runs of letters, digits and non-ASCII characters, with A-Z lowered.  All
documents with terms count in the statistics; those without an id are not ranked.
Null and empty texts have no terms: as a document they are never found, as an item
they find nothing.  Rows that share an item id are one item with the terms of all.
Repeated documents are ranked one by one, equal scores by ascending id.

Items are searched in blocks of bounded size, so a larger query set needs more
passes over the documents, not more memory.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursecast.llm.text_arrays import LETTERS_AND_DIGITS, LOWERED, pieces, text_bytes, word_codes, words
from coursecast.llm.written import with_bounded_batches, written

#: Bytes of item text searched in one pass over the documents.
BLOCK_BYTES = 4_000_000
#: Term frequency at which half of a term's weight is reached, in tenths, for an
#: average document, and the share of that which follows the document's length, in percent.
SATURATION, LENGTH_SHARE = 8, 90
_SHARD = 4096
_STEP = 64
_PIECE = 1_000_000


def term_counts(docs: DataFrame, vocabulary: np.ndarray, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_terms`` and, for terms of the sorted ``vocabulary`` of word
    codes, their places in it (``terms``) with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in pieces(offsets, _PIECE):
                part, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                begin, end, first = words(part, at, LETTERS_AND_DIGITS)
                codes = word_codes(part, begin, end, LOWERED)
                place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                there = known[place] == codes
                doc = np.repeat(np.arange(b - a), np.diff(first))
                pair, times = np.unique(doc[there] * len(known) + place[there], return_counts=True)
                ends = pa.array(np.searchsorted(pair, np.arange(b - a + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(ends, pa.array(pair % len(known), pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))],
                    ["doc_id", "n_terms", "terms", "counts"])

    return with_bounded_batches(docs).select(F.col("doc_id").cast("long"), text).mapInArrow(
        count, "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>")


class Postings:
    """Posting lists of a few documents, end to end, with their sparse table."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int, terms: int):
        key = term * docs + doc
        order = np.argsort(key)
        self.docs, self.key, self.doc = docs, key[order], doc[order]
        self.impact = np.append(impact[order], 0)
        self.first = np.searchsorted(self.key, np.arange(terms + 1) * docs)
        longest = int(np.diff(self.first).max(initial=1))
        none = len(key)
        # top[j, i]: place of the largest impact among the 2**j postings from i.
        self.top = np.full((max(1, longest.bit_length()), none + 1), none, np.int32)
        self.top[0] = np.arange(none + 1)
        for j in range(1, len(self.top)):
            half = 1 << (j - 1)
            left, right = self.top[j - 1, :-half], self.top[j - 1, half:]
            self.top[j, :-half] = np.where(self.impact[left] >= self.impact[right], left, right)
        self.level = np.zeros(docs + 1, np.int64)
        self.level[1:] = np.log2(np.arange(1, docs + 1)).astype(np.int64)

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of the largest impact in each range of postings."""
        level = self.level[high - low]
        left = np.where(low < high, low, len(self.key))
        right = np.where(low < high, high - (1 << level), len(self.key))
        left, right = self.top[level, left], self.top[level, right]
        return np.where(self.impact[left] >= self.impact[right], left, right)

    def search(self, terms: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
        """Put the documents that belong there into ``best``, a heap of at most
        ``k`` pairs (score, -id).  ``ids`` ascend.  Returns the documents scored."""
        terms = terms[self.first[terms] < self.first[terms + 1]]
        scored = 0
        open_: list[tuple] = []

        def add(begin: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            top = self.largest(low, high)
            most = self.impact[top]
            bound = most.sum(axis=1)
            split = self.doc[np.minimum(top[np.arange(len(top)), most.argmax(axis=1)], len(self.doc) - 1)]
            for i in np.flatnonzero(bound > 0).tolist():
                heapq.heappush(open_, (-int(bound[i]), int(begin[i]), int(split[i]), low[i], high[i]))

        if len(terms):
            add(np.zeros(1, np.int64), self.first[terms][None], self.first[terms + 1][None])
        while open_:
            now = []
            while open_ and len(now) < _STEP and (
                    len(best) < k or (-open_[0][0], -int(ids[open_[0][1]])) > best[0]):
                now.append(heapq.heappop(open_))
            if not now:
                break
            begin, split = np.array([x[1] for x in now]), np.array([x[2] for x in now])
            low, high = np.stack([x[3] for x in now]), np.stack([x[4] for x in now])
            at = np.searchsorted(self.key, terms * self.docs + split[:, None])
            here = (at < high) & (self.key[np.minimum(at, len(self.key) - 1)] == terms * self.docs + split[:, None])
            score = np.where(here, self.impact[at], 0).sum(axis=1)
            scored += len(now)
            for found in zip(score.tolist(), (-ids[split]).tolist(), strict=True):
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            add(np.concatenate([begin, np.minimum(split + 1, self.docs - 1)]),
                np.concatenate([low, at + here]), np.concatenate([at, high]))
        return scored


def _found(counted: DataFrame, items: list[np.ndarray], weight: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best documents of every item in each task: ``item``, ``doc_id``, ``score``."""
    shared = counted.sparkSession.sparkContext.broadcast((items, weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for batch in batches:
            for a in range(0, len(batch), _SHARD):
                part = batch.slice(a, _SHARD).sort_by("doc_id")
                ids, length, terms, counts = part.columns
                doc = np.repeat(np.arange(len(part)), np.diff(terms.offsets.to_numpy()))
                term, times = terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy()
                share = 1_000_000_000 * times // (1000 * times + SATURATION * length.to_numpy()[doc])
                postings = Postings(term, doc, weight[term] * share, len(part), len(weight))
                for own, wanted in zip(best, items, strict=True):
                    postings.search(wanted, ids.to_numpy(), own, k)
        rows = [(i, -n, score) for i, own in enumerate(best) for score, n in own if score > 0]
        item, doc_id, score = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc_id, pa.int64()),
                                          pa.array(score, pa.int64())], ["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item int, doc_id bigint, score bigint")


def ranked(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``.  ``items`` has ``item_id`` and ``text``.

    A document scores, for each of the item's terms, the term's rarity times a share
    that grows with its count and shrinks with the document's length, in whole numbers.
    """
    spark = docs.sparkSession
    asked = items.where("text is not null").select("item_id", F.col("text").alias("words")).distinct()
    size = asked.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    parts = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        data, offsets = text_bytes(pa.array([r.words for r in rows], pa.large_string()))
        begin, end, first = words(data, offsets, LETTERS_AND_DIGITS)
        vocabulary, code = np.unique(word_codes(data, begin, end, LOWERED), return_inverse=True)
        if not len(vocabulary):
            vocabulary = np.zeros(1, np.uint64)
        of_item: dict = {}
        for i, row in enumerate(rows):
            of_item.setdefault(row.item_id, []).append(code[first[i] : first[i + 1]])
        counted = written(term_counts(docs, vocabulary, text), "term-counts")
        n, total = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row.term] = row["count"]
        weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in holding.tolist()])
        length = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * cast(n_terms as decimal(18, 0)) * {n})"
                        f" div {max(total or 0, 1)}")
        listed = counted.where("doc_id is not null and size(terms) > 0").select(
            "doc_id", length.cast("long").alias("length"), "terms", "counts")
        found = _found(listed, [np.unique(np.concatenate(own)) for own in of_item.values()], weight, k)
        names = spark.createDataFrame(
            list(enumerate(of_item)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        parts.append(written(found.join(F.broadcast(names), "item").withColumn("block", F.lit(block)),
                             "ranked-search"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    return (every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
