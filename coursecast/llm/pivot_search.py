"""Exact top-k search by inner product with a pivot table.

The distances of every vector to a few pivots are computed once and stored.  By
the triangle inequality, the difference of two vectors' distances to a pivot is a
lower bound of their own distance, and with both norms an upper bound of their
inner product.  Candidates are evaluated in the order of that bound until none
that is left can reach a query's k best.

Queries come in blocks of bounded size, each searched against all vectors and
stored before the next, so memory does not depend on their number.

Vectors are made of whole numbers.  Null vectors, and those with a null, NaN or
infinite component, take no part, nor do rows without an id.  A shorter vector
counts as filled up with zeros.  Ties go to the smaller id; rows that repeat a
query's id are not its neighbours.  Equal query rows are one query; different
vectors under one id are queries of their own, each with its k best.  Queries
without candidates give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.llm.written import written

PIVOTS = 16
#: Queries searched in one pass over the vectors.
QUERY_BLOCK = 4096
_CANDIDATES = 2048
_STEP = 256
_QUERIES = 1024


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component x as floor(scale * x); null if a component is not finite."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(value, lambda x: F.floor(x * scale)))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of ``width`` numbers, filled up with zeros."""
    size = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy()
    out = np.zeros((len(lists), width), flat.dtype)
    out[np.arange(width) < size[:, None]] = flat
    return out


def pivot_table(vectors: DataFrame, pivots: int = PIVOTS) -> tuple[DataFrame, int]:
    """``vec_id``, ``vector`` and ``distances`` to the pivots, stored, and the
    number of components of the longest vector.  The pivots are a repeatable
    random choice of the vectors; any choice gives exact results."""
    rows = vectors.where("vec_id is not null and vector is not null")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    points = np.zeros((len(chosen), width))
    for i, row in enumerate(chosen):
        points[i, : len(row.vector)] = row.vector

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1), width).astype(np.float64)
            far = np.stack([np.sqrt(((own - p) ** 2).sum(axis=1)) for p in points], axis=1)
            ends = pa.array(np.arange(len(own) + 1, dtype=np.int32) * len(points))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(far.ravel()))],
                ["vec_id", "vector", "distances"])

    table = rows.select(F.col("vec_id").cast("long"), "vector").mapInArrow(
        measure, "vec_id bigint, vector array<bigint>, distances array<double>")
    return written(table, "pivot-table"), width


class _Best:
    """The best k candidates so far of each query in a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray, k: int):
        self.ids, self.vectors, self.distances, self.k = ids, vectors, distances, k
        self.norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.score = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        for a in range(0, len(self.ids), _QUERIES):
            part = slice(a, a + _QUERIES)
            far = np.zeros((len(self.ids[part]), len(ids)))
            for p in range(distances.shape[1]):
                np.maximum(far, np.abs(self.distances[part, p, None] - distances[:, p]), out=far)
            sums = self.norms[part, None] + norms
            bound = (sums - far**2) / 2 + 1e-9 * sums + 1e-6  # room for rounding
            order = np.argsort(-bound.max(axis=0), kind="stable")
            for s in range(0, len(order), _STEP):
                reach = bound[:, order[s:]] >= self.score[part, -1:]
                if not reach.any():
                    break
                now = order[s : s + _STEP]
                queries = a + np.flatnonzero(reach[:, :_STEP].any(axis=1))
                if len(queries):
                    self._take(queries, ids[now], vectors[now])

    def _take(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        score = self.vectors[queries] @ vectors.T
        score = np.where(self.ids[queries, None] == ids, -np.inf, score)
        better = (score >= self.score[queries, -1:]).any(axis=1)
        queries, score = queries[better], score[better]
        every = np.concatenate([self.score[queries], score], axis=1)
        found = np.concatenate([self.found[queries], np.broadcast_to(ids, score.shape)], axis=1)
        first = np.lexsort((found, -every), axis=1)[:, : self.k]
        self.score[queries] = np.take_along_axis(every, first, axis=1)
        self.found[queries] = np.take_along_axis(found, first, axis=1)


def nearest(table: DataFrame, width: int, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query row of a pivot table with
    any other row: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Products are exact while they stay below 2**53.
    """
    queries = table.where(is_query).dropDuplicates(["vec_id", "vector"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    parts = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == block).collect()
        held = [(r.vec_id, r.vector, r.distances) for r in rows]
        shared = table.sparkSession.sparkContext.broadcast(held)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            if not shared.value:
                return
            ids, vectors, distances = zip(*shared.value, strict=True)
            best = _Best(np.array(ids), _matrix(pa.array(vectors, pa.list_(pa.int64())), width).astype(float),
                         np.array(distances), k)
            for batch in batches:
                for a in range(0, len(batch), _CANDIDATES):
                    part = batch.slice(a, _CANDIDATES)
                    lists = part.column(2)
                    best.search(part.column(0).to_numpy(), _matrix(part.column(1), width).astype(float),
                                _matrix(lists, best.distances.shape[1]))
            query, place = np.nonzero(best.score > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(best.ids[query]), pa.array(best.found[query, place]),
                 pa.array(best.score[query, place].astype(np.int64))], ["query", "query_id", "vec_id", "score"])

        hits = table.mapInArrow(search, "query bigint, query_id bigint, vec_id bigint, score bigint")
        parts.append(written(hits.withColumn("block", F.lit(block)), "pivot-search"))
        shared.destroy()
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
