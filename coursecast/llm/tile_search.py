"""Nearest vectors by a block matrix join.

Queries and vectors are packed into blocks.  Every block of queries meets every
block of vectors in one tile, a matrix product of the vectors rounded to 8-bit
integers.  What rounding cut off is known for each vector, so the product gives a
lower and an upper bound of every distance.  Pairs whose lower bound is beyond the
k-th best upper bound are out; the rest is computed again from the original
vectors.  Heaps keep each query's k best over all tiles of a task, and their
contents are merged at the end.  The result is exact.

The join deals vectors to groups of bounded size and sends the queries to each, so
neither side is ever whole in one task or in the driver.

Null vectors, those of zeros only, and those with a null, NaN or infinite component
take no part, nor do rows without an id.  A shorter vector counts as filled up with
zeros.  Equally near vectors come by ascending id.  Only a query's own row is left
out of its results; rows that repeat its id or vector are not.  Repeated query rows
each get their k nearest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.llm.vectors import finite, matrix
from coursecast.llm.written import with_bounded_batches, written

#: Rows of a tile and of a group of vector blocks.
QUERIES, VECTORS, GROUP = 256, 4096, 1 << 17
_PAIRS = 1 << 17
_BLOCK = "block bigint, width int, row binary, id binary, vector binary, code binary, step binary, rest binary"
_NAMES = [part.split()[0] for part in _BLOCK.split(", ")]


@dataclass
class Block:
    """Some vectors with their 8-bit codes: vector = step * code + what is cut off,
    which is ``rest`` long."""

    row: np.ndarray
    id: np.ndarray
    vector: np.ndarray
    code: np.ndarray
    step: np.ndarray
    rest: np.ndarray

    @staticmethod
    def of(row: np.ndarray, ids: np.ndarray, vector: np.ndarray) -> Block:
        step = np.maximum(np.abs(vector).max(axis=1) / 127, np.finfo(float).tiny)
        code = np.rint(vector / step[:, None]).astype(np.int8)
        rest = np.sqrt(((vector - code * step[:, None]) ** 2).sum(axis=1))
        return Block(row, ids, vector, code, step, rest)

    def stored(self) -> list:
        return [int(self.row[0]), self.vector.shape[1], *(
            np.ascontiguousarray(getattr(self, n)).tobytes() for n in _NAMES[2:])]

    @staticmethod
    def read(record: dict) -> Block:
        flat = {n: np.frombuffer(record[n], np.int8 if n == "code" else np.int64 if n in ("row", "id") else float)
                for n in _NAMES[2:]}
        n = len(flat["row"])
        return Block(**{k: v.reshape(n, -1) if k in ("vector", "code") else v for k, v in flat.items()})

    def widened(self, width: int) -> Block:
        more = ((0, 0), (0, width - self.vector.shape[1]))
        return self if not more[1][1] else Block(
            self.row, self.id, np.pad(self.vector, more), np.pad(self.code, more), self.step, self.rest)

    def bounds(self, other: Block) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all squared distances between two blocks."""
        exact = np.float32 if self.code.shape[1] * 127**2 < 2**24 else np.float64
        product = (self.code.astype(exact) @ other.code.astype(exact).T).astype(float)
        product *= self.step[:, None] * other.step
        own, others = np.linalg.norm(self.vector, axis=1), np.linalg.norm(other.vector, axis=1)
        # <a, b> = <a - r, b - s> + <a - r, s> + <r, b> for what is cut off, r and s.
        off = (own + self.rest)[:, None] * other.rest + self.rest[:, None] * others
        sums = own[:, None] ** 2 + others**2
        off += 1e-12 * sums  # room for rounding
        return sums - 2 * (product + off), sums - 2 * (product - off)


def _without_spare_copies(ids: np.ndarray, vector: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among a query's k nearest: of equal vectors, the k + 1 with
    the smallest ids, as one may be the query itself."""
    whole = np.ascontiguousarray(vector + 0.0).view(np.dtype((np.void, vector.shape[1] * 8))).ravel()
    _, kind = np.unique(whole, return_inverse=True)
    order = np.lexsort((ids, kind))
    first = np.searchsorted(kind[order], kind[order])
    return np.sort(order[np.arange(len(order)) - first <= k])


def _packed(rows: DataFrame, size: int, copies: int | None = None) -> DataFrame:
    """Blocks of ``size`` rows; ``copies`` drops equal vectors that rank beyond it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        waiting = 0

        def blocks(every: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, waiting
            table = pa.Table.from_batches(held).combine_chunks()
            end = len(table) if every else len(table) - len(table) % size
            for a in range(0, end, size):
                row, ids, lists = (c.combine_chunks() for c in table.slice(a, min(size, end - a)).columns)
                row, ids, vector = row.to_numpy(), ids.to_numpy(), matrix(lists)
                kept = slice(None) if copies is None else _without_spare_copies(ids, vector, copies)
                values = Block.of(row[kept], ids[kept], vector[kept]).stored()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(values, [pa.int64(), pa.int32(), *[pa.binary()] * 6],
                                                      strict=True)], _NAMES)
            held, waiting = table.slice(end).to_batches(), len(table) - end

        for batch in batches:
            held.append(batch)
            waiting += len(batch)
            if waiting >= size:
                yield from blocks(every=False)
        if waiting:
            yield from blocks(every=True)

    return rows.select("row", "vec_id", "vector").mapInArrow(pack, _BLOCK)


class _Heaps:
    """The k nearest vectors so far for each query of a block."""

    def __init__(self, queries: Block, k: int):
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.row]
        self.reach = np.full(len(queries.row), np.inf)

    def meet(self, vectors: Block) -> None:
        width = max(self.queries.vector.shape[1], vectors.vector.shape[1])
        queries, vectors = self.queries.widened(width), vectors.widened(width)
        low, high = queries.bounds(vectors)
        own = queries.row[:, None] == vectors.row
        high[own], low[own] = np.inf, np.inf
        if high.shape[1] > self.k:
            best = np.partition(high, self.k - 1, axis=1)[:, self.k - 1]
        else:
            best = np.full(len(high), np.inf)
        reach = np.minimum(best, self.reach)[:, None] * (1 + 1e-9)
        query, vector = np.nonzero(~(low > reach) & ~own)  # a bound that overflows rules nothing out
        for a in range(0, len(query), _PAIRS):
            q, v = query[a : a + _PAIRS], vector[a : a + _PAIRS]
            distance = np.sqrt(((queries.vector[q] - vectors.vector[v]) ** 2).sum(axis=1))
            for i, d, n in zip(q.tolist(), (-distance).tolist(), (-vectors.id[v]).tolist(), strict=True):
                heap = self.heaps[i]
                if len(heap) < self.k:
                    heapq.heappush(heap, (d, n))
                elif (d, n) > heap[0]:
                    heapq.heapreplace(heap, (d, n))
        self.reach = np.array([h[0][0] ** 2 if len(h) == self.k else np.inf for h in self.heaps])

    def found(self) -> pa.RecordBatch:
        rows = [(self.queries.row[i], self.queries.id[i], -n, -d)
                for i, heap in enumerate(self.heaps) for d, n in heap]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                          ["query", "query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` vectors nearest to every query row by Euclidean distance:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the distance).

    ``vectors`` has ``vec_id`` and ``vector``; ``is_query`` tells which rows are queries.
    """
    used = with_bounded_batches(vectors).select(
        F.col("vec_id").cast("long"), finite("vector").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = written(used.where(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0))
                   .withColumn("row", F.monotonically_increasing_id()), "search-vectors")
    groups = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // GROUP))
    blocks = _packed(rows, VECTORS, copies=k).withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)))
    queries = (_packed(rows.where("asks"), QUERIES)
               .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>"))))
    tiles = queries.select("group", F.struct(*_NAMES).alias("queries")).join(
        blocks.select("group", F.struct(*_NAMES).alias("vectors")).hint("merge"), "group")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block of queries meets all blocks of its group in a row.
        now, heaps = None, None
        for batch in batches:
            for i in range(len(batch)):
                asked, met = batch.column(0)[i], batch.column(1)[i]
                if asked["block"].as_py() != now:
                    if heaps:
                        yield heaps.found()
                    now, heaps = asked["block"].as_py(), _Heaps(Block.read(asked.as_py()), k)
                heaps.meet(Block.read(met.as_py()))
        if heaps:
            yield heaps.found()

    hits = tiles.select("queries", "vectors").mapInArrow(
        search, "query bigint, query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
