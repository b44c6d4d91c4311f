"""Near-duplicate groups by SimHash and a self-join of binary tries.

A text's fingerprint has a bit set if more than half of its word shingles have
it set in their hash.  Fingerprints that differ in few bits are linked.

The distinct fingerprints form a binary trie.  The self-join walks pairs of its
nodes downwards, adds up the bits in which they differ and drops a pair as soon
as the budget is spent.  To spread the walk over tasks, the 64 bits are cut into
one part more than bits may differ: two fingerprints in reach of each other are
equal in one part at least, so each part in turn leads the bit order and every
subtree below it is joined on its own.  Subtrees with too many fingerprints for a
task are cut again in the same way.

Texts without words, null ones too, have fingerprint 0 and link like any other.
Equal fingerprints are one node, so copies add no work.  Repeated document ids
stand for one document.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.components import components
from coursecast.llm.written import with_bounded_batches, written

SEED = 42
#: Most fingerprints of one subtree joined in one task.
SUBTREE_ROWS = 200_000
#: Fingerprints per task.
TASK_ROWS = 500_000
_SHINGLES_AT_ONCE = 200_000
_PAIRS_AT_ONCE = 2_000_000
_LEAF_PAIRS = 32


def shingle_hashes(text: bytes | None, length: int) -> list[int]:
    """XXH64 of every run of ``length`` words, A-Z lowered, joined by a space; of
    all words if there are fewer."""
    words = (text or b"").lower().split()
    joined = b" ".join(words)
    if len(words) <= length:
        return [xxhash.xxh64_intdigest(joined, SEED)] if words else []
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    first = (end - size)[: len(words) - length + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(first, end[length - 1 :].tolist(), strict=True)]


def _majority(hashes: list[int], counts: list[int]) -> np.ndarray:
    """One fingerprint per run of ``counts`` hashes; 0 for an empty run."""
    n = np.array(counts)
    prints = np.zeros(len(n), np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ends = np.cumsum(n)
        some = np.flatnonzero(n)
        ones = np.stack([bits[e - c : e].sum(axis=0, dtype=np.int64)
                         for e, c in zip(ends[some].tolist(), n[some].tolist(), strict=True)])
        major = np.packbits(2 * ones > n[some, None], axis=1, bitorder="little")
        prints[some] = major.view("<u8")[:, 0]
    return prints


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits as a bigint) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, hashes, counts = [], [], []
            for value in batch.column(1):
                own = shingle_hashes(value.as_py(), shingle)
                hashes += own
                counts.append(len(own))
                if len(hashes) >= _SHINGLES_AT_ONCE:
                    found.append(_majority(hashes, counts))
                    hashes, counts = [], []
            found.append(_majority(hashes, counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(found).view(np.int64))], [key, "fingerprint"])

    rows = with_bounded_batches(docs).select(F.col(key), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(compute, f"`{key}` {rows.schema[0].dataType.simpleString()}, fingerprint bigint")


def _led_by_each_part(rows: DataFrame, parts: int) -> DataFrame:
    """Copies of the rows, each with another part of the free bits moved up behind
    the fixed ones.  Bits are fixed if all members of a subtree share them."""
    low = "shiftrightunsigned(-1L, fixed)"
    moved = (rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
             .withColumn("free", F.expr("64 - fixed"))
             .withColumn("shift", F.expr(f"int(part * free div {parts})"))
             .withColumn("more", F.expr(f"int((part + 1) * free div {parts}) - shift"))
             .withColumn("low", F.expr(f"bits & {low}")))
    turned = f"((shiftleft(low, shift) | shiftrightunsigned(low, free - shift)) & {low})"
    return moved.select(
        "node", F.expr(f"tree * {parts} + part + 1").alias("tree"),
        F.expr(f"(bits & ~{low}) | {turned}").alias("bits"), F.expr("fixed + more").alias("fixed"))


def _subtrees(nodes: DataFrame, distance: int) -> DataFrame:
    """Fingerprints by subtree (``tree``, ``lead``), none above ``SUBTREE_ROWS``."""
    lead = F.expr("shiftrightunsigned(bits, 64 - fixed)")
    rows = nodes.select("node", F.lit(0).cast("long").alias("tree"), F.col("fingerprint").alias("bits"),
                        F.lit(0).alias("fixed"))
    ready = None
    while True:
        rows = written(_led_by_each_part(rows, distance + 1).withColumn("lead", lead), "simhash-subtrees")
        large = rows.groupBy("tree", "lead").count().where(F.col("count") > SUBTREE_ROWS).drop("count")
        done = not large.take(1)
        small = rows if done else rows.join(large, ["tree", "lead"], "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        if done:
            return ready
        rows = rows.join(large, ["tree", "lead"], "left_semi").drop("lead")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index linked to each of ``n`` indices."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], least)
        np.minimum.at(after, root[b], least)
        while not np.array_equal(after, after[after]):
            after = after[after]
        if np.array_equal(after, root):
            return root
        root = after


def _pairs(a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index pairs between the ranges [a0, a1) and [b0, b1) of small nodes."""
    wide = b1 - b0
    n = (a1 - a0) * wide
    which = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
    return a0[which] + at // wide[which], b0[which] + at % wide[which]


def joined_tries(bits: np.ndarray, groups: np.ndarray, depth: int, distance: int) -> np.ndarray:
    """Link sorted fingerprints within each group; returns the group-wise roots.

    ``groups`` holds the bounds of subtrees whose members share ``depth`` bits.
    """
    root = np.arange(len(bits))
    size = np.diff(groups)
    first, last = groups[:-1][size > 1], groups[1:][size > 1]
    waiting = [(depth, first, last, first, last, np.zeros(len(first), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while waiting:
        depth, a0, a1, b0, b1, spent = waiting.pop()
        if len(a0) > _PAIRS_AT_ONCE:
            half = len(a0) // 2
            waiting += [(depth, *(x[s] for x in (a0, a1, b0, b1, spent)))
                        for s in (slice(None, half), slice(half, None))]
            continue
        leaf = (a1 - a0) * (b1 - b0) <= _LEAF_PAIRS if depth < 64 else np.ones(len(a0), bool)
        x, y = _pairs(a0[leaf], a1[leaf], b0[leaf], b1[leaf])
        near = (x < y) & (np.bitwise_count(bits[x] ^ bits[y]) <= distance)
        if near.any():
            root = _roots(len(bits), np.concatenate([np.arange(len(bits)), x[near]]),
                          np.concatenate([root, y[near]]))
        a0, a1, b0, b1, spent = (v[~leaf] for v in (a0, a1, b0, b1, spent))
        if not len(a0):
            continue
        if depth not in ones:
            set_ = (bits >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(set_, dtype=np.int64)])
        sums = ones[depth]
        am = a1 - (sums[a1] - sums[a0])
        bm = b1 - (sums[b1] - sums[b0])
        same = a0 == b0
        below = [(a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1)]
        below.append(tuple(v[~same] for v in (am, a1, b0, bm, spent + 1)))
        a0, a1, b0, b1, spent = (np.concatenate(v) for v in zip(*below, strict=True))
        open_ = (a0 < a1) & (b0 < b1) & (spent <= distance)
        waiting.append((depth + 1, *(v[open_] for v in (a0, a1, b0, b1, spent))))
    return root


def links(nodes: DataFrame, distance: int = 3) -> DataFrame:
    """Edges ``a``, ``b`` that connect all ``node`` values whose distinct
    ``fingerprint`` values differ in at most ``distance`` bits.  A group of near
    fingerprints is linked to one member, not pair by pair."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if len(b)]) else None
        if rows is None:
            return
        node, tree, bits, fixed = (rows[c].to_numpy() for c in ("node", "tree", "bits", "fixed"))
        for depth in np.unique(fixed).tolist():
            own = np.flatnonzero(fixed == depth)
            own = own[np.lexsort([bits[own].view(np.uint64), tree[own]])]
            sorted_bits, lead = bits[own].view(np.uint64), bits[own].view(np.uint64) >> np.uint64(64 - depth)
            turn = (np.diff(tree[own]) != 0) | (np.diff(lead) != 0)
            groups = np.concatenate([[0], np.flatnonzero(turn) + 1, [len(own)]])
            root = joined_tries(sorted_bits, groups, depth, distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[own[linked]]), pa.array(node[own[root[linked]]])], ["a", "b"])

    rows = written(_subtrees(nodes, distance), "simhash-join")
    tasks = max(1, -(-rows.count() // TASK_ROWS), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (rows.select("node", "tree", "bits", "fixed", "lead").repartition(tasks, "tree", "lead")
            .mapInArrow(join, "a bigint, b bigint"))


def firsts(docs: DataFrame, key: str, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The smallest ``key`` of each near-duplicate group.  Keys are of any type that
    has an order; fingerprints alone decide the groups, whatever keys repeat."""
    prints = fingerprints(docs, shingle, key)
    distinct = written(prints.groupBy("fingerprint").agg(F.min(key).alias(key))
                       .withColumn("node", F.col("fingerprint")), "simhash-distinct")
    found = components(links(distinct, distance))
    return (distinct.join(found, "node", "left")
            .groupBy(F.coalesce("component", "node").alias("group")).agg(F.min(key).alias(key)).select(key))


def grouped(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest document id
    that can be reached over links, for every document."""
    prints = written(fingerprints(docs, shingle), "simhash-prints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    found = components(links(distinct.where("node is not null"), distance))
    labels = distinct.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint")
