"""Finding out which keys recur anywhere in a collection.

Documents are stored once in compressed packs of bounded size, which stay the
unit of all later passes.  A pack asks about its distinct keys, sorted and cut
into buckets by their leading bits; each bucket compares the keys of all packs
and answers with one byte per key.  A key that very many documents share is sent
once per pack, so no bucket receives it once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.text_arrays import pieces, text_bytes
from coursecast.llm.written import with_bounded_batches, written

PACK_BYTES = 2_000_000
#: Text bytes per bucket of keys.
BUCKET_BYTES = 16_000_000
#: Answers: the key occurs in another pack; its first half occurs with another second half.
ELSEWHERE, VARIED = 1, 2


@dataclass
class Pack:
    """A bounded group of documents: ids, UTF-8 bytes and document boundaries."""

    number: int
    ids: list
    data: np.ndarray
    offsets: np.ndarray


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents, stored as packs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in pieces(offsets, PACK_BYTES):
                text = pa.compress(data[offsets[a] : offsets[b]].tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({
                    "pack": pa.array([number]), "ids": pa.array([batch.column(0)[a:b].to_pylist()]),
                    "offsets": pa.array([offsets[a : b + 1] - offsets[a]]),
                    "data": pa.array([text])})
                number += 1

    return written(with_bounded_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "pack bigint, ids array<bigint>, offsets array<bigint>, data binary"), "packs")


def opened(batch: pa.RecordBatch) -> Iterator[tuple[Pack, dict]]:
    """Each pack of a batch with its other columns."""
    for row in batch.to_pylist():
        offsets = np.array(row.pop("offsets"), np.int64)
        raw = pa.decompress(row.pop("data"), int(offsets[-1]), "zstd", asbytes=True)
        yield Pack(row.pop("pack"), row.pop("ids"), np.frombuffer(raw, np.uint8), offsets), row


@dataclass
class Keys:
    """The distinct keys of a pack in order, and where each row of the input went.

    Keys are one or two 64-bit numbers (columns)."""

    distinct: np.ndarray
    where: np.ndarray
    repeated: np.ndarray  # per row: the key occurs again in this pack

    @staticmethod
    def of(*columns: np.ndarray) -> Keys:
        rows = np.stack(columns, axis=1)
        order = np.lexsort(rows.T[::-1]) if len(columns) > 1 else np.argsort(columns[0])
        rows = rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
        where = np.empty(len(rows), np.int64)
        where[order] = np.cumsum(new) - 1
        return Keys(rows[new], where, np.bincount(where)[where] > 1 if len(where) else new)

    def answered(self, answers: list | None) -> np.ndarray:
        """The answer to each row's key, from the answers of all buckets."""
        flags = np.frombuffer(b"".join(a["flags"] for a in answers or ()), np.uint8)
        return flags[self.where] | (self.repeated * np.uint8(ELSEWHERE))


def _compared(width: int, rows: pa.Table) -> pa.Table:
    """Answers to all keys of one bucket."""
    blobs = [b.as_py() for b in rows["keys"]]
    keys = np.frombuffer(b"".join(blobs), np.uint64).reshape(-1, width)
    order = np.lexsort(keys.T[::-1]) if width > 1 else np.argsort(keys[:, 0])
    keys = keys[order]
    first = keys[1:, 0] == keys[:-1, 0]
    equal = first & (keys[1:, -1] == keys[:-1, -1])
    again = np.zeros(len(keys), bool)
    again[1:] |= equal
    again[:-1] |= equal
    starts = np.flatnonzero(np.concatenate([[True], ~first]))
    varied = np.logical_or.reduceat(np.concatenate([[False], first & ~equal]), starts)
    flags = np.empty(len(keys), np.uint8)
    flags[order] = again * ELSEWHERE + np.repeat(varied, np.diff([*starts, len(keys)])) * VARIED
    ends = np.cumsum([len(b) // (8 * width) for b in blobs])
    return pa.table({"pack": rows["pack"], "bucket": rows["bucket"],
                     "flags": pa.array([f.tobytes() for f in np.split(flags, ends[:-1])], pa.binary())})


def recurring(packs: DataFrame, keys_of: Callable[[Pack, dict], Keys], width: int, answer: str) -> DataFrame:
    """``packs`` with a column ``answer``: what other packs know of this one's keys.

    ``keys_of`` gives a pack's keys from the pack and its other columns.
    """
    size = packs.agg(F.sum(F.element_at("offsets", -1))).first()[0] or 0
    bits = max(3, int(size // BUCKET_BYTES).bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, more in opened(batch):
                keys = keys_of(pack, more).distinct
                bucket = (keys[:, 0] >> np.uint64(64 - bits)).astype(np.int64)
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                parts = np.split(keys, starts[1:]) if len(keys) else []
                yield pa.RecordBatch.from_pydict({
                    "pack": pa.array(np.full(len(parts), pack.number)), "bucket": pa.array(bucket[starts]),
                    "keys": pa.array([p.tobytes() for p in parts], pa.binary())})

    answers = (
        packs.mapInArrow(ask, "pack bigint, bucket bigint, keys binary")
        .groupBy("bucket").applyInArrow(lambda rows: _compared(width, rows),
                                        "pack bigint, bucket bigint, flags binary")
        .groupBy("pack").agg(F.array_sort(F.collect_list(F.struct("bucket", "flags"))).alias(answer)))
    return packs.join(answers, "pack", "left")


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position that has as many."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchors(grams: np.ndarray, first: np.ndarray, length: int, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``length`` inside the documents that begin at
    ``first``, and each window's anchor: the position with the least gram hash
    among its first ``ahead``.  Equal windows have equal grams at their anchor."""
    room = np.maximum(np.diff(first) - length + 1, 0)
    starts = np.repeat(first[:-1], room) + np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room)
    if not len(starts):
        return starts, starts
    low = np.uint64(0xFFFFFFFF)
    keyed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    return starts, (least_ahead(keyed, ahead)[starts] & low).astype(np.int64)


def covered(size: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the ranges [first, end)."""
    turns = np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(turns[:-1]) > 0


def sliced(data: np.ndarray, kept: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The kept bytes of every document."""
    at = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1,
                                 [None, pa.py_buffer(at), pa.py_buffer(data[kept].tobytes())])
