"""Removal of long repeated byte strings by prefix-free parsing.

Triggers, places where a rolling hash is least among the bytes ahead, cut the
text into phrases at the same places wherever the same text stands.  A long
string is then the tail of one phrase followed by the parse from the next trigger,
so the strings of a collection are ordered by two small tables: the dictionary of
distinct phrases with their context, and the parse suffixes that follow a trigger.

A phrase whose whole context recurs settles all strings that begin in it at once.
Only where the text after a trigger recurs within another context, at the edges of
repeated passages, are single strings compared.  Both tables are sorted by 64-bit
hashes, not alphabetically: equal entries are neighbours in either order.

Null and empty texts are kept as empty.  Repeated rows repeat each other.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coursecast.llm.recurrence import (ELSEWHERE, VARIED, Keys, Pack, anchors, covered, opened,
                                       packed, recurring, sliced)
from coursecast.llm.text_arrays import BYTE_CODES, Hasher, mixed_bits

_GRAM = 16


class _Parse:
    """Phrases of a pack: the strings [first, last] that share a trigger."""

    def __init__(self, pack: Pack, length: int):
        self.length, self.ahead = length, (3 * length) // 5
        gram = min(_GRAM, length - self.ahead + 1)
        self.hasher = Hasher(BYTE_CODES[pack.data])
        starts, trigger = anchors(self.hasher.windows(gram), pack.offsets, length, self.ahead)
        turn = np.flatnonzero(np.diff(trigger, prepend=-1))
        self.first, self.trigger = starts[turn], trigger[turn]
        self.last = starts[np.append(turn[1:], len(starts)) - 1] if len(starts) else starts

    def phrases(self) -> Keys:
        """For each phrase, the text that follows its trigger in all its strings,
        and the whole context its strings cover."""
        after = self.hasher.stretch(self.trigger, self.trigger + self.length - self.ahead + 1)
        context = self.hasher.stretch(self.first, self.last + self.length)
        size = (self.last - self.first).astype(np.uint64)
        return Keys.of(after, mixed_bits(context + size))

    def single_strings(self, answers: list | None) -> tuple[np.ndarray, np.ndarray]:
        """Which phrases recur as a whole, and the starts of the strings that have
        to be compared one by one."""
        known = self.phrases().answered(answers)
        edge = (known & VARIED) > 0
        size = (self.last - self.first + 1)[edge]
        starts = np.repeat(self.first[edge], size) + np.arange(size.sum()) - np.repeat(
            np.cumsum(size) - size, size)
        return (known & ELSEWHERE) > 0, starts

    def strings(self, starts: np.ndarray) -> Keys:
        return Keys.of(self.hasher.stretch(starts, starts + self.length))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (ranges of bytes) and ``kept`` (the
    other bytes) of every document.

    Removes each byte of a string of ``length`` bytes (at least 8) that starts
    anywhere else in the collection too, in the same document or another.
    """

    def edges(pack: Pack, more: dict) -> Keys:
        parse = _Parse(pack, length)
        return parse.strings(parse.single_strings(more["phrases"])[1])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, more in opened(batch):
                parse = _Parse(pack, length)
                whole, starts = parse.single_strings(more["phrases"])
                again = starts[parse.strings(starts).answered(more["strings"]) > 0]
                gone = covered(len(pack.data), np.concatenate([parse.first[whole], again]),
                               np.concatenate([parse.last[whole], again]) + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pack.ids, pa.int64()), pa.array(np.diff(pack.offsets)),
                     _ranges(gone, pack.offsets), sliced(pack.data, ~gone, pack.offsets)],
                    ["doc_id", "n_bytes", "removed", "kept"])

    packs = recurring(packed(docs), lambda pack, _: _Parse(pack, length).phrases(), 2, "phrases")
    return recurring(packs, edges, 1, "strings").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, removed array<struct<first:bigint,end:bigint>>, kept binary")


def _ranges(gone: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of removed bytes in every document, counted from its beginning."""
    before = np.concatenate([[False], gone[:-1]])
    after = np.concatenate([gone[1:], [False]])
    inner = offsets[offsets < len(gone)]
    before[inner] = False
    after[offsets[offsets > 0] - 1] = False
    first, end = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
    doc = np.searchsorted(offsets, first, side="right") - 1
    ranges = pa.StructArray.from_arrays(
        [pa.array(first - offsets[doc]), pa.array(end - offsets[doc])], ["first", "end"])
    return pa.ListArray.from_arrays(np.searchsorted(first, offsets).astype(np.int32), ranges)
