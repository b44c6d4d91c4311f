"""Benchmark decontamination with suffix arrays of the training text.

Every task orders the word suffixes of its documents.  Each suffix of a
benchmark item is looked up there by binary search, one word deeper at a time,
which finds all places that repeat a window of the item word for word; matches
are then followed to their full length.  Suffixes that begin with words no item
contains cannot match and are left out before sorting.

Benchmark items are searched in blocks of bounded size.  The documents are stored
with the matches of one block before the next is searched, so a large benchmark
needs more passes, not more memory.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowered.
Null and empty texts have no words: as a document they stay clean, as an item
they match nothing.  Repeated rows are judged one by one, repeated items count
once by id.  Items without an id mark words like any other but are not listed.  Columns named like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from coursecast.llm.text_arrays import (LETTERS_AND_DIGITS, LOWERED, Hasher, pieces, text_bytes,
                                        word_codes, words)
from coursecast.llm.written import with_bounded_batches, written

WINDOW = 10
#: Bytes of benchmark text searched in one pass.
BLOCK_BYTES = 32_000_000
_PIECE = 1_000_000
_NO_ID = np.iinfo(np.int64).min

_MATCH = StructType([StructField(n, LongType()) for n in ("item_id", "start", "words")])
_RANGE = StructType([StructField(n, LongType()) for n in ("first", "end")])
RESULTS = [StructField("n_words", LongType()), StructField("matches", ArrayType(_MATCH)),
           StructField("hits", ArrayType(_RANGE))]
_ARROW_MATCHES = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "start", "words")]))
_ARROW_HITS = pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "end")]))


@dataclass
class Items:
    """Words of a block of benchmark items; one entry per suffix to look up."""

    codes: np.ndarray
    start: np.ndarray  # of the suffix
    depth: np.ndarray  # words that have to match
    end: np.ndarray  # of its item
    item: np.ndarray

    @staticmethod
    def of(ids: list[int], texts: list[str], window: int) -> Items:
        data, offsets = text_bytes(pa.array(texts, pa.large_string()))
        begin, end, first = words(data, offsets, LETTERS_AND_DIGITS)
        n = np.diff(first)
        suffixes = np.where(n > 0, np.maximum(n - window, 0) + 1, 0)
        owner = np.repeat(np.arange(len(ids)), suffixes)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
        return Items(word_codes(data, begin, end, LOWERED), first[owner] + at,
                     np.minimum(n, window)[owner], first[owner + 1], np.array(ids, np.int64)[owner])


def _bound(column: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray,
           after: bool) -> np.ndarray:
    """Binary search for every value within its own sorted range of ``column``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        there = column[np.minimum(middle, len(column) - 1)]
        right = open_ & ((there <= value) if after else (there < value))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def _places(text: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """All (suffix number, word position) where a suffix's window occurs."""
    none = np.zeros(0, np.int64)
    if not len(items.start):
        return none, none
    shown = int(min(3, items.depth.min()))
    if len(text) < shown:
        return none, none
    heads = np.unique(Hasher(items.codes).stretch(items.start, items.start + shown))
    here = Hasher(text).windows(shown)
    maybe = np.zeros(1 << 20, bool)
    maybe[heads >> np.uint64(44)] = True
    suffixes = np.flatnonzero(maybe[here >> np.uint64(44)])
    suffixes = suffixes[np.isin(here[suffixes], heads)]
    if not len(suffixes):
        return none, none
    depth = int(items.depth.max())
    padded = np.concatenate([text, np.zeros(depth, np.uint64)])
    suffixes = suffixes[np.lexsort([padded[suffixes + d] for d in range(depth - 1, -1, -1)])]
    low = np.zeros(len(items.start), np.int64)
    high = np.full(len(items.start), len(suffixes), np.int64)
    for d in range(depth):
        deep = np.flatnonzero((items.depth > d) & (low < high))
        column, wanted = padded[suffixes + d], items.codes[items.start[deep] + d]
        low[deep], high[deep] = (_bound(column, low[deep], high[deep], wanted, False),
                                 _bound(column, low[deep], high[deep], wanted, True))
    found = high - low
    which = np.repeat(np.arange(len(found)), found)
    at = np.repeat(low, found) + np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found)
    return which, suffixes[at]


def _matches(text: np.ndarray, first: np.ndarray, items: Items) -> tuple[np.ndarray, ...]:
    """Covered words, and the full matches as (item, position, length)."""
    which, at = _places(text, items)
    stop = first[np.searchsorted(first, at, side="right")] if len(at) else at
    inside = at + items.depth[which] <= stop
    which, at, stop = which[inside], at[inside], stop[inside]
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + items.depth[which], -1)
    # A match that goes on to the left is part of one that begins earlier.
    opens = first[np.searchsorted(first, at, side="right") - 1] if len(at) else at
    start = items.start[which]
    same_item = (start > 0) & (which > 0) & (items.item[which - 1] == items.item[which])
    inner = same_item & (at > opens) & (text[at - 1] == items.codes[start - 1])
    which, at, stop = which[~inner], at[~inner], stop[~inner]
    length = items.depth[which].copy()
    grows = np.arange(len(at))
    while len(grows):
        w, p, n = which[grows], at[grows], length[grows]
        room = (p + n < stop[grows]) & (items.start[w] + n < items.end[w])
        grows, w, p, n = grows[room], w[room], p[room], n[room]
        grows = grows[text[p + n] == items.codes[items.start[w] + n]]
        length[grows] += 1
    return np.cumsum(cover[:-1]) > 0, items.item[which], at, length


def _searched(texts: pa.Array, items: Items) -> tuple[np.ndarray, list, list]:
    data, offsets = text_bytes(texts)
    count = np.zeros(len(texts), np.int64)
    matches: list = [None] * len(texts)
    hits: list = [None] * len(texts)
    for a, b in pieces(offsets, _PIECE):
        part, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        begin, end, first = words(part, at, LETTERS_AND_DIGITS)
        count[a:b] = np.diff(first)
        covered, item, place, length = _matches(word_codes(part, begin, end, LOWERED), first, items)
        if not len(item):
            continue
        doc = np.searchsorted(first, place, side="right") - 1
        for d, i, p, n in zip(doc.tolist(), item.tolist(), (place - first[doc]).tolist(),
                              length.tolist(), strict=True):
            matches[a + d] = [*(matches[a + d] or []), (None if i == _NO_ID else i, p, n)]
        for d in np.unique(doc).tolist():
            own = np.concatenate([[0], covered[first[d] : first[d + 1]].view(np.int8), [0]])
            turns = np.flatnonzero(np.diff(own)).tolist()
            hits[a + d] = list(zip(turns[::2], turns[1::2], strict=True))
    return count, matches, hits


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Items]:
    """The benchmark in blocks of bounded size; one empty block if it has no text."""
    ids: list[int] = []
    texts: list[str] = []
    size = done = 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if size + len(row.text) > BLOCK_BYTES and ids:
            yield Items.of(ids, texts, window)
            ids, texts, size, done = [], [], 0, done + 1
        ids.append(_NO_ID if row.item_id is None else row.item_id)
        texts.append(row.text)
        size += len(row.text)
    if ids or not done:
        yield Items.of(ids, texts, window)


def _joined(old: pa.Array, new: list, kind: pa.DataType) -> pa.Array:
    """Each row's old list followed by its new one."""
    before = [[tuple(x.values()) for x in row or []] for row in old.to_pylist()]
    return pa.array([[*a, *(b or [])] for a, b in zip(before, new, strict=True)], kind)


def searched(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``n_words``,
    ``matches`` (longest verbatim matches with their item and place) and
    ``hits`` (ranges of words inside a benchmark window).

    ``benchmark`` has ``item_id`` (bigint) and ``text``.  An item with fewer
    words than ``window`` is one window of all its words.
    """
    names = [f.name for f in RESULTS]
    kept = [c for c in (keep or docs.columns) if c not in names]
    passed = with_bounded_batches(docs).select(*dict.fromkeys([*kept, text]))
    fields = passed.schema.fields
    for block, items in enumerate(_blocks(benchmark, window)):
        if block:  # a stage of its own for each block, so that only one is in memory
            passed = written(passed, "benchmark-blocks")
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                count, matches, hits = _searched(columns[text], shared.value)
                columns["n_words"] = pa.array(count)
                for name, new, kind in (("matches", matches, _ARROW_MATCHES), ("hits", hits, _ARROW_HITS)):
                    old = columns.get(name)
                    columns[name] = pa.array(new, kind) if old is None else _joined(old, new, kind)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        passed = passed.mapInArrow(search, StructType(fields + RESULTS))
    return passed.select(*kept, *names)


def judged(found: DataFrame) -> DataFrame:
    """``n_hit`` (words inside a benchmark window), ``items`` (ids with such
    windows) and ``contaminated`` for the result of :func:`searched`."""
    covered = F.aggregate(
        F.array_sort(F.coalesce("hits", F.array().cast(RESULTS[2].dataType))),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("to")),
        lambda s, r: F.struct(
            (s["words"] + F.greatest(r["end"] - F.greatest(r["first"], s["to"]), F.lit(0))).alias("words"),
            F.greatest(s["to"], r["end"]).alias("to")),
        lambda s: s["words"])
    items = F.array_compact(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return (found.withColumn("n_hit", covered)
            .withColumn("items", F.coalesce(items, F.array().cast("array<bigint>")))
            .withColumn("contaminated", F.col("n_hit") > 0))


def clean(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that repeat a benchmark window."""
    found = judged(searched(docs, benchmark, text=text))
    return found.where(~F.col("contaminated")).select(*docs.columns)
