"""Removal of passages of words that recur anywhere in a collection.

Every passage has a leading phrase: of the short phrases in it, the one with the
least hash.  Two equal passages have the same one, so only passages whose leading
phrase recurs in the collection can recur.  Recurring phrases are confirmed first,
a small table; then only the passages they lead are compared.  Both steps compare
64-bit hashes across all documents at once, so the work grows with the collection
and not with its square, as it would if every document were searched for every phrase.

Words are separated by ASCII white space and compared as they are.  Null and empty
texts have none.  Repeated rows repeat each other.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coursecast.llm.recurrence import Keys, Pack, anchors, covered, opened, packed, recurring, sliced
from coursecast.llm.text_arrays import WHITE_SPACE, Hasher, word_codes, words


class _Words:
    """The words of a pack and the leading phrase of each passage."""

    def __init__(self, pack: Pack, length: int):
        self.length, self.phrase = length, max(1, length // 3)
        self.begin, self.end, self.first = words(pack.data, pack.offsets, ~WHITE_SPACE)
        self.hasher = Hasher(word_codes(pack.data, self.begin, self.end))
        self.starts, self.lead = anchors(self.hasher.windows(self.phrase), self.first, length,
                                         length - self.phrase + 1)
        self.places, self.leader = np.unique(self.lead, return_inverse=True)

    def phrases(self) -> Keys:
        return Keys.of(self.hasher.stretch(self.places, self.places + self.phrase))

    def passages(self, answers: list | None) -> tuple[np.ndarray, Keys]:
        """Starts of the passages led by a confirmed phrase, and their keys."""
        starts = self.starts[(self.phrases().answered(answers) > 0)[self.leader]]
        return starts, Keys.of(self.hasher.stretch(starts, starts + self.length))


def without_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words, joined
    by a space, as UTF-8) of every document.

    Removes each word of a passage of ``length`` words that starts anywhere else
    in the collection too, in the same document or another.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, more in opened(batch):
                own = _Words(pack, length)
                starts, keys = own.passages(more["phrases"])
                again = starts[keys.answered(more["passages"]) > 0]
                gone = covered(len(own.begin), again, again + length)
                count = np.concatenate([[0], np.cumsum(gone)])[own.first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pack.ids, pa.int64()), pa.array(np.diff(own.first)),
                     pa.array(np.diff(count)), _joined(pack, own, ~gone)],
                    ["doc_id", "n_words", "n_removed", "kept"])

    confirmed = recurring(packed(docs), lambda pack, _: _Words(pack, length).phrases(), 1, "phrases")
    passages = recurring(confirmed, lambda pack, more: _Words(pack, length).passages(more["phrases"])[1],
                         1, "passages")
    return passages.mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")


def _joined(pack: Pack, own: _Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every document, joined by a space."""
    begin, end = own.begin[kept], own.end[kept]
    doc = np.searchsorted(pack.offsets, begin, side="right") - 1
    spaced = end[:-1][doc[1:] == doc[:-1]]  # the byte after a word that another one follows
    text = pack.data.copy()
    text[spaced] = 0x20
    held = covered(len(text), begin, end)
    held[spaced] = True
    return sliced(text, held, pack.offsets)
