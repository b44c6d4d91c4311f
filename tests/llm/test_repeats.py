"""Repeat removal against counting every window, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from coursecast.llm import parsed_repeats, recurring_passages


def _kept(sequences: list, length: int) -> list[list[bool]]:
    windows = Counter(s[i:i + length] for s in sequences for i in range(len(s) - length + 1))
    marks = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if windows[s[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        marks.append([not g for g in gone])
    return marks


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["ab", "cd", "é", "fgh", "i", "ß-ü", "X"]
    fresh = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=40))
    cut = [f"{t[:30]} {passage[draw.randint(0, 20):]}\n{t[30:]}" for t in fresh[:25]]
    return [*fresh, *cut, *fresh[:5], None, "", " \t\n", "ab " * 500, "ab " * 499, "x"]


def test_repeated_strings_match_counting(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in parsed_repeats.without_repeats(docs, length=30).collect()}
    data = [(t or "").encode() for t in texts]
    for i, (d, keep) in enumerate(zip(data, _kept(data, 30), strict=True)):
        assert bytes(rows[i].kept) == bytes(b for b, k in zip(d, keep, strict=True) if k)
        assert rows[i].n_bytes == len(d)
        runs = [(r.first, r.end) for r in rows[i].removed]
        assert sum(b - a for a, b in runs) == keep.count(False)
        assert all(b < c for (_, b), (c, _) in zip(runs, runs[1:], strict=False))


def test_repeated_passages_match_counting(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in recurring_passages.without_repeats(docs, length=9).collect()}
    data = [tuple((t or "").encode().split()) for t in texts]
    for i, (d, keep) in enumerate(zip(data, _kept(data, 9), strict=True)):
        assert bytes(rows[i].kept) == b" ".join(w for w, k in zip(d, keep, strict=True) if k)
        assert (rows[i].n_words, rows[i].n_removed) == (len(d), keep.count(False))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert parsed_repeats.without_repeats(none).count() == 0
    assert recurring_passages.without_repeats(none).count() == 0
