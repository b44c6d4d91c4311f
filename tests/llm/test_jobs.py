"""Every document job over a small data folder, against plain versions of what it returns."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
import xxhash

from coursecast.llm import jobs

BLANK = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts and credentials: fresh ones, shared passages, copies and odd cases."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzéß", k=draw.randint(2, 9))) for _ in range(400)]
    fresh = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(50)]
    passage = " ".join(draw.choices(words, k=90))
    shared = [f"{t[:40]} {passage[draw.randint(0, 60):]}\n{t[40:]}" for t in fresh[:15]]
    near = [f"{t} {draw.choice(words)}" for t in fresh[:20]]
    hidden = ['é API_KEY = "abcdef0123456789abcdef" and AKIA' + "MADEUPVALUE12345", "Token: short deadbeefdeadbeef",
              "PASSWD='0123456789abcdef0123' secret=tiny AKIASHORT"]
    return [*fresh, *shared, *near, *hidden, fresh[0], fresh[0].upper(), None, None, "", " \t\n", "one two", "word " * 900]


@pytest.fixture(scope="module")
def items(texts) -> list[tuple[int, str | None]]:
    cut = [" ".join(PLAIN.findall(t)[3:18]).replace("a", "A") for t in texts[:30:3]]
    return list(enumerate([*cut, "One, two", None, "..", cut[0]]))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts, items) -> str:
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, None, ["a", "b", "c", None][i % 7 % 4]) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _by_id(rows) -> dict:
    found = {r.doc_id: r for r in rows.collect()}
    assert len(found) == rows.count()
    return found


def _repeated(sequences: list, length: int) -> list[list[bool]]:
    """Which places a window covers that starts at least twice."""
    starts = Counter(s[i:i + length] for s in sequences for i in range(len(s) - length + 1))
    marks = []
    for s in sequences:
        own = [False] * len(s)
        for i in range(len(s) - length + 1):
            if starts[s[i:i + length]] > 1:
                own[i:i + length] = [True] * length
        marks.append(own)
    return marks


def test_repeated_strings(spark, folder, texts):
    found, data = _by_id(jobs.remove_repeated_strings(spark, folder)), [(t or "").encode() for t in texts]
    marks = _repeated(data, 400)
    assert any(0 < sum(m) < len(m) for m in marks)
    for i, (d, gone) in enumerate(zip(data, marks, strict=True)):
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        assert tuple(found[i])[1:5] == (len(d), sum(gone), spans, sha256(kept).hexdigest())


def test_repeated_passages(spark, folder, texts):
    found, data = _by_id(jobs.remove_repeated_passages(spark, folder)), [tuple(BLANK.findall(t or "")) for t in texts]
    for i, (d, gone) in enumerate(zip(data, _repeated(data, 35), strict=True)):
        kept = " ".join(w for w, g in zip(d, gone, strict=True) if not g).encode()
        assert tuple(found[i])[1:4] == (len(d), sum(gone), sha256(kept).hexdigest())


def test_shards(spark, folder, texts):
    found = _by_id(jobs.shard_documents(spark, folder))
    loads = Counter()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        assert (found[i]["size"], found[i].text_crc32, found[i].law) == (len(data) + 1, zlib.crc32(data), "bytes")
        loads[found[i].shard] += found[i]["size"]
    assert set(loads) <= set(range(8))
    assert max(loads.values()) - min(loads.values()) <= max(r["size"] for r in found.values())
    for shard in loads:
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_secrets(spark, folder, texts):
    name, value = r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|" \
        r"[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])", r"([A-Za-z0-9+/_.=-]+)"
    kinds = [("assign", name + r"""["']? *[:=] *["']?""" + value, 12), ("access", "(AKIA[A-Z0-9]+)", 18),
             ("hex", "([0-9a-f]+)", 16)]
    found, total = _by_id(jobs.find_secrets(spark, folder)), Counter()
    for i, t in enumerate(texts):
        spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, least) in enumerate(kinds)
                       for m in re.finditer(pattern, t or "") if len(m[1]) >= least)
        counts = Counter(s[3] for s in spans)
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        assert tuple(found[i])[1:5] == (*[counts[k[0]] for k in kinds], sha256(",".join(listed).encode()).hexdigest())
        assert set(listed) <= set(found[i].spans.split(","))
        total += counts
    assert min(total[k[0]] for k in kinds) > 0


def test_benchmark_leaks(spark, folder, texts, items):
    windows = [(item, w[a:a + 10]) for item, t in items for w in [PLAIN.findall((t or "").translate(CAPITALS))]
               for a in range(max(1, len(w) - 9)) if w]
    found = _by_id(jobs.find_benchmark_leaks(spark, folder))
    for i, t in enumerate(texts):
        words, hit, ids = PLAIN.findall((t or "").translate(CAPITALS)), set(), set()
        for item, window in windows:
            for a in range(len(words) - len(window) + 1):
                if words[a:a + len(window)] == window:
                    hit |= set(range(a, a + len(window)))
                    ids.add(item)
        digest = sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert tuple(found[i])[1:6] == (len(words), len(hit), len(ids), digest, bool(hit))
    assert sum(r.contaminated for r in found.values()) > 10


def test_near_duplicate_groups(spark, folder, texts):
    prints = []
    for t in texts:
        words = BLANK.findall((t or "").translate(CAPITALS))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[a:a + 3]), 42) for a in range(max(1, len(words) - 2)) if words]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group, changed = list(range(len(texts))), True
    while changed:
        new = [min(g for p, g in zip(prints, group, strict=True) if (own ^ p).bit_count() <= 3) for own in prints]
        changed, group = new != group, new
    found = _by_id(jobs.group_near_duplicates(spark, folder))
    assert [tuple(found[i])[1:] for i in range(len(texts))] == [
        (f"{p:016x}", g) for p, g in zip(prints, group, strict=True)]
    assert len(set(group)) < len(texts) - 5


def test_mix(spark, folder, texts):
    found = _by_id(jobs.mix_sources(spark, folder))
    sizes, taken, targets = Counter(), Counter(), {}
    for i, t in enumerate(texts):
        row = found[i]
        assert row["size"] == len(BLANK.findall(t or "")) and 0 <= row.taken <= 2 * row["size"]
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert {r.source: r.source_size for r in found.values()} == dict(sizes)
    # Weights 5, 2, 1, 5; whoever would exceed twice its size stops there and the rest share anew.
    weights, rest, expected = dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True)), 1.5 * sum(sizes.values()), {}
    while weights:
        share = {s: rest * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in share if share[s] > 2 * sizes[s]] or list(share)
        expected |= {s: min(share[s], 2 * sizes[s]) for s in full}
        rest -= sum(expected[s] for s in full)
        weights = {s: w for s, w in weights.items() if s not in full}
    assert targets == pytest.approx(expected)
    assert taken == pytest.approx(expected, abs=0.5)
