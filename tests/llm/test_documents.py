"""Document operators against plain versions of their definitions, on small
made-up rows with odd cases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from coursecast.llm import (components, curriculum, decontamination, jobs, language_id, secrets, simhash,
                            virtual_slots)

DOCS = "doc_id long, text string, lang string, source string"


def test_leaks_match_window_lookup(spark):
    draw = random.Random(1)
    item = [f"w{draw.randint(0, 300)}" for _ in range(30)]
    items = [(1, " ".join(item)), (2, "Short one"), (3, None), (4, "..."), (2, "Short one"),
             (None, "no id")]
    texts = ["x " + " ".join(item[3:20]).upper() + " y", " ".join(item[:9]), "a SHORT, one b short two", None, "",
             " ".join(item) + " | " + " ".join(item[5:]), "short", "one short", "has no id"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.judged(decontamination.searched(docs, bench)).collect()}
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        own, hit, ids = words.findall((text or "").lower()), set(), set()
        for item_id, t in items:
            w = words.findall((t or "").lower())
            n = min(10, len(w))
            for a in range(len(w) - n + 1 if w else 0):
                for b in range(len(own) - n + 1):
                    if own[b:b + n] == w[a:a + n]:
                        hit |= set(range(b, b + n))
                        ids.add(item_id)
        row = found[i]
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(own), len(hit), ids - {None})
    assert max(m.words for m in found[5].matches) == 30
    assert {r.doc_id for r in decontamination.clean(docs, bench).collect()} == {1, 3, 4, 6, 7}


def test_benchmark_in_several_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "c d")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "b c"), (8, "c d"), (9, "x")], "item_id long, text string")
    whole = decontamination.judged(decontamination.searched(docs, bench)).select("doc_id", "n_hit", "items")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 3)
    parts = decontamination.judged(decontamination.searched(docs, bench)).select("doc_id", "n_hit", "items")
    assert sorted((r[0], r[1], sorted(r[2])) for r in parts.collect()) == [(1, 3, [7, 8]), (2, 2, [8])]
    assert sorted((r[0], r[1], sorted(r[2])) for r in whole.collect()) == [(1, 3, [7, 8]), (2, 2, [8])]


@pytest.mark.parametrize("subtree", [200_000, 20])
def test_simhash_groups_match_all_pairs(spark, monkeypatch, subtree):
    monkeypatch.setattr(simhash, "SUBTREE_ROWS", subtree)
    draw = np.random.default_rng(3)
    prints = draw.integers(0, 2**64, 40, dtype=np.uint64)
    for _ in range(4):  # chains of near fingerprints
        flips = np.uint64(1) << draw.integers(0, 64, (len(prints), 3), dtype=np.uint64)
        prints = np.unique(np.concatenate([prints, prints ^ np.bitwise_xor.reduce(flips, axis=1)]))
    prints = prints[:400]
    nodes = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))],
                                  "node long, fingerprint long")
    found = dict(components.components(simhash.links(nodes, 3)).collect())
    root = list(range(len(prints)))
    changed = True
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    while changed:
        new = [min(root[j] for j in np.flatnonzero(row)) for row in near]
        changed, root = new != root, new
    assert [found.get(i, i) for i in range(len(prints))] == root


def test_fingerprints(spark):
    texts = ["One two THREE four", "a b", "", None, "É x y z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = dict(simhash.fingerprints(docs).collect())
    digest = xxhash.xxh64_intdigest
    both = digest("one two three", 42) & digest("two three four", 42)
    assert [rows[0] % 2**64, rows[1] % 2**64, rows[2], rows[3]] == [both, digest("a b", 42), 0, 0]
    assert rows[4] % 2**64 == digest("É x y", 42) & digest("x y z", 42)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (7, 7)], "a long, b long")
    found = dict(components.components(edges).collect())
    assert {found[i] for i in range(301)} == {0} and found[901] == 900


def test_mix_reaches_targets(spark):
    draw = random.Random(2)
    sizes = [(i, draw.choice(["a", "b", "b", "b", None]), draw.choice([0, 1, 5, 200])) for i in range(300)]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    mix = curriculum.mixed(docs, curriculum.cycled_weights(docs))
    rows, taken, target, total = mix.collect(), Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and all(0 <= t < 1 for t in r.due)
        taken[r.source] += r.taken
        total[r.source] += r.size
        target[r.source] = r.target
    assert len(rows) == 300 and sum(target.values()) == pytest.approx(1.5 * sum(total.values()))
    for source, words in taken.items():
        assert abs(words - target[source]) <= 0.5 and target[source] <= 2 * total[source] + 1e-6
    free = {s: target[s] / w for s, w in (("a", 5), ("b", 2), (None, 1)) if target[s] < 2 * total[s] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    times = [r.time for r in curriculum.training_stream(mix).collect()]
    assert times == sorted(times)


def test_slots_balance_and_rebalance_moves_little(spark, tmp_path):
    docs = spark.range(3000)
    records = docs.selectExpr("id as doc_id", "1 + id % 97 as size").withColumn(
        "virtual_slot", virtual_slots.slot_of("doc_id", 512))
    totals = virtual_slots.slot_totals(records, 512)
    first = virtual_slots.save_map(virtual_slots.edited_map(totals, 4), str(tmp_path), 0)
    second = virtual_slots.save_map(virtual_slots.edited_map(totals, 5, first), str(tmp_path), 1)
    for slot_map, shards in ((first, 4), (second, 5)):
        load, places = Counter(), defaultdict(list)
        for r in virtual_slots.numbered(records, totals, slot_map, ["doc_id"]).collect():
            load[r.shard] += r.size
            places[r.shard].append(r.position)
        assert set(load) == set(range(shards)) and max(load.values()) - min(load.values()) <= 97
        assert all(sorted(p) == list(range(len(p))) for p in places.values())
    before, after = dict(first.collect()), dict(second.collect())
    size = {r.virtual_slot: r.slot_bytes for r in totals.collect()}
    moved = sum(size[s] for s in after if before[s] != after[s])
    assert len(after) == 512 and moved <= 0.22 * sum(size.values())


def test_secrets_of_one_owner_are_live(spark):
    # All credentials here are made up for the test.
    copied, own = "AKIA" + "COPIEDEXAMPLE123", "AKIA" + "ONEOWNERSVALUE99"
    opaque = "Zk3_" * 7
    rows = [(1, f"é {copied} token = \"abcdefabcdefabcdef\"", None, "a"), (2, copied, None, "b"),
            (3, f"{own} {own}", None, "a"), (4, None, None, None), (5, f"id {opaque}", None, "c"),
            (6, "password: short secret: 0123456789abcdef", None, "b")]
    found = {r.doc_id: r for r in secrets.span_report(
        secrets.scanned(spark.createDataFrame(rows, DOCS))).collect()}
    assert found[1].spans == "access:2:22,assign:23:50,hex:32:50" and found[1].n_example == 1
    assert (found[3].n_access, found[3].n_live, found[4].spans) == (2, 2, "")
    assert found[5].spans == "opaque:3:31" and found[5].n_assign == 0
    assert found[6].spans == "assign:16:40,hex:24:40"


def test_template_values_are_examples(spark):
    # The credential is made up for the test.
    value = "AKIA" + "INEVERYTEMPLATE1"
    docs = spark.createDataFrame([(i, value, None, "a") for i in range(5)], DOCS)
    for least, live in ((6, 1), (5, 0)):
        for r in secrets.scanned(docs, example_repositories=least).collect():
            assert (r.n_live, r.n_example, [tuple(h) for h in r.held]) == (live, 1 - live, [(1, 5)])


def test_code_lengths_add_up_byte_by_byte():
    """Costs against a plain walk through the counts, also for bytes seen nowhere."""
    texts = {"a": "der Bär und der Wolf, der Bär " * 3, "b": "Le chat et la bête. " * 4}
    models, counts = [], {}
    for lang, text in texts.items():
        data = text.encode()
        grams, n = np.unique(language_id._grams(np.frombuffer(data, np.uint8), np.array([0, len(data)])),
                             return_counts=True)
        models.append(np.concatenate([grams, n]).astype("<i8").tobytes())
        own = counts[lang] = defaultdict(Counter)
        padded = b"   " + data
        for i in range(3, len(padded)):
            for k in range(4):
                own[padded[i - k:i]][padded[i]] += 1

    def bits(own, context, byte):
        follow = own[context] if context in own else Counter()
        if not context:
            new = max(1, len(follow))
            n = follow[byte] if byte in follow else new / (256 - new)
            return -np.log2(n / (follow.total() + new))
        if follow.total() < language_id.LEAST_SEEN:
            return bits(own, context[1:], byte)
        if byte in follow:
            return -np.log2(follow[byte] / (follow.total() + len(follow)))
        return bits(own, context[1:], byte) - np.log2(len(follow) / (follow.total() + len(follow)))

    asked = ["der Wolf und", "la bête noire", "ZZ \u0001 日本", "x", ""]
    found = language_id.code_lengths(pa.array(asked), models)
    for i, text in enumerate(asked):
        padded = b"   " + text.encode()
        for m, own in enumerate(counts.values()):
            plain = sum(bits(own, padded[j - 3:j], padded[j]) for j in range(3, len(padded)))
            assert found[i, m] == pytest.approx(plain, rel=1e-5)


def test_held_out_language_accuracy(spark, data_root):
    found = jobs.identify_languages(spark, f"{data_root}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    right = found.join(truth, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.97


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "le chat", "fr", "a"), (2, "the cat", "en", "a"), (3, None, None, "a"), (4, "12 !", "en", "a")]
    docs = spark.createDataFrame(rows, DOCS)
    rows = language_id.identified(docs, language_id.trained(docs)).collect()
    found = {r.doc_id: (r.lang_pred, r.score) for r in rows}
    assert found[1][0] == "fr" and found[2][0] == "en" and found[3] == found[4] == ("und", 0.0)
    assert {r.lang_pred for r in language_id.identified(docs, []).collect()} == {"und"}


def test_documents_without_id_spread(spark, tmp_path):
    draw = random.Random(6)
    rows = [(None if i % 2 else i, " ".join(draw.choices("abcdefgh", k=30)), None, "a") for i in range(2000)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    placed = jobs.shard_documents(spark, str(tmp_path)).collect()
    slots = Counter(r.virtual_slot for r in placed)
    assert len(placed) == 2000 and max(slots.values()) < 10
    for shard in range(8):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in placed) / 8) <= 60
    mix = jobs.mix_sources(spark, str(tmp_path)).collect()
    assert sum(r.taken for r in mix) == 1.5 * 30 * 2000 and all(r.taken <= 2 * r["size"] for r in mix)
    assert len({r.due[0] for r in mix if r.doc_id is None and r.due}) > 900
