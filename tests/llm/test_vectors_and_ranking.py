"""Clustering, nearest vectors and ranked search against brute force, on small
made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursecast.llm import centroid_clusters, jobs, ranked_search, tile_search

ODD = [None, [], [0.0, 0.0, 0.0], [1.0, None, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0]]


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _clusters(vectors, clusters, rounds):
    """Plain k-means over whole numbers."""
    order = sorted(vectors, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    points = [list(v) for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p, strict=True)), i) for i, p in enumerate(points))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in vectors]
        for i in set(own):
            members = [v for (_, v), c in zip(vectors, own, strict=True) if c == i]
            points[i] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return [(i, *nearest(v)[::-1]) for i, v in vectors], points


def test_clusters_match_plain_rounds(spark, tmp_path):
    draw = np.random.default_rng(1)
    values = draw.normal(size=(500, 64)) + 3 * draw.integers(0, 5, 500)[:, None]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    rows += [(500 + i, rows[3][1]) for i in range(60)] + [(600 + i, v) for i, v in enumerate(ODD)]
    rows += [(700, rows[0][1][:63]), (701, [*rows[0][1], 1.0])]
    _table(spark, tmp_path, "embeddings", rows, "vec_id long, embedding array<double>")
    found = sorted(jobs.cluster_embeddings(spark, str(tmp_path)).collect())
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows[:560]]
    expected, points = _clusters(whole, 16, 3)
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == expected
    for r in found:
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in expected)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, points[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors_make_few_or_no_clusters(spark):
    schema = "vec_id long, vector array<long>, cluster string"
    rows = [(1, [0, 0], "x"), (2, [9, 9], "x"), (None, [8, 9], "x"), (3, None, "x"), (1, [0, 0], "x")]
    found = centroid_clusters.clustered(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    assert centroid_clusters.clustered(spark.createDataFrame([], schema)).count() == 0


def test_pivots_rule_centroids_out():
    draw = np.random.default_rng(2)
    middles = draw.integers(-1000, 1000, (16, 8))
    vectors = np.repeat(middles, 50, axis=0) + draw.integers(-20, 20, (800, 8))
    pivots = vectors[::50]
    centroids = centroid_clusters.Centroids(middles, pivots)
    cluster, _, measured = centroids.nearest(vectors, centroid_clusters._distances(vectors, pivots))
    assert (cluster == np.repeat(np.arange(16), 50)).all()
    assert measured < 2 * len(vectors)


@pytest.mark.parametrize(("queries", "vectors"), [(256, 4096), (3, 7)])
def test_nearest_vectors_match_all_distances(spark, monkeypatch, queries, vectors):
    monkeypatch.setattr(tile_search, "QUERIES", queries)
    monkeypatch.setattr(tile_search, "VECTORS", vectors)
    draw = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(300, 3)).round(1)) if v.any()]
    rows += [(400 + i, rows[100][1]) for i in range(120)]  # many copies of a query
    rows += [(600 + i, v) for i, v in enumerate(ODD)] + [(None, [1.0, 1.0, 1.0]), (700, [2.0]), (200, [5.0, 5.0, 5.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumn("score", F.lit("x"))
    found = tile_search.nearest(table, F.col("vec_id") % 100 == 0).collect()
    whole = [(i, np.pad(v, (0, 3 - len(v)))) for i, v in rows
             if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    expected = []
    for a, (q, own) in enumerate(whole):
        if q % 100 == 0:
            best = sorted((float(np.sqrt(((own - v) ** 2).sum())), i) for b, (i, v) in enumerate(whole) if a != b)
            expected += [(q, r + 1, i, d) for r, (d, i) in enumerate(best[:10])]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_search_without_vectors_finds_nothing(spark):
    rows = spark.createDataFrame([(1, None), (100, [1.0])], "vec_id long, vector array<float>")
    assert tile_search.nearest(rows, F.col("vec_id") % 100 == 0).count() == 0
    assert tile_search.nearest(rows.limit(0), F.lit(True)).count() == 0


def _ranking(docs, items, k=10):
    """The score's definition over all pairs of item and document."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in term.findall(text or "")]

    own = [(i, terms(t)) for i, t in docs]
    n, total = sum(1 for _, t in own if t), sum(len(t) for _, t in own)
    out = []
    for item in {i for i, t in items if t}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in own) + 1))) for t in asked}
        best = []
        for i, d in own:
            m = 10 + 90 * len(d) * n // max(total, 1)
            score = sum(weight[t] * (10**9 * d.count(t) // (1000 * d.count(t) + 8 * m)) for t in asked if t in d)
            if score and i is not None:
                best.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(best)[:k])]
    return sorted(out)


@pytest.mark.parametrize(("block", "shard", "step"), [(4_000_000, 4096, 64), (40, 16, 1)])
def test_ranking_matches_all_scores(spark, monkeypatch, tmp_path, block, shard, step):
    for name, value in (("BLOCK_BYTES", block), ("_SHARD", shard), ("_STEP", step)):
        monkeypatch.setattr(ranked_search, name, value)
    draw = np.random.default_rng(4)

    def text(n):
        return " ".join(f"w{int(x)}" for x in draw.zipf(1.3, n) % 60)

    docs = [(i, text(draw.integers(0, 40))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(50)]  # copies, all equally good
    docs += [(400, None), (401, ""), (402, "- . !"), (403, "É_é W1É w1é" * 3), (None, "w1 w2"), (7, docs[7][1]),
             (404, "w5 " * 50_000)]
    items = [(i, text(8)) for i in range(12)]
    items += [(12, docs[7][1]), (13, None), (14, ""), (15, "W1É"), (15, "w2 w2"), (3, items[3][1]), (16, "unheard")]
    _table(spark, tmp_path, "documents", docs, "doc_id long, text string")
    _table(spark, tmp_path, "benchmark", items, "item_id long, text string")
    found = jobs.rank_documents(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == _ranking(docs, items)


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.ranked(docs.limit(0), items).count() == 0
    assert ranked_search.ranked(docs, items.limit(0)).count() == 0
    assert ranked_search.ranked(docs, items).count() == 1
