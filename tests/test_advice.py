"""Explained risks, ways of learning, promotion of a retrained forest, and stacking."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from coursecast.operators import activity as act
from coursecast.operators import explain, segments, trees
from coursecast.operators.splits import holdout_split
from coursecast.plans import advice_jobs, common, model_jobs, outlook_jobs
from coursecast.schema import ENROLLMENT_FEATURES, FEATURES, ID, LABEL
from coursecast.sources.tables import load_course_tables
from coursecast.storage import run_folder


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_contributions_equal_a_walk_through_the_trees(spark, folder):
    train, held_out = common.split_labeled(spark, folder)
    model = trees.fit_forest(train, FEATURES, num_trees=4, max_depth=5, max_bins=32)
    nodes = {(r.treeID, r.nodeData.id): r.nodeData for r in trees.node_table(spark, model).collect()}

    def share(node):
        return node.impurityStats[1] / sum(node.impurityStats)

    found = defaultdict(dict)
    for r in explain.contributions(held_out, model, FEATURES).collect():
        found[r[ID]][r.feature] = r
    rows = held_out.collect()
    assert set(found) == {r[ID] for r in rows}
    for row in rows:
        expected, own = dict.fromkeys(FEATURES, 0.0), found[row[ID]]
        for tree in range(4):
            node = nodes[tree, 0]
            while node.leftChild >= 0:
                name = FEATURES[node.split.featureIndex]
                left = row[name] <= node.split.leftCategoriesOrThreshold[0]
                child = nodes[tree, node.leftChild if left else node.rightChild]
                expected[name] += (share(child) - share(node)) / 4
                node = child
        assert {f: r.contribution for f, r in own.items()} == pytest.approx(expected, abs=1e-12)
        assert all(own[f].value == row[f] for f in FEATURES)
        ranked = sorted(own.values(), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, 51))
        order = [(-r.contribution, FEATURES.index(r.feature)) for r in ranked]
        assert order == sorted(order)


def test_contributions_explain_the_whole_risk(spark, folder):
    rows = advice_jobs.dropout_reasons(spark, folder).groupBy(ID, "prob_1").agg(
        F.sum("contribution").alias("moved"), F.count("*").alias("n")).collect()
    scores = {r[ID]: r.prob_1 for r in model_jobs.score_rows(spark, folder).where("label is null").collect()}
    assert {r[ID]: r.prob_1 for r in rows} == pytest.approx(scores)
    assert {r.n for r in rows} == {50}
    base = [r.prob_1 - r.moved for r in rows]
    assert base == pytest.approx([base[0]] * len(base))


def _lloyd(x: np.ndarray, k: int, seed: int) -> float:
    """Sum of squares of one plain k-means run."""
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)]
    for _ in range(100):
        near = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([x[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(k)])
    return ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()


def test_segments_are_tight_and_nearest(spark, data_root):
    folder, profile = f"{data_root}/sf0.01", run_folder(spark, "profiles")
    found = advice_jobs.behaviour_segments(spark, folder, k=5, folder=profile).toPandas().set_index(ID)
    table = common.labeled(spark, folder).toPandas().set_index(ID).loc[found.index]
    raw = table[ENROLLMENT_FEATURES].to_numpy(float)
    sd = raw.std(axis=0)
    x = (raw - raw.mean(axis=0)) / np.where(sd > 0, sd, 1)
    segment = found["segment"].to_numpy()
    means = np.array([x[segment == s].mean(axis=0) for s in range(5)])
    far = np.sqrt(((x[:, None] - means) ** 2).sum(axis=2))
    assert found["distance"].to_numpy() == pytest.approx(far[np.arange(len(x)), segment], abs=1e-6)
    assert np.mean(far[np.arange(len(x)), segment] > far.min(axis=1) + 1e-9) <= 0.001
    assert (found["distance"] ** 2).sum() <= 1.1 * min(_lloyd(x, 5, seed) for seed in range(30))
    sizes = np.bincount(segment)
    assert len(sizes) == 5 and list(sizes) == sorted(sizes, reverse=True)
    for row in spark.read.parquet(profile).collect():
        own = segment == row.segment
        assert row.n_rows == own.sum()
        assert row.dropout_share == pytest.approx(table[LABEL][own].mean())
        assert [row[f] for f in ENROLLMENT_FEATURES] == pytest.approx(list(raw[own].mean(axis=0)))


def test_equal_rows_share_a_segment(spark):
    rows = spark.createDataFrame([(i, float(i % 2), float(i % 3), 7.0) for i in range(12)],
                                 f"{ID} long, {LABEL} double, a double, b double")
    found = segments.segmented(rows, ["a", "b"], k=5, starts=2).collect()
    assert {(r.a, r.segment) for r in found} == {(r.a, r.segment) for r in found if r[ID] < 3}
    assert {r.segment for r in found} == {0, 1, 2}
    assert [r.distance for r in found] == pytest.approx([0.0] * 12, abs=1e-6)


def test_promoted_forest_is_saved_and_blind_to_holdout_outcomes(spark, folder):
    past = common.shared_labeled(spark, folder)
    current = outlook_jobs.with_outcome(act.prepare(load_course_tables(spark, folder)))
    saved = run_folder(spark, "promoted")
    report = {r.model: r for r in advice_jobs.promoted_forest(past, current, saved).collect()}
    champion, challenger = report["champion"], report["challenger"]
    assert champion.promoted != challenger.promoted
    assert challenger.promoted == (challenger.auc > champion.auc)
    split = holdout_split(current)
    assert champion.n_train == past.count()
    assert challenger.n_train == champion.n_train + split.where("split = 'train'").count()

    held_out = split.where("split = 'holdout'")
    prob = vector_to_array("probability")
    wrong = PipelineModel.load(saved).transform(held_out).select(
        F.avg(((prob[1] > prob[0]) != (F.col(LABEL) == 1)).cast("double"))).first()[0]
    assert wrong == pytest.approx(next(r.error_rate for r in report.values() if r.promoted))

    turned = split.withColumn(LABEL, F.when(F.col("split") == "holdout", 1 - F.col(LABEL)).otherwise(F.col(LABEL)))
    again = advice_jobs.promoted_forest(past, turned.drop("bucket", "split"), run_folder(spark, "promoted"))
    assert {r.model: r.error_rate for r in again.collect()} == pytest.approx(
        {name: 1 - r.error_rate for name, r in report.items()})
