"""Forest invariants and the node-table walk checked against Spark's own scoring."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from coursecast.operators import trees
from coursecast.plans import model_jobs
from coursecast.plans.common import labeled
from coursecast.schema import FEATURES


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_fixed_forest_summary_laws(spark, folder):
    rows = model_jobs.random_forest_fit(spark, folder).collect()
    assert sorted(r["tree"] for r in rows) == list(range(15))
    for r in rows:
        assert r["depth"] <= 7
        assert r["n_nodes"] == 2 * r["n_leaves"] - 1


def test_node_table_walk_reproduces_forest_vote(spark, folder):
    nodes = model_jobs.forest_nodes(spark, folder).collect()
    votes = {r["enrollment_id"]: (r["votes_1"], r["prediction"])
             for r in model_jobs.forest_vote(spark, folder).collect()}
    hold = labeled(spark, folder).where(F.col("enrollment_id").isin(list(votes)))
    x = {r["enrollment_id"]: [r[c] for c in FEATURES] for r in hold.collect()}
    by_tree: dict[int, dict[int, dict]] = {}
    for n in nodes:
        by_tree.setdefault(n["tree"], {})[n["node"]] = n.asDict()
    for eid, values in x.items():
        count = 0
        for t, tree in by_tree.items():
            node = tree[0]
            while node["prediction"] is None:
                go_left = values[FEATURES.index(node["feature"])] <= node["threshold"]
                node = tree[node["left"] if go_left else node["right"]]
            count += int(node["prediction"] == 1.0)
        assert votes[eid][0] == count
        assert votes[eid][1] == (1.0 if count >= 8 else 0.0)


def test_score_rows_probabilities(spark, folder):
    rows = model_jobs.score_rows(spark, folder).collect()
    assert any(r["label"] is None for r in rows) and any(r["label"] is not None for r in rows)
    for r in rows:
        assert r["prob_0"] + r["prob_1"] == pytest.approx(1.0)
        assert r["prediction"] == (1.0 if r["prob_1"] > r["prob_0"] else 0.0)


def test_indexed_forest_decodes_through_dictionary(spark, folder):
    rows = model_jobs.indexed_forest(spark, folder).collect()
    labels = {r["label"]: r["indexed_label"] for r in rows}
    assert labels[1.0] == 0.0  # dropping out is the majority class
    for r in rows:
        assert r["predicted_label"] in ("0.0", "1.0")
        assert labels[float(r["predicted_label"])] == r["prediction"]


def test_nested_forest_full_size_matches_spark_scoring(spark, folder):
    v = labeled(spark, folder)
    rows = trees.assemble(v, FEATURES)
    model = trees.fit_forest(rows, FEATURES, 12, 4, 32, "auto", assembled=True)
    nested = trees.smaller_forest_scores(rows, model, ["enrollment_id"], [3, 12])
    got = {(r["enrollment_id"], r["num_trees"]): r["prob_1"] for r in nested.collect()}
    first = [(t.predictProbability(x)[1], eid) for eid, x in
             rows.select("enrollment_id", "features").limit(20).collect() for t in model.trees[:3]]
    for eid in {e for _, e in first}:
        assert got[eid, 3] == pytest.approx(sum(p for p, e in first if e == eid) / 3, abs=1e-9)
    spark_probs = {r["enrollment_id"]: r["p"] for r in model.transform(rows).select(
        "enrollment_id", vector_to_array("probability")[1].alias("p")).collect()}
    for eid, p in spark_probs.items():
        assert got[eid, 12] == pytest.approx(p, abs=1e-9)
    # smaller settings are still probabilities
    assert all(0.0 <= p <= 1.0 for p in got.values())


def test_grid_search_laws(spark, data_root):
    from coursecast.plans import selection_jobs
    search = selection_jobs.grid_search(spark, f"{data_root}/sf0.001", tree_counts=[20, 23],
                                        depths=[1, 3])[0].collect()
    assert len(search) == 4
    assert all(r["mean_auc"] is None or 0.0 <= r["mean_auc"] <= 1.0 for r in search)
    # Dropping out is the majority class, so its text label gets index 0; the
    # search must still score the probability of dropping out, not of staying,
    # or the ranking of grid points would be inverted.
    assert max(r["mean_auc"] for r in search if r["mean_auc"] is not None) > 0.5


def test_search_scores_the_forests_spark_fits(spark, data_root):
    from coursecast.functions import metrics
    from coursecast.plans import selection_jobs as jobs
    folder = f"{data_root}/sf0.001"
    search, indexed, _, _, _, one = jobs.grid_search(spark, folder, tree_counts=[5], depths=[1, 3], k=2)
    found = {r["max_depth"]: r["mean_auc"] for r in search.collect()}
    for depth in (1, 3):
        areas = []
        for fold in (0, 1):
            model = trees.fit_forest(indexed.where(f"fold <> {fold}"), FEATURES, 5, depth, 32, "auto",
                                     label="indexedLabel", features_col="indexedFeatures", assembled=True)
            scored = model.transform(indexed.where(f"fold = {fold}")).select(
                "label", vector_to_array("probability")[one].alias("prob_1"))
            areas.append(metrics.roc_auc(scored, score="prob_1").first()["auc"])
        assert found[depth] == pytest.approx(sum(areas) / 2)


def test_saving_does_not_change_predictions(spark, data_root, tmp_path, monkeypatch):
    from pyspark.ml import PipelineModel

    from coursecast.plans import selection_jobs as jobs
    monkeypatch.setattr(jobs.grid_search, "__defaults__", ([5], [2], 32, 2))
    fitted = []
    refit = jobs._refit
    monkeypatch.setattr(jobs, "_refit", lambda *a: fitted.append(refit(*a)) or fitted[0])
    folder = f"{data_root}/sf0.001"
    jobs.save_tuned_forest(spark, folder, str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    rows = labeled(spark, folder)
    indexed, _, _ = model_jobs.indexed_inputs(rows, rows)
    before = fitted[0].transform(indexed).select("enrollment_id", "indexedLabel", "prediction", "probability")
    after = loaded.transform(rows).select("enrollment_id", "indexedLabel", "prediction", "probability")
    assert sorted(map(str, before.collect())) == sorted(map(str, after.collect()))


def test_saved_forest_scores_unlabeled_rows(spark, data_root, monkeypatch):
    from coursecast.plans import selection_jobs as jobs
    monkeypatch.setattr(jobs.grid_search, "__defaults__", ([5, 8], [2], 32, 2))
    rows = jobs.saved_forest_scoring(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == len({r["enrollment_id"] for r in rows}) > 0
    for r in rows:
        if r["prob_1"] != 0.5:
            assert r["predicted_label"] == ("1.0" if r["prob_1"] > 0.5 else "0.0")


def test_search_grows_one_forest_per_fold(spark, data_root, monkeypatch):
    from coursecast.plans import selection_jobs as jobs
    fit, sizes = trees.fit_forest, []
    monkeypatch.setattr(trees, "fit_forest", lambda *a, **k: sizes.append(a[2:4]) or fit(*a, **k))
    found = jobs.grid_search(spark, f"{data_root}/sf0.001", tree_counts=[4, 6], depths=[1, 2, 4], k=2)[0]
    assert found.count() == 6
    assert sizes == [(6, 4)] * 2


def test_fits_do_not_spread_over_every_shuffle_partition(spark):
    rows = spark.range(1000).withColumnRenamed("id", "enrollment_id")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        assert trees.stable_rows(rows).rdd.getNumPartitions() == trees.FIT_PARTITIONS
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_areas_of_many_scores_match_the_roc_curve_of_each(spark, monkeypatch):
    from coursecast.functions import metrics
    monkeypatch.setattr(metrics, "ROWS_PER_RANGE", 30)
    rows = spark.range(200).select(
        (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).cast("double").alias("label"),
        F.array(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(11)) / 10, F.rand(4), F.lit(1.0)).alias("scores")).checkpoint()
    got = {r["position"]: r["auc"] for r in metrics.roc_aucs(rows).collect()}
    for i in range(3):
        one = metrics.roc_auc(rows.select("label", F.get("scores", F.lit(i)).alias("score"))).first()["auc"]
        assert got[i] == pytest.approx(one, abs=1e-12)
    assert [r["auc"] for r in metrics.roc_aucs(rows.where("label = 1")).collect()] == [None] * 3
