"""Model jobs against plain NumPy calculations over the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursecast.plans import feature_table_jobs, model_jobs, selection_jobs
from coursecast.plans.common import best_features, labeled, split_labeled, unlabeled
from coursecast.schema import FEATURES, ID, LABEL


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def folds(spark, folder):
    """Valid rows with their fold as a pandas table, and the selected features."""
    df, feats = selection_jobs.folded(spark, folder)
    return df.toPandas().sort_values(ID).reset_index(drop=True), feats


def _scaled(train, rows):
    sd = train.std(axis=0)
    return (rows - train.mean(axis=0)) / np.where(sd > 0, sd, 1)


def _votes(train, ids, labels, rows, k=50):
    """Dropout votes and prediction of each row by its nearest training rows."""
    found = []
    for row in rows:
        nearest = np.lexsort((ids, np.sqrt(((train - row) ** 2).sum(axis=1))))[:k]
        found.append((int(labels[nearest].sum()), float(2 * labels[nearest].sum() > len(nearest))))
    return found


def test_scaled_neighbours_use_training_statistics(spark, folder):
    feats = best_features(labeled(spark, folder))
    train, hold = (part.toPandas() for part in split_labeled(spark, folder))
    x, q = train[feats].to_numpy(), hold[feats].to_numpy()
    want = _votes(_scaled(x, x), train[ID].to_numpy(), train[LABEL].to_numpy(), _scaled(x, q))
    got = {r[ID]: (r["votes_1"], r["prediction"]) for r in model_jobs.scaled_knn(spark, folder).collect()}
    assert got == dict(zip(hold[ID], want, strict=True))


def test_unlabeled_rows_are_voted_and_scored(spark, folder):
    v = labeled(spark, folder)
    feats = best_features(v)
    train, rows = v.toPandas(), unlabeled(spark, folder).toPandas()
    want = _votes(train[feats].to_numpy(), train[ID].to_numpy(), train[LABEL].to_numpy(), rows[feats].to_numpy())
    got = {r[ID]: (r["votes_1"], r["prediction"]) for r in model_jobs.knn_score_unlabeled(spark, folder).collect()}
    assert got == dict(zip(rows[ID], want, strict=True))
    bayes = model_jobs.nb_score_unlabeled(spark, folder).collect()
    forest = model_jobs.score_unlabeled(spark, folder).collect()
    assert {r[ID] for r in bayes} == {r[ID] for r in forest} == set(rows[ID])
    assert all(r["prediction"] == float(r["prob_1"] > 0.5) for r in bayes)
    assert all((15 * r["probability"]) == pytest.approx(round(15 * r["probability"])) for r in forest)


def test_full_tree_makes_no_training_error(spark, folder):
    feats = best_features(labeled(spark, folder))
    train, hold = split_labeled(spark, folder)
    fitted = selection_jobs.decision_tree(train, feats)(train)
    alike = train.groupBy(*feats).agg(F.count_distinct(LABEL).alias("labels")).where("labels > 1").count()
    assert fitted.where(F.col(LABEL) != F.col("prediction")).count() <= alike
    assert model_jobs.decision_tree(spark, folder).count() == hold.count()


def test_discriminant_report_counts_its_own_predictions(spark, folder):
    rows = model_jobs.lda_classify(spark, folder).collect()
    report = model_jobs.lda_holdout_report(spark, folder).first()
    assert all(r["prediction"] == float(r["score"] > 0) for r in rows)
    assert report["n_holdout"] == len(rows)
    assert report["accuracy"] == pytest.approx(np.mean([r["prediction"] == r[LABEL] for r in rows]))
    one, zero = ([r["score"] for r in rows if r[LABEL] == label] for label in (1.0, 0.0))
    wins = np.subtract.outer(one, zero)
    assert report["auc"] == pytest.approx(np.mean((wins > 0) + (wins == 0) / 2))


def test_polynomial_terms_of_every_row(spark, folder):
    v = labeled(spark, folder)
    feats = best_features(v)
    rows = v.toPandas().set_index(ID)[feats]
    for r in feature_table_jobs.polynomial_features(spark, folder).collect():
        x = rows.loc[r[ID]].to_numpy()
        assert r["terms"] == pytest.approx([1, *x, *np.outer(x, x)[np.triu_indices(20)]])


def test_features_are_selected_without_the_fold(spark, folder, folds):
    table, _ = folds
    found = {}
    for r in selection_jobs.fold_feature_selection(spark, folder).collect():
        found.setdefault(r["fold"], {})[r["rank"]] = r["feature"]
    assert len(found) == 5 and all(len(f) == 20 for f in found.values())
    for fold, chosen in found.items():
        rest = table[table["fold"] != fold]
        sums = rest.groupby(LABEL)[FEATURES].sum().to_numpy()
        expected = np.outer(rest.groupby(LABEL).size() / len(rest), sums.sum(axis=0))
        with np.errstate(invalid="ignore"):
            score = np.nan_to_num(((sums - expected) ** 2 / expected).sum(axis=0), nan=-1)
        ranked = [score[FEATURES.index(chosen[rank])] for rank in sorted(chosen)]
        assert ranked == pytest.approx(np.sort(score)[::-1][:20])
    accuracies = selection_jobs.leak_free_nb_cv(spark, folder).collect()
    sizes = table.groupby("fold").size().to_dict()
    assert {r["fold"]: r["n_rows"] for r in accuracies} == sizes
    assert all(0.5 < r["accuracy"] <= 1 for r in accuracies)


def test_comparisons_agree_with_each_other(spark, folder, folds):
    table, feats = folds
    plain = {r["model"]: tuple(r)[1:] for r in selection_jobs.compare_models(spark, folder).collect()}
    assert list(plain) == selection_jobs.MODEL_ORDER
    for r in selection_jobs.model_leaderboard(spark, folder).collect():
        assert plain[r["model"]] == pytest.approx(tuple(r)[1:])
    scaled = selection_jobs.compare_models_scaled(spark, folder).collect()
    assert [r["model"] for r in scaled] == selection_jobs.MODEL_ORDER
    right = []
    for fold in range(5):
        own, rest = table[table["fold"] == fold], table[table["fold"] != fold]
        x = rest[feats].to_numpy()
        votes = _votes(_scaled(x, x), rest[ID].to_numpy(), rest[LABEL].to_numpy(), _scaled(x, own[feats].to_numpy()))
        right.append(np.mean([p for _, p in votes] == own[LABEL].to_numpy()))
    assert tuple(scaled[0])[1:] == pytest.approx((np.mean(right), np.std(right, ddof=1)))


def test_tuned_forest_report_uses_the_best_grid_point(spark, folder, monkeypatch):
    monkeypatch.setattr(selection_jobs.grid_search, "__defaults__", ([5, 8], [2], 32, 2))
    grid = selection_jobs.grid_search_cv(spark, folder).collect()
    best = min(grid, key=lambda r: (-r["mean_auc"], r["num_trees"], r["max_depth"]))
    assert tuple(selection_jobs.best_params(spark, folder).first()) == pytest.approx(tuple(best))
    report = selection_jobs.tuned_forest_report(spark, folder).first()
    assert (report["num_trees"], report["max_depth"]) == (best["num_trees"], best["max_depth"])
    assert 0 <= report["auc"] <= 1 and report["abs_mcc"] == abs(report["mcc"])
