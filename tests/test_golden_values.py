"""Small hand-checkable tables with values worked out from the definitions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursecast.functions import metrics
from coursecast.functions.hashing import key_bucket
from coursecast.operators.activity import prepare
from coursecast.operators.features import feature_matrix
from coursecast.operators.selection import chi2_scores, rank_features
from coursecast.operators.splits import stratified_folds
from coursecast.operators.transforms import (fit_label_indexer, index_categorical_features,
                                             polynomial_terms, scaling_stats, apply_scaling)
from coursecast.sources.tables import CourseTables

TINY = [(1, 0.0, 1.0, 0.0, 5.0), (2, 0.0, 2.0, 0.0, 5.0), (3, 0.0, 3.0, 1.0, 5.0),
        (4, 1.0, 6.0, 1.0, 5.0), (5, 1.0, 8.0, 1.0, 5.0)]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY, "enrollment_id long, label double, a double, b double, c double")


@pytest.fixture(scope="module")
def tiny_predictions(spark):
    rows = [(1.0, 1.0)] * 5 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 2
    return spark.createDataFrame(rows, "label double, prediction double")


def test_chi2_scores_weight_values(tiny):
    got = {r["feature"]: r["chi2"] for r in chi2_scores(tiny, ["a", "b", "c"]).collect()}
    assert got["a"] == pytest.approx(7.5)
    assert got["b"] == pytest.approx(0.888889, abs=1e-6)
    assert got["c"] == pytest.approx(0.0)


def test_select_two_best(tiny):
    kept = rank_features(chi2_scores(tiny, ["a", "b", "c"]), 2).orderBy("position").collect()
    assert [r["feature"] for r in kept] == ["a", "b"]


def test_chi2_rejects_negative_values(spark):
    df = spark.createDataFrame([(1, 0.0, -1.0), (2, 1.0, 2.0)], "enrollment_id long, label double, a double")
    with pytest.raises(Exception, match="non-negative"):
        chi2_scores(df, ["a"]).collect()


def test_categorical_indexing(tiny, spark):
    rows = index_categorical_features(tiny, ["a", "b", "c"]).collect()
    got = {(r["feature"], r["value"]): r["category_index"] for r in rows}
    assert got == {("b", 0.0): 0.0, ("b", 1.0): 1.0, ("c", 5.0): 0.0}
    neg = spark.createDataFrame([(1, 0.0, -1.0), (2, 1.0, 0.0)], "enrollment_id long, label double, x double")
    got = {r["value"]: r["category_index"] for r in index_categorical_features(neg, ["x"]).collect()}
    assert got == {0.0: 0.0, -1.0: 1.0}


def test_standardize_population_deviation(tiny):
    stats = scaling_stats(tiny, ["a", "b", "c"]).first().asDict()
    assert stats["__mean_a"] == pytest.approx(4.0)
    assert stats["__sd_a"] == pytest.approx(2.607681, abs=1e-6)
    assert stats["__sd_b"] == pytest.approx(0.489898, abs=1e-6)
    scaled = apply_scaling(tiny, stats, ["a", "b", "c"]).collect()
    assert all(r["c"] == 0.0 for r in scaled)


def test_binary_metrics_on_ten_predictions(tiny_predictions):
    df = tiny_predictions
    assert metrics.accuracy(df).first()["accuracy"] == pytest.approx(0.7)
    assert metrics.error_rate(df).first()["error_rate"] == pytest.approx(0.3)
    h = metrics.hard_label_auc(df).first()
    assert (h["auc"], h["auc_swapped"]) == pytest.approx((0.666667, 0.690476), abs=1e-6)
    prec = {r["threshold"]: r["precision"]
            for r in metrics.precision_by_threshold(df, score="prediction").collect()}
    assert prec == pytest.approx({1.0: 0.714286, 0.0: 0.6}, abs=1e-6)
    rec = {r["threshold"]: r["recall"] for r in metrics.recall_by_threshold(df, score="prediction").collect()}
    assert rec == pytest.approx({1.0: 0.833333, 0.0: 1.0}, abs=1e-6)
    # the reference's swapped argument order: label used as score, prediction as label
    swapped = df.select(F.col("prediction").alias("label"), F.col("label").alias("prediction"))
    prec_sw = {r["threshold"]: r["precision"]
               for r in metrics.precision_by_threshold(swapped, score="prediction").collect()}
    assert prec_sw == pytest.approx({1.0: 0.833333, 0.0: 0.7}, abs=1e-6)
    chi = metrics.chi2_independence(df).first()
    assert chi["statistic"] == pytest.approx(1.269841, abs=1e-6) and chi["dof"] == 1
    m = metrics.matthews_correlation(df).first()
    assert m["mcc"] == pytest.approx(0.356348, abs=1e-6)
    assert m["abs_mcc"] == pytest.approx(0.356348, abs=1e-6)
    inv = metrics.matthews_correlation(df.withColumn("prediction", 1.0 - F.col("prediction"))).first()
    assert inv["mcc"] == pytest.approx(-0.356348, abs=1e-6)
    assert inv["abs_mcc"] == pytest.approx(0.356348, abs=1e-6)
    rates = {r["label"]: (r["tpr"], r["fpr"]) for r in metrics.class_rates(df).collect()}
    assert rates[1.0] == pytest.approx((0.833333, 0.5), abs=1e-6)
    cells = {(r["label"], r["prediction"]): r["n"] for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0.0, 0.0): 2, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 5}


def test_mcc_is_zero_for_constant_prediction(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "label double, prediction double")
    assert metrics.matthews_correlation(df).first()["mcc"] == 0.0


def test_roc_auc_ties_earn_half(spark):
    df = spark.createDataFrame([(1.0, 0.9), (1.0, 0.5), (0.0, 0.5), (0.0, 0.1)], "label double, score double")
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.875)
    one_class = df.where("label = 1")
    assert metrics.roc_auc(one_class).first()["auc"] is None


def test_fold_summary_sample_deviation(spark):
    df = spark.createDataFrame([("m", x) for x in (0.8, 0.9, 0.7, 0.8, 0.8)], "model string, accuracy double")
    r = metrics.fold_summary(df, "model").first()
    assert r["accuracy_mean"] == pytest.approx(0.8)
    assert r["accuracy_stdev"] == pytest.approx(0.070711, abs=1e-6)


def test_split_hash_buckets(spark):
    df = spark.range(5).select(key_bucket(F.col("id"), 42, 100).alias("b"))
    assert [r["b"] for r in df.orderBy(F.monotonically_increasing_id()).collect()] == [35, 68, 95, 26, 47]


def test_stratified_folds_of_seven(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(7)], "enrollment_id long, label double")
    got = [r["fold"] for r in stratified_folds(df).orderBy("enrollment_id").collect()]
    assert got == [0, 0, 1, 1, 2, 3, 4]


def test_label_dictionary_by_frequency(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (0.0,)], "label double")
    assert list(fit_label_indexer(df).labels) == ["1.0", "0.0"]


def test_polynomial_terms_order(spark):
    df = spark.createDataFrame([(2.0, 3.0)], "a double, b double")
    assert df.select(polynomial_terms(["a", "b"]).alias("t")).first()["t"] == [1, 2, 3, 4, 6, 9]


def test_features_of_tiny_log(spark):
    T = dt.datetime
    act = spark.createDataFrame(
        [(1, 1, T(2024, 1, 5, 9, 0), "access", 1), (2, 1, T(2024, 1, 5, 9, 30), "video", 4),
         (3, 1, T(2024, 1, 6, 19, 0), "problem", 3), (4, 1, T(2024, 1, 9, 2, 0), "wiki", None),
         (5, 2, T(2024, 1, 5, 13, 0), "discussion", 6)],
        "event_id long, enrollment_id long, ts timestamp_ntz, event string, module_id long")
    enr = spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 2, 1)], "enrollment_id long, user_id long, course_id long")
    out = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, 1.0)], "enrollment_id long, label double")
    mods = spark.createDataFrame(
        [(1, 1, "chapter"), (1, 2, "chapter"), (1, 3, "problem"), (1, 4, "video"),
         (2, 5, "peergrading"), (2, 6, "discussion")], "course_id long, module_id long, category string")
    crs = spark.createDataFrame([(1, dt.date(2024, 1, 1), dt.date(2024, 1, 20)),
                                 (2, dt.date(2024, 1, 1), dt.date(2024, 1, 20))],
                                "course_id long, start_date date, end_date date")
    rows = {r["enrollment_id"]: list(r)[2:]
            for r in feature_matrix(prepare(CourseTables(act, enr, mods, crs, out))).collect()}
    course1 = [4, 2, 1, 1, 0, 0, 2, 4, 0.5, 1, 5, 2.5, 0, 1.5]
    user1 = [2, 1, 3, 5 / 3, 5, 1, 3, 3, 1, 2]
    e1 = [3, 1, 2, 1, 2, 4 / 3, 5, 4, 3, 0.5, 0.25, 0.25, 0.5, 1, 1, 1, 0, 3, 1, 4, 2, 2, 600, 1800, 0, 11]
    e2 = [0, 0, 0, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0, 4, 1, 1, 0, 0, 0, 15]
    assert rows[1] == pytest.approx(course1 + user1 + e1)
    assert rows[2] == pytest.approx([2, 0, 0, 0, 1, 1, 1, 1, 0, 1, 1, 1, 1, 1] + user1 + e2)
    assert rows[3] == pytest.approx(course1 + [1] + [0] * 9 + [0] * 26)
