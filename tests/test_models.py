"""Classifiers checked against direct NumPy calculations on small built tables."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from coursecast.operators.splits import stratified_folds
from coursecast.plans.selection_jobs import cross_validated

RNG = np.random.default_rng(7)


def _table(spark, n=240, d=4, ties=True):
    x = RNG.integers(0, 4, size=(n, d)).astype(float) if ties else RNG.normal(size=(n, d)) + 3
    y = (x[:, 0] + RNG.normal(scale=1.0, size=n) > x[:, 0].mean()).astype(float)
    rows = [(int(i), float(y[i]), *map(float, x[i])) for i in range(n)]
    cols = [f"x{j}" for j in range(d)]
    df = spark.createDataFrame(rows, "enrollment_id long, label double, " + ", ".join(f"{c} double" for c in cols))
    return df, x, y, cols


def _brute_knn(tx, ty, tid, qx, k):
    out = []
    for q in qx:
        d = np.sqrt(((tx - q) ** 2).sum(axis=1))
        order = np.lexsort((tid, d))[:k]
        votes = int(ty[order].sum())
        out.append((votes, 1.0 if votes * 2 > len(order) else 0.0))
    return out


def test_folds_are_fitted_side_by_side(spark):
    df, _, y, cols = _table(spark, n=40)
    folded = df.withColumn("fold", (F.col("enrollment_id") % 2).cast("int"))
    pairs = [(folded.where(F.col("fold") != f), folded.where(F.col("fold") == f)) for f in (0, 1)]
    both = threading.Barrier(2, timeout=30)

    def always_one(train, feats):
        both.wait()
        return lambda rows: rows.withColumn("prediction", F.lit(1.0))

    found = {r.fold: (r.n_rows, r.accuracy) for r in cross_validated(pairs, cols, always_one).collect()}
    assert found == {f: (20, pytest.approx(y[f::2].mean())) for f in (0, 1)}
