"""Early warnings, unseen courses, and cross-validation of any classifier."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursecast.plans import outlook_jobs, selection_jobs
from coursecast.schema import LABEL
from coursecast.sources.tables import load_course_tables


def test_late_activity_changes_no_earlier_week(spark, data_root):
    tables = load_course_tables(spark, f"{data_root}/sf0.001")
    before = [tuple(r) for r in outlook_jobs.early_warnings(tables, weeks=(1, 2)).collect()]
    assert [r[0] for r in before] == [1, 2] and before[0][1:4] == before[1][1:4]
    # Made up for the test: every event is delivered once more under a new id, a year late.
    late = tables.activity.withColumn("event_id", -F.col("event_id") - 1).withColumn(
        "received_at", F.col("received_at") + F.expr("interval 365 days"))
    tables.activity = tables.activity.unionByName(late)
    assert [tuple(r) for r in outlook_jobs.early_warnings(tables, weeks=(1, 2)).collect()] == before


def test_own_outcomes_do_not_affect_a_course(spark, data_root):
    tables = load_course_tables(spark, f"{data_root}/sf0.001")
    rows = {r.course_id: r for r in outlook_jobs.unseen_courses(tables).collect()}
    assert len(rows) == tables.courses.count()
    first = tables.courses.orderBy("end_date").first().course_id
    assert rows[first].n_train == 0 and rows[first].auc is None and rows[first].error_rate is None
    judged = next(r for r in rows.values() if r.error_rate is not None)
    own = tables.enrollments.where(F.col("course_id") == judged.course_id).select("enrollment_id").distinct()
    turned = tables.outcomes.join(own.withColumn("own", F.lit(True)), "enrollment_id", "left").withColumn(
        LABEL, F.when(F.col("own"), 1 - F.col(LABEL)).otherwise(F.col(LABEL))).drop("own")
    tables.outcomes = turned
    again = next(r for r in outlook_jobs.unseen_courses(tables).collect() if r.course_id == judged.course_id)
    assert again.error_rate == pytest.approx(1 - judged.error_rate)


def test_naive_bayes_passed_in_equals_its_own_cross_validation(spark, data_root):
    folder = f"{data_root}/sf0.001"
    df, feats = selection_jobs.folded(spark, folder)
    passed = selection_jobs.cross_validated(selection_jobs.fold_pairs(df, feats), feats,
                                            selection_jobs.naive_bayes)
    own = selection_jobs.cross_val_accuracy_nb(spark, folder)
    assert sorted(map(tuple, passed.collect())) == sorted(map(tuple, own.collect()))


def test_logistic_regression_matches_newton_steps(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = selection_jobs.cross_validate_any_model(spark, folder).collect()
    found = {(r.model, r.fold): r.accuracy for r in rows}
    df, feats = selection_jobs.folded(spark, folder)
    table = df.select("fold", LABEL, *feats).toPandas()
    for fold in range(5):
        own = (table["fold"] == fold).to_numpy()
        x, y = table[feats].to_numpy(float), table[LABEL].to_numpy(float)
        sd = x[~own].std(axis=0)
        x = np.column_stack([(x - x[~own].mean(axis=0)) / np.where(sd > 0, sd, 1), np.ones(len(x))])
        w, penalty = np.zeros(x.shape[1]), np.diag([0.01] * len(feats) + [0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x[~own] @ w))
            slope = x[~own].T @ (p - y[~own]) / len(p) + penalty @ w
            w -= np.linalg.solve((x[~own].T * (p * (1 - p))) @ x[~own] / len(p) + penalty, slope)
        assert found["Logistic Regression", fold] == pytest.approx(np.mean((x[own] @ w > 0) == y[own]))
        most = float(2 * y[~own].sum() > (~own).sum())
        assert found["Majority Class", fold] == pytest.approx(np.mean(y[own] == most))
