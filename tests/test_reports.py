"""Laws of the explanation and risk reports."""

from __future__ import annotations

import pytest

from coursecast.plans import activity_jobs, model_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_feature_importance_is_a_ranked_distribution(spark, folder):
    rows = model_jobs.forest_feature_importance(spark, folder).collect()
    assert len(rows) == 50
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    ordered = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, 51))
    assert all(a["importance"] >= b["importance"] for a, b in zip(ordered, ordered[1:]))


def test_course_risk_covers_every_open_enrollment(spark, folder):
    rows = model_jobs.course_risk_report(spark, folder).collect()
    open_count = activity_jobs.unlabeled_feature_matrix(spark, folder).count()
    assert sum(r["n_enrollments"] for r in rows) == open_count
    for r in rows:
        assert 0 <= r["n_predicted_dropouts"] <= r["n_enrollments"]
        assert r["predicted_dropout_rate"] == pytest.approx(r["n_predicted_dropouts"] / r["n_enrollments"])
        assert 0.0 <= r["mean_dropout_vote"] <= 1.0


def test_calibration_bins_cover_the_holdout(spark, folder):
    rows = model_jobs.calibration_curve(spark, folder).collect()
    holdout = model_jobs.gaussian_nb(spark, folder).count()
    assert sum(r["n"] for r in rows) == holdout
    for r in rows:
        assert 0 <= r["bin"] <= 9
        assert r["bin"] / 10 <= r["mean_probability"] <= (r["bin"] + 1) / 10
        assert 0.0 <= r["observed_rate"] <= 1.0
