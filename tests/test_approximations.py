"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from coursecast.plans import activity_jobs, feature_table_jobs
from coursecast.plans.common import labeled
from coursecast.schema import FEATURES


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _rank_ok(values: np.ndarray, v: float, p: float, e: float) -> bool:
    n = len(values)
    below = (values < v).sum()
    at_or_below = (values <= v).sum()
    return v in values and below <= (p + e) * n and at_or_below >= (p - e) * n


def test_approx_daily_active_users_error(spark, folder):
    exact = {(r["course_id"], r["day"]): r["n_users"]
             for r in activity_jobs.daily_active_users(spark, folder).collect()}
    approx = {(r["course_id"], r["day"]): r["n_users_approx"]
              for r in activity_jobs.approx_daily_active_users(spark, folder).collect()}
    assert set(exact) == set(approx)
    errors = np.array([abs(approx[k] - exact[k]) / exact[k] for k in exact])
    assert (errors <= 0.10).all()
    assert (errors <= 0.05).mean() >= 0.99


def test_approx_feature_quantiles_rank_error(spark, folder):
    v = labeled(spark, folder).toPandas()
    rows = feature_table_jobs.approx_feature_quantiles(spark, folder).collect()
    assert len(rows) == 99 * len(FEATURES)
    by_feature: dict[str, list] = {}
    for r in rows:
        assert _rank_ok(v[r["feature"]].to_numpy(), r["value"], r["p"], 0.001)
        by_feature.setdefault(r["feature"], []).append((r["p"], r["value"]))
    for pts in by_feature.values():
        vals = [x for _, x in sorted(pts)]
        assert vals == sorted(vals)


def test_approx_activity_quantiles_rank_error(spark, folder):
    from coursecast.operators import features as fe

    base = fe.enrollment_base(activity_jobs.prepared(spark, folder)).select(
        "course_id", "e_n_activities").toPandas()
    for r in activity_jobs.approx_activity_quantiles(spark, folder).collect():
        values = base.loc[base.course_id == r["course_id"], "e_n_activities"].to_numpy()
        assert _rank_ok(values, r["value"], r["p"], 0.01)
