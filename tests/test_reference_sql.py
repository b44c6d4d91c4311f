"""Each query with reference SQL gives the same rows as DuckDB running it,
on the sf0.01 tables and on the small tables with nulls, repeats and bad keys."""

from __future__ import annotations

import pytest

from coursecast.compare import diff_rows
from coursecast.plans import activity_jobs, feature_table_jobs, model_jobs, refresh
from coursecast.plans.oracles import ORACLES, oracle_sql
from tests.conftest import duck_for

JOBS = {name: getattr(activity_jobs, name, None) or getattr(feature_table_jobs, name, None)
        or getattr(model_jobs, name, None) for name in ORACLES}
JOBS["refresh_feature_table"] = refresh.refresh_feature_table_job


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck_for(path)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    got = JOBS[name](spark, path)
    res = con.execute(oracle_sql(name))
    assert got.columns == [d[0] for d in res.description]
    assert diff_rows([tuple(r) for r in got.collect()], res.fetchall()) == []
