"""The refresh by arrival date resumes, loses nothing and ends at the full feature table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from coursecast.compare import diff_rows
from coursecast.operators import activity as act
from coursecast.operators import features as fe
from coursecast.plans.oracles import oracle_sql
from coursecast.plans.refresh import refresh_feature_table
from coursecast.sources.tables import load_course_tables
from coursecast.storage import run_folder
from coursecast.streaming.batches import BatchTable, newest
from tests.conftest import duck_for


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_takes_up_dates_in_any_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    t = load_course_tables(spark, folder)
    store = run_folder(spark, "refresh-resume")
    date = F.to_date("received_at")
    dates = sorted(r[0] for r in t.activity.select(date).distinct().collect())
    some = replace(t, activity=t.activity.where(date.isin(dates[5:30])))
    assert refresh_feature_table(spark, some, store, max_batches=7).count() > 0
    refresh_feature_table(spark, some, store)
    # Earlier and later dates than those merged arrive.
    final = refresh_feature_table(spark, t, store)
    res = duck_for(folder).execute(oracle_sql("feature_matrix"))
    assert final.columns == [d[0] for d in res.description]
    assert diff_rows(_rows(final), res.fetchall()) == []
    assert diff_rows(_rows(refresh_feature_table(spark, t, store)), _rows(final)) == []


def test_refresh_takes_up_a_day_that_fills_up_and_later_outcomes(spark, data_root):
    folder = f"{data_root}/sf0.001"
    t = load_course_tables(spark, folder)
    store = run_folder(spark, "refresh-partial")
    outcomes = t.outcomes.distinct()
    extra = t.enrollments.join(outcomes, "enrollment_id", "left_anti").select("enrollment_id").limit(2)
    withdrawn = extra.withColumn("label", F.lit(1.0))
    morning = replace(t, activity=t.activity.where(F.hour("received_at") < 12),
                      outcomes=outcomes.where("enrollment_id % 2 = 0").unionByName(withdrawn))
    assert refresh_feature_table(spark, morning, store).join(extra, "enrollment_id").count() == 2
    # The rest of each day arrives, but no outcomes; then outcomes, but no activity.
    refresh_feature_table(spark, replace(t, outcomes=morning.outcomes), store)
    final = refresh_feature_table(spark, t, store)
    res = duck_for(folder).execute(oracle_sql("feature_matrix"))
    assert diff_rows(_rows(final), res.fetchall()) == []


def test_enrollment_in_an_unlisted_course_keeps_its_row(spark, data_root):
    t = load_course_tables(spark, f"{data_root}/sf0.001")
    gone = t.enrollments.join(t.outcomes, "enrollment_id").groupBy("course_id").count().orderBy("count").first()[0]
    rows = fe.feature_matrix(act.prepare(replace(t, courses=t.courses.where(F.col("course_id") != gone))))
    assert rows.count() == t.outcomes.join(t.enrollments, "enrollment_id").select("enrollment_id").distinct().count()
    assert rows.where("c_n_modules is null or e_n_days is null").count() == 0


def test_a_retried_batch_replaces_itself(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), "k long, v long")
    assert table.read().count() == 0
    for batch in range(4):
        for _ in range(2):
            rows = spark.createDataFrame([(batch % 2, batch), (100 + batch, batch)], "k long, v long")
            assert table.put(f"s-{batch}", rows).count() == 2
    again = BatchTable(spark, str(tmp_path / "t"), "k long, v long")
    assert again.read().count() == 8 and again.before("s-3").count() == 6
    assert {r.k: r.v for r in newest(again.read(), ["k"], "v").collect()} == {0: 2, 1: 3, 100: 0, 101: 1, 102: 2, 103: 3}
