"""Strict CSV layouts, repeatable splits and the parallel ordered helpers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coursecast.compare import diff_rows
from coursecast.functions import metrics, prefix
from coursecast.operators.splits import holdout_split, random_folds, stratified_folds
from coursecast.plans import activity_jobs
from coursecast.plans.common import labeled
from coursecast.sources.csv_layout import scan_labeled_csv, scan_unlabeled_csv, write_layout_csv
from coursecast.storage import run_folder


def _text(spark, lines):
    path = run_folder(spark, "csv-case")
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


GOOD = ",".join(["7.0", "1"] + ["0.5"] * 50)


def test_csv_round_trip_equals_valid_rows(spark, data_root):
    v = labeled(spark, f"{data_root}/sf0.001")
    path = run_folder(spark, "csv-round-trip")
    write_layout_csv(v, path)
    back = scan_labeled_csv(spark, path)
    assert diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in v.collect()]) == []


def test_csv_accepts_decimal_id(spark):
    r = scan_labeled_csv(spark, _text(spark, [GOOD])).first()
    assert r["enrollment_id"] == 7 and r["label"] == 1.0
    large = scan_labeled_csv(spark, _text(spark, ["9007199254740993" + GOOD[3:]])).first()
    assert large["enrollment_id"] == 2**53 + 1


@pytest.mark.parametrize("line", [
    ",".join(["7", "1"] + ["0.5"] * 49),              # too few fields
    ",".join(["7", "1"] + ["0.5"] * 51),              # too many fields
    ",".join(["7", "1"] + ["0.5"] * 49 + [""]),       # empty field
    ",".join(["7", "1"] + ["0.5"] * 49 + ["x"]),      # text
    ",".join(["7", "1"] + ["0.5"] * 49 + ["NaN"]),    # not a number
    ",".join(["7", "1"] + ["0.5"] * 49 + ["Infinity"]),
    ",".join(["7.5", "1"] + ["0.5"] * 50),            # fractional id
    ",".join(["7", "1"] + ["0.5"] * 49 + ["7d"]),     # a number in Java only
    ",".join(["9" * 20, "1"] + ["0.5"] * 50),         # id out of range
    "",                                               # blank line
])
def test_csv_rejects_malformed_line_even_when_pruned(spark, line):
    df = scan_labeled_csv(spark, _text(spark, [GOOD, line]))
    with pytest.raises(Exception, match="malformed"):
        df.select("enrollment_id").collect()


def test_unlabeled_csv_width(spark):
    good = ",".join(["3"] + ["1"] * 50)
    assert scan_unlabeled_csv(spark, _text(spark, [good])).count() == 1
    with pytest.raises(Exception, match="malformed"):
        scan_unlabeled_csv(spark, _text(spark, [GOOD])).collect()


def test_splits_do_not_depend_on_partitioning(spark, data_root):
    v = labeled(spark, f"{data_root}/sf0.01").select("enrollment_id", "label")
    shuffled = v.repartition(13, F.rand(5))
    for op in (holdout_split, random_folds, stratified_folds):
        a = [tuple(r) for r in op(v).collect()]
        b = [tuple(r) for r in op(shuffled).collect()]
        assert diff_rows(a, b) == []


def test_range_split_positions_equal_a_single_window(spark, data_root, monkeypatch):
    monkeypatch.setattr(prefix, "ROWS_PER_RANGE", 37)
    v = labeled(spark, f"{data_root}/sf0.01").select("enrollment_id", "label")
    got, sizes = prefix.ordered_position(v, ["label"], "enrollment_id")
    want = v.withColumn("position", (F.row_number().over(
        Window.partitionBy("label").orderBy("enrollment_id")) - 1).cast("long"))
    assert diff_rows([tuple(r) for r in got.select(*want.columns).collect()],
                     [tuple(r) for r in want.collect()]) == []


def test_range_split_roc_equals_single_range(spark, data_root, monkeypatch):
    v = labeled(spark, f"{data_root}/sf0.01").withColumn("score", F.col("e_n_activities") / 100)
    single = metrics.roc_curve(v).collect()
    monkeypatch.setattr(prefix, "ROWS_PER_RANGE", 5)
    split = metrics.roc_curve(v).collect()
    assert diff_rows([tuple(r) for r in split], [tuple(r) for r in single]) == []


def test_ingest_rerun_leaves_table_unchanged(spark, data_root):
    from coursecast.sources.tables import load_course_tables

    t = load_course_tables(spark, f"{data_root}/sf0.001")
    table = run_folder(spark, "ingest-twice")
    first = activity_jobs.ingest_events(spark, t.activity, t.enrollments, table).collect()
    second = activity_jobs.ingest_events(spark, t.activity, t.enrollments, table).collect()
    assert diff_rows([tuple(r) for r in first], [tuple(r) for r in second]) == []
    quarantine = spark.read.parquet(f"{table}/checked").where("status = 'quarantine'")
    assert quarantine.count() == quarantine.select("event_id").distinct().count()
    assert {r["reason"] for r in quarantine.collect()} <= {"unknown_event", "unknown_enrollment"}
