"""How well dropouts can be foreseen: early in a course, and in courses not seen before.

Both reports build the 26 enrollment features from the raw log for every enrollment
with a known outcome, also those without activity, and fit the fixed forest on them.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions import metrics
from coursecast.operators import activity as act
from coursecast.operators import features as fe
from coursecast.operators import trees
from coursecast.operators.splits import holdout_split
from coursecast.schema import ENROLLMENT_FEATURES, ID, LABEL
from coursecast.sources.tables import CourseTables, load_course_tables
from coursecast.storage import shared_root, stored

WEEKS = (1, 2, 3, 4)


def with_outcome(p: act.PreparedInputs) -> DataFrame:
    """Features and label of every enrollment whose outcome is 0 or 1."""
    known = p.outcomes.where(F.col(LABEL).isin(0, 1)).select(ID, F.col(LABEL).cast("double"))
    return stored(fe.enrollment_base(p).select(ID, "course_id", *ENROLLMENT_FEATURES).join(known, ID),
                  "features-with-outcome")


def _predicted(train: DataFrame, test: DataFrame, group: str) -> DataFrame:
    """``group``, label, ``prob_1`` and ``prediction`` of the test rows."""
    model = trees.fit_forest(train, ENROLLMENT_FEATURES, **trees.FIXED_FOREST)
    scored = model.transform(trees.assemble(test, ENROLLMENT_FEATURES))
    prob = vector_to_array("probability")
    return scored.select(group, LABEL, prob[0].alias("prob_0"), prob[1].alias("prob_1")).withColumn(
        "prediction", F.when(F.col("prob_1") > F.col("prob_0"), 1.0).otherwise(0.0))


def _report(counts: DataFrame, predicted: list[DataFrame]) -> DataFrame:
    """``counts`` with the AUC and error rate of each group, its first column; null
    where nothing could be predicted."""
    names, group = counts.columns, counts.columns[0]
    if not predicted:
        none = F.lit(None).cast("double")
        return counts.select(*names, none.alias("auc"), none.alias("error_rate"))
    scored = reduce(DataFrame.unionByName, predicted).checkpoint()
    auc = metrics.roc_auc(scored, score="prob_1", group_cols=(group,))
    error = metrics.error_rate(scored, group_cols=(group,))
    return (counts.join(auc, group, "left").join(error, group, "left")
            .select(*names, "auc", "error_rate").orderBy(group))


def early_warnings(tables: CourseTables, weeks: tuple[int, ...] = WEEKS) -> DataFrame:
    """Holdout AUC and error of a forest that knows only the first weeks of a course.

    After week w it sees the activity that both happened and arrived before that
    week's end.  The log is read once: its totals keep the day on which their events
    were known, and each week takes those known in time.
    """
    spark = tables.activity.sparkSession
    shared_root(spark)
    known_on = F.greatest("day", F.to_date("received_at"))
    p = act.prepare(tables, act.day_totals(
        act.named_events(tables.activity).withColumn("known_on", known_on), "known_on"))
    starts = p.per_course(p.courses.select("course_id", "start_date"))
    # Kept by enrollment, so that no week has to shuffle them again.
    totals = (p.totals.join(starts, "course_id")
              .where(F.col("known_on") < F.date_add("start_date", 7 * max(weeks, default=0)))
              .repartition(ID).persist())
    counts, predicted = [], []
    for week in weeks:
        in_time = F.col("known_on") < F.date_add("start_date", 7 * week)
        early = totals.where(in_time).drop("known_on", "start_date")
        rows = holdout_split(with_outcome(replace(p, totals=early))).withColumn("week", F.lit(week))
        train, held_out = (rows.where(F.col("split") == part) for part in ("train", "holdout"))
        n = {(r["split"], r[LABEL]): r["count"] for r in rows.groupBy("split", LABEL).count().collect()}
        learnable = n.get(("train", 0.0), 0), n.get(("train", 1.0), 0)
        dropouts = n.get(("holdout", 1.0), 0)
        counts.append((week, sum(learnable), n.get(("holdout", 0.0), 0) + dropouts, dropouts))
        if all(learnable):
            predicted.append(_predicted(train, held_out, "week"))
    totals.unpersist()
    return _report(spark.createDataFrame(
        counts, "week int, n_train bigint, n_holdout bigint, n_dropouts bigint"), predicted)


def unseen_courses(tables: CourseTables) -> DataFrame:
    """AUC and error in every course of a forest that learned from the courses which
    ended before it starts.  Courses with the same earlier courses share a forest.

    The driver holds one row per course, never one per enrollment.
    """
    spark = tables.activity.sparkSession
    shared_root(spark)
    rows = with_outcome(act.prepare(tables))
    n = {(r["course_id"], r[LABEL]): r["count"] for r in rows.groupBy("course_id", LABEL).count().collect()}
    courses = tables.courses.select("course_id", "start_date", "end_date").collect()
    counts, same_past = [], {}
    for course in courses:
        earlier = tuple(sorted(c.course_id for c in courses if c.end_date < course.start_date
                               and c.course_id != course.course_id))
        stayed, dropped = (sum(n.get((c, label), 0) for c in earlier) for label in (0.0, 1.0))
        dropouts = n.get((course.course_id, 1.0), 0)
        n_test = n.get((course.course_id, 0.0), 0) + dropouts
        counts.append((course.course_id, stayed + dropped, n_test, dropouts))
        if stayed and dropped and n_test:
            same_past.setdefault(earlier, []).append(course.course_id)
    course = F.col("course_id")
    predicted = [_predicted(rows.where(course.isin(*earlier)), rows.where(course.isin(*now)), "course_id")
                 for earlier, now in same_past.items()]
    return _report(spark.createDataFrame(
        counts, "course_id bigint, n_train bigint, n_test bigint, n_dropouts bigint"), predicted)


def early_warning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early dropouts can be recognised: one row per week of knowledge."""
    return early_warnings(load_course_tables(spark, data_dir))


def unseen_course_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the forest carries over to new courses: one row per course."""
    return unseen_courses(load_course_tables(spark, data_dir))
