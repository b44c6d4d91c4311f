"""Jobs that help advisers act on predictions: why an enrollment is at risk, which ways
of learning there are, and whether the model in use still serves the current term."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions import metrics
from coursecast.operators import activity as act
from coursecast.operators import explain, segments, trees
from coursecast.operators.splits import holdout_split
from coursecast.plans.common import shared_labeled, split_labeled, unlabeled
from coursecast.plans.outlook_jobs import with_outcome
from coursecast.schema import ENROLLMENT_FEATURES, FEATURES, ID, LABEL
from coursecast.sources.tables import load_course_tables
from coursecast.storage import run_folder, shared_root, stored


def dropout_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every feature raises or lowers the risk of each unlabeled enrollment."""
    train, _ = split_labeled(spark, data_dir)
    model = trees.fit_forest(train, FEATURES, **trees.FIXED_FOREST)
    return explain.contributions(unlabeled(spark, data_dir), model, FEATURES)


def behaviour_segments(spark: SparkSession, data_dir: str, k: int = 5, folder: str | None = None) -> DataFrame:
    """Enrollments grouped by how they learn.  A profile of each group is written under
    ``folder``."""
    rows = segments.segmented(shared_labeled(spark, data_dir), ENROLLMENT_FEATURES, k)
    segments.profiles(rows, ENROLLMENT_FEATURES).write.parquet(folder or run_folder(spark, "segment_profiles"))
    return rows.select(ID, LABEL, "segment", "distance")


def promoted_forest(past: DataFrame, current: DataFrame, folder: str) -> DataFrame:
    """Compare a forest of the ``past`` rows (champion) with one that also knows the
    current term's training rows (challenger), on that term's holdout rows.

    The challenger is promoted when its AUC is higher.  The promoted model is saved under
    ``folder`` as a pipeline that takes the enrollment features as columns.
    """
    spark = past.sparkSession
    columns = [ID, LABEL, *ENROLLMENT_FEATURES]
    current = holdout_split(current.select(*columns))
    held_out = current.where("split = 'holdout'").select(*columns)
    known = {"champion": past.select(*columns)}
    known["challenger"] = known["champion"].unionByName(current.where("split = 'train'").select(*columns))
    models, report = {}, []
    for name, rows in known.items():
        models[name] = trees.fixed_forest_on(rows, ENROLLMENT_FEATURES)
        prob = vector_to_array("probability")
        scored = stored(models[name].transform(held_out).select(
            LABEL, prob[1].alias("prob_1"), F.when(prob[1] > prob[0], 1.0).otherwise(0.0).alias("prediction")),
            "promotion-scores")
        n_holdout, error = metrics.error_rate(scored).select("n", "error_rate").first()
        auc = metrics.roc_auc(scored, score="prob_1").first()
        report.append((name, rows.count(), n_holdout, auc["auc"] if auc else None, error))
    aucs = {row[0]: row[3] for row in report}
    better = None not in aucs.values() and aucs["challenger"] > aucs["champion"]
    promoted = "challenger" if better else "champion"
    models[promoted].write().save(folder)
    return spark.createDataFrame(
        [(*row, row[0] == promoted) for row in report],
        "model string, n_train bigint, n_holdout bigint, auc double, error_rate double, promoted boolean")


def retrain_and_promote(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Whether the forest of the earlier cohort still serves the current term."""
    shared_root(spark)
    current = with_outcome(act.prepare(load_course_tables(spark, data_dir)))
    return promoted_forest(shared_labeled(spark, data_dir), current, folder or run_folder(spark, "promoted_forest"))
