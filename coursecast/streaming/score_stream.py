"""Dropout risks that follow the activity stream.

Every micro-batch stores the enrollment features that it changes; the same rows are then
scored and stored under the same batch, so a retried batch replaces both.  The forest is
fitted on the first run and loaded afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators import trees
from coursecast.schema import ENROLLMENT_FEATURES, ID
from coursecast.sources.tables import CourseTables
from coursecast.streaming.activity_stream import enrollment_features_stream
from coursecast.streaming.batches import BatchTable, newest


def kept_model(spark: SparkSession, past: DataFrame, table: str) -> PipelineModel:
    """The forest of ``table``, fitted on ``past`` if there is none.

    It is entered in the table only once it is saved whole, so a run that stops while
    saving leaves no broken model to load."""
    entries = BatchTable(spark, f"{table}/model", "folder string")
    entry = entries.read().first()
    if entry:
        return PipelineModel.load(entry.folder)
    model, folder = trees.fixed_forest_on(past, ENROLLMENT_FEATURES), f"{table}/forests/{uuid.uuid4().hex}"
    model.write().save(folder)
    entries.put("current", spark.createDataFrame([(folder,)], "folder string"))
    return model


def dropout_scores_stream(spark: SparkSession, stream: DataFrame, tables: CourseTables, past: DataFrame,
                          table: str, checkpoint: str) -> DataFrame:
    """``enrollment_id, e_n_activities, e_n_days, prob_1, prediction`` of every enrollment
    without an outcome, those without activity included.

    ``past`` holds valid labeled rows of an earlier cohort, from which the forest learns.
    """
    model = kept_model(spark, past, table)
    scores = BatchTable(spark, f"{table}/scores", f"{ID} long, e_n_activities double, e_n_days double, "
                        "prob_1 double, version long")
    known = tables.outcomes.select(ID).distinct()

    def score(changed: DataFrame, key: str) -> None:
        at_risk = model.transform(changed.join(known, ID, "left_anti"))
        scores.put(key, at_risk.withColumn("prob_1", vector_to_array("probability")[1]))

    enrollment_features_stream(spark, stream, tables.enrollments, tables.modules, tables.courses,
                               tables.outcomes, table, checkpoint, follow=score)
    # An outcome may have become known since an enrollment was last scored.
    current = newest(scores.read().drop("batch"), [ID], "version").join(known, ID, "left_anti")
    return current.select(ID, "e_n_activities", "e_n_days", "prob_1",
                          F.when(F.col("prob_1") > 0.5, 1.0).otherwise(0.0).alias("prediction"))
