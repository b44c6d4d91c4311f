"""Projections of scored rows used in evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.schema import ID, LABEL


def label_prediction_pairs(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """``(enrollment_id, label, prediction)`` as numbers; a decoded text label
    such as '1.0' becomes 1.0."""
    return scored.select(ID, F.col(LABEL).cast("double").alias(LABEL),
                         F.col(prediction).cast("double").alias("prediction"))


def misclassified_rows(scored: DataFrame, score: str = "score") -> DataFrame:
    """Scored rows whose prediction differs from the label."""
    return (scored.where(F.col(LABEL) != F.col("prediction"))
            .select(ID, LABEL, "prediction", score))
