"""Inputs shared by the modelling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators.selection import selected_feature_names
from coursecast.operators.splits import holdout_split
from coursecast.operators.validate import valid_labeled, valid_unlabeled
from coursecast.sources.tables import read_table
from coursecast.storage import shared_root

K_BEST = 20


def labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labeled rows, once per enrollment."""
    return valid_labeled(read_table(spark, data_dir, "features_labeled"))


def unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid unlabeled rows, once per enrollment."""
    return valid_unlabeled(read_table(spark, data_dir, "features_unlabeled"))


def shared_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid labeled rows, read and checked once for all steps of a job.

    They are checkpointed, not cached: a cached table would hide files that are
    added later from every job of the session."""
    shared_root(spark)
    return labeled(spark, data_dir).checkpoint(eager=True)


def split_labeled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, holdout) parts of the valid labeled rows."""
    v = holdout_split(shared_labeled(spark, data_dir))
    train = v.where(F.col("split") == "train").drop("bucket", "split")
    hold = v.where(F.col("split") == "holdout").drop("bucket", "split")
    return train, hold


def best_features(df: DataFrame, k: int = K_BEST) -> list[str]:
    return selected_feature_names(df, k)
