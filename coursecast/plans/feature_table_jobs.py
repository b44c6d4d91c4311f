"""Jobs over the validated 50-feature tables: validation, vectors, splits,
selection, transforms and descriptive statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.joins import side_by_side
from coursecast.operators import selection, splits, stats, transforms
from coursecast.operators.validate import quarantined_rows, validation_report, valid_labeled
from coursecast.plans.common import K_BEST, best_features, labeled, unlabeled
from coursecast.schema import FEATURES, ID, LABEL
from coursecast.sources.tables import read_table
from coursecast.storage import run_folder


def validate_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every labeled row; write the valid rows once each and the
    quarantined rows with their reason; return the per-enrollment verdicts."""
    raw = read_table(spark, data_dir, "features_labeled")
    out = run_folder(spark, "validate_feature_rows")
    valid_labeled(raw).write.parquet(f"{out}/valid")
    quarantined_rows(raw).write.parquet(f"{out}/quarantine")
    return validation_report(raw)


def labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.labeled_vectors(labeled(spark, data_dir))


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the valid labeled table and the number of features kept."""
    v = labeled(spark, data_dir)
    kept = selection.select_k_best(v, K_BEST)
    return side_by_side(v.agg(F.count("*").alias("n_rows")),
                        kept.agg(F.count("*").cast("int").alias("n_features")))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.holdout_split(labeled(spark, data_dir)).select(ID, LABEL, "bucket", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.stratified_folds(labeled(spark, data_dir).select(ID, LABEL)).select(ID, LABEL, "fold")


def random_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train = splits.train_rows(labeled(spark, data_dir).select(ID, LABEL))
    return splits.random_folds(train).select(ID, LABEL, "fold")


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.chi2_scores(labeled(spark, data_dir)).select("feature", "position", "chi2")


def select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.select_k_best(labeled(spark, data_dir), K_BEST)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.index_labels(labeled(spark, data_dir))


def index_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.index_categorical_features(labeled(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return transforms.standardize(labeled(spark, data_dir))


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    v = labeled(spark, data_dir)
    return transforms.polynomial_features(v, best_features(v))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.feature_correlations(labeled(spark, data_dir))


def class_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.class_feature_means(labeled(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.feature_drift(labeled(spark, data_dir), unlabeled(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_feature_quantiles(labeled(spark, data_dir), FEATURES)
