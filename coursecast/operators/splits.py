"""Holdout splits and cross-validation folds.

Random assignment hashes the enrollment id (see ``functions.hashing``), so it
is repeatable and independent of partitioning.  Stratified folds cut each
class, ordered by id, into contiguous runs; positions come from the parallel
two-level prefix sum in ``functions.prefix`` rather than a window over a
whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.functions.hashing import key_bucket
from coursecast.functions.prefix import ordered_position
from coursecast.schema import ID, LABEL

SPLIT_SEED = 42
FOLD_SEED = 43


def holdout_split(df: DataFrame, key: str = ID, seed: int = SPLIT_SEED,
                  train_percent: int = 70) -> DataFrame:
    """Add ``bucket = h(seed, key) % 100`` and ``split`` ('train' or 'holdout')."""
    bucket = key_bucket(F.col(key), seed, 100)
    return (df.withColumn("bucket", bucket)
            .withColumn("split", F.when(F.col("bucket") < train_percent, F.lit("train"))
                        .otherwise(F.lit("holdout"))))


def train_rows(df: DataFrame, key: str = ID, seed: int = SPLIT_SEED,
               train_percent: int = 70) -> DataFrame:
    return df.where(key_bucket(F.col(key), seed, 100) < train_percent)


def holdout_rows(df: DataFrame, key: str = ID, seed: int = SPLIT_SEED,
                 train_percent: int = 70) -> DataFrame:
    return df.where(key_bucket(F.col(key), seed, 100) >= train_percent)


def random_folds(df: DataFrame, key: str = ID, seed: int = FOLD_SEED, k: int = 5) -> DataFrame:
    """Add ``fold = h(seed, key) % k``: unstratified, repeatable folds."""
    return df.withColumn("fold", key_bucket(F.col(key), seed, k))


def stratified_folds(df: DataFrame, label: str = LABEL, key: str = ID, k: int = 5) -> DataFrame:
    """Add ``fold``: each class, ordered by key, cut into k contiguous runs.

    Run sizes differ by at most one and larger runs come first, so seven rows
    of one class get folds 0, 0, 1, 1, 2, 3, 4.
    """
    positioned, sizes = ordered_position(df, [label], key, out="__pos")
    q = F.floor(F.col("group_size") / k)
    rem = F.col("group_size") - q * k
    big = q + 1
    pos = F.col("__pos")
    fold = F.when(pos < rem * big, F.floor(pos / big)).otherwise(
        rem + F.floor((pos - rem * big) / F.greatest(q, F.lit(1))))
    return (positioned.join(F.broadcast(sizes), [label])
            .withColumn("fold", fold.cast("int"))
            .drop("__pos", "group_size"))
