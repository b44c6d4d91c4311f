"""Chi-squared feature scoring and k-best selection.

The score treats each non-negative feature value as a weight: for class c,
``O_c`` is the sum of the feature over the class and ``E_c = n_c / n`` times
its sum over all rows; ``chi2 = sum_c (O_c - E_c)^2 / E_c``.  It is not a test
over distinct values (as ``ChiSquareTest`` would be).  All work is one
grouped aggregate over the rows (two result rows), then arithmetic on a
50-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursecast.schema import FEATURES, LABEL
from coursecast.storage import shared_root


def _class_sums(df: DataFrame, features: list[str], label: str, group_cols: list[str]) -> DataFrame:
    return df.groupBy(*group_cols, label).agg(
        F.count("*").alias("__n"),
        *[F.sum(c).alias(f"__s{i}") for i, c in enumerate(features)],
        F.min(F.least(*[F.col(c) for c in features]) if len(features) > 1
              else F.col(features[0])).alias("__min"),
    )


def _chi2_from_sums(sums: DataFrame, features: list[str], label: str,
                    group_cols: list[str]) -> DataFrame:
    stacked = sums.select(
        *group_cols, label, "__n", "__min",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"),
                     F.col(f"__s{i}").alias("obs"))
            for i, c in enumerate(features)])),
    )
    by_feature = Window.partitionBy(*group_cols, "feature")
    scored = stacked.select(
        *group_cols, "feature", "position", "obs", "__min",
        (F.col("__n") / F.sum("__n").over(by_feature) * F.sum("obs").over(by_feature)).alias("exp"),
    )
    guard = F.when(F.col("__min") < 0, F.raise_error(F.lit("chi2 scores need non-negative features")))
    term = F.when(F.col("exp") > 0, (F.col("obs") - F.col("exp")) ** 2 / F.col("exp"))
    return (scored.groupBy(*group_cols, "feature", "position")
            .agg((F.sum(term) + F.coalesce(F.max(guard).cast("double"), F.lit(0.0))).alias("chi2")))


def chi2_scores(df: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """``(feature, position, chi2)`` per feature; null chi2 for an all-zero feature.

    Negative feature values are rejected with an error.
    """
    return _chi2_from_sums(_class_sums(df, features, label, []), features, label, [])


def chi2_scores_without_fold(df: DataFrame, fold: str = "fold", features: list[str] = FEATURES,
                             label: str = LABEL) -> DataFrame:
    """Chi2 scores for each fold f computed over the rows of all other folds.

    One aggregate gives per-(fold, class) sums; each fold then adds up those of the
    others, so k selections cost one pass.  (Taking a fold's sums off the total would
    leave rounding residues where a feature is zero in all other folds.)
    """
    shared_root(df.sparkSession)
    per = _class_sums(df, features, label, [fold]).checkpoint()
    sums = ["__n", *[f"__s{i}" for i in range(len(features))]]
    fold_ids = sorted(r[0] for r in per.select(fold).distinct().collect())
    rest = (per.withColumn("__without", F.explode(F.array(*[F.lit(f) for f in fold_ids])))
            .where(F.col("__without") != F.col(fold))
            .groupBy(F.col("__without").alias(fold), label)
            .agg(*[F.sum(c).alias(c) for c in sums], F.min("__min").alias("__min")))
    return _chi2_from_sums(rest, features, label, [fold])


def rank_features(scores: DataFrame, k: int = 20, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Keep the k best scores: chi2 descending, nulls last, ties to the higher position."""
    w = Window.partitionBy(*group_cols).orderBy(
        F.col("chi2").desc_nulls_last(), F.col("position").desc())
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(*group_cols, "feature", "position", "rank"))


def select_k_best(df: DataFrame, k: int = 20, features: list[str] = FEATURES,
                  label: str = LABEL) -> DataFrame:
    """``(feature, position, rank)`` of the k best features by chi2."""
    return rank_features(chi2_scores(df, features, label), k)


def selected_feature_names(df: DataFrame, k: int = 20, features: list[str] = FEATURES,
                           label: str = LABEL) -> list[str]:
    """Names of the k best features, in their original column order.

    Brings k names to the driver, which the model stages need as their input
    columns.
    """
    kept = select_k_best(df, k, features, label).orderBy("position").collect()
    return [r["feature"] for r in kept]
