"""Validation of feature rows.

A usable feature row has every feature present, finite and non-negative
(chi-squared selection needs non-negative weights), and, when labeled, a
label of 0 or 1.  Repeated deliveries of a row are identical, so each
enrollment is kept once.  Checks are written as one expression over all
columns, so column pruning in later steps cannot skip them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.schema import FEATURES, ID, LABEL


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def failure_reason(features: list[str] = FEATURES, label: str | None = LABEL) -> Column:
    """The first failing check of a row, or null when the row is valid.

    Order: ``null_value``, ``non_finite_value``, ``negative_value``, ``bad_label``.
    """
    cols = [F.col(c) for c in features]
    has_null = _any([c.isNull() for c in cols])
    non_finite = _any([F.isnan(c) | c.isin(float("inf"), float("-inf")) for c in cols])
    negative = _any([c < 0 for c in cols])
    reason = (F.when(has_null, F.lit("null_value"))
              .when(non_finite, F.lit("non_finite_value"))
              .when(negative, F.lit("negative_value")))
    if label is not None:
        reason = reason.when(~F.col(label).isin(0.0, 1.0) | F.col(label).isNull(), F.lit("bad_label"))
    return reason


def validation_report(df: DataFrame, features: list[str] = FEATURES,
                      label: str | None = LABEL) -> DataFrame:
    """One row per enrollment: ``n_copies``, ``valid`` and the failing ``reason``."""
    checked = df.select(ID, failure_reason(features, label).alias("reason"))
    return (checked.groupBy(ID)
            .agg(F.count("*").alias("n_copies"), F.any_value("reason").alias("reason"))
            .select(ID, "n_copies", F.col("reason").isNull().alias("valid"), "reason"))


def pushable_validity(features: list[str] = FEATURES, label: str | None = LABEL) -> Column:
    """The validity test as plain range predicates that Parquet can use to skip
    row groups: ``0 <= x < inf`` rejects null, NaN (which Spark orders above
    infinity), negative and infinite values at once."""
    cond = F.lit(True)
    for c in features:
        cond = cond & (F.col(c) >= 0) & (F.col(c) < float("inf"))
    if label is not None:
        cond = cond & F.col(label).isin(0.0, 1.0)
    return cond


def valid_rows(df: DataFrame, features: list[str] = FEATURES,
               label: str | None = LABEL) -> DataFrame:
    """Valid rows, one per enrollment (the modelling input)."""
    cols = [ID, *([label] if label else []), *features]
    return (df.select(*cols)
            .where(pushable_validity(features, label))
            .where(failure_reason(features, label).isNull())
            .dropDuplicates([ID]))


def valid_labeled(features_labeled: DataFrame) -> DataFrame:
    return valid_rows(features_labeled, FEATURES, LABEL)


def valid_unlabeled(features_unlabeled: DataFrame) -> DataFrame:
    return valid_rows(features_unlabeled, FEATURES, None)


def quarantined_rows(df: DataFrame, features: list[str] = FEATURES,
                     label: str | None = LABEL) -> DataFrame:
    """Invalid rows, one per enrollment, with the failing reason."""
    return (df.withColumn("reason", failure_reason(features, label))
            .where(F.col("reason").isNotNull())
            .dropDuplicates([ID]))
