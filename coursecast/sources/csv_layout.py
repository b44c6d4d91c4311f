"""Headerless, positional CSV layouts of the feature tables.

Labeled lines hold ``enrollment_id, label`` and the 50 features; unlabeled
lines hold ``enrollment_id`` and the 50 features.  The reader is strict: a
line with the wrong number of fields, a blank line, an empty field, non-numeric
text, NaN or infinity anywhere fails the whole job.  Lines are read as text and
checked field by field under one guard, so column pruning cannot skip the check
when the caller selects only some columns.  An id written as ``1.0`` is accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.schema import FEATURES, ID, LABEL

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _scan(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    fields = F.split("value", ",", -1)
    lines = spark.read.text(path).withColumn("fields", fields)
    # Ids are read as decimals: a double would round those above 2^53.
    ident = F.trim(F.get("fields", F.lit(0))).try_cast("decimal(38,6)")
    values = F.transform(F.slice("fields", 2, len(names) - 1), lambda f: F.trim(f).try_cast("double"))
    good = (
        (F.size("fields") == len(names)) & F.forall("fields", lambda f: f.rlike(_NUMBER))
        & F.forall(values, lambda v: F.abs(v) < float("inf"))
        & (ident == F.floor(ident)) & ident.try_cast("bigint").isNotNull())
    guard = F.when(~F.coalesce(good, F.lit(False)), F.raise_error(
        F.concat(F.lit(f"malformed line in {path}: "), "value")))
    # The guard reads whole lines and is filtered on, so it runs for every line
    # whichever columns the caller keeps.
    return lines.where(guard.isNull()).withColumn("values", values).select(
        ident.try_cast("bigint").alias(names[0]),
        *[F.get("values", F.lit(i)).alias(n) for i, n in enumerate(names[1:])])


def scan_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``enrollment_id, label, 50 features`` from headerless CSV text."""
    return _scan(spark, path, [ID, LABEL, *FEATURES])


def scan_unlabeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``enrollment_id, 50 features`` from headerless CSV text."""
    return _scan(spark, path, [ID, *FEATURES])


def write_layout_csv(df: DataFrame, path: str, labeled: bool = True) -> None:
    """Write rows in the positional layout, without a header."""
    cols = [ID, LABEL, *FEATURES] if labeled else [ID, *FEATURES]
    df.select(*cols).write.mode("errorifexists").csv(path, header=False)
