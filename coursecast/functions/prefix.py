"""Ordered positions and running totals that stay parallel at any size.

A window ordered over a whole table, or over a two-valued label, runs in one
or two tasks.  These helpers cut the order key into ranges at approximate
quantiles, run the window inside each (group, range) part in parallel, and add
the totals of the earlier ranges, a table of ``groups x ranges`` rows that
Spark joins back (broadcasting it at run time when it is small).  The results
are exact; the quantiles only decide where the cuts fall.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 4096


def _range_column(df: DataFrame, order_col: str, n_rows: int, out: str) -> DataFrame:
    n_ranges = min(MAX_RANGES, max(1, math.ceil(n_rows / ROWS_PER_RANGE)))
    if n_ranges == 1:
        return df.withColumn(out, F.lit(0))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    row = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000)).first()
    cuts = sorted({float(v) for v in (row[0] or [])})
    splits = [-math.inf, *cuts, math.inf]
    tmp = f"__{out}_key"
    bucketed = Bucketizer(
        splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep"
    ).transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    return bucketed.drop(tmp).withColumn(out, F.col(out).cast("int"))


def ordered_position(df: DataFrame, group_cols: list[str], order_col: str,
                     out: str = "position") -> tuple[DataFrame, DataFrame]:
    """0-based position of each row within its group, ordered by ``order_col``.

    ``order_col`` must be unique within a group.  Returns the rows with the
    position and a table of group sizes (``group_cols`` + ``group_size``).
    """
    n_rows = df.count()
    ranged = _range_column(df, order_col, n_rows, "__range")
    part = [*group_cols, "__range"]
    counts = ranged.groupBy(*part).agg(F.count("*").alias("__n"))
    by_group = Window.partitionBy(*group_cols).orderBy("__range")
    offsets = counts.select(
        *part,
        (F.sum("__n").over(by_group.rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(*group_cols)).alias("group_size"),
    ).fillna(0, subset=["__offset"])
    local = Window.partitionBy(*part).orderBy(order_col)
    positioned = (
        ranged.join(offsets, part)
        .withColumn(out, (F.row_number().over(local) - 1 + F.col("__offset")).cast("long"))
    )
    sizes = offsets.select(*group_cols, "group_size").distinct()
    return positioned.drop("__range", "__offset", "group_size"), sizes


def running_totals(df: DataFrame, group_cols: list[str], order_col: str,
                   value_cols: list[str], descending: bool = True) -> DataFrame:
    """Inclusive running sums of ``value_cols`` within each group.

    ``df`` must hold one row per (group, order value); aggregate first.  With
    ``descending`` the sum covers rows whose order value is >= the row's.
    Adds ``cum_<value>`` columns.
    """
    n_rows = df.count()
    key = "__order"
    keyed = df.withColumn(key, -F.col(order_col) if descending else F.col(order_col))
    ranged = _range_column(keyed, key, n_rows, "__range")
    part = [*group_cols, "__range"]
    totals = ranged.groupBy(*part).agg(*[F.sum(v).alias(f"__t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("__range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, *[F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0)).alias(f"__o_{v}")
                 for v in value_cols])
    local = Window.partitionBy(*part).orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(offsets, part)
    out = joined.select(
        *df.columns,
        *[(F.sum(v).over(local) + F.col(f"__o_{v}")).alias(f"cum_{v}") for v in value_cols],
    )
    return out
