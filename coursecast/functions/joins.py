"""Size-checked broadcast joins.

A side is broadcast only after counting it and finding it under a row bound;
above the bound the plain DataFrame is returned and Spark plans a shuffle
join (with adaptive skew splitting).  The count is a cheap job on a dimension
table and protects executors from a broadcast that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Place single-row aggregates next to each other in one row.

    Each frame is an aggregate without grouping (exactly one row); they are
    joined on a constant key, so the result is one row as well.
    """
    key = "__row"
    out = frames[0].withColumn(key, F.lit(0))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn(key, F.lit(0))), key)
    return out.drop(key)
