"""Embedding columns: which vectors can be used, and lists as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str | Column) -> Column:
    """The vector as doubles; null if it is null or any component is null, NaN or infinite."""
    value = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    return F.when(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), value)


def matrix(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists as rows of ``width`` numbers (default: the longest), filled up with zeros."""
    size = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy()
    out = np.zeros((len(lists), size.max(initial=0) if width is None else width), flat.dtype)
    out[np.arange(out.shape[1]) < size[:, None]] = flat
    return out
