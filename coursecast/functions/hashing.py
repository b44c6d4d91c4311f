"""Repeatable pseudo-random assignment by hashing a key.

``h(seed, key)`` is the first 8 hex digits of ``md5('<seed>:<key>')`` read as
an unsigned integer, with the key written in decimal.  It depends only on the
key, so splits and folds do not change with partitioning, row order or the
number of executors, unlike ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key: Column, seed: int) -> Column:
    """``h(seed, key)`` as a bigint in [0, 2^32)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def key_bucket(key: Column, seed: int, modulus: int) -> Column:
    """``h(seed, key) % modulus`` as an int."""
    return (key_hash(key, seed) % F.lit(modulus)).cast("int")
