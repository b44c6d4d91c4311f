"""Intermediate tables written once to the folder that all executors share.

A written table cuts the lineage, so an expensive step runs once and a lost
executor costs a reread, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.storage import run_folder

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows handed to a Python worker at a time.
BATCH_BYTES = "16m"
_SPARKS_OWN = "67108864b"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet into a new folder for ``job`` and read back."""
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def with_bounded_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that hands rows to Python in small batches.

    Spark's own bound is 64 MB, of which a worker holds several copies.  A bound
    that the session sets itself stays.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES) == _SPARKS_OWN:
        conf.set(_BATCH_BYTES, BATCH_BYTES)
    return docs


def spread_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What a document is dealt out by: its id, or its text if it has none, so that
    documents without an id do not gather in one place."""
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text))
