"""Tables written batch by batch as plain partitioned Parquet.

Each batch is one partition, written with dynamic partition overwrite: a batch that is
retried replaces itself.  A keyed table gets the rows that a batch changed; readers
take the newest row of each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BatchTable:
    """Rows of ``schema`` with the ``batch`` that wrote them."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | StructType):
        self.spark, self.folder = spark, folder
        empty = spark.createDataFrame([], schema).withColumn("batch", F.lit(""))
        self.schema = empty.schema
        # Writing no rows creates the folder if it is missing, and nothing else.
        empty.write.mode("append").partitionBy("batch").parquet(folder)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def put(self, batch: object, rows: DataFrame) -> DataFrame:
        """Write the rows of a batch; return them as stored."""
        self.put_all(rows.withColumn("batch", F.lit(str(batch))))
        return self.read().where(F.col("batch") == str(batch)).drop("batch")

    def put_all(self, rows: DataFrame) -> None:
        """Write several batches at once, told apart by the column ``batch``."""
        (rows.select(*self.schema.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.folder))

    def before(self, batch: object) -> DataFrame:
        """What other batches have written."""
        return self.read().where(F.col("batch") != str(batch)).drop("batch")


def newest(rows: DataFrame, keys: list[str], age: str | Column) -> DataFrame:
    """The row with the largest ``age`` for each key."""
    columns = [F.col(c) for c in rows.columns]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), age).alias("row")).select("row.*")
