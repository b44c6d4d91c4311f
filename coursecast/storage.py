"""Where jobs write their tables.

Written tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  A session
without that setting gets a private folder only when it runs in local mode;
on a cluster the setting is required.

Each run writes into a fresh folder, so a job never deletes or overwrites
output it did not create in the same run.  Tables that must persist across
runs (incremental or idempotent jobs) use a stable folder derived from the
input location and only ever add new files there.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CONF_KEY} to a folder shared by all executors before running jobs"
            )
        root = tempfile.mkdtemp(prefix="coursecast-")
        spark.conf.set(_CONF_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{shared_root(spark)}/coursecast/runs/{job}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder that stays the same for every run of ``job`` over ``source``."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/coursecast/tables/{job}-{digest}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet into a new folder for ``job`` and read back, so that
    an expensive step runs once and a lost executor costs a reread."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
