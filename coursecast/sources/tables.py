"""Parquet tables of one term of online courses.

A data folder holds one Parquet file per table: ``courses``, ``modules``,
``enrollments``, ``outcomes``, ``activity``, ``features_labeled`` and
``features_unlabeled``.  Readers only name the columns they need, so Spark
prunes the scan and pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class CourseTables:
    """The raw inputs of the feature jobs."""

    activity: DataFrame
    enrollments: DataFrame
    modules: DataFrame
    courses: DataFrame
    outcomes: DataFrame


def load_course_tables(spark: SparkSession, data_dir: str) -> CourseTables:
    return CourseTables(
        activity=read_table(spark, data_dir, "activity"),
        enrollments=read_table(spark, data_dir, "enrollments"),
        modules=read_table(spark, data_dir, "modules"),
        courses=read_table(spark, data_dir, "courses"),
        outcomes=read_table(spark, data_dir, "outcomes"),
    )
