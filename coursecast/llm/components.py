"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.written import written


def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of every node ``u`` (or ``u`` itself), summed up per task
    before the shuffle so that a node with very many neighbours stays cheap."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for each node that has an edge.

    ``edges`` has two bigint columns ``a`` and ``b``.  Returns ``node`` and
    ``component``.  Every round links each node's larger neighbours, then its
    smaller ones, to the smallest node next to it, until all hang on their
    component's smallest node.  Rounds grow with the logarithm of a chain.
    """
    links = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u <> v").distinct(), "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_neighbour_minimum(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct())
        large = written(large, "components")
        small = large.join(_neighbour_minimum(large), "u")
        links = written(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v")))
            .where("u <> v").distinct(), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
