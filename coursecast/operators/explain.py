"""What each feature adds to a forest's predicted risk.

On a row's way from root to leaf, every split moves the share of dropouts from the
node's to the chosen child's.  The move belongs to the feature that is split on.  Summed
over a tree's splits and averaged over the trees, the moves lead from the forest's base
share to the row's probability, so they explain it completely.

All rows in a leaf share their way, so the moves are worked out once per leaf.  A row
then takes them from the leaves it reaches, as Spark reports them.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursecast.operators import trees
from coursecast.schema import ID
from coursecast.storage import stored


def leaf_moves(spark: SparkSession, model: RandomForestClassificationModel, features: list[str]) -> DataFrame:
    """``(tree, leaf)`` and one column per feature: what its splits on the way to the
    leaf add to the share of class 1.

    The table has one row per leaf of the model, however many rows are scored."""
    stats = F.col("nodeData.impurityStats")
    nodes = trees.node_table(spark, model).select(
        F.col("treeID").cast("int").alias("tree"), F.col("nodeData.id").alias("id"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        (stats[1] / F.aggregate(stats, F.lit(0.0), lambda a, x: a + x)).alias("share"))
    no_moves = F.array().cast("array<struct<feature:int,move:double>>")
    ways = nodes.where("id = 0").withColumn("moves", no_moves)
    is_leaf = F.col("left") < 0
    for _ in range(max(t.depth for t in model.trees)):
        # Leaves wait for the others; inner nodes go on to both children.
        onward = ways.select(
            "tree", "moves", is_leaf.alias("done"), F.col("feature").alias("by"), F.col("share").alias("before"),
            F.explode(F.when(is_leaf, F.array("id")).otherwise(F.array("left", "right"))).alias("id"))
        move = F.array(F.struct(F.col("by").alias("feature"), (F.col("share") - F.col("before")).alias("move")))
        ways = onward.join(nodes, ["tree", "id"]).select(
            *nodes.columns, F.when(F.col("done"), F.col("moves")).otherwise(F.concat("moves", move)).alias("moves"))
    leaf = F.row_number().over(Window.partitionBy("tree").orderBy("id")) - 1

    def added(position: int):
        own = F.filter("moves", lambda m: m["feature"] == position)
        return F.aggregate(own, F.lit(0.0), lambda total, m: total + m["move"])

    return ways.select("tree", leaf.alias("leaf"), *[added(i).alias(f"by_{f}") for i, f in enumerate(features)])


def contributions(rows: DataFrame, model: RandomForestClassificationModel, features: list[str]) -> DataFrame:
    """``enrollment_id, feature, value, contribution, rank, prob_1``, one row per row of
    ``rows`` and feature.  Rank 1 raises the risk most; ties go to the earlier feature.

    The answers of all trees are summed up per row before the result is laid out by
    feature, so one row per enrollment is shuffled."""
    leaves = stored(leaf_moves(rows.sparkSession, model, features), "leaf-moves")
    reached = trees.reached_leaves(trees.assemble(rows, features), model, leaves,
                                   [ID, *features, vector_to_array("probability")[1].alias("prob_1")])
    n = model.getNumTrees
    summed = reached.groupBy(ID, "prob_1", *features).agg(
        *[(F.sum(f"by_{f}") / n).alias(f"by_{f}") for f in features])
    # Highest contribution first; of equal ones the earlier position.
    entries = F.array(*[F.struct((-F.col(f"by_{f}")).alias("lowers"), F.lit(i).alias("position"),
                                 F.lit(f).alias("feature"), F.col(f).alias("value"))
                        for i, f in enumerate(features)])
    return summed.select(ID, "prob_1", F.posexplode(F.array_sort(entries)).alias("place", "entry")).select(
        ID, "entry.feature", "entry.value", (0.0 - F.col("entry.lowers")).alias("contribution"),
        (F.col("place") + 1).alias("rank"), "prob_1")
