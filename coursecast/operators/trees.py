"""Decision trees and random forests (Gini), built on ``pyspark.ml``.

Spark grows the trees: split search runs on binned thresholds with
histograms aggregated across executors.  Around that this module adds:

* repeatable fits: rows are hash-partitioned and sorted by enrollment id
  before fitting and every random choice takes a seed, so reruns agree;
* ``forest_nodes``: the fitted forest as a node table (read back from the
  saved model, not walked through the JVM node by node);
* hard-vote scoring, where each tree casts one vote (Spark's own
  ``transform`` averages the trees' class probabilities instead);
* scores of smaller forests for tuning: trees grow independently, so the first
  n trees of a forest are a forest of n trees, and they grow level by level, so
  trees cut at a depth are the trees of that depth.

Spark tells which leaf of each tree a row reaches.  Joined with the table of
leaves, that gives every tree's own answer, summed up per row with partial
aggregation before the shuffle.  Smaller forests look their answers up in an
array of all leaves instead, so a row stays one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursecast.operators.transforms import feature_vector
from coursecast.schema import ID, LABEL
from coursecast.storage import run_folder

SEED = 42
#: Every partition sends the histograms of all trees through a shuffle at each level, so
#: a fit uses few partitions: this many, or more to keep them below ``FIT_ROWS`` rows.
FIT_PARTITIONS = 12
FIT_ROWS = 200_000

# Settings of the forests used by the reports.
FIXED_FOREST = dict(num_trees=15, max_depth=7, max_bins=100, subset="auto")
COMPARE_FOREST = dict(num_trees=10, max_depth=30, max_bins=256, subset="4")
TUNED_FOREST = dict(num_trees=10, max_depth=5, max_bins=32, subset="auto")


def stable_rows(df: DataFrame, key: str = ID) -> DataFrame:
    """Hash-partition and sort by key so that seeded fits repeat exactly."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n > FIT_PARTITIONS:
        n = min(n, max(FIT_PARTITIONS, -(-df.count() // FIT_ROWS)))
    return df.repartition(n, key).sortWithinPartitions(key)


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return df.withColumn(out, feature_vector(features))


def fit_forest(train: DataFrame, features: list[str], num_trees: int, max_depth: int,
               max_bins: int, subset: str = "auto", label: str = LABEL,
               features_col: str = "features", seed: int = SEED,
               assembled: bool = False) -> RandomForestClassificationModel:
    rows = train if assembled else assemble(train, features, features_col)
    rf = RandomForestClassifier(
        labelCol=label, featuresCol=features_col, numTrees=num_trees, maxDepth=max_depth,
        maxBins=max_bins, impurity="gini", featureSubsetStrategy=subset, seed=seed,
        bootstrap=True, minInstancesPerNode=1, minInfoGain=0.0, cacheNodeIds=True,
        maxMemoryInMB=512)
    return rf.fit(stable_rows(rows))


def fixed_forest_on(train: DataFrame, features: list[str]) -> PipelineModel:
    """A forest with the fixed settings that takes the feature columns, ready to be saved."""
    return PipelineModel([VectorAssembler(inputCols=features, outputCol="features"),
                          fit_forest(train, features, **FIXED_FOREST)])


def fit_tree(train: DataFrame, features: list[str], max_depth: int = 30, max_bins: int = 256,
             label: str = LABEL, seed: int = SEED):
    """One fully grown Gini tree (Spark caps the depth at 30)."""
    dt = DecisionTreeClassifier(labelCol=label, featuresCol="features", maxDepth=max_depth,
                                maxBins=max_bins, impurity="gini", seed=seed,
                                minInstancesPerNode=1, minInfoGain=0.0, cacheNodeIds=True,
                                maxMemoryInMB=512)
    return dt.fit(stable_rows(assemble(train, features)))


def node_table(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """Raw node rows of a fitted forest, read from its saved form."""
    path = run_folder(spark, "forest-model")
    model.write().save(path)
    return spark.read.parquet(f"{path}/data")


def forest_nodes(spark: SparkSession, model: RandomForestClassificationModel,
                 features: list[str]) -> DataFrame:
    """``(tree, node, feature, threshold, left, right, prediction)`` per node.

    A row goes left when its value <= threshold.  Leaves have null splits and
    children; inner nodes have a null prediction.
    """
    raw = node_table(spark, model)
    names = F.element_at(F.array(*[F.lit(f) for f in features]), F.col("nodeData.split.featureIndex") + 1)
    leaf = F.col("nodeData.leftChild") < 0
    return raw.select(
        F.col("treeID").cast("int").alias("tree"),
        F.col("nodeData.id").cast("int").alias("node"),
        F.when(~leaf, names).alias("feature"),
        F.when(~leaf, F.element_at("nodeData.split.leftCategoriesOrThreshold", 1)).alias("threshold"),
        F.when(~leaf, F.col("nodeData.leftChild")).cast("int").alias("left"),
        F.when(~leaf, F.col("nodeData.rightChild")).cast("int").alias("right"),
        F.when(leaf, F.col("nodeData.prediction")).alias("prediction"),
    )


def tree_summary(model: RandomForestClassificationModel) -> DataFrame:
    """Per tree: depth, node count and leaf count."""
    # Every inner node has two children, so leaves are one more than half of the others.
    rows = [(i, t.depth, t.numNodes, (t.numNodes + 1) // 2) for i, t in enumerate(model.trees)]
    return SparkSession.active().createDataFrame(rows, "tree int, depth int, n_nodes int, n_leaves int")


def leaf_table(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """``(tree, leaf, shares, leaf_class)``: class shares of the training rows in each
    leaf and the class it predicts.  A tree's leaves count from 0, left to right."""
    leaves = node_table(spark, model).select("treeID", "nodeData.*").where("leftChild < 0")
    total = F.aggregate("impurityStats", F.lit(0.0), lambda a, x: a + x)
    return leaves.select(
        F.col("treeID").cast("int").alias("tree"),
        (F.row_number().over(Window.partitionBy("treeID").orderBy("id")) - 1).alias("leaf"),
        F.transform("impurityStats", lambda x: x / total).alias("shares"),
        F.col("prediction").alias("leaf_class"))


def reached_leaves(rows: DataFrame, model: RandomForestClassificationModel, leaves: DataFrame,
                   keep: list[str]) -> DataFrame:
    """``keep`` columns and the leaf that a row reaches, once per tree.

    ``rows`` holds the model's feature vectors; ``leaves`` is its leaf table, or
    columns derived from it."""
    at = model.transform(rows, {model.leafCol: "__leaves"}).select(
        *keep, F.posexplode(vector_to_array("__leaves")).alias("tree", "leaf"))
    return at.withColumn("leaf", F.col("leaf").cast("int")).join(leaves, ["tree", "leaf"])


def hard_votes(rows: DataFrame, model: RandomForestClassificationModel, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``votes_1``: trees whose leaf predicts class index 1.
    The ``keep`` columns have to tell rows apart."""
    leaves = leaf_table(rows.sparkSession, model).select("tree", "leaf", "leaf_class")
    return reached_leaves(rows, model, leaves, keep).groupBy(*keep).agg(
        F.count_if(F.col("leaf_class") == 1).cast("int").alias("votes_1"))


def shares_at_depths(spark: SparkSession, model: RandomForestClassificationModel, depths: list[int],
                     class_index: int = 1) -> np.ndarray:
    """Share of the class in the node where a row that reaches a leaf ends up when its
    tree is cut at a depth: an array by depth, tree and leaf.

    As in a fitted forest, two leaves that predict the same class become one.
    The driver holds one row per node of the forest, however many rows it learned from.
    """
    nodes = (node_table(spark, model)
             .select("treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.prediction",
                     F.get("nodeData.impurityStats", F.lit(class_index)).alias("part"),
                     F.aggregate("nodeData.impurityStats", F.lit(0.0), lambda a, x: a + x).alias("total"))
             .toPandas().sort_values(["treeID", "id"], ignore_index=True))
    tree = nodes["treeID"].to_numpy()
    first = np.searchsorted(tree, tree)  # where the tree's nodes start
    leaf = nodes["leftChild"].to_numpy() < 0
    left, right = (np.where(leaf, 0, first + nodes[c].to_numpy()) for c in ("leftChild", "rightChild"))
    answer, share = nodes["prediction"].to_numpy(), (nodes["part"] / nodes["total"]).to_numpy()
    levels = [np.flatnonzero(nodes["id"].to_numpy() == 0)]
    while len(inner := levels[-1][~leaf[levels[-1]]]):
        levels.append(np.concatenate([left[inner], right[inner]]))
    before = np.cumsum(leaf) - leaf
    place = before - before[first]  # a tree's leaves count from 0, left to right
    found = np.zeros((len(depths), model.getNumTrees, int(place[leaf].max()) + 1))
    for i, depth in enumerate(depths):
        closed = leaf.copy()  # nodes that are leaves of the cut tree
        for level in range(len(levels) - 1, -1, -1):
            at = levels[level][~leaf[levels[level]]]
            closed[at] = (level >= depth) | (
                closed[left[at]] & closed[right[at]] & (answer[left[at]] == answer[right[at]]))
        ends = np.arange(len(nodes))
        for rows in levels:
            at = rows[~leaf[rows]]
            for child in (left[at], right[at]):
                ends[child] = np.where(closed[ends[at]], ends[at], child)
        found[i, tree[leaf], place[leaf]] = share[ends[leaf]]
    return found


def nested_forest_scores(rows: DataFrame, model: RandomForestClassificationModel, keep: list[str],
                         tree_counts: list[int], depths: list[int], class_index: int = 1) -> DataFrame:
    """``keep`` columns and ``scores``: the probability of the class with ``class_index`` by
    the first n trees cut at a depth, for every depth and, within it, every n of ``tree_counts``."""
    shares = rows.sparkSession.sparkContext.broadcast(
        shares_at_depths(rows.sparkSession, model, depths, class_index))
    counts = np.array(tree_counts)

    @F.pandas_udf("array<double>")
    def scores(leaves: pd.Series) -> pd.Series:
        at = np.stack(leaves.to_list()).astype(np.int64) if len(leaves) else np.zeros((0, counts.max()), np.int64)
        trees = np.arange(at.shape[1])
        found = [np.cumsum(by_depth[trees, at], axis=1)[:, counts - 1] / counts for by_depth in shares.value]
        return pd.Series(list(np.concatenate(found, axis=1)))

    reached = model.transform(rows, {model.leafCol: "__leaves", model.predictionCol: "",
                                     model.probabilityCol: "", model.rawPredictionCol: ""})
    return reached.select(*keep, scores(vector_to_array("__leaves")).alias("scores"))


def smaller_forest_scores(rows: DataFrame, model: RandomForestClassificationModel, keep: list[str],
                          tree_counts: list[int], class_index: int = 1) -> DataFrame:
    """``keep`` columns, ``num_trees`` and ``prob_1``, the probability of the class with
    ``class_index`` by the first ``num_trees`` trees, for every one of ``tree_counts``."""
    scored = nested_forest_scores(rows, model, keep, tree_counts, [model.getMaxDepth()], class_index)
    numbers = F.array(*[F.lit(n) for n in tree_counts])
    return scored.select(*keep, F.inline(F.arrays_zip(numbers.alias("num_trees"), F.col("scores").alias("prob_1"))))
