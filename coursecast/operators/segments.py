"""Groups of enrollments that learn in a similar way."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.operators import trees
from coursecast.operators.transforms import apply_scaling, scaling_stats
from coursecast.schema import ID, LABEL
from coursecast.storage import stored

#: Independent starts of the clustering, of which the tightest result is kept.
STARTS = 8


def segmented(rows: DataFrame, features: list[str], k: int, starts: int = STARTS) -> DataFrame:
    """``rows`` with ``segment`` and ``distance``, stored.

    Segments are numbered by falling size.  The features are standardized first;
    ``distance`` is that to the mean of the segment's rows.  A start can settle on a poor
    division, so several are tried and the one with the smallest sum of squares is kept;
    one that leaves a segment empty only if all do.
    """
    stats = scaling_stats(rows, features).first().asDict()
    scaled = apply_scaling(rows.select(ID, *features), stats, features)
    vectors = stored(trees.stable_rows(trees.assemble(scaled, features).select(ID, "features")), "segment-vectors")
    fits = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-6).fit(vectors) for seed in range(starts)]
    best = min(fits, key=lambda m: (sum(n == 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    sizes = best.summary.clusterSizes
    by_size = sorted(range(len(sizes)), key=lambda c: (-sizes[c], c))
    number = F.array(*[F.lit(by_size.index(c)) for c in range(len(sizes))])
    placed = best.transform(vectors).select(
        ID, vector_to_array("features").alias("x"), F.get(number, F.col("prediction")).alias("segment"))
    means = placed.groupBy("segment").agg(
        F.array(*[F.avg(F.col("x")[i]) for i in range(len(features))]).alias("mean"))
    square = F.zip_with("x", "mean", lambda a, b: (a - b) * (a - b))
    far = F.sqrt(F.aggregate(square, F.lit(0.0), lambda total, d: total + d))
    # One row per segment, so the means fit any executor.
    found = placed.join(F.broadcast(means), "segment").select(ID, "segment", far.alias("distance"))
    return stored(rows.join(found, ID), "segments")


def profiles(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per segment: rows, share of dropouts and the mean of each feature in its own unit."""
    return rows.groupBy("segment").agg(
        F.count("*").alias("n_rows"), F.avg(LABEL).alias("dropout_share"),
        *[F.avg(f).alias(f) for f in features])
