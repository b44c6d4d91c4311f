"""Centroid clustering with Ptolemaic pivots.

The distances of every vector to a few pivots are computed once and stored.  For
any four points, Ptolemy's inequality holds between their distances, so two pivots
p and q bound the distance between a vector x and a centroid c from below:

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

In each round, the centroid with the smallest bound is measured first, then only
those whose bound does not exceed the distance found.  Bounds are rounded down and
distances between whole numbers are exact, so every vector gets its true nearest
centroid, the first one if several are equally near.

The pivots are the first centroids, each paired with the next one: vectors that
form clusters are told apart best from points inside the clusters.  Every round is
one pass over the stored vectors; tasks add up their own vectors first, so only a
few sums reach the driver.

Vectors are made of whole numbers up to 2**27 in size.  Null vectors, and those of
another length than asked for, take no part.  Equal vectors fall into the same
cluster.  With fewer vectors than clusters, there are as many clusters as vectors.
Rows without an id are clustered, but start no cluster unless no others are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.vectors import finite, matrix
from coursecast.llm.written import with_bounded_batches, written

_ROWS = 4096


def whole_vectors(vectors: DataFrame, column: str, width: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(scale * x).  Leaves out
    vectors without exactly ``width`` finite components."""
    value = finite(column)
    return (vectors.where(F.size(column) == width).where(value.isNotNull())
            .select("vec_id", F.transform(value, lambda x: F.floor(x * scale)).alias("vector")))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``a`` to all rows of ``b``."""
    return np.stack([np.sqrt(((a - row).astype(float) ** 2).sum(axis=1)) for row in b], axis=1)


class Centroids:
    """Centroids with their distances to the pivots."""

    def __init__(self, points: np.ndarray, pivots: np.ndarray):
        self.points = points
        apart = _distances(pivots, pivots)
        after = np.roll(np.arange(len(pivots)), -1)
        self.pairs = [(p, q, apart[p, q]) for p, q in enumerate(after) if apart[p, q] > 0]
        self.to_pivots = _distances(points, pivots)

    def bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """Lower bound of each vector's squared distance to each centroid."""
        most = np.zeros((len(to_pivots), len(self.points)))
        for p, q, apart in self.pairs:
            one = to_pivots[:, p, None] * (self.to_pivots[:, q] / apart)
            other = to_pivots[:, q, None] * (self.to_pivots[:, p] / apart)
            room = 1e-12 * (one + other)
            np.maximum(most, np.abs(one - other) - room, out=most)
        return most**2 * (1 - 1e-12)

    def nearest(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number and squared distance of each vector's nearest centroid, and how
        many distances were measured."""
        bound = self.bounds(to_pivots)
        cluster = bound.argmin(axis=1)
        distance = ((vectors - self.points[cluster]) ** 2).sum(axis=1)
        measured = len(vectors)
        for number, point in enumerate(self.points):
            left = np.flatnonzero((bound[:, number] <= distance) & (cluster != number))
            own = ((vectors[left] - point) ** 2).sum(axis=1)
            nearer = (own < distance[left]) | ((own == distance[left]) & (number < cluster[left]))
            cluster[left[nearer]], distance[left[nearer]] = number, own[nearer]
            measured += len(left)
        return cluster, distance, measured


def _parts(batches: Iterator[pa.RecordBatch], vector: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for a in range(0, len(batch), _ROWS):
            part = batch.slice(a, _ROWS)
            yield part, matrix(part.column(vector))


def pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with their ``distances`` to the pivots, stored."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in _parts(batches, 1):
            far = _distances(own, pivots)
            ends = pa.array(np.arange(len(own) + 1, dtype=np.int32) * far.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(ends, pa.array(far.ravel()))],
                ["vec_id", "vector", "distances"])

    return written(with_bounded_batches(vectors).mapInArrow(
        measure, "vec_id bigint, vector array<bigint>, distances array<double>"), "pivot-distances")


def _moved(table: DataFrame, centroids: Centroids) -> np.ndarray:
    """The floor of the mean vector of each cluster; empty clusters stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids.points)
        count = np.zeros(len(sums), np.int64)
        for part, own in _parts(batches, 0):
            cluster, _, _ = centroids.nearest(own, matrix(part.column(1)))
            for number in np.unique(cluster):
                sums[number] += own[cluster == number].sum(axis=0)
            count += np.bincount(cluster, minlength=len(sums))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64())),
                                          pa.array(count[used])], ["cluster", "sums", "n"])

    sums = table.select("vector", "distances").mapInArrow(add, "cluster bigint, sums array<bigint>, n bigint")
    means = (sums.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
             .groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"),
                                              F.sum("n").alias("n")))
    points = centroids.points.copy()
    for row in means.collect():
        points[row.cluster, row.place] = int(row.total) // row.n
    return points


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Every row with its ``cluster``, squared ``distance`` to the centroid, the sums
    of these over the cluster and over all (``cluster_inertia``, ``inertia``) and the
    digest of the centroid's components.

    ``vectors`` has ``vec_id`` and ``vector`` (array<bigint>, all of one length).  The
    first centroids are the vectors whose id has the smallest digest with ``seed``.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vector is not null").select(F.col("vec_id").cast("long"), "vector")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(F.asc_nulls_last(digest), "vector").limit(clusters).collect()
    schema = "vec_id bigint, cluster int, distance bigint"
    if not first:
        return spark.createDataFrame(
            [], f"{schema}, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    pivots = points = np.array([r.vector for r in first], np.int64)
    table = pivot_distances(rows, pivots)
    for _ in range(rounds):
        points = _moved(table, Centroids(points, pivots))
    last = Centroids(points, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own in _parts(batches, 1):
            cluster, distance, _ = last.nearest(own, matrix(part.column(2)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = written(table.mapInArrow(assign, schema), "clusters")
    inertia = {r.cluster: r.total for r in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(number, total, sum(inertia.values()),
              hashlib.sha256(",".join(map(str, points[number].tolist())).encode()).hexdigest())
             for number, total in inertia.items()]
    return assigned.join(F.broadcast(spark.createDataFrame(
        about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
