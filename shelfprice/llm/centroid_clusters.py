"""Clusters of vectors around centroids, in whole numbers, with a table of pivot distances.

The distances of every vector to a few fixed pivots are stored once. By the triangle
inequality they bound its distance to any later centroid from below, so each round
computes exact distances only for the centroids that can still be the nearest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir, ship_package, staged

SCALE = 64
# Whole components stay within this, so that any squared distance fits a long.
LARGEST = (1 << 27) - 1
TABLE = "vec_id long, point array<int>, to_pivots array<long>"


def whole(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST).astype(np.int64)


def squared(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    apart = points - other
    return np.einsum("ij,ij->i", apart, apart)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each point's nearest centroid (the smaller on ties) and its squared distance."""
    near = np.sqrt(to_pivots)
    bound = np.zeros((len(points), len(centroids)))
    for p, pivot in enumerate(pivots):
        np.maximum(bound, np.abs(near[:, p, None] - np.sqrt(squared(centroids, pivot))), out=bound)
    reached = np.sqrt(squared(points, centroids[bound.argmin(1)]))
    # The slack covers rounding of the square roots.
    alive = bound <= reached[:, None] * (1 + 1e-12) + 1e-5
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero(alive[:, c])
        distance[rows, c] = squared(points[rows], centroid)
    cluster = distance.argmin(1)
    return cluster, distance[np.arange(len(points)), cluster]


def _measured(batches, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Whole-number points with their squared distances to the pivots."""
    for batch in batches:
        if len(batch):
            points = whole(matrix(batch.column(1), pivots.shape[1]))
            distances = np.stack([squared(points, pivot) for pivot in pivots], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(points.astype(np.int32)), _lists(distances)], ["vec_id", "point", "to_pivots"])


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())


def _assigned(batches, centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        if len(batch):
            points = matrix(batch.column(1), pivots.shape[1]).astype(np.int64)
            yield batch.column(0), points, *nearest(points, matrix(batch.column(2), len(pivots)), centroids, pivots)


def _totals(batches, centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per task and cluster: how many vectors it has, and the sum of each component."""
    count = np.zeros(len(centroids), np.int64)
    total = np.zeros(centroids.shape, np.int64)
    for _, points, cluster, _ in _assigned(batches, centroids, pivots):
        count += np.bincount(cluster, minlength=len(centroids))
        for c in np.unique(cluster):
            total[c] += points[cluster == c].sum(0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count)), pa.int32()), pa.array(count), _lists(total)],
                                     ["cluster", "n", "total"])


def _placed(batches, centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, _, cluster, distance in _assigned(batches, centroids, pivots):
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                         ["vec_id", "cluster", "distance"])


def moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: exact means rounded down; empty ones stay."""
    sums = (table.mapInArrow(lambda b: _totals(b, centroids, pivots), "cluster int, n long, total array<long>")
            .select("cluster", "n", F.posexplode("total").alias("at", "part"))
            .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("sum")))
    after = centroids.copy()
    for row in sums.filter("n > 0").collect():
        after[row["cluster"], row["at"]] = int(row["sum"]) // row["n"]
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = 16, dimension: int = 64, rounds: int = 3, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of every vector.

    Vectors take part if they have ``dimension`` components, none null or non-finite; each
    component counts as the whole number below 64 times its value, held to +-(2^27 - 1). The
    first centroids are the vectors whose seeded ids hash lowest, ties by their components; there are fewer
    than ``clusters`` if there are fewer vectors. Repeated rows each count, null ids
    hash as an empty text, and without vectors the result is empty. Distances are squared; a sum of them
    that exceeds a long is null. The driver holds only the centroids and pivots.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    kept = (vectors.filter((F.size(vector) == dimension) & finite)
            .select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(hashed, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<long>")
    pivots = whole(np.array([row["vector"] for row in first]))
    path = os.path.join(scratch_dir(spark, "pivot-table"), "table")
    kept.mapInArrow(lambda b: _measured(b, pivots), TABLE).write.parquet(path)
    table = spark.read.schema(TABLE).parquet(path)
    centroids = pivots
    for _ in range(rounds):
        centroids = moved(table, centroids, pivots)
    placed = staged(table.mapInArrow(lambda b: _placed(b, centroids, pivots),
                                     "vec_id long, cluster int, distance long"))
    # At most one row a cluster.
    sums = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    numbered = spark.createDataFrame([(c, centroid.tolist()) for c, centroid in enumerate(centroids)],
                                     "cluster int, centroid array<long>")
    about = (sums.withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
             .join(numbered, "cluster"))
    return (placed.join(F.broadcast(about), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
