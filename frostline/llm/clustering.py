"""Centroid clustering that measures a vector anew only where its cluster is in doubt.

Each vector keeps an upper bound of the distance to its own centroid and a lower
bound of that to all others.  When centroids move, the lower bound must be loosened.
Taking off the whole way that a centroid went is safe but wasteful: most of the move
is sideways, as seen from the cluster.  All of a cluster's vectors lie in a ball, and
in the plane through the ball's centre and the two positions of the other centroid,
the angle under which the ball sees the move tells how much nearer that centroid can
have come to any of them.  Vectors whose bounds then still overlap are compared with
all centroids, exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tables import read, stored
from frostline.llm.vector_codes import add_groups, components, moved, partial_sums, squared_distances
from frostline.llm.vector_search import integer_vectors

CLUSTERS = 40
ROUNDS = 5
#: Room for the rounding of bounds (relative) and angles; closer calls are decided exactly.
ROUNDING = 1e-7


def approach(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer any other centroid can have come to a vector of each cluster.

    ``before`` and ``after`` are the centroids' positions; the vectors of cluster c
    lie within ``radius[c]`` of ``before[c]``. For a centroid that moves from p to q
    with midpoint m, |x - p| - |x - q| is at most |q - p| times the cosine of the
    angle between x - m and q - p, because |x - p| + |x - q| is at least 2 |x - m|.
    """
    before, move = before.astype(float), (after - before).astype(float)
    length = np.sqrt((move * move).sum(1))
    # Entry (c, j): the ball of cluster c, seen from the middle of the way of centroid j.
    middle = before + move / 2
    sight = before[:, None, :] - middle[None, :, :]
    distance = np.sqrt((sight * sight).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.einsum("cjd,jd->cj", sight, move) / (distance * length)
        spread = np.arcsin(np.minimum(radius[:, None] / distance, 1.0))
        angle = np.arccos(np.clip(cosine, -1.0, 1.0)) - spread - ROUNDING
        nearer = length * np.cos(np.clip(angle, 0.0, np.pi / 2))
    nearer = np.where(distance > radius[:, None], nearer, length)
    nearer[:, length == 0] = 0.0
    np.fill_diagonal(nearer, 0.0)
    return nearer.max(1)


def reassign(x: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray,
             centroids: np.ndarray) -> int:
    """Give vectors their nearest centroid, the first if several are, and update their bounds in place.

    Returns how many had to be compared with all centroids.
    """
    def unsure(rows: np.ndarray) -> np.ndarray:
        return rows[upper[rows] * (1 + ROUNDING) >= lower[rows] * (1 - ROUNDING)]

    rows = unsure(np.arange(len(x)))
    gap = x[rows] - centroids[cluster[rows]]
    upper[rows] = np.sqrt((gap * gap).sum(1))
    rows = unsure(rows)
    distances = squared_distances(x[rows], centroids)
    best = distances.argmin(1)
    cluster[rows], upper[rows] = best, np.sqrt(distances[np.arange(len(rows)), best])
    if len(centroids) > 1:
        distances[np.arange(len(rows)), best] = np.iinfo(np.int64).max
        lower[rows] = np.sqrt(distances.min(1))
    else:
        lower[rows] = np.inf
    return len(rows)


def _assign(centroids: np.ndarray, drift: np.ndarray, nearer: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = components(batch, centroids.shape[1])
            cluster = batch.column("cluster").to_numpy().copy()
            upper = batch.column("upper").to_numpy() + drift[cluster]
            lower = batch.column("lower").to_numpy() - nearer[cluster]
            reassign(x, cluster, upper, lower, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.array(cluster), pa.array(upper), pa.array(lower)],
                ["vec_id", "v", "cluster", "upper", "lower"])

    return run


def _sum_clusters(clusters: int, dimensions: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            add_groups(totals, batch.column("cluster").to_numpy(), components(batch, dimensions))
        yield partial_sums(totals)

    return run


def _measure(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gap = components(batch, centroids.shape[1]) - centroids[batch.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("cluster"), pa.array((gap * gap).sum(1))],
                ["vec_id", "cluster", "distance"])

    return run


def cluster(vectors: DataFrame, dimensions: int, clusters: int = CLUSTERS, rounds: int = ROUNDS,
            seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Clusters of vectors around moving centroids: vec_id, cluster, squared distance; and the centroids.

    ``vectors`` has vec_id and ``v``, an array of longs; those of another length than
    ``dimensions`` are left out. The first centroids are the vectors whose ids,
    hashed with the seed, come first; with fewer vectors there are fewer clusters,
    and with none the result is empty. Each round assigns every vector to its
    nearest centroid (the first of equally near ones) and moves the centroids to
    their vectors' means, rounded down; then vectors are assigned once more.
    Repeated rows count as often as they occur. A vector without an id is clustered
    but never starts a cluster.
    """
    state = vectors.where(F.size("v") == dimensions).select(
        "vec_id", "v", F.lit(0).cast("long").alias("cluster"), F.lit(float("inf")).alias("upper"),
        F.lit(0.0).alias("lower"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.where(F.col("vec_id").isNotNull()).orderBy(order, "v").limit(clusters).select("v").collect()
    centroids = np.array([row.v for row in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return state.limit(0).select("vec_id", "cluster", F.lit(0).cast("long").alias("distance")), centroids
    drift = nearer = np.zeros(len(centroids))
    for left in range(rounds, -1, -1):
        state = stored(state.mapInArrow(_assign(centroids, drift, nearer), state.schema))
        if left:
            radius = np.zeros(len(centroids))
            for k, most in state.groupBy("cluster").agg(F.max("upper")).collect():
                radius[k] = most * (1 + ROUNDING)
            partial = state.select("cluster", "v").mapInArrow(_sum_clusters(*centroids.shape), "cell long, total long")
            before, centroids = centroids, moved(partial, centroids)
            drift = np.sqrt(((centroids - before) ** 2).sum(1))
            nearer = approach(before, centroids, radius)
    return state.mapInArrow(_measure(centroids), "vec_id long, cluster long, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables: str, dimensions: int = 64) -> DataFrame:
    """The cluster of every embedding, how far it lies from the centre, and how tight the clusters are."""
    found, centroids = cluster(integer_vectors(read(spark, tables, "embeddings")), dimensions)
    found = stored(found)
    # One row per cluster, of which there are at most CLUSTERS.
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = spark.createDataFrame([(k, total, sum(sums.values()), digests[k]) for k, total in sums.items()],
                                    "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select(
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia",
        "centroid_sha256")
