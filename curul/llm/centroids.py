"""Exact centroid clustering that skips most distances: geometric drift tightening.

Every vector keeps a lower bound on its distance to all centroids but its own. When centroids move,
the bound must be loosened, plainly by the full drift. But seen from a whole cluster, which lies in a
sphere, a centroid that moves sideways comes hardly closer: with m halfway between its old and new
place, the gain is at most the drift times the cosine of the angle at m between the direction of
movement and the point. The least such angle over the sphere follows in the plane through the sphere's
centre, m and the movement. Vectors whose own centroid is nearer than the loosened bound stay where they
are; only the others, the ambiguous ones, are compared with all centroids.

Distances and means are worked out on integers, so the result doesn't depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.session import work_dir

#: Largest magnitude of an integer component: squared distances over 64 of them stay below 2**63.
LARGEST = 1 << 26
#: Up to this magnitude products are exact in double precision, which is faster.
LARGEST_FLOAT = 1 << 22


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to all centroids."""
    large = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) > LARGEST_FLOAT
    kind = np.int64 if large else np.float64
    x, c = x.astype(kind), centroids.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def tightened_drift(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a vector in it.

    ``old`` and ``new`` are the centroids before and after they moved, and ``radius`` that of the spheres
    around the old ones which hold the clusters' vectors.
    """
    move = (new - old).astype(float)
    drift = np.linalg.norm(move, axis=1)
    to_centre = old[:, None, :] - (old + move / 2)[None, :, :]  # cluster, moved centroid
    away = np.linalg.norm(to_centre, axis=2)
    along = (to_centre * move).sum(axis=2)
    outside = away > radius[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(along / (away * drift), -1, 1)) - np.arcsin(np.clip(radius[:, None] / away, 0, 1))
        nearer = np.where(outside, drift * np.cos(np.clip(angle, 0, np.pi / 2)), drift)
    nearer = np.where(drift > 0, nearer, 0.0)
    np.fill_diagonal(nearer, 0.0)
    return nearer.max(axis=1, initial=0.0)


def assign(x: np.ndarray, cluster: np.ndarray, bound: np.ndarray, centroids: np.ndarray,
           drift: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (ties: the smaller number), squared distance to it, new lower bound.

    ``cluster`` and ``bound`` are those of the round before, -1 and anything for new vectors, and
    ``drift`` is what a cluster's bounds are loosened by.
    """
    own = np.maximum(cluster, 0)
    gap = x - centroids[own]
    distance = (gap * gap).sum(axis=1)
    bound = np.where(cluster < 0, -np.inf, bound - drift[own])
    # The margin covers rounding in the bounds; the distances are exact.
    near = np.sqrt(distance.astype(float))
    ambiguous = np.flatnonzero(near * (1 + 1e-9) + 1e-6 >= bound)
    cluster = cluster.copy()
    if len(ambiguous):
        every = squared_distances(x[ambiguous], centroids)
        best = every.argmin(axis=1)
        at = np.arange(len(ambiguous))
        cluster[ambiguous], distance[ambiguous] = best, every[at, best]
        every[at, best] = np.iinfo(np.int64).max
        bound[ambiguous] = np.sqrt(every.min(axis=1).astype(float))
    return cluster, distance, bound


def whole_vectors(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """``vec_id`` and ``point``, the components times ``scale`` rounded down, of all usable vectors."""
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST), F.lit(False)))
    return embeddings.where(usable).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point"))


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64,
                    scale: float = 256.0, seed: int = 2) -> DataFrame:
    """Clusters of vectors after ``rounds`` of exact k-means (Lloyd's algorithm).

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to its centroid), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and ``centroid`` (its components).
    Components are multiplied by ``scale`` and rounded down. The first centroids are the vectors whose
    ids have the smallest SHA-256 under ``seed``; each round assigns every vector to its nearest
    centroid, the smaller number winning ties, and moves non-empty centroids to their mean, rounded
    down. At the end vectors are assigned once more.

    Vectors that are null, of another length, or with a component that is null, not finite or of a
    magnitude of 2**26 or more after scaling have no cluster and are left out. Each row of a repeated
    ``vec_id`` is a vector, other columns are ignored, fewer vectors than ``clusters`` give fewer
    clusters, and an empty table gives an empty one.

    Each round's state is a table in the shared working folder. Only the centroids and a row of sums for
    each cluster pass through the driver.
    """
    spark, kind = embeddings.sparkSession, embeddings.schema["vec_id"].dataType.simpleString()
    base = work_dir(spark, "clusters")
    state = f"vec_id {kind}, point array<int>, cluster int, distance bigint, bound double"
    (whole_vectors(embeddings, dimensions, scale)
     .selectExpr("vec_id", "point", "-1 as cluster", "0L as distance", "0D as bound").write.parquet(f"{base}/0"))
    points = spark.read.parquet(f"{base}/0")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    found = points.orderBy(first, "point").select("point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in found], dtype=np.int64).reshape(-1, dimensions)
    drift = np.zeros(len(centroids))

    def step(centroids: np.ndarray, drift: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = batch.column("point").flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)
                    cluster, distance, bound = assign(
                        x, batch.column("cluster").to_numpy(), batch.column("bound").to_numpy(), centroids, drift)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("vec_id"), batch.column("point"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(bound)],
                        ["vec_id", "point", "cluster", "distance", "bound"])
        return run

    for nth in range(1, rounds + 2):
        points.mapInArrow(step(centroids, drift), state).write.parquet(f"{base}/{nth}")
        points = spark.read.parquet(f"{base}/{nth}")
        sums = [F.sum(F.col("point")[i]) for i in range(dimensions)] if nth <= rounds else []
        totals = points.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("farthest"),
                                               F.sum("distance").alias("inertia"), F.array(*sums).alias("sums")).collect()
        if nth <= rounds:
            moved, radius = centroids.copy(), np.zeros(len(centroids))
            for r in totals:
                moved[r["cluster"]] = [total // r["n"] for total in r["sums"]]
                radius[r["cluster"]] = np.sqrt(r["farthest"]) * (1 + 1e-9)
            drift = tightened_drift(centroids, moved, radius) * (1 + 1e-9)
            centroids = moved
    inertia = sum(r["inertia"] for r in totals)
    named = [(r["cluster"], r["inertia"], inertia, centroids[r["cluster"]].tolist()) for r in totals]
    table = spark.createDataFrame(named, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return points.select("vec_id", "cluster", "distance").join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

