"""Exact k-means over integer vectors that compares most vectors with few centroids.

Every vector carries an upper bound of the distance to its own centroid and a
lower bound of the distance to all others.  While the first stays below the
second, the vector keeps its cluster unseen.  When centroids move, the lower
bounds must give way, but seldom by the whole drift: the vectors of a cluster
lie in a sphere, and in the plane through its centre and the move of another
centroid one can read off how much nearer that centroid can have come to any
point of the sphere.  Vectors whose bounds meet are compared with all centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.llm.tables import prepare_workers
from lookout.sources.storage import stored

SCALE = 256
LARGEST = 1 << 27  # up to here, squared distances of 64 components fit a 64-bit number
_EXACT_IN_FLOATS = 1 << 22
_SLACK = 1e-9
_STATE = "vec_id bigint, vector array<int>, cluster int, upper double, lower double"
_SUMS = "cluster int, component int, total bigint, radius double"


def integer_vectors(embeddings: DataFrame, dim: int = 64, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with every component x as floor(scale * x).

    Vectors of another length, and those with null, non-finite or enormous
    components (``LARGEST`` or more after scaling), take no part.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    in_range = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    usable = embeddings.where((F.size("embedding") == dim) & in_range)
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.cast("array<int>").alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: str) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 after ``seed:``; rows without an id come last."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(key.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, by how much any other centroid can have come nearer to a point of its sphere.

    The spheres lie around the old centroids.  Seen from the middle of a move,
    a point at angle a to its direction is approached by at most the length of
    the move times cos(a); the sphere spans the angles within asin(radius /
    distance) of its centre's.
    """
    move = (new - old).astype(np.float64)
    length = np.linalg.norm(move, axis=1)
    to_centre = old[:, None] - (old + new)[None] / 2
    distance = np.linalg.norm(to_centre, axis=2)
    along = np.einsum("ijd,jd->ij", to_centre, move)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip(along / (distance * length), -1, 1))
        angle -= np.arcsin(np.clip(radius[:, None] / distance, 0, 1))
    nearer = length * np.cos(np.clip(np.nan_to_num(angle), 0, np.pi / 2))
    nearer[distance <= radius[:, None]] = np.broadcast_to(length, nearer.shape)[distance <= radius[:, None]]
    np.fill_diagonal(nearer, 0)
    return nearer.max(1) * (1 + _SLACK) + _SLACK


def _numbers(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as a type in which their products are exact: doubles where they are small, else 64-bit integers."""
    small = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT_IN_FLOATS
    kind = np.float64 if small else np.int64
    return vectors.astype(kind), centroids.astype(kind)


def own_distances(vectors: np.ndarray, cluster: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to its centroid."""
    gap = vectors.astype(np.int64) - centroids[cluster]
    return np.einsum("nd,nd->n", gap, gap)


def assign(vectors, cluster, upper, lower, centroids, drift, loose):
    """New ``cluster, upper, lower`` after the centroids moved; a tie goes to the smaller number."""
    upper, lower, cluster = upper + drift[cluster], lower - loose[cluster], cluster.copy()
    near = np.flatnonzero(upper * (1 + _SLACK) >= lower)
    known = near[np.isfinite(upper[near])]
    upper[known] = np.sqrt(own_distances(vectors[known], cluster[known], centroids)) * (1 + _SLACK)
    near = near[upper[near] * (1 + _SLACK) >= lower[near]]
    if len(near):
        v, c = _numbers(vectors[near], centroids)
        squares = (v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)
        cluster[near] = best = squares.argmin(1)
        rows = np.arange(len(near))
        upper[near] = np.sqrt(squares[rows, best].astype(np.float64)) * (1 + _SLACK)
        others = squares.astype(np.float64)
        others[rows, best] = np.inf
        lower[near] = np.sqrt(others.min(1)) * (1 - _SLACK)
    return cluster, upper, lower


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _assigned(state: DataFrame, centroids: np.ndarray, drift: np.ndarray, loose: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors, *bounds = batch.columns
            found = assign(
                _matrix(vectors, centroids.shape[1]),
                *(b.to_numpy(zero_copy_only=False) for b in bounds),
                centroids,
                drift,
                loose,
            )
            columns = [ids, vectors, pa.array(found[0], pa.int32()), *map(pa.array, found[1:])]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "cluster", "upper", "lower"])

    return state.mapInArrow(run, _STATE)


def _sums(state: DataFrame, k: int, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, componentwise sums and largest upper bound of every cluster, summed in each task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, radius = np.zeros((k, dim + 1), np.int64), np.zeros(k)
        for batch in batches:
            vectors, cluster, upper = batch.columns
            cluster = cluster.to_numpy()
            np.maximum.at(radius, cluster, upper.to_numpy())
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            if len(present):
                rows = _matrix(vectors, dim)[order].astype(np.int64)
                total[present, :dim] += np.add.reduceat(rows, first, axis=0)
                total[:, dim] += np.bincount(cluster, minlength=k)
        cells = [np.repeat(np.arange(k), dim + 1), np.tile(np.arange(dim + 1), k), total.ravel(), np.repeat(radius, dim + 1)]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.float64()]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, cells, types)), ["cluster", "component", "total", "radius"])

    parts = state.select("vector", "cluster", "upper").mapInArrow(run, _SUMS)
    total, radius = np.zeros((k, dim + 1), np.int64), np.zeros(k)
    for r in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.max("radius").alias("radius")).collect():
        total[r.cluster, r.component], radius[r.cluster] = r.total, r.radius
    return total[:, dim], total[:, :dim], radius


def cluster_vectors(embeddings: DataFrame, k: int = 40, rounds: int = 5, dim: int = 64, seed: str = "2") -> DataFrame:
    """Clusters of all vectors after ``rounds`` rounds of k-means and a last assignment.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``: distances are squared and exact, the inertias are their
    sums over the cluster and over all vectors, and the digest is that of the
    centroid's components in decimal, joined by commas.

    A new centroid is the componentwise floor of its vectors' mean; an empty
    cluster keeps its centroid.  With fewer than ``k`` vectors there are as many
    clusters as vectors, and none for an empty table.  Repeated rows count as
    often as they occur; a row without an id is clustered but starts no
    centroid unless ids run out.  Vectors that ``integer_vectors`` leaves out
    are absent.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    vectors = integer_vectors(embeddings, dim)
    centroids = first_centroids(vectors, k, seed)
    k = len(centroids)
    if not k:
        columns = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], columns)
    unknown = F.lit(float("inf"))
    state = vectors.select("vec_id", "vector", F.lit(0).alias("cluster"), unknown.alias("upper"), F.lit(0.0).alias("lower"))
    drift = loose = np.zeros(k)
    for step in range(rounds + 1):
        before, state = state, _assigned(state, centroids, drift, loose).persist(StorageLevel.MEMORY_AND_DISK)
        count, total, radius = _sums(state, k, dim)
        before.unpersist()
        if step < rounds:
            moved = np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], centroids)
            drift = np.linalg.norm((moved - centroids).astype(np.float64), axis=1) * (1 + _SLACK)
            loose, centroids = loosening(centroids, moved, radius), moved

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors, cluster = batch.columns
            distance = own_distances(_matrix(vectors, dim), cluster.to_numpy(), centroids)
            yield pa.RecordBatch.from_arrays([ids, cluster, pa.array(distance)], ["vec_id", "cluster", "distance"])

    measured = state.select("vec_id", "vector", "cluster").mapInArrow(measure, "vec_id bigint, cluster int, distance bigint")
    found = stored(measured, "clusters")
    state.unpersist()
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    joined = found.join(F.broadcast(facts), "cluster")  # one row per cluster
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
