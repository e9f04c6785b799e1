"""Centroid clustering of whole-number vectors by a bisector tournament.

Between two centroids lies a plane: its normal is their difference, and the
sign of one linear test tells which of them is nearer. A vector's nearest
centroid is found like the winner of a tournament: the best so far meets the
next one, and the loser is out. All numbers are integers, so a tie is exactly
zero, and then the smaller number wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.session import saved
from milepost.tables import load

COMPONENTS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
SCALE = 256
# Greater components would not leave room for exact distances in 64 bits.
LARGEST = 2 ** 19
_ROWS = 2048  # tested at a time, so that they stay in the processor's cache


class Bisectors:
    """Normals and thresholds of the planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids ** 2).sum(axis=1)
        self.normals = centroids[None] - centroids[:, None]
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid; of several, the smallest."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.normals)):
            side = 2 * np.einsum("ij,ij->i", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, vector)``: each usable embedding with components ``floor(256 * x)``.

    Left out are null embeddings, those of another length, and those with a
    component that is null, not finite, or at least 2**19 in size.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST))
    return vectors.where((F.size("embedding") == components) & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))


def _assigned(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    planes = Bisectors(centroids)
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            rows = batch.slice(at, _ROWS)
            vectors = rows.column("vector").flatten().to_numpy().astype(np.int64).reshape(rows.num_rows, -1)
            yield rows.column("vec_id"), vectors, planes.nearest(vectors)


def _sums(centroids: np.ndarray) -> Callable:
    """For every cluster of a task's vectors, their number and the sum of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors, cluster in _assigned(centroids, batches):
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            sums[present] += np.add.reduceat(vectors[order], first)
            counts += np.bincount(cluster, minlength=len(centroids))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))],
                                         ["cluster", "count", "sums"])
    return run


def _distances(centroids: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, cluster in _assigned(centroids, batches):
            distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])
    return run


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest digests: the same in every run, and at most ``clusters`` of them."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays. The driver gets one row for each."""
    means = centroids.copy()
    totals = (vectors.mapInArrow(_sums(centroids), "cluster long, count long, sums array<long>").groupBy("cluster")
              .agg(F.sum("count").alias("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])]).alias("sums")))
    for row in totals.collect():
        means[row["cluster"]] = [s // row["count"] for s in row["sums"]]
    return means


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored,
    and repeated rows count each time. A null ``vec_id`` is clustered like any
    other, but chosen last as a first centroid. With fewer vectors than
    clusters, each one starts a centroid; an empty table gives no rows.
    ``distance`` is the squared distance to the centroid, and the inertias are
    its sums over the cluster and over everything.
    """
    whole = saved(whole_vectors(vectors, components), "vectors")
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return whole.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))])
    for _ in range(rounds):
        centroids = moved(whole, centroids)
    found = saved(whole.mapInArrow(_distances(centroids), "vec_id long, cluster int, distance long"), "clustered")
    sums = found.groupBy("cluster").agg(F.sum("distance")).collect()  # one row for each cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = whole.sparkSession.createDataFrame(
        [(c, s, sum(r[1] for r in sums), digests[c]) for c, s in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable embedding."""
    return cluster_vectors(load(spark, tables_dir, "embeddings"))
