"""Cluster integer vectors around centroids that meet in a tournament.

The plane halfway between two centroids tells which of them is nearer: its
normal and threshold are whole numbers, known before any vector is read. Each
vector keeps a winner that meets the other centroids one after another, so k - 1
sign tests leave its nearest centroid. Only that one's distance is computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
COMPONENTS = 64
SEED = "2:"
# Whole components stay below this, so that squared distances of 64 components fit in 63 bits.
LARGEST = 1 << 27
_VECTORS_AT_ONCE = 2_048


@dataclass(frozen=True)
class Bisectors:
    """Centroids with the planes between each two of them."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Bisectors:
        lengths = (centroids**2).sum(axis=1)
        return cls(centroids, 2 * (centroids[None] - centroids[:, None]), lengths[None] - lengths[:, None])

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid of each vector, the smaller one where two are equally near."""
        winner = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", self.normals[winner, challenger], vectors) - self.thresholds[winner, challenger]
            winner[side > 0] = challenger
        return winner


def whole_vectors(vectors: pa.Array, scale: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of usable vectors, and their components times ``scale`` rounded down.

    A vector is usable with exactly ``components`` components, each of them
    finite and, once scaled, below ``LARGEST``.
    """
    right = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), components), False).to_numpy(zero_copy_only=False))
    own = vectors.take(pa.array(right))
    values = own.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, components)
    scaled = np.floor(scale * values)
    usable = (np.abs(scaled) < LARGEST).all(axis=1)
    return right[usable], scaled[usable].astype(np.int64)


def first_centroids(rows: DataFrame, key: str, vector: Column, clusters: int, scale: int, components: int, seed: str) -> np.ndarray:
    """The ``clusters`` vectors of least hash; every task sends on as many at most."""
    # NaN counts as larger than any number.
    scaled = lambda x: scale * x.cast("double")
    finite = F.forall(vector, lambda x: x.isNotNull() & (scaled(x) >= 1 - LARGEST) & (scaled(x) < LARGEST))
    usable = rows.where((F.size(vector) == components) & finite)
    order = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    found = usable.select(order.alias("order"), vector.cast("array<double>").alias("vector")).orderBy("order", "vector").limit(clusters)
    chosen = [row.vector for row in found.collect()]
    return np.floor(scale * np.array(chosen, np.float64).reshape(-1, components)).astype(np.int64)


def _moved(rows: DataFrame, planes: Bisectors, scale: int, components: int) -> np.ndarray:
    """Centroids at the means of their vectors, rounded down; every task sends one row per centroid."""
    sent = rows.sparkSession.sparkContext.broadcast(planes)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(sent.value.centroids)
        counts, sums = np.zeros(k, np.int64), np.zeros((k, components), np.int64)
        for batch in batches:
            for _, vectors, winner in _assigned(batch.column(0), sent.value, scale, components):
                counts += np.bincount(winner, minlength=k)
                np.add.at(sums, winner, vectors)
        some = np.flatnonzero(counts)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(sums[some].ravel()), components).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some]), lists], ["cluster", "n", "sums"])

    parts = rows.select("vector").mapInArrow(total, "cluster int, n long, sums array<long>")
    means = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(components)])
    centroids = planes.centroids.copy()
    for cluster, n, *sums in means.collect():
        centroids[cluster] = [s // n for s in sums]
    return centroids


def _assigned(vectors: pa.Array, planes: Bisectors, scale: int, components: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for start in range(0, len(vectors), _VECTORS_AT_ONCE):
        places, whole = whole_vectors(vectors.slice(start, _VECTORS_AT_ONCE), scale, components)
        yield places + start, whole, planes.nearest(whole)


def cluster_vectors(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    components: int = COMPONENTS,
    seed: str = SEED,
) -> DataFrame:
    """One row per usable vector: key, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Components count in steps of ``1 / scale``, rounded down; all arithmetic is
    exact. The first centroids are the vectors whose key, after ``seed``, has the
    least SHA-256 hash. In each round every vector goes to its nearest centroid,
    the smaller number in a tie, and centroids with vectors move to their mean,
    rounded down. ``distance`` is the squared distance to the final centroid, the
    inertias are its sums over a cluster and over all.

    Vectors that are NULL, of another length or hold a NULL, non-finite or very
    large component (see ``LARGEST``) are left out, as are other columns. Fewer
    vectors than ``clusters`` each start a cluster; equal ones share the smallest
    number. Repeated rows are vectors of their own. No vectors give no rows.
    """
    own = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))
    centroids = first_centroids(own, "key", F.col("vector"), clusters, scale, components, seed)
    kind = own.schema["key"].dataType.simpleString()
    if not len(centroids):
        schema = f"key {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    for _ in range(rounds):
        centroids = _moved(own, Bisectors.between(centroids), scale, components)
    sent = rows.sparkSession.sparkContext.broadcast(Bisectors.between(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, vectors, winner in _assigned(batch.column(1), sent.value, scale, components):
                distances = ((vectors - sent.value.centroids[winner]) ** 2).sum(axis=1)
                columns = [batch.column(0).take(pa.array(places)), pa.array(winner.astype(np.int32)), pa.array(distances)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "cluster", "distance"])

    assigned = own.mapInArrow(assign, f"key {kind}, cluster int, distance long").checkpoint()
    # One row per cluster.
    inertias = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = [(c, inertia, sum(inertias.values()), digests[c]) for c, inertia in inertias.items()]
    per_cluster = rows.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
