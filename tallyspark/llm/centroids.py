"""Exact k-means on integer vectors, with most centroids ruled out by distances to a few pivots.

The pivots span a simplex. A vector's distances to them place it over that base, as the apex of a simplex with one
more corner: its coordinates within the base, and its height above it. Of two vectors only the direction of
their heights is unknown. So their distance lies between that of their apexes, and that of one apex and the other
one's mirror image below the base. A centroid that is farther away at best than another at worst can't be the nearest.
Those left are compared by exact integer distances.

The pivots never change, so apexes are computed once and stored with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.texts import read_texts, remove, stored

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
#: Components beyond this would give distances beyond 64 bits.
LARGEST = 1 << 27

VECTORS = "vec_id long, vector array<int>, apex array<double>"


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact squared distance of each row of ``a`` to that of ``b``."""
    return ((a - b) ** 2).sum(axis=-1)


class Simplex:
    """Apexes over a base of pivots. A pivot within the span of those before it adds nothing and is left out."""

    def __init__(self, pivots: np.ndarray):
        kept, corners = [pivots[0]], np.zeros((1, 0))
        for pivot in pivots[1:]:
            self.pivots, self.corners = np.array(kept), corners
            apex = self.apexes(pivot[None])
            if apex[0, -1] ** 2 > 1e-6 * squared_distances(pivot, kept[0]):
                corners = np.vstack([np.pad(corners, ((0, 0), (0, 1))), apex])
                kept.append(pivot)
        self.pivots, self.corners = np.array(kept), corners

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector its coordinates within the base, and its height above it, from its distances to the pivots."""
        far = np.stack([squared_distances(vectors, pivot) for pivot in self.pivots], axis=1).astype(float)
        corners = self.corners[1:]
        within = (far[:, :1] + (corners ** 2).sum(axis=1) - far[:, 1:]) / 2
        for k in range(len(corners)):  # each corner lies in the span of the axes up to its own
            within[:, k] = (within[:, k] - (within[:, :k] * corners[k, :k]).sum(axis=1)) / corners[k, k]
        height = np.sqrt(np.maximum(far[:, :1] - (within ** 2).sum(axis=1, keepdims=True), 0))
        return np.hstack([within, height])


def possible(apexes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each apex which of the ``others`` can be the nearest, by the bounds on their squared distances."""
    # einsum, as a matrix product may start threads, and hang in a worker that Spark has forked.
    inner = np.einsum("ik,jk->ij", apexes[:, :-1], others[:, :-1])
    middle = (apexes ** 2).sum(axis=1)[:, None] + (others ** 2).sum(axis=1) - 2 * inner
    spread = 2 * apexes[:, -1:] * others[:, -1]
    slack = 1e-3 + 1e-6 * middle.max(axis=1, keepdims=True, initial=0)  # more than rounding can add up to
    return middle - spread <= (middle + spread).min(axis=1, keepdims=True) + slack


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number and squared distance of each vector's nearest centroid, the smallest number among equals."""
    rows, numbers = np.nonzero(possible(apexes, centroid_apexes))
    far = squared_distances(vectors[rows], centroids[numbers])
    order = np.lexsort((numbers, far, rows))
    first = order[np.unique(rows, return_index=True)[1]]
    return numbers[first], far[first]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def usable(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """(vec_id, embedding): vectors with all their components, each finite and small enough for exact distances."""
    size = F.lit(LARGEST / SCALE)
    return embeddings.select("vec_id", F.col("embedding").cast("array<double>")).where(
        (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < size, F.lit(False))))


def placed(vectors: DataFrame, base: Simplex) -> DataFrame:
    """(vec_id, vector, apex): the vectors in integers, and their apexes over the base."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = whole(matrix(batch.column(1), base.pivots.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found.astype(np.int32)), pa.list_(pa.int32())),
                                              pa.array(list(base.apexes(found)), pa.list_(pa.float64()))], names=["vec_id", "vector", "apex"])

    return vectors.mapInArrow(place, VECTORS)


def whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors * SCALE).astype(np.int64)


def moved(vectors: DataFrame, base: Simplex, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of its vectors. Tasks send one sum per centroid."""
    count, width = centroids.shape
    apexes = base.apexes(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            found = matrix(batch.column(0), width).astype(np.int64)
            numbers, _ = nearest(found, matrix(batch.column(1), apexes.shape[1]), centroids, apexes)
            np.add.at(sums, numbers, found)
            sizes += np.bincount(numbers, minlength=count)
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(sizes), pa.array(list(sums), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    parts = vectors.select("vector", "apex").mapInArrow(add, "cluster int, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    result = centroids.copy()
    for row in totals.where("n > 0").collect():
        result[row.cluster] = np.array(row.sums) // row.n
    return result


def assigned(vectors: DataFrame, base: Simplex, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance): the nearest centroid of each vector, and the squared distance to it."""
    apexes = base.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, far = nearest(matrix(batch.column(1), centroids.shape[1]).astype(np.int64),
                                   matrix(batch.column(2), apexes.shape[1]), centroids, apexes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers, pa.int32()), pa.array(far)], names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")


def clustered(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
              seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """(vec_id, cluster, distance) of each vector after some rounds, and (cluster, inertia, centroid) of each cluster in use.

    Vectors count in steps of 1/64, rounded down. Those without all ``dimensions`` components, or with one that is
    null, not finite or of 2^21 and more, have no row. The first centroids are the vectors with the smallest hashes
    of seed and vec_id, which are the pivots too; where there are fewer vectors than ``clusters``, all of them.
    A null vec_id comes last, and repeated rows count each. ``distance`` is squared, and inertia its sum. An empty
    table gives no rows.
    """
    vectors, spark = usable(embeddings, dimensions), embeddings.sparkSession
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "embedding").limit(clusters).select("embedding").collect()
    about = "cluster int, inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), spark.createDataFrame([], about)
    centroids = whole(np.array([row.embedding for row in first]))
    base = Simplex(centroids)
    vectors = stored(placed(vectors, base), "apexes")
    for _ in range(rounds):
        centroids = moved(vectors, base, centroids)
    found = stored(assigned(vectors, base, centroids), "clusters")
    remove(vectors)
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    return found, spark.createDataFrame([(row.cluster, row.inertia, centroids[row.cluster].tolist()) for row in sums], about)


def clustered_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia and a digest of the centroid."""
    found, clusters = clustered(read_texts(spark, source_dir, "embeddings"))
    about = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
