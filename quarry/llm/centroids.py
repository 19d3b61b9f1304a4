"""Exact k-means on integer vectors, with far centroids ruled out by n-simplex projection.

A few start vectors serve as pivots.  The distances of a vector to the pivots are cached; they place it as the apex of a simplex
over the pivots, given by as many coordinates as there are pivots.  The Euclidean distance between two apexes is a lower
bound of the distance between their vectors, and with the last coordinate mirrored it is an upper bound.  A centroid whose lower bound
exceeds the least upper bound cannot be the nearest; the others are compared in whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stage_table
from quarry.sources.tables import table

CLUSTERS, ROUNDS, SEED = 8, 10, 3
SIZE, SCALE = 64, 1024
#: Components of at most this size keep squared distances of SIZE components within a long.
LARGEST = 1 << 27
#: A pivot must stand at least this share of the largest pivot distance above the others, or coordinates lose precision.
LEAST_HEIGHT = 0.05
#: Bounds are widened by this share of the distances, well above the rounding error of the coordinates.
SLACK = 1e-4
#: Vectors compared at once.
BLOCK = 2048


class Simplex:
    """Apex coordinates over the pivots among ``points`` that stand high enough above those before them."""

    def __init__(self, points: np.ndarray):
        self.pivots, self.base = points[:1].astype(float), np.zeros((1, 0))
        for point in points[1:].astype(float):
            place = self.place(self.distances(point[None]))[0]
            reach = np.sqrt(((self.pivots - point) ** 2).sum(axis=1)).max()
            if place[-1] > LEAST_HEIGHT * max(reach, np.abs(self.base).max(initial=0)):
                self.pivots = np.vstack([self.pivots, point])
                self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), place])

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector to each pivot."""
        return np.sqrt(np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1))

    def place(self, distances: np.ndarray) -> np.ndarray:
        """Apex coordinates of vectors from their ``distances`` to the pivots; the last one is the height."""
        squares, base = distances**2, self.base
        out = np.zeros_like(distances)
        for k in range(1, len(base)):
            # pivot k lies at base[k], the first pivot at the origin
            inner = (squares[:, 0] - squares[:, k] + (base[k] ** 2).sum()) / 2
            out[:, k - 1] = (inner - out[:, : k - 1] @ base[k, : k - 1]) / base[k, k - 1]
        out[:, -1] = np.sqrt(np.maximum(squares[:, 0] - (out[:, :-1] ** 2).sum(axis=1), 0))
        return out

    def possible(self, apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """For each vector (row) which centroids can be the nearest by the bounds."""
        others = self.place(self.distances(centroids))
        flat = ((apexes[:, None, :-1] - others[None, :, :-1]) ** 2).sum(axis=2)
        low = np.sqrt(flat + (apexes[:, None, -1] - others[None, :, -1]) ** 2)
        high = np.sqrt(flat + (apexes[:, None, -1] + others[None, :, -1]) ** 2)
        slack = SLACK * (high.max(axis=1, keepdims=True) + np.abs(apexes).max(axis=1, keepdims=True))
        return low <= high.min(axis=1, keepdims=True) + slack


def nearest_centroid(simplex: Simplex, vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each integer vector (ties: the smaller number) and the squared distance to it."""
    best, least = np.zeros(len(vectors), dtype=np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    for at in range(0, len(vectors), BLOCK):
        part = slice(at, at + BLOCK)
        possible = simplex.possible(apexes[part], centroids)
        for k, centroid in enumerate(centroids):
            rows = at + np.flatnonzero(possible[:, k])
            away = vectors[rows] - centroid
            away = np.einsum("ij,ij->i", away, away)
            closer = away < least[rows]
            best[rows[closer]], least[rows[closer]] = k, away[closer]
    return best, least


def whole_vectors(vectors: Column) -> Column:
    """``floor(SCALE * x)`` of every component, null for vectors of another length or with a null or non-finite component."""
    usable = (F.size(vectors) == SIZE) & F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.when(usable, F.transform(vectors, lambda x: F.floor(x.cast("double") * SCALE)))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def start_vectors(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The ``clusters`` vectors whose id has the smallest SHA-256 of ``seed:id``; rows without an id come last."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(F.col("vec_id").isNull(), order, "vector").select("vector").limit(clusters).collect()
    return np.array([r.vector for r in chosen], dtype=np.int64).reshape(-1, SIZE)


def placed_vectors(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    """``vectors`` with their apex coordinates, computed once for all rounds."""
    width = len(simplex.pivots)

    @F.arrow_udf("array<double>")
    def place(column: pa.Array) -> pa.Array:
        found = simplex.place(simplex.distances(matrix(column, SIZE).astype(float)))
        return pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, width), pa.int32()), pa.array(found.ravel()))

    return vectors.withColumn("apex", place("vector"))


def assigned(vectors: DataFrame, simplex: Simplex, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` (squared) for every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = nearest_centroid(simplex, matrix(batch.column(1), SIZE), matrix(batch.column(2), len(simplex.pivots)), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], ["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "vector", "apex").mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def moved(vectors: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: every one with vectors goes to their mean, rounded down."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            held = matrix(batch.column(0), SIZE)
            cluster, _ = nearest_centroid(simplex, held, matrix(batch.column(1), len(simplex.pivots)), centroids)
            for k in range(len(centroids)):
                counts[k] += (cluster == k).sum()
                sums[k] += held[cluster == k].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids))), pa.array(counts), *map(pa.array, sums.T)], names)

    names = ["cluster", "members", *(f"x{i}" for i in range(SIZE))]
    parts = vectors.select("vector", "apex").mapInArrow(add_up, ", ".join(f"{n} bigint" for n in names))
    centroids = centroids.copy()
    for row in parts.groupBy("cluster").agg(*(F.sum(n).alias(n) for n in names[1:])).collect():
        if row.members:
            centroids[row.cluster] = [total // row.members for total in row[2:]]
    return centroids


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """One row per usable vector of ``embeddings(vec_id, embedding)``: ``vec_id, cluster, distance`` (squared, to its centroid),
    ``cluster_inertia, inertia`` (distances summed over its cluster and over all) and ``centroid_sha256``.

    Vectors need ``SIZE`` components, none null, NaN or infinite; others are left out.  Components are scaled to whole numbers;
    one beyond ``LARGEST`` stops the job, since its distances exceed a long.  Repeated rows count as often as they occur, an empty
    cluster keeps its centroid, and with fewer vectors than ``clusters`` each starts one.
    """
    whole = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), whole_vectors(F.col("embedding")).alias("vector"))
    small = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    whole = whole.where(F.col("vector").isNotNull()).withColumn(
        "vector", F.when(small, F.col("vector")).otherwise(F.raise_error(F.lit("a component is too large for exact distances"))))
    centroids = start_vectors(whole, clusters, seed)
    if not len(centroids):
        return whole.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))))
    simplex = Simplex(centroids)
    placed = stage_table(placed_vectors(whole, simplex), "placed-vectors")
    for _ in range(rounds):
        centroids = moved(placed, simplex, centroids)
    found = stage_table(assigned(placed, simplex, centroids), "clustered")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [",".join(map(str, c)) for c in centroids.tolist()]
    sums = F.array(*(F.lit(inertia.get(k, 0)).cast("long") for k in range(len(centroids))))
    return found.select("vec_id", "cluster", "distance", F.get(sums, F.col("cluster")).alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                        F.sha2(F.get(F.array(*map(F.lit, names)), F.col("cluster")), 256).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the vectors of the folder's embeddings."""
    return cluster_vectors(table(spark, folder, "embeddings"))
