"""Approximate nearest neighbours over balanced posting lists.

Centroids come from splitting a bounded sample again and again until every part is small, so lists stay about equally
long.  A vector near a boundary is put into every list whose centroid is nearly as close as its nearest one.
A query finds its closest centroids by walking a neighbour graph of the centroids held in memory, keeps those within a
ratio of the nearest distance, and is compared with the vectors of those lists alone.  Equal vectors are indexed
once, with as many ids as an answer can need.  The sample bounds the number of lists, so with many vectors the lists are cut into
blocks, which are searched in separate tasks of the same size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stage_table
from quarry.sources.tables import table

NEIGHBOURS = 10
#: Vectors the centroids are fitted on, at most.
SAMPLE = 32_768
#: Vectors aimed at in a list, before replication.
LIST_SIZE = 256
#: Times LIST_SIZE that a block of a list holds on average, at most.
BLOCK_LISTS = 4
#: A vector goes to each list whose centroid is at most this many times as far as the nearest, and to at most COPIES.
REPLICATE_RATIO, COPIES = 1.05, 4
#: A query reads the lists whose centroids are at most this many times as far as the nearest, and at least LEAST_LISTS.
SEARCH_RATIO, LEAST_LISTS = 1.12, 8
LINKS = 16


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)[None, :], 0)


def balanced_centroids(points: np.ndarray, lists: int, seed: int = 11) -> np.ndarray:
    """Centres of parts of about equal size: parts above their share are split by k-means until none is."""
    rng = np.random.default_rng(seed)
    share = max(1, -(-len(points) // max(1, lists)))
    todo, centres = [np.arange(len(points))] if len(points) else [], []
    while todo:
        rows = todo.pop()
        part = points[rows]
        if len(rows) <= share * 1.5:
            centres.append(part.mean(axis=0))
            continue
        middle = part[rng.choice(len(rows), min(8, -(-len(rows) // share)), replace=False)]
        for _ in range(8):
            nearest = squared_distances(part, middle).argmin(axis=1)
            middle = np.stack([part[nearest == k].mean(axis=0) if (nearest == k).any() else middle[k] for k in range(len(middle))])
        nearest = squared_distances(part, middle).argmin(axis=1)
        if len(np.unique(nearest)) == 1:  # points that k-means cannot tell apart
            centres.append(part.mean(axis=0))
            continue
        todo += [rows[nearest == k] for k in np.unique(nearest)]
    return np.stack(centres) if centres else np.empty((0, points.shape[1]))


class CentroidGraph:
    """Centroids linked to their nearest ones and to a few far ones, searched best first."""

    def __init__(self, centroids: np.ndarray, seed: int = 5):
        self.centroids = centroids
        near = [np.argsort(row)[: LINKS + 1] for at in range(0, len(centroids), 1024)
                for row in squared_distances(centroids[at: at + 1024], centroids)]
        far = np.random.default_rng(seed).integers(0, max(1, len(centroids)), (len(centroids), 4))
        links = [set(n) | set(f) for n, f in zip(near, far, strict=True)]
        for k, held in enumerate(list(map(tuple, links))):
            for other in held:
                links[other].add(k)
        self.links = [np.array(sorted(held - {k}), dtype=np.int64) for k, held in enumerate(links)]

    def search(self, query: np.ndarray, ratio: float, least: int) -> np.ndarray:
        """Centroids within ``ratio`` times the nearest distance, and the ``least`` nearest at any rate.

        The walk goes on from the closest centroid not yet visited until that one is beyond both bounds.
        """
        if not len(self.centroids):
            return np.empty(0, dtype=np.int64)
        seen = np.zeros(len(self.centroids), dtype=bool)
        seen[0] = True
        first = float(((self.centroids[0] - query) ** 2).sum())
        queue, found = [(first, 0)], []
        best: list[float] = [-first]  # the ``least`` smallest distances, negated, largest on top
        nearest = first
        while queue:
            distance, at = heapq.heappop(queue)
            if len(best) >= least and distance > max(nearest * ratio**2, -best[0]):
                break
            found.append((distance, at))
            fresh = self.links[at][~seen[self.links[at]]]
            seen[fresh] = True
            for d, k in zip(((self.centroids[fresh] - query) ** 2).sum(axis=1).tolist(), fresh.tolist(), strict=True):
                nearest = min(nearest, d)
                heapq.heappush(queue, (d, k))
                heapq.heappush(best, -d)
                if len(best) > least:
                    heapq.heappop(best)
        found.sort()
        return np.array([k for n, (d, k) in enumerate(found) if n < least or d <= nearest * ratio**2])


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that can be compared: an id, and finite numbers that are not all zero, as many as most
    rows have."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, sample: int = SAMPLE,
                       list_size: int = LIST_SIZE) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the ids in ``queries.vec_id``: their ``count`` nearest other rows found, by
    Euclidean distance, ties to the smaller id.

    Ids of rows that cannot be compared give no rows.  Rows that repeat an id with the same vector count once.
    """
    rows = stage_table(usable(embeddings).distinct(), "vectors")
    order = Window.partitionBy("vector").orderBy("vec_id")
    first = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
    points = stage_table(first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "points")
    total = points.count()
    fitted = points.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toArrow().column(0).combine_chunks()
    graph = CentroidGraph(balanced_centroids(matrix(fitted), min(-(-total // list_size), sample // 8)))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                distance = np.sqrt(squared_distances(matrix(part.column(0)), graph.centroids))
                copies = min(COPIES, distance.shape[1])
                closest = np.argpartition(distance, copies - 1, axis=1)[:, :copies]
                held = np.take_along_axis(distance, closest, axis=1)
                row, place = np.nonzero(held <= held.min(axis=1, keepdims=True) * REPLICATE_RATIO)
                moved = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(closest[row, place]), *moved.columns], ["list", "vector", "ids"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [graph.search(q, SEARCH_RATIO, LEAST_LISTS) for q in matrix(batch.column(0))]
            moved = batch.take(pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists])))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *lists])), *moved.columns],
                                             ["list", "vector", "asked"])

    def compare(asked: pd.DataFrame, posted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(posted):
            vectors = np.stack(posted["vector"])
            for query, name in zip(asked["vector"], asked["asked"], strict=True):
                score = np.sqrt(((vectors - query) ** 2).sum(axis=1))
                close = np.flatnonzero(score <= np.partition(score, min(count, len(score) - 1))[min(count, len(score) - 1)])
                pairs = sorted((score[k], i) for k in close for i in posted["ids"].iat[k])[: count + 1]
                out += [(name, i, s) for s, i in pairs]
        return pd.DataFrame(out, columns=["asked", "vec_id", "score"])

    wanted = rows.join(queries.select("vec_id").distinct(), "vec_id")
    asked = wanted.groupBy("vector").agg(F.min("vec_id").alias("asked"))
    blocks = -(-total // (max(1, len(graph.centroids)) * list_size * BLOCK_LISTS)) or 1
    postings = points.mapInArrow(post, "list long, vector array<double>, ids array<bigint>").withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(blocks).cast("long")))
    probes = asked.mapInArrow(probe, "list long, vector array<double>, asked long").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = probes.groupBy("list", "block").cogroup(postings.groupBy("list", "block")).applyInPandas(compare, "asked long, vec_id long, score double")
    best = Window.partitionBy("asked").orderBy("score", "vec_id")
    found = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count + 1).drop("rank")
    names = wanted.join(asked, "vector").select(F.col("vec_id").alias("query_id"), "asked")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return names.join(found, "asked").where("vec_id != query_id").withColumn("rank", F.row_number().over(own)).where(
        F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 100 == 0))
