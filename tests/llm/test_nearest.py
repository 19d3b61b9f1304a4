"""Neighbours against comparing with every vector."""

import numpy as np
import pytest

from quarry.llm import nearest


def by_comparison(rows, queries, count=10):
    out = {}
    for query in queries:
        vector = next(np.array(v) for i, v in rows if i == query)
        out[query] = sorted({(float(np.sqrt(((np.array(v) - vector) ** 2).sum())), i) for i, v in rows if i != query})[:count]
    return out


def test_recall_order_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 3, (40, 12))
    rows = [(i, (centres[i % 40] + rng.normal(0, 1, 12)).tolist()) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(3000, 3400)]  # a large group of equal vectors
    odd = [(5000, None), (5100, [0.0] * 12), (5200, [1.0, None] + [0.0] * 10), (5300, [float("nan")] * 12), (5400, [float("inf")] * 12),
           (5500, [1.0, 2.0]), (None, [1.0] * 12)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, rank int").repartition(6)
    got = nearest.nearest_neighbours(frame, frame.where("vec_id % 100 = 0"), list_size=50).collect()
    wanted = by_comparison(rows, range(0, 3400, 100))
    hits = 0
    for query, best in wanted.items():
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r for r, _, _ in mine] == list(range(1, 11))
        assert [(s, i) for _, i, s in mine] == sorted((s, i) for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & {i for _, i in best})
    assert {r.query_id for r in got} == set(wanted)
    assert hits >= 0.9 * 10 * len(wanted)
    assert [i for _, i in wanted[3000]] == sorted(r.vec_id for r in got if r.query_id == 3000)


def test_small_sample_splits_lists_into_blocks(spark, monkeypatch):
    """A sample of 16 allows two lists; searched in blocks of about 20 vectors they give the same as a full comparison."""
    monkeypatch.setattr(nearest, "BLOCK_LISTS", 1)
    rng = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(1000, 6)).tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    sizes = []
    apply = type(frame.groupBy("vec_id").cogroup(frame.groupBy("vec_id"))).applyInPandas

    def counted(self, compare, schema):
        sizes.append(self._gd2._df.groupBy("list", "block").count().agg({"count": "max"}).first()[0])
        return apply(self, compare, schema)

    monkeypatch.setattr(type(frame.groupBy("vec_id").cogroup(frame.groupBy("vec_id"))), "applyInPandas", counted)
    got = nearest.nearest_neighbours(frame, frame.where("vec_id % 100 = 0"), sample=16, list_size=20).collect()
    assert max(sizes) < 60
    for query, best in by_comparison(rows, range(0, 1000, 100)).items():
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == [i for _, i in best]


def test_few_rows_give_all_candidates(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0]), (100, [1.0, 0.0]), (0, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {q: [(r.vec_id, r.score) for r in nearest.nearest_neighbours(frame, frame.where("vec_id % 100 = 0")).collect() if r.query_id == q]
           for q in (0, 100)}
    assert sorted(got[0]) == [(1, 1.0), (2, pytest.approx(2**0.5)), (100, 0.0)]
    assert sorted(got[100]) == [(0, 0.0), (1, 1.0), (2, pytest.approx(2**0.5))]


def test_graph_finds_the_nearest_centroids():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(500, 8))
    graph = nearest.CentroidGraph(centroids)
    hits = 0
    for query in rng.normal(size=(100, 8)):
        order = np.argsort(((centroids - query) ** 2).sum(axis=1))
        hits += len(set(graph.search(query, 1.0, 8)) & set(order[:8]))
    assert hits > 0.95 * 800


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest_neighbours(frame, frame).count() == 0
