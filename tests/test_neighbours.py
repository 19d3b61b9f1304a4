"""Near points against comparing all, and the laws of the point jobs."""

import numpy as np
import pyarrow as pa
import pytest
from quarry.plans import neighbours, points


def test_centroid_neighbours(spark, sf001):
    found, width = points.points(spark, sf001, with_label=True)
    rows = found.collect()
    vectors, ids = np.array([r.x for r in rows]), np.array([r.vec_id for r in rows])
    wanted = {}
    for label in {r.label for r in rows} - {None}:
        away = np.sqrt(((vectors - vectors[[r.label == label for r in rows]].mean(axis=0)) ** 2).sum(axis=1))
        wanted |= {(label, k + 1): int(ids[i]) for k, i in enumerate(np.lexsort((ids, away))[:2])}
    got = neighbours.centroid_neighbours(spark, sf001).collect()
    assert {(r.label, r["rank"]): r.vec_id for r in got} == wanted
    assert all(r.point_label == next(p.label for p in rows if p.vec_id == r.vec_id) for r in got)


def test_unusual_points_rebuild_the_data(spark, sf001):
    found, _ = points.points(spark, sf001)
    data = {r.vec_id: np.array(r.x) for r in found.collect()}
    got = neighbours.unusual_points(spark, sf001).collect()
    assert len(got) == len(data)
    u = np.array([r.u for r in got])
    assert u.T @ u == pytest.approx(np.eye(5), abs=1e-9)
    sizes = np.linalg.svd(np.array(list(data.values())), compute_uv=False)[:5]
    matrix = np.array([data[r.vec_id] for r in got])
    rebuilt = u @ (u.T @ matrix)
    assert np.array([r.residual for r in got]) == pytest.approx(np.linalg.norm(matrix - rebuilt, axis=1), abs=1e-9)
    assert sum(r.residual**2 for r in got) == pytest.approx((matrix**2).sum() - (sizes**2).sum())


def test_similarity_join_misses_no_close_pair(spark, tables):
    """Points made up for the test: copies, near copies and far ones."""
    rng = np.random.default_rng(4)
    base = rng.normal(0, 1, (40, 8)).repeat(5, axis=0) + rng.normal(0, 0.12, (200, 8))
    base[::9] = base[0]
    folder = tables(embeddings=[{"vec_id": i, "embedding": v.tolist(), "label": 0} for i, v in enumerate(base)])
    away = np.sqrt(((base[:, None] - base[None]) ** 2).sum(axis=2))
    found = points.embedding_similarity_join(spark, folder).collect()
    got = {(r.vec_a, r.vec_b): r.distance for r in found}
    assert len(got) == len(found) and all(a < b and d <= 1.5 and d == pytest.approx(away[a, b], abs=1e-7) for (a, b), d in got.items())
    assert {(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(away <= 0.5, 1)), strict=True)} <= got.keys()


def test_no_points(spark, tables):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32())), ("label", pa.int32())])
    for rows in ([], [{"vec_id": 1, "embedding": None, "label": 0}]):
        folder = tables(embeddings=pa.Table.from_pylist(rows, schema))
        for job in (neighbours.centroid_neighbours, neighbours.near_duplicate_points, neighbours.unusual_points, neighbours.points_libsvm_export):
            assert job(spark, folder).collect() == []
    folder = tables(embeddings=pa.Table.from_pylist([{"vec_id": 1, "embedding": [0.0, 1.0], "label": None}], schema))
    assert neighbours.centroid_neighbours(spark, folder).collect() == []
    assert [tuple(r) for r in neighbours.near_duplicate_points(spark, folder).collect()] == [(1, 0, None, None)]
