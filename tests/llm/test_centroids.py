"""Clustering against plain integer k-means, and the bounds against true distances."""

import hashlib
import math

import numpy as np
import pytest

from quarry.llm import centroids as ct


def plainly(rows, clusters=8, rounds=10, seed=3):
    """The same clustering in whole numbers of any size, comparing every vector with every centroid."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in start[:clusters]]
    assign = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(assign(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k], strict=True)] if k in groups else c for k, c in enumerate(centres)]
    found = [(i, *assign(v)) for i, v in kept]
    inertia = {k: sum(d for _, d, c in found if c == k) for k in range(len(centres))}
    return [(i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for i, d, c in found]


@pytest.mark.parametrize("spread", [0.01, 0.3, 3.0])
def test_equals_plain_clustering(spark, spread):
    rng = np.random.default_rng(int(spread * 100))
    middles = rng.normal(0, 1, (5, 64))
    rows = [(i, (middles[i % 5] + rng.normal(0, spread, 64)).tolist()) for i in range(300)]
    rows += [(400, rows[0][1]), (401, rows[0][1]), (5, rows[7][1]), (None, rows[3][1]), (402, None), (403, [1.0] * 63), (404, []),
             (405, [None] + [0.5] * 63), (406, [math.nan] + [0.5] * 63), (407, [math.inf] + [0.5] * 63), (408, [0.0] * 64)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(3)
    assert sorted(map(tuple, ct.cluster_vectors(frame).collect()), key=str) == sorted(plainly(rows), key=str)


def test_fewer_and_equal_vectors(spark):
    rows = [(i, [0.25] * 64) for i in range(12)] + [(20, [0.5] * 64)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, ct.cluster_vectors(frame).collect())) == sorted(plainly(rows))
    few = spark.createDataFrame(rows[-2:], frame.schema)
    assert sorted(map(tuple, ct.cluster_vectors(few).collect())) == sorted(plainly(rows[-2:]))
    assert ct.cluster_vectors(frame.limit(0)).collect() == []


def test_bounds_rule_out_only_far_centroids():
    rng = np.random.default_rng(5)
    points = (rng.normal(0, 1, (8, 64)) * 1024).astype(np.int64)
    vectors = np.repeat(points, 50, axis=0) + rng.integers(-300, 300, (400, 64))
    simplex = ct.Simplex(points)
    possible = simplex.possible(simplex.place(simplex.distances(vectors)), points)
    away = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    assert possible[np.arange(400), away.argmin(axis=1)].all()
    assert possible.mean() < 0.3
