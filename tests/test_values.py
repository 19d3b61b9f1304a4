"""Statistics and point metrics recomputed with NumPy from the same tables."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from quarry.plans import clicks, points, social


@pytest.fixture(scope="module")
def data(spark, sf001):
    """Valid points and their labels."""
    rows = points.points(spark, sf001, with_label=True)[0].collect()
    return np.array([r.x for r in rows]), [r.label for r in rows]


def centroids(vectors, labels):
    return {k: vectors[[x == k for x in labels]].mean(axis=0) for k in set(labels)}


def test_status_chi2(spark, sf001):
    views = spark.read.parquet(f"{sf001}/page_views.parquet").select("url", "zip_code", "status").collect()
    got = {r.feature: r for r in clicks.status_chi2(spark, sf001).collect()}
    assert set(got) == {"url", "zip_code"}
    for feature, row in got.items():
        cells = Counter((r[feature], r.status) for r in views if r[feature] is not None)
        values, statuses = Counter(), Counter()
        for (value, status), n in cells.items():
            values[value] += n
            statuses[status] += n
        total = sum(cells.values())
        statistic = sum((cells[v, s] - a * b / total) ** 2 / (a * b / total) for v, a in values.items() for s, b in statuses.items())
        assert row.statistic == pytest.approx(statistic) and row.dof == (len(values) - 1) * (len(statuses) - 1)
        # the upper tail by the Wilson-Hilferty approximation, good to about a thousandth here
        z = ((statistic / row.dof) ** (1 / 3) - 1 + 2 / (9 * row.dof)) / math.sqrt(2 / (9 * row.dof))
        assert row.p_value == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, abs=5e-3)


def test_embedding_spearman(spark, sf001, data):
    vectors, _ = data
    ranks = np.empty_like(vectors)
    for i, column in enumerate(vectors.T):
        values, place, counts = np.unique(column, return_inverse=True, return_counts=True)
        ranks[:, i] = (np.cumsum(counts) - (counts - 1) / 2)[place]
    wanted = np.corrcoef(ranks.T)
    got = points.embedding_spearman(spark, sf001).collect()
    assert len(got) == wanted.shape[0] * (wanted.shape[0] - 1) // 2
    assert all(r.dim_i < r.dim_j and r.rho == pytest.approx(wanted[r.dim_i, r.dim_j], abs=1e-9) for r in got)


def test_cluster_quality(spark, sf001, data):
    vectors, labels = data
    centres = centroids(vectors, labels)
    sse = sum(((v - centres[x]) ** 2).sum() for v, x in zip(vectors, labels, strict=True))
    middles = list(centres.values())
    bcv = sum(((a - b) ** 2).sum() for i, a in enumerate(middles) for b in middles[i + 1:])
    (row,) = points.cluster_quality(spark, sf001).collect()
    assert (row.n_clusters, row.sse, row.bcv, row.ratio) == (len(middles), pytest.approx(sse), pytest.approx(bcv), pytest.approx(bcv / sse))


def test_centroid_multiclass_metrics(spark, sf001, data):
    vectors, labels = data
    known = [k for k, x in enumerate(labels) if x is not None]
    vectors, labels = vectors[known], [labels[k] for k in known]
    centres = centroids(vectors, labels)
    names = sorted(centres)
    away = ((vectors[:, None] - np.array([centres[k] for k in names])) ** 2).sum(axis=2)
    found = [names[k] for k in away.argmin(axis=1)]
    cells, actual, predicted = Counter(zip(labels, found, strict=True)), Counter(labels), Counter(found)
    got = points.centroid_multiclass_metrics(spark, sf001).collect()
    assert {(r.label, r.prediction): r.n for r in got} == cells
    f1 = {k: 2 * cells[k, k] / (actual[k] + predicted[k]) for k in names}
    for r in got:
        hits = cells[r.label, r.label]
        assert r.precision == pytest.approx(hits / predicted[r.label] if predicted[r.label] else 0) and r.recall == pytest.approx(hits / actual[r.label])
        assert r.f1 == pytest.approx(f1[r.label])
        assert r.false_positive_rate == pytest.approx((predicted[r.label] - hits) / (len(labels) - actual[r.label]))
        assert r.accuracy == pytest.approx(sum(cells[k, k] for k in names) / len(labels))
        assert r.weighted_f1 == pytest.approx(sum(f1[k] * actual[k] for k in names) / len(labels))


def test_label_centroid_angles(spark, sf001, data):
    vectors, labels = data
    held = [x is not None for x in labels]
    centres = centroids(vectors[held], [x for x in labels if x is not None])
    middle = np.mean(list(centres.values()), axis=0)

    def degrees(a, b):
        return math.degrees(math.acos(a @ b / math.sqrt(a @ a * (b @ b))))

    wanted = {(a, b): (degrees(centres[a], centres[b]), degrees(centres[a] / middle, centres[b] / middle)) for a in centres for b in centres if a < b}
    got = {(r.label_a, r.label_b): (r.angle_deg, r.angle_scaled_deg) for r in points.label_centroid_angles(spark, sf001).collect()}
    assert set(got) == set(wanted)
    assert all(got[k] == pytest.approx(wanted[k], rel=1e-6) for k in wanted)


def test_survival_model_solves_its_likelihood_equations(spark, tables):
    """Made-up load times: Weibull with one shape and a scale per site version, a fifth of them censored."""
    rng = np.random.default_rng(8)
    variant, failed = rng.random(3000) < 0.5, rng.random(3000) < 0.2
    seconds = rng.weibull(2.0, 3000) * np.where(variant, 0.5, 0.8)
    at = dt.datetime(2017, 10, 1, tzinfo=dt.timezone.utc)
    folder = tables(page_views=[{"viewed_at": at, "url": "/", "status": 500 if f else 200, "zip_code": 1, "user_id": i, "variant": bool(v), "load_ms": float(s * 1000)}
                                for i, (v, f, s) in enumerate(zip(variant, failed, seconds, strict=True))])
    got = {r.variant: r for r in clicks.survival_regression(spark, folder).collect()}
    slope = 0.0
    for version, row in got.items():
        low, high = row.quantiles
        shape = math.log(math.log(0.4) / math.log(0.7)) / math.log(high / low)
        part, seen = seconds[variant == version] / row.predicted_seconds, ~failed[variant == version]
        assert (row.n, row.share_observed) == (len(part), pytest.approx(seen.mean()))
        assert low == pytest.approx(row.predicted_seconds * (-math.log(0.7)) ** (1 / shape))
        assert (part**shape).sum() == pytest.approx(seen.sum(), rel=0.01)
        slope += seen.sum() / shape + np.log(part[seen]).sum() - (part**shape * np.log(part)).sum()
    assert set(got) == {True, False} and abs(slope) < 0.01 * len(seconds)


def test_adult_ranks_ignore_everybody_else(spark, sf001, tables):
    """The same ranks come from tables that hold only adults and the follows between them."""
    people = spark.read.parquet(f"{sf001}/people.parquet").where("age BETWEEN 18 AND 120")
    ids = people.select("person_id")
    follows = spark.read.parquet(f"{sf001}/follows.parquet")
    for end in ("src_id", "dst_id"):
        follows = follows.join(ids.withColumnRenamed("person_id", end), end, "left_semi")
    folder = tables(people=people.toArrow(), follows=follows.toArrow())
    ranks = {r[0]: r["rank"] for r in social.pagerank_converged(spark, folder).collect()}
    best = sorted(ranks, key=lambda k: (-ranks[k], k))[:10]
    members = {r.person_id: (r.name, r.age) for r in people.collect()}
    got = sorted(social.adult_subgraph_top(spark, sf001).collect())
    assert [(r.rank_position, r.person_id, r.name, r.age) for r in got] == [(n, k, *members[k]) for n, k in enumerate(best, 1)]
    assert [r["rank"] for r in got] == pytest.approx([ranks[k] for k in best])
