"""Learned limits, bootstrap intervals and the files of the visitor jobs."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from quarry.functions.limits import KeyLimit, load_limits
from quarry.plans import visits


def test_limits_survive_saving(spark, tmp_path):
    rows = [("hot", float(v % 97)) for v in range(2000)] + [("one", 5.0), ("gone", None), (None, 1.0), (None, 3.0)]
    frame = spark.createDataFrame(rows, "page string, ms double")
    stage = KeyLimit(keyCol="page", valueCol="ms", outputCol="late", percent=90)
    fitted = Pipeline(stages=[stage]).fit(frame)
    fitted.write().save(str(tmp_path / "pipeline"))
    fitted.stages[0].write().save(str(tmp_path / "model"))
    hot = sorted(v for k, v in rows if k == "hot")
    limit = next(v for v in hot if sum(x <= v for x in hot) >= 0.9 * len(hot))
    for model in (fitted, PipelineModel.load(str(tmp_path / "pipeline")), load_limits(spark, str(tmp_path / "model"))):
        marked = model.transform(frame).collect()
        assert len(marked) == len(rows)
        assert sum(r.late for r in marked) == sum(v > limit for v in hot)
        assert all(r.late == (r.page == "hot" and r.ms > limit) for r in marked)
    assert {r.key: r.limit for r in fitted.stages[0].limits.collect()} == {"hot": limit, "one": 5.0, None: 3.0}


def test_poisson_draws():
    draws = visits.poisson_table()
    assert len(draws) == 65536 and abs(draws.mean() - 1) < 1e-3 and abs(draws.var() - 1) < 5e-3
    assert abs((draws == 3).mean() - math.exp(-1) / 6) < 1e-4


def test_intervals_resample_visitors(spark, tables):
    rng = np.random.default_rng(2)
    rows = []
    for user in range(400):
        usual = float(rng.normal(500, 100))
        rows += [{"url": "/a", "user_id": user, "load_ms": usual + float(rng.normal(0, 5))} for _ in range(rng.integers(1, 9))]
    rows += [{"url": "/b", "user_id": 1, "load_ms": 7.0}, {"url": "/b", "user_id": 1, "load_ms": 9.0}, {"url": "/a", "user_id": 1, "load_ms": math.inf}]
    folder = tables(page_views=rows)
    got = {r.url: r for r in visits.load_time_intervals(spark, folder).collect()}
    assert (got["/b"].n_visitors, got["/b"].n_views, got["/b"].mean_ms, got["/b"].low_ms, got["/b"].high_ms) == (1, 2, 8.0, 8.0, 8.0)
    sums, sizes = np.zeros(400), np.zeros(400)
    for r in rows:
        if r["url"] == "/a" and math.isfinite(r["load_ms"]):
            sums[r["user_id"]] += r["load_ms"]
            sizes[r["user_id"]] += 1
    picks = rng.integers(0, 400, (40_000, 400))
    means = sums[picks].sum(axis=1) / sizes[picks].sum(axis=1)
    low, high = got["/a"].low_ms, got["/a"].high_ms
    assert np.quantile(means, 0.01) < low < np.quantile(means, 0.05) and np.quantile(means, 0.95) < high < np.quantile(means, 0.99)
    assert got["/a"].mean_ms == pytest.approx(sums.sum() / sizes.sum())
    again = {r.url: r for r in visits.load_time_intervals(spark, folder).collect()}
    assert again["/a"].low_ms == pytest.approx(low, rel=1e-12)


def test_retention_leaves_nothing_behind(spark, sf001):
    before = {t.name for t in spark.catalog.listTables()}
    assert visits.weekly_retention(spark, sf001).count() > 10
    assert {t.name for t in spark.catalog.listTables()} == before
    assert not [t for t in spark.catalog.listTables("global_temp") if t.name.startswith("orders_")]
