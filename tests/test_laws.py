"""Properties of jobs whose exact output is open: model quality, clustering laws, samples, round trips."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import clicks, documents, members, points, shop, social


def _majority_share(df, truth, label_col):
    j = df.join(truth, "doc_id")
    train = j.where(F.col("split") == "train").groupBy(label_col).count().orderBy(F.desc("count")).first()[0]
    test = j.where(F.col("split") == "test")
    n = test.count()
    acc = test.where(F.col("prediction") == F.col(label_col)).count() / n
    base = test.where(F.col(label_col) == train).count() / n
    return acc, base, j


@pytest.mark.parametrize("job", [documents.logistic_classifier, documents.linear_svm, documents.boosted_classifier])
def test_quality_classifiers_beat_majority(spark, sf001, job):
    truth = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    acc, base, j = _majority_share(job(spark, sf001), truth, "quality")
    assert acc >= base
    assert {r[0] for r in j.where(F.col("split") == "test").select("prediction").distinct().collect()} <= {0, 1}


@pytest.mark.parametrize("job", [documents.multinomial_classifier, documents.tree_classifier, documents.forest_classifier,
                                 documents.perceptron_classifier, documents.one_vs_rest_classifier])
def test_language_classifiers_beat_majority(spark, sf001, job):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    out = job(spark, sf001)
    acc, base, j = _majority_share(out, truth, "lang")
    assert acc >= base
    seen = {r[0] for r in j.where(F.col("split") == "train").select("lang").distinct().collect()}
    assert {r[0] for r in out.select("prediction").distinct().collect()} <= seen
    assert out.count() == out.select("doc_id").distinct().count()


def test_pipeline_classifier_round_trip(spark, sf001):
    out = documents.text_quality_classifier(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    acc, base, _ = _majority_share(out, truth, "quality")
    assert acc >= base
    assert out.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_kmeans_laws(spark, sf001):
    pts, _ = points.points(spark, sf001)
    rows = points.kmeans_lloyd(spark, sf001).collect()
    assert len(rows) == pts.count() and {r["cluster"] for r in rows} <= set(range(10))
    sweep = {r["k"]: r for r in points.kmeans_sweep(spark, sf001).collect()}
    X = np.array([r["x"] for r in pts.collect()])
    total = float(((X - X.mean(0)) ** 2).sum())
    assert math.isclose(sweep[1]["sse"], total, rel_tol=1e-9) and sweep[1]["bcv"] == 0
    assert all(r["sse"] <= total * (1 + 1e-9) for r in sweep.values())
    model = points.kmeans_model(spark, sf001)
    assert model.agg(F.sum("cost_share")).first()[0] <= total * (1 + 1e-9)


def test_gaussian_mixture_laws(spark, sf001):
    rows = points.gaussian_mixture(spark, sf001).collect()
    for r in rows:
        p = r["probabilities"]
        assert len(p) == 10 and all(0 <= v <= 1 for v in p) and abs(sum(p) - 1) < 1e-6
        assert r["cluster"] == int(np.argmax(p))


def test_svd_and_pca(spark, sf001):
    pts, _ = points.points(spark, sf001)
    X = np.array([r["x"] for r in pts.orderBy("vec_id").collect()])
    s = np.linalg.svd(X, compute_uv=False)
    got = [r["singular_value"] for r in points.embedding_svd(spark, sf001).orderBy("index").collect()]
    assert np.allclose(got, s[:5], rtol=1e-6)
    ev = np.linalg.eigvalsh(np.cov(X.T))[::-1]
    row = points.embedding_pca(spark, sf001).first()
    assert np.allclose(row["explained"], ev[:3] / ev.sum(), rtol=1e-6)


def test_scalers_and_transforms(spark, sf001):
    pts, _ = points.points(spark, sf001)
    X = np.array([r["x"] for r in pts.orderBy("vec_id").collect()])
    rows = points.scale_embeddings(spark, sf001).orderBy("vec_id").collect()
    sd = X.std(0, ddof=1)
    assert np.allclose([r["std"] for r in rows], np.where(sd > 0, X / np.where(sd > 0, sd, 1), 0))
    assert np.allclose([r["l2"] for r in rows], X / np.linalg.norm(X, axis=1, keepdims=True))
    vt = points.vector_transforms(spark, sf001).orderBy("vec_id").collect()
    x = X[0]
    d = len(x)
    dct = [math.sqrt((1 if k == 0 else 2) / d) * sum(x[n] * math.cos(math.pi * (n + 0.5) * k / d) for n in range(d)) for k in range(d)]
    assert np.allclose(vt[0]["dct"], dct)
    x0, x1, x2 = x[:3]
    assert np.allclose(vt[0]["poly2"], [x0, x0 * x0, x1, x0 * x1, x1 * x1, x2, x0 * x2, x1 * x2, x2 * x2])


def test_correlations(spark, sf001):
    pts, _ = points.points(spark, sf001)
    X = np.array([r["x"] for r in pts.collect()])
    C = np.corrcoef(X.T)
    got = {(r["dim_i"], r["dim_j"]): r["r"] for r in points.embedding_pearson(spark, sf001).collect()}
    assert all(math.isclose(v, C[i, j], abs_tol=1e-9) for (i, j), v in got.items())
    G = X.T @ X
    cos = {(r["dim_i"], r["dim_j"]): r["cosine"] for r in points.embedding_column_cosine(spark, sf001).collect()}
    assert all(math.isclose(v, G[i, j] / math.sqrt(G[i, i] * G[j, j]), abs_tol=1e-9) for (i, j), v in cos.items())


def test_frequent_itemsets_agree_with_apriori_and_rules(spark, sf001):
    fp = {tuple(r["items"]): r["n_baskets"] for r in shop.frequent_itemsets(spark, sf001).collect()}
    ap = {tuple(r["items"]): r["n_baskets"] for r in shop.apriori_itemsets(spark, sf001).collect()}
    assert {k: v for k, v in fp.items() if len(k) <= 3} == ap
    n = shop.baskets(spark, sf001).count()
    for r in shop.association_rules(spark, sf001).collect():
        ante = tuple(r["antecedent"])
        full = tuple(sorted(ante + (r["consequent"],)))
        assert math.isclose(r["confidence"], fp[full] / fp[ante]) and r["confidence"] >= 0.6
        assert math.isclose(r["lift"], r["confidence"] / (fp[(r["consequent"],)] / n))
    pcy = {(r["item_a"], r["item_b"]) for r in shop.pcy_pairs(spark, sf001).collect() if r["frequent"]}
    assert pcy == {k for k in fp if len(k) == 2}


def test_round_trips(spark, sf001):
    follows = spark.read.parquet(f"{sf001}/follows.parquet")
    back = social.follows_bucketed_table(spark, sf001)
    assert back.exceptAll(follows).count() == 0 and follows.exceptAll(back).count() == 0
    js = members.members_json_roundtrip(spark, sf001)
    assert js.count() == spark.read.parquet(f"{sf001}/people.parquet").count()


def test_bloom_filter_has_no_false_negatives(spark, sf001):
    out = shop.bloom_member_filter(spark, sf001)
    b = spark.read.parquet(f"{sf001}/baskets.parquet")
    red = spark.read.parquet(f"{sf001}/people.parquet").where(F.col("favorite_color") == "red").select(F.col("person_id").alias("customer_id"))
    assert b.join(red, "customer_id", "left_semi").select("basket_id", "customer_id").exceptAll(out).count() == 0
    non = b.select("customer_id").distinct().join(red, "customer_id", "left_anti")
    fp = out.select("customer_id").distinct().join(red, "customer_id", "left_anti").count()
    assert fp / non.count() <= 0.0612


def test_ab_and_ks_statistics(spark, sf001):
    v = pq.read_table(f"{sf001}/page_views.parquet").to_pandas()
    x = np.sort(np.log(v.loc[v.load_ms > 0, "load_ms"].to_numpy()))
    n = len(x)
    cdf = np.array([0.5 * math.erfc(-(t - 5.5) / (0.5 * math.sqrt(2))) for t in x])
    d = max(np.max(np.arange(1, n + 1) / n - cdf), np.max(cdf - np.arange(0, n) / n))
    r = clicks.load_time_ks(spark, sf001).first()
    assert r["n"] == n and math.isclose(r["statistic"], d, rel_tol=1e-9)
    w = clicks.weekday_uniformity(spark, sf001).first()
    obs = np.bincount((v["viewed_at"].dt.weekday).to_numpy(), minlength=7)
    e = obs.sum() / 7
    assert math.isclose(w["statistic"], float(((obs - e) ** 2 / e).sum()), rel_tol=1e-9)
