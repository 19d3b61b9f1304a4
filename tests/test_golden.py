"""Small hand-checked cases: rater similarity, clustering, patterns, ranks, filters and fits."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import clustering as cl
from quarry.operators import graph as g
from quarry.operators import patterns as pt
from quarry.plans import  weblog

T0 = dt.datetime(2017, 10, 1, tzinfo=dt.timezone.utc)

# The utility matrix of three raters over films a..h (blank = not rated).
MATRIX = {
    "A": {"a": 4, "b": 5, "d": 5, "e": 1, "g": 3, "h": 2},
    "B": {"b": 3, "c": 4, "d": 3, "e": 1, "f": 2, "g": 1},
    "C": {"a": 2, "c": 1, "d": 3, "f": 4, "g": 5, "h": 3},
}
USER_ID = {"A": 1, "B": 2, "C": 3}
ITEM_ID = {c: i for i, c in enumerate("abcdefgh", start=10)}


def _ratings():
    return [{"user_id": USER_ID[u], "movie_id": ITEM_ID[i], "rating": r, "rated_at": T0}
            for u, row in MATRIX.items() for i, r in row.items()]


def _by_pair(rows, col):
    return {(r["user_a"], r["user_b"]): r[col] for r in rows}


def test_centroid_linkage_merges():
    log = cl.centroid_linkage(np.array([[1, 1], [3, 3], [7, 7], [10, 10]], dtype=float))
    assert [(a, b, c, s) for _, a, b, c, _, s in log] == [(0, 1, 4, 2), (2, 3, 5, 2), (4, 5, 6, 4)]
    assert [round(d, 9) for *_, d, _ in log] == [round(2 * math.sqrt(2), 9), round(3 * math.sqrt(2), 9), round(6.5 * math.sqrt(2), 9)]


def _brute_linkage(X):
    clusters = {i: (X[i].copy(), 1) for i in range(len(X))}
    nid, out = len(X), []
    while len(clusters) > 1:
        keys = sorted(clusters)
        best = min((float(((clusters[a][0] - clusters[b][0]) ** 2).sum()), a, b)
                   for i, a in enumerate(keys) for b in keys[i + 1:])
        d, a, b = best
        (ca, na), (cb, nb) = clusters.pop(a), clusters.pop(b)
        clusters[nid] = ((na * ca + nb * cb) / (na + nb), na + nb)
        out.append((a, b, nid, na + nb))
        nid += 1
    return out


def test_centroid_linkage_matches_brute_force_with_ties():
    rng = np.random.default_rng(3)
    for _ in range(10):
        X = rng.integers(0, 4, size=(25, 2)).astype(float)  # many identical points and tied distances
        assert [(a, b, c, s) for _, a, b, c, _, s in cl.centroid_linkage(X)] == _brute_linkage(X)


def test_between_cluster_variation():
    C = np.array([[-0.50146902, -0.65085887], [-0.4275621, -0.09255383], [0.53695034, -0.44372065]])
    assert round(cl.between_cluster_variation(C), 5) == 2.49199


def test_divisor_baskets_apriori_and_rules(spark):
    rows = [(b, [d for d in range(1, b + 1) if b % d == 0]) for b in range(1, 101)]
    baskets = spark.createDataFrame(rows, "basket_id long, items array<long>")
    got = {tuple(r["items"]): r["n_baskets"] for r in pt.apriori(baskets, 5, 3).collect()}
    singles = {k for k in got if len(k) == 1}
    pairs = {k for k in got if len(k) == 2}
    assert singles == {(i,) for i in range(1, 21)}
    assert len(pairs) == 56 and (3, 7) not in pairs and (6, 9) in pairs and (6, 18) in pairs
    assert all(math.lcm(*p) <= 20 for p in pairs)
    # Rules need support 1: confidence of {5,7} -> 2 is 1/2, of {2,3,4} -> 5 is 1/8.
    full = {tuple(r["items"]): r["n_baskets"] for r in pt.apriori(baskets, 1, 3).collect()}
    assert full[(2, 5, 7)] / full[(5, 7)] == 0.5
    assert pt.min_count(100, 0.01) == 1


def test_pcy_example(spark):
    data = [[1, 2, 3], [2, 3, 4], [3, 4, 5], [4, 5, 6], [1, 3, 5], [2, 4, 6], [1, 3, 4], [2, 4, 5], [3, 5, 6], [1, 2, 4], [2, 3, 5], [3, 4, 6]]
    baskets = spark.createDataFrame(list(enumerate(data)), "basket_id long, items array<long>")
    rows = pt.pcy(baskets, 4, buckets=11).collect()
    cand = {(r["item_a"], r["item_b"]) for r in rows}
    freq = {(r["item_a"], r["item_b"]) for r in rows if r["frequent"]}
    assert cand == {(1, 2), (1, 4), (2, 4), (2, 6), (3, 4), (3, 5), (4, 6), (5, 6)}
    assert freq == {(2, 4), (3, 4), (3, 5)}


def test_stationary_rank_example(spark):
    edges = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (2, 3), (3, 2), (3, 3)], "src long, dst long")
    ranks, rounds, change = g.stationary_rank(edges, 1 / 12)
    r = {x["id"]: round(x["rank"], 4) for x in ranks.collect()}
    assert rounds == 3 and round(change, 4) == 0.0216
    assert r == {1: 0.2346, 2: 0.3040, 3: 0.4614}





def test_bloom_filter_rates(spark):
    members = spark.range(0, 20000).select(F.col("id").alias("k"))
    probes = spark.range(1_000_000, 1_200_000).select(F.col("id").alias("k"))
    n_bits = 8 * 20000
    words = pt.bloom_build(members, "k", n_bits, 3)
    assert pt.bloom_probe(members, "k", words, n_bits, 3).count() == 20000
    fp = pt.bloom_probe(probes, "k", words, n_bits, 3).count() / 200000
    assert abs(fp - (1 - math.exp(-3 / 8)) ** 3) < 0.01


def test_access_log_two_lines(spark, tables):
    # Made-up log lines for the test.
    lines = [
        '192.0.2.44 - "Ada Byron" [05/Nov/2017:23:30:00 -0200] "GET /shop/cart?id=7 HTTP/2" 200 1200 "-" "curl/8.1" 17 "eu-west"',
        '192.0.2.44 - "Ada Byron" [05/Nov/2017:23:45:10 -0200] "GET /shop/cart?id=7 HTTP/2" 200 34 "https://shop.example/" "curl/8.1"',
        'garbage line',
        '10.0.0.1 - - [01/Oct/2017:01:11:02 +0100] "GET / HTTP/1.1" 500 - "-" "-"',
    ]
    folder = tables(access_log=[{"line": x} for x in lines])
    got = {(r["ip"], r["user"], r["request"]): (r["n_requests"], r["total_bytes"]) for r in weblog.access_log_stats(spark, folder).collect()}
    assert got[("192.0.2.44", "Ada Byron", "GET /shop/cart?id=7 HTTP/2")] == (2, 1234)
    assert got[(None, None, None)] == (1, 0)
    assert got[("10.0.0.1", "-", "GET / HTTP/1.1")] == (1, 0)
    hours = {r["hour"].replace(tzinfo=None): (r["n_requests"], r["n_failed"]) for r in weblog.hourly_requests(spark, folder).collect()}
    assert hours[dt.datetime(2017, 10, 1, 0, 0)] == (1, 1)
    assert hours[dt.datetime(2017, 11, 6, 1, 0)] == (2, 0)


def test_adult_filter_drops_null_ages(spark, tables):
    from quarry.plans import members

    folder = tables(people=[{"person_id": 1, "name": "a", "age": None, "favorite_color": "red", "favorite_numbers": [1]},
                            {"person_id": 2, "name": "b", "age": 30, "favorite_color": "red", "favorite_numbers": None},
                            {"person_id": 3, "name": "c", "age": 19, "favorite_color": None, "favorite_numbers": []}])
    rows = members.adult_members_by_color(spark, folder).collect()
    assert [(r["favorite_color"], r["n"], r["share"], r["mean_age"]) for r in rows] == [("red", 1, 1.0, 30.0)]
