"""More laws: basket completion from rules, sequence patterns by brute force, implicit-model ranking,
and coverage of the free-form clustering jobs."""

import datetime as dt
import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import patterns
from quarry.operators.relational import spread
from quarry.plans import points, shop, social

T0 = dt.datetime(2017, 10, 1, tzinfo=dt.timezone.utc)


def test_complete_baskets_follow_rules(spark, sf001):
    rules = [(set(r["antecedent"]), r["consequent"]) for r in shop.association_rules(spark, sf001).collect()]
    items = {r["basket_id"]: set(r["items"]) for r in shop.baskets(spark, sf001).collect()}
    got = {r["basket_id"]: r["suggestions"] for r in shop.complete_baskets(spark, sf001).collect()}
    assert got.keys() == items.keys()
    for b, its in items.items():
        want = sorted({c for a, c in rules if a <= its} - its)
        assert got[b] == want


def _contains(seq, pattern):
    i = 0
    for itemset in seq:
        if i < len(pattern) and set(pattern[i]) <= itemset:
            i += 1
    return i == len(pattern)


def test_frequent_sequences_brute_force(spark, tables):
    rng = np.random.default_rng(5)
    rows, bid = [], 0
    for c in range(40):
        for k in range(int(rng.integers(1, 5))):
            bid += 1
            items = [int(x) for x in rng.choice([1, 2, 3, 4], size=int(rng.integers(0, 3)), replace=False)]
            rows.append({"basket_id": bid, "customer_id": c, "placed_at": T0 + dt.timedelta(hours=bid), "items": items})
    rows.append({"basket_id": 1, "customer_id": 0, "placed_at": T0, "items": [1, 1]})  # repeated id, earlier row wins
    folder = tables(baskets=rows)
    got = {tuple(tuple(x) for x in r["sequence"]): r["n_customers"] for r in shop.frequent_sequences(spark, folder).collect()}
    canon = {r["basket_id"]: r for r in sorted(rows, key=lambda r: (r["placed_at"], str(r["items"])), reverse=True)}
    seqs = {}
    for r in sorted(canon.values(), key=lambda r: (r["placed_at"], r["basket_id"])):
        s = set(r["items"])
        seqs.setdefault(r["customer_id"], [])
        if s:
            seqs[r["customer_id"]].append(s)
    need = math.ceil(0.01 * len(seqs))
    itemsets = [tuple(c) for n in (1, 2) for c in itertools.combinations([1, 2, 3, 4], n)]
    want = {}
    for length in (1, 2, 3):
        for pat in itertools.product(itemsets, repeat=length):
            if sum(len(p) for p in pat) > 5:
                continue
            n = sum(_contains(s, pat) for s in seqs.values())
            if n >= need:
                want[pat] = n
    assert {k: v for k, v in got.items() if len(k) <= 3} == want


def test_sequences_are_counted_over_all_blocks_and_parts(spark, monkeypatch):
    for name, value in (("BLOCK_CUSTOMERS", 4), ("PART_PATTERNS", 3), ("LEAST_TASKS", 1)):
        monkeypatch.setattr(patterns, name, value)
    bought = [[[1, 2], [k % 3 + 1], [2, 3]][: k % 4] for k in range(24)]
    got = patterns.frequent_sequences(spark.createDataFrame([(b,) for b in bought], "sequence array<array<bigint>>"), 5, 3).collect()
    bags = [c for n in (1, 2, 3) for c in itertools.combinations([1, 2, 3], n)]
    longer = (p for n in (1, 2, 3) for p in itertools.product(bags, repeat=n) if sum(map(len, p)) <= 3)
    counts = {p: sum(_contains([set(x) for x in b], p) for b in bought) for p in longer}
    assert sorted((tuple(map(tuple, r.sequence)), r.n_customers) for r in got) == sorted((p, n) for p, n in counts.items() if n >= 5)


def test_rounds_get_only_customers_and_items_that_can_matter(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(patterns, "spread", lambda df, *keys: dealt.append(df) or spread(df, *keys))
    monkeypatch.setattr(patterns, "LEAST_TASKS", 1)
    bought = [[[1, 2]]] * 4 + [[[2], [7]], [[1], [8, 9]], [[9]], [[2]]]
    got = patterns.frequent_sequences(spark.createDataFrame([(b,) for b in bought], "sequence array<array<bigint>>"), 3, 3).collect()
    assert sorted((r.sequence, r.n_customers) for r in got) == [([[1]], 5), ([[1, 2]], 4), ([[2]], 6)]
    assert [[r.sequence for r in df.collect()] for df in dealt[1::2]] == [[[[1, 2]]] * 4, []]


def test_customers_without_items_count_towards_the_support(spark, tables):
    rows = [{"basket_id": k, "customer_id": k, "placed_at": T0, "items": [1] if k < 3 else [2] if k == 3 else []} for k in range(150)]
    got = shop.frequent_sequences(spark, tables(baskets=rows)).collect()
    assert [(r.sequence, r.n_customers) for r in got] == [([[1]], 3)]


def test_free_form_clusterings_cover_every_point(spark, sf001):
    pts, _ = points.points(spark, sf001)
    n = pts.count()
    for job in (points.cure_clusters, points.bisecting_kmeans):
        out = job(spark, sf001)
        assert out.count() == n and out.select("vec_id").distinct().count() == n
    pic = social.power_iteration_clusters(spark, sf001)
    assert pic.count() == pic.select("person_id").distinct().count() > 0


def test_logistic_gd_matches_numpy(spark, sf001):
    import pyarrow.parquet as pq

    from quarry.functions.vectors import valid_points
    from quarry.sources.tables import table

    pts, _ = valid_points(table(spark, sf001, "embeddings"), "vec_id", "embedding", ["label"])
    rows = pts.where(F.col("label").isNotNull()).collect()
    X = np.array([r["x"] for r in rows])
    y = np.array([1.0 if r["label"] == 0 else -1.0 for r in rows])
    w = np.zeros(X.shape[1])
    for _ in range(10):
        w = w - ((1 / (1 + np.exp(-y * (X @ w))) - 1) * y) @ X
    got = points.logistic_gd(spark, sf001).orderBy("round").collect()
    assert len(got) == 10 and np.allclose(got[-1]["weights"], w, rtol=1e-9, atol=1e-9)


def test_sampled_column_similarity_is_close(spark, sf001):
    rows = points.column_similarity_sampled(spark, sf001).collect()
    assert len(rows) == 64 * 63 // 2
    exact = {(r["dim_i"], r["dim_j"]): r["cosine"] for r in points.embedding_column_cosine(spark, sf001).collect()}
    assert all(math.isclose(r["exact"], exact[(r["dim_i"], r["dim_j"])], abs_tol=1e-12) for r in rows)
    assert rows[0]["mean_abs_error"] < 0.1
