"""Jobs on artists, members and repeat orders against direct computations on small tables."""

import datetime as dt
import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.operators.graph import mutual_reach, transitive_closure
from quarry.plans import  shop


def reachable(edges, start):
    seen, todo = {start}, [start]
    while todo:
        at = todo.pop()
        for a, b in edges:
            if a == at and b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


def test_mutual_reach_matches_search(spark):
    rng = random.Random(5)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(60)} | {(50, 51), (51, 52), (52, 50), (52, 53), (60, 60)}
    ids = {v for e in edges for v in e}
    reach = {v: reachable(edges, v) for v in ids}
    expected = {v: min(u for u in ids if u in reach[v] and v in reach[u]) for v in ids}
    got = mutual_reach(spark.createDataFrame(sorted(edges), "src long, dst long")).collect()
    assert len(got) == len(ids)
    assert {r.id: r.label for r in got} == expected


def test_mutual_reach_of_no_edges(spark):
    assert mutual_reach(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_reorder_similarity_counts_copies(spark, tables):
    at = lambda day: dt.datetime(2017, 10, day)
    order = lambda basket, day, items: {"basket_id": basket, "customer_id": 1, "placed_at": at(day), "items": items}
    folder = tables(baskets=[order(1, 1, [7, 7, 8]), order(1, 1, [7, 7, 8]), order(2, 2, []), order(3, 3, None),
                             order(4, 4, [7, 7, 7, None, 9]), order(5, 5, [9, 7, 7, 7]), order(6, 6, [1])])
    got = {r.basket_id: (r.previous_id, r.n_items, r.similarity) for r in shop.reorder_similarity(spark, folder).collect()}
    assert got == {4: (1, 4, 2 / 5), 5: (4, 4, 1.0), 6: (5, 1, 0.0)}


def test_item_scores_add_up_to_the_basket_scores(spark, sf001):
    items = shop.next_item_metrics(spark, sf001).collect()
    total = Counter()
    for r in items:
        total.update(tp=r.tp, fn=r.fn)
        assert math.isclose(r.f1, 2 * r.precision * r.recall / (r.precision + r.recall) if r.tp else 0.0)
    assert math.isclose(total["tp"] / (total["tp"] + total["fn"]), shop.next_basket_metrics(spark, sf001).first().micro_recall)


def test_spread_deals_small_rows_over_all_tasks(spark):
    """Also where the rows were just dealt by their key, and adaptive execution merged those partitions."""
    from quarry.operators.relational import spread

    values = spark.range(5000).select(F.xxhash64("id").alias("key")).groupBy("key").count()
    dealt = spread(values.select("key").distinct()).select(F.spark_partition_id().alias("task"))
    assert dealt.distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
def test_closure_follows_groups_once(spark):
    """A large group with a way in and a way out: its members reach each other, and all that the group leads to."""
    ring = [(i, (2 * i + k) % 3000) for i in range(3000) for k in (0, 1)]
    edges = spark.createDataFrame([*ring, (5000, 7), (8, 6000), (6000, 6001), (6001, 6001), (7000, 7001)], "src long, dst long")
    per = transitive_closure(edges).groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("dst").alias("distinct"), F.sum("dst").alias("sum"))
    got = {r.src: (r.n, r.distinct, r.sum) for r in per.collect()}
    total = sum(range(3000)) + 6000 + 6001
    assert got == dict.fromkeys([*range(3000), 5000], (3002, 3002, total)) | {6000: (1, 1, 6001), 6001: (1, 1, 6001), 7000: (1, 1, 7001)}


def test_most_common_ahead_in_parts(spark, monkeypatch):
    """The best targets don't depend on how many paths are counted at a time."""
    rng = random.Random(8)
    edges = sorted({(a, b) for a, b in ((rng.randrange(60), int(60 * rng.random() ** 2)) for _ in range(500)) if a != b})
    ahead = {a: Counter(d for b, c in edges if b == a for m, d in edges if m == c) for a, _ in edges}
    expected = set()
    for a, counts in ahead.items():
        new = sorted((-n, d) for d, n in counts.items() if d != a and (a, d) not in edges)
        expected |= {(a, d, -n, i) for i, (n, d) in enumerate(new[:3], 1)}
    src, dst = np.array(edges).T
    whole = graph._best_ahead(src, dst, src, dst, 3)
    for paths in (1, 7, 200):
        monkeypatch.setattr(graph, "MOST_PATHS", paths)
        assert all(np.array_equal(x, y) for x, y in zip(whole, graph._best_ahead(src, dst, src, dst, 3), strict=True))
    found = graph.most_common_ahead(spark.createDataFrame(edges, "src long, dst long"), 3)
    assert {tuple(r) for r in found.select("src", "dst", "n_common", "rank").collect()} == expected
