"""Frequent patterns: basket canonicalization, A-Priori levels, PCY pair counting, ordered sequences, and Bloom filters."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import spread
from quarry.session import stage_table

#: Most customers in one block, most patterns in one part, and tasks (a block with a part each) that the work is dealt to at least.
BLOCK_CUSTOMERS, PART_PATTERNS, LEAST_TASKS = 50_000, 50_000, 24
#: Customers from which on a block of their own is worth its counts; with fewer, the patterns are dealt out instead.
LEAST_CUSTOMERS = 10_000


def canonical_baskets(baskets: DataFrame) -> DataFrame:
    """One row per basket_id: the first row by (placed_at, items as text); items = distinct non-null set."""
    order = F.struct(F.col("placed_at"), F.col("items").cast("string"))
    first = baskets.groupBy("basket_id").agg(
        F.min_by(F.struct("customer_id", "placed_at", "items"), order).alias("b"))
    items = F.coalesce(F.array_sort(F.array_distinct(F.filter("b.items", lambda x: x.isNotNull()))),
                       F.array().cast("array<bigint>"))
    return first.select("basket_id", F.col("b.customer_id").alias("customer_id"),
                        F.col("b.placed_at").alias("placed_at"), items.alias("items"))


def min_count(n: int, support: float) -> int:
    """ceil(support * n), computed so that exact products are not pushed up by rounding."""
    return max(1, math.ceil(round(support * n, 9)))


def item_counts(baskets: DataFrame) -> DataFrame:
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))


def basket_pairs(baskets: DataFrame, items_col: str = "items") -> DataFrame:
    """``(basket_id, a, b)`` for every pair a < b of distinct items in a basket (items sorted)."""
    pos = baskets.select("basket_id", F.posexplode(items_col).alias("i", "a"))
    pos2 = baskets.select("basket_id", F.posexplode(items_col).alias("j", "b"))
    return pos.join(pos2, "basket_id").where(F.col("i") < F.col("j")).select("basket_id", "a", "b")


def apriori(baskets: DataFrame, s: int, max_size: int = 3) -> DataFrame:
    """Level-wise frequent itemsets up to ``max_size`` (1..3) with counts, candidates pruned by level.

    Level 1 counts items; level 2 counts pairs of frequent items per basket; level 3 extends frequent
    pairs (a, b) by c where (a, c) and (b, c) are frequent, and counts only those candidates.
    """
    l1 = item_counts(baskets).where(F.col("n") >= s)
    out = l1.select(F.lit(1).alias("size"), F.array("item").alias("items"), F.col("n").alias("n_baskets"))
    if max_size < 2:
        return out
    freq_items = l1.select("item")
    kept = baskets.select("basket_id", F.explode("items").alias("item")).join(F.broadcast(freq_items), "item")
    reduced = kept.groupBy("basket_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    pairs = basket_pairs(reduced)
    l2 = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= s)
    out = out.unionByName(l2.select(F.lit(2).alias("size"), F.array("a", "b").alias("items"), F.col("n").alias("n_baskets")))
    if max_size < 3:
        return out
    p1 = l2.select("a", F.col("b").alias("b1"))
    p2 = l2.select("a", F.col("b").alias("b2"))
    cand = p1.join(p2, "a").where(F.col("b1") < F.col("b2")).join(
        l2.select(F.col("a").alias("b1"), F.col("b").alias("b2")), ["b1", "b2"], "left_semi")
    cand = cand.select("a", F.col("b1").alias("b"), F.col("b2").alias("c"))
    hit = pairs.join(cand, ["a", "b"]).join(
        kept.select("basket_id", F.col("item").alias("c")), ["basket_id", "c"], "left_semi")
    l3 = hit.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= s)
    return out.unionByName(l3.select(F.lit(3).alias("size"), F.array("a", "b", "c").alias("items"),
                                     F.col("n").alias("n_baskets")))


def pcy(baskets: DataFrame, s: int, buckets: int = 100003) -> DataFrame:
    """PCY: count pairs per hash bucket in the first pass; candidates are pairs of frequent items that
    fall in a frequent bucket; candidates are counted exactly in the second pass."""
    pairs = basket_pairs(baskets).withColumn("bucket", F.pmod(F.col("a") * F.col("b"), F.lit(buckets)))
    freq_buckets = pairs.groupBy("bucket").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= s).select("bucket")
    freq_items = item_counts(baskets).where(F.col("n") >= s).select("item")
    # Both sides are bounded: at most `buckets` buckets, and at most (total items / s) frequent items.
    cand = (
        pairs.join(F.broadcast(freq_buckets), "bucket", "left_semi")
        .join(F.broadcast(freq_items.withColumnRenamed("item", "a")), "a", "left_semi")
        .join(F.broadcast(freq_items.withColumnRenamed("item", "b")), "b", "left_semi")
    )
    counted = cand.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_baskets"))
    return counted.select(F.col("a").alias("item_a"), F.col("b").alias("item_b"), "n_baskets",
                          (F.col("n_baskets") >= s).alias("frequent"))


def frequent_sequences(customers: DataFrame, s: int, max_items: int) -> DataFrame:
    """``(sequence, n_customers)``: every ordered list of itemsets, of at most ``max_items`` items in all, that at least ``s`` rows of
    ``customers(sequence)`` contain in distinct baskets in order.

    Patterns grow by one item per round.  Customers are dealt to blocks of bounded size; each block counts the longer patterns
    among its own customers and the counts are summed, so a very common item is shared out like any other.
    """
    n = customers.count()
    blocks = max(1, -(-n // BLOCK_CUSTOMERS), min(LEAST_TASKS, n // LEAST_CUSTOMERS))
    dealt = stage_table(customers.select("sequence", F.floor(F.rand(1) * blocks).cast("int").alias("block")), "purchases")
    single = dealt.select(F.explode(F.array_distinct(F.flatten("sequence"))).alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("n_customers")).where(F.col("n_customers") >= s)
    level = single.select(F.lit(0).cast("long").alias("parent"), F.array(F.array("item")).alias("sequence"), "n_customers")
    level = stage_table(level.withColumn("id", F.monotonically_increasing_id()), "patterns")
    # Few, however many customers there are: an item needs the stated share of them.
    items = np.array(sorted(r.sequence[0][0] for r in level.select("sequence").collect()), dtype=np.int64)
    frequent = F.transform("sequence", lambda bag: F.filter(bag, lambda item: item.isin(items.tolist())))
    dealt = dealt.select(F.filter(frequent, lambda bag: F.size(bag) > 0).alias("sequence"), "block")
    out = level
    for length in range(1, max_items):
        size = level.count()
        if not size:
            break
        parts = max(-(-size // PART_PATTERNS), -(-LEAST_TASKS // blocks))
        patterns = level.select("id", "parent", "sequence", F.pmod(F.xxhash64("parent"), F.lit(parts)).cast("int").alias("part"),
                                F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        bought = dealt.where(F.size(F.flatten("sequence")) > length).select("sequence", "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        found = spread(patterns, "block", "part").groupBy("block", "part").cogroup(spread(bought, "block", "part").groupBy("block", "part")).applyInArrow(
            lambda known, held: _count_longer(known, held, items), "id bigint, item bigint, opens boolean, n bigint")
        longer = found.groupBy("id", "item", "opens").agg(F.sum("n").alias("n")).where(F.col("n") >= s)
        last = F.concat(F.element_at("sequence", -1), F.array("item"))
        grown = F.when(F.col("opens"), F.concat("sequence", F.array(F.array("item")))).otherwise(
            F.concat(F.slice("sequence", 1, F.size("sequence") - 1), F.array(last)))
        level = longer.join(level.select("id", "sequence"), "id").select(F.col("id").alias("parent"), grown.alias("sequence"), F.col("n").alias("n_customers"))
        level = stage_table(level.withColumn("id", F.monotonically_increasing_id()), "patterns")
        out = out.unionByName(level)
    return out.select("sequence", "n_customers")


def _rows_of(starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows of all ``keys``, where those of key ``k`` lie from ``starts[k]`` to ``starts[k + 1]``, and how many each key has."""
    count = starts[keys + 1] - starts[keys]
    ends = np.cumsum(count)
    return np.repeat(starts[keys] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0), count


def _count_longer(patterns: pa.Table, customers: pa.Table, items: np.ndarray) -> pa.Table:
    """``(id, item, opens, n)``: how many of the customers contain a pattern with one more item, in a basket of its own (``opens``) or
    in the pattern's last one.

    ``items`` are the frequent items in order.  A longer pattern is only counted if it stays frequent without the item before the new one.
    """
    baskets = customers["sequence"].combine_chunks()
    sizes = np.diff(baskets.offsets.to_numpy())
    who = np.repeat(np.arange(len(sizes)), sizes)
    lists = baskets.flatten()
    basket, bought = np.repeat(np.arange(len(who)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
    item = np.searchsorted(items, bought)
    kept = items[np.minimum(item, len(items) - 1)] == bought
    basket, item = basket[kept], item[kept]
    starts = np.searchsorted(basket, np.arange(len(who) + 1))  # of each basket's items
    order = np.argsort(item, kind="stable")
    holders = np.split(basket[order], np.searchsorted(item[order], np.arange(1, len(items))))  # baskets with each item
    pairs = who[basket] * len(items) + item
    order = np.argsort(pairs, kind="stable")
    order = order[np.append(np.diff(pairs[order]) != 0, True)[: len(order)]]  # each customer's last basket with an item
    mine, thing, latest = who[basket[order]], item[order], basket[order]
    own = np.searchsorted(mine, np.arange(len(sizes) + 1))

    place = {value: k for k, value in enumerate(items.tolist())}
    paths = [[(place[x], k == 0) for bag in sequence for k, x in enumerate(bag)] for sequence in patterns["sequence"].to_pylist()]
    parents = patterns["parent"].to_pylist()
    siblings: dict[int, tuple[list[int], list[int]]] = {}
    for parent, path in zip(parents, paths, strict=True):
        siblings.setdefault(parent, ([], []))[path[-1][1]].append(path[-1][0])
    following = {parent: tuple(np.array(sorted(side), dtype=np.int64) for side in both) for parent, both in siblings.items()}

    ids, found = patterns["id"].to_numpy(), []
    trail: list[tuple[tuple[int, bool], np.ndarray, np.ndarray, np.ndarray]] = []  # step, baskets that end it, customers, first such basket
    for at in sorted(range(len(paths)), key=paths.__getitem__):
        path = paths[at]
        same = 0
        while same < min(len(trail), len(path)) and trail[same][0] == path[same]:
            same += 1
        del trail[same:]
        for thing_next, opens in path[same:]:
            ends = holders[thing_next]
            if trail and opens:
                first = np.full(len(sizes), len(who))
                first[trail[-1][2]] = trail[-1][3]
                ends = ends[ends > first[who[ends]]]
            elif trail:
                ends = np.intersect1d(trail[-1][1], ends, assume_unique=True)
            begins = np.flatnonzero(np.diff(who[ends], prepend=-1))
            trail.append(((thing_next, opens), ends, who[ends[begins]], ends[begins]))
        (newest, opened), ends, people, first = trail[-1]
        joining, after = following[parents[at]]
        rows, count = _rows_of(own, people)
        later = np.bincount(thing[rows[latest[rows] > np.repeat(first, count)]], minlength=len(items))[after]
        found.append((at, after[later > 0], True, later[later > 0]))
        joining = after if opened else joining
        joining = joining[joining > newest]
        if len(joining):
            rows, count = _rows_of(starts, ends)
            pairs = np.repeat(who[ends], count) * len(items) + item[rows]
            beside = np.bincount(np.unique(pairs) % len(items), minlength=len(items))[joining]
            found.append((at, joining[beside > 0], False, beside[beside > 0]))
    lengths = [len(f[1]) for f in found]
    join = lambda column: np.concatenate([np.empty(0, dtype=np.int64), *column])
    return pa.table({"id": np.repeat(ids[[f[0] for f in found]] if found else ids[:0], lengths), "item": items[join(f[1] for f in found)],
                     "opens": np.repeat(np.array([f[2] for f in found], dtype=bool), lengths), "n": join(f[3] for f in found)})


def bloom_positions(key: Column, n_bits: int, n_hashes: int) -> Column:
    """Bit positions of a key for each of the seeded hashes."""
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(1000 + i)), F.lit(n_bits)) for i in range(n_hashes)])


def bloom_build(members: DataFrame, key: str, n_bits: int, n_hashes: int) -> DataFrame:
    """The filter as ``(word, bits)`` rows: 64-bit words OR-ed together from every member's positions."""
    pos = members.select(F.explode(bloom_positions(F.col(key), n_bits, n_hashes)).alias("p"))
    return pos.groupBy(F.floor(F.col("p") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(p % 64 AS INT))")).alias("bits"))


def bloom_probe(keys: DataFrame, key: str, words: DataFrame, n_bits: int, n_hashes: int) -> DataFrame:
    """Keys whose every position is set in the filter (no false negatives, few false positives)."""
    pos = keys.select(key, F.posexplode(bloom_positions(F.col(key), n_bits, n_hashes)).alias("h", "p"))
    pos = pos.withColumn("word", F.floor(F.col("p") / 64))
    # The filter has n_bits / 64 words, a fixed small multiple of the member count.
    hit = pos.join(F.broadcast(words), "word").where(F.expr("(shiftright(bits, CAST(p % 64 AS INT)) & 1L) = 1L"))
    return hit.groupBy(key).agg(F.countDistinct("h").alias("_k")).where(F.col("_k") == n_hashes).select(key)
