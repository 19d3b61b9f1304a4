"""Graph algorithms as DataFrame loops over ``edges(src, dst[, weight])``.

Each round is a join and an aggregation; loop state is cut from its lineage with a reliable
checkpoint so plans stay small and a lost executor only costs the current round.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import spread
from quarry.session import cut_lineage, keep_round, stage_table

#: Ids in one list when members of two groups are paired.
LIST_IDS = 256
#: Targets of a vertex in one list.
LIST_TARGETS = 4096
#: Edges in one block (there are a few blocks at least), and the paths and sources counted at a time.
BLOCK_EDGES, LEAST_BLOCKS, MOST_PATHS, MOST_SOURCES = 1 << 21, 6, 1 << 21, 1 << 15


def distinct_edges(follows: DataFrame) -> DataFrame:
    return follows.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")).distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def with_out_degree(edges: DataFrame) -> DataFrame:
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    return edges.join(deg, "src")


def _target_lists(edges: DataFrame) -> DataFrame:
    """``src, outdeg, targets``: the edges of a vertex in sorted lists of about ``LIST_TARGETS``, which take a fraction of the room of
    single edges wherever they are shuffled."""
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("outdeg") / LIST_TARGETS))
    return with_out_degree(edges).groupBy("src", "outdeg", part.alias("_part")).agg(F.array_sort(F.collect_list("dst")).alias("targets")).drop("_part")


def classic_pagerank(edges: DataFrame, iters: int = 10) -> DataFrame:
    """Un-normalized PageRank where only vertices receiving rank keep one (others drop out)."""
    links = cut_lineage(with_out_degree(edges).repartition("src"))
    ranks = links.select(F.col("src").alias("id")).distinct().withColumn("rank", F.lit(1.0))
    for i in range(1, iters + 1):
        contrib = links.join(ranks, links.src == ranks.id).select(
            F.col("dst").alias("id"), (F.col("rank") / F.col("outdeg")).alias("c"))
        ranks = keep_round(contrib.groupBy("id").agg((0.15 + 0.85 * F.sum("c")).alias("rank")), i)
    return ranks


def pagerank_to_tolerance(edges: DataFrame, tol: float = 0.001, max_iter: int = 1000) -> DataFrame:
    """PageRank keeping every vertex: rank = 0.15 + 0.85 * sum of in-contributions, from 1.0,
    until no rank changes by more than ``tol``."""
    links = cut_lineage(_target_lists(edges))
    ranks = cut_lineage(vertices_of(edges).withColumn("rank", F.lit(1.0)))
    for i in range(1, max_iter + 1):
        given = links.join(ranks.select(F.col("id").alias("src"), "rank"), "src").select(
            F.explode("targets").alias("id"), (F.col("rank") / F.col("outdeg")).alias("share"))
        new = 0.15 + 0.85 * F.coalesce("c", F.lit(0.0))
        ranks = keep_round(ranks.join(given.groupBy("id").agg(F.sum("share").alias("c")), "id", "left").select(
            "id", new.alias("rank"), F.abs(new - F.col("rank")).alias("moved")), i)
        delta = ranks.agg(F.max("moved")).first()[0]
        if delta is None or delta <= tol:
            return ranks.select("id", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")


def stationary_rank(edges: DataFrame, epsilon: float = 1.0 / 12, max_iter: int = 10000):
    """Undamped ``r <- M r`` from ``1/n`` until the L1 change is below epsilon; returns (ranks, rounds, change)."""
    links = cut_lineage(with_out_degree(edges))
    verts = vertices_of(edges)
    n = verts.count()
    ranks = cut_lineage(verts.withColumn("rank", F.lit(1.0 / n)))
    rounds, change = 0, None
    for i in range(1, max_iter + 1):
        contrib = links.join(ranks.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") / F.col("outdeg")).alias("c"))
        new = keep_round(verts.join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", F.coalesce("c", F.lit(0.0)).alias("rank")), i)
        change = new.join(ranks.withColumnRenamed("rank", "old"), "id").agg(
            F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new
        rounds += 1
        if change is None or change < epsilon:
            return ranks, rounds, change
    raise RuntimeError(f"ranks still change by {change} after {max_iter} rounds; the graph may be periodic")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (src, dst) joined by a directed path.

    Vertices that reach each other also reach the same others, so paths are followed between whole groups of them
    (semi-naive: only new pairs are extended) and written out as pairs of vertices at the end.
    """
    e = cut_lineage(edges.select("src", "dst").distinct())
    groups = cut_lineage(mutual_reach(e))
    closure = cut_lineage(e.join(groups.select(F.col("id").alias("src"), F.col("label").alias("a")), "src").join(
        groups.select(F.col("id").alias("dst"), F.col("label").alias("b")), "dst").select("a", "b").distinct())
    links = closure.where("a <> b")
    delta = links
    while True:
        step = delta.join(links.select(F.col("a").alias("b"), F.col("b").alias("c")), "b").select("a", F.col("c").alias("b")).distinct()
        new = cut_lineage(step.join(closure, ["a", "b"], "left_anti"))
        if new.isEmpty():
            break
        closure = cut_lineage(closure.unionByName(new))
        delta = new
    return _member_pairs(closure, groups)


def _member_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``(src, dst)`` for all members of the groups paired in ``pairs(a, b)``.  Members travel in lists of about ``LIST_IDS``,
    so a pair of large groups is dealt over many tasks and only its lists are shuffled."""
    parts = groups.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / LIST_IDS).alias("parts"))
    lists = groups.join(parts, "label").groupBy("label", F.pmod(F.xxhash64("id"), "parts")).agg(F.collect_list("id").alias("ids"))
    met = pairs.join(lists.select(F.col("label").alias("a"), F.col("ids").alias("sources")), "a").join(
        lists.select(F.col("label").alias("b"), F.col("ids").alias("targets")), "b")
    return spread(met.select("sources", "targets")).select(F.explode("sources").alias("src"), "targets").select("src", F.explode("targets").alias("dst"))


def most_common_ahead(edges: DataFrame, most: int) -> DataFrame:
    """``(src, dst, n_common, rank)``: for each vertex the ``most`` vertices two steps ahead that the greatest number of its direct
    successors lead to, without itself and those successors; ties go to the lower id.  ``edges`` are distinct and hold no loops.

    Edges are dealt to blocks by source and by target.  Each two blocks meet in one task, which counts the paths between
    them there and keeps the best of every source: paths are never written.
    """
    kept = stage_table(edges.select("src", "dst"), "edges")
    blocks = max(LEAST_BLOCKS, -(-kept.count() // BLOCK_EDGES))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = lambda end: F.pmod(F.xxhash64(end), F.lit(blocks))
    first = kept.withColumn("_other", every).select("src", "dst", (own("src") * blocks + F.col("_other")).alias("_meeting"), F.lit(True).alias("_first"))
    second = kept.withColumn("_other", every).select("src", "dst", (F.col("_other") * blocks + own("dst")).alias("_meeting"), F.lit(False).alias("_first"))

    def best(table: pa.Table) -> pa.Table:
        one, two = table.filter(table["_first"]), table.filter(pc.invert(table["_first"]))
        found = _best_ahead(*(t[c].to_numpy() for t in (one, two) for c in ("src", "dst")), most)
        return pa.table(list(found), ["src", "dst", "n_common"])

    found = spread(first.unionByName(second), "_meeting").groupBy("_meeting").applyInArrow(best, "src long, dst long, n_common long")
    rank = F.row_number().over(Window.partitionBy("src").orderBy(F.desc("n_common"), "dst"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def _best_ahead(src: np.ndarray, middle: np.ndarray, onward: np.ndarray, dst: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Sources, targets and counts of the ``most`` best targets of each source over paths of one edge (src, middle) and one (onward, dst)."""
    order, order_b = np.argsort(src, kind="stable"), np.argsort(onward, kind="stable")
    src, middle, onward, dst = src[order], middle[order], onward[order_b], dst[order_b]
    sources, first_row, at = np.unique(src, return_index=True, return_inverse=True)
    targets, at_b = np.unique(dst, return_inverse=True)
    bits = max(1, len(targets).bit_length())  # a cell is the number of the source, shifted by these bits, and that of the target
    start = np.searchsorted(onward, middle)
    count = np.searchsorted(onward, middle, side="right") - start
    rows, ends = np.append(first_row, len(src)), np.concatenate(([0], np.cumsum(count)))
    # Direct successors and the source itself are no targets.
    barred = np.concatenate((at, np.arange(len(sources)))), np.concatenate((middle, sources))
    place = np.searchsorted(targets, barred[1])
    known = np.append(targets, 0)[place] == barred[1]
    barred = np.sort((barred[0] << bits | place)[known & (place < len(targets))])

    def cells(row: int, end: int, low: int) -> np.ndarray:
        mine = np.repeat(np.arange(row, end), count[row:end])
        return (at[mine] - low << bits) + at_b[np.arange(ends[row], ends[end]) + (start - ends[:-1])[mine]]

    out, low = [(np.empty(0, dtype=np.int64),) * 3], 0
    while low < len(sources):
        high = max(low + 1, np.searchsorted(ends[rows], ends[rows[low]] + MOST_PATHS, side="right") - 1)
        high = min(high, low + MOST_SOURCES, len(sources))
        row, last = rows[low], rows[high]
        if ends[last] - ends[row] <= MOST_PATHS:
            cell, n = np.unique(cells(row, last, low), return_counts=True)
        else:  # one source with very many paths: they are added up in parts
            n = np.zeros(len(targets), dtype=np.int64)
            while row < last:
                end = min(last, max(row + 1, np.searchsorted(ends, ends[row] + MOST_PATHS, side="right") - 1))
                n += np.bincount(cells(row, end, low), minlength=len(targets))
                row = end
            cell = np.flatnonzero(n)
            n = n[cell]
        if len(cell):
            mine = barred[slice(*np.searchsorted(barred, (low << bits, high << bits)))] - (low << bits)
            place = np.minimum(np.searchsorted(cell, mine), len(cell) - 1)
            n[place[cell[place] == mine]] = 0
            cell, n = cell[n > 0], n[n > 0]
        if len(cell):
            # One sort by source, falling count and target: the three share one number.
            more = int(n.max()).bit_length()
            ranked = np.sort((cell >> bits << more | (1 << more) - 1 - n) << bits | cell & (1 << bits) - 1)
            one = ranked >> more + bits
            best = np.ones(len(one), dtype=bool)
            best[most:] = one[most:] != one[:-most]
            ranked = ranked[best]
            out.append((sources[one[best] + low], targets[ranked & (1 << bits) - 1], (1 << more) - 1 - (ranked >> bits & (1 << more) - 1)))
        low = high
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def connected_components(edges: DataFrame) -> DataFrame:
    """Least vertex id per component, ignoring direction, as ``(id, label)``.

    Alternates two steps until nothing changes.  Large-star links every greater neighbour of a vertex
    to the least vertex around it; small-star does the same for the smaller neighbours and the vertex
    itself.  The links end as one star per component, after a number of rounds that grows with the
    logarithm of the component size, not with its diameter.
    """
    ids = vertices_of(edges)
    links = cut_lineage(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    state = _link_state(links)
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = cut_lineage(large.where(F.col("u") != F.col("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(small.union(least).distinct())
        new_state = _link_state(links)
        if new_state == state:
            break
        state = new_state
    roots = links.select(F.col("u").alias("id"), F.col("v").alias("label"))
    return ids.join(roots, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def mutual_reach(edges: DataFrame) -> DataFrame:
    """Strongly connected components as ``(id, label)``: the least vertex that each vertex can reach and be reached from.

    Each pass gives every vertex the least vertex that reaches it.  Members of one component agree in that mark, and the
    marking vertex's own component is what reaches it back.  Components found so leave; only edges between
    equally marked vertices go on, so one pass settles a component in every marked part at once.
    """
    rest = cut_lineage(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    found = None
    while True:
        rest = _on_cycles(rest)
        if rest.isEmpty():
            break
        marks = _spread_least(rest, vertices_of(rest).withColumn("label", F.col("id")))
        alike = rest.join(marks.select(F.col("id").alias("src"), F.col("label").alias("mark")), "src").join(
            marks.select(F.col("id").alias("dst"), F.col("label").alias("_m")), "dst").where("mark = _m").select("src", "dst")
        back = alike.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        roots = marks.withColumn("label", F.when(F.col("id") == F.col("label"), F.col("label")))
        group = _spread_least(back, roots).where("label IS NOT NULL")
        found = group if found is None else found.unionByName(group)
        done = group.select("id")
        rest = cut_lineage(alike.join(done.withColumnRenamed("id", "src"), "src", "left_anti").join(
            done.withColumnRenamed("id", "dst"), "dst", "left_anti"))
    ids = vertices_of(edges)
    if found is None:
        return ids.withColumn("label", F.col("id"))
    return ids.join(found, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def _on_cycles(edges: DataFrame) -> DataFrame:
    """Drops edges from vertices that nothing leads to, or to vertices that lead nowhere, until none are left."""
    n = edges.count()
    while n:
        sources, targets = edges.select(F.col("src").alias("dst")), edges.select(F.col("dst").alias("src"))
        edges = cut_lineage(edges.join(targets, "src", "left_semi").join(sources, "dst", "left_semi").select("src", "dst"))
        left = edges.count()
        if left == n:
            break
        n = left
    return edges


def _spread_least(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Each vertex's least label among its own and those of all vertices that reach it; null labels don't spread."""
    while True:
        ahead = edges.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("new"))
        least = F.least("label", "new")
        step = cut_lineage(labels.join(ahead, "id", "left").select("id", least.alias("label"), (~least.eqNullSafe(F.col("label"))).alias("moved")))
        labels = step.select("id", "label")
        if step.where("moved").isEmpty():
            return labels


def _link_state(links: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them: equal when a round changed nothing."""
    mixed = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def triangle_counts(pairs: DataFrame) -> DataFrame:
    """Triangles through each vertex of an undirected simple graph given as ``(a, b)`` with a < b.

    Edges are oriented from lower to higher (degree, id), so each vertex has few out-neighbours;
    wedges are pairs of out-neighbours and a triangle closes when the pair is itself an edge.
    """
    ends = pairs.select(F.col("a").alias("v")).union(pairs.select(F.col("b").alias("v")))
    deg = ends.groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    da = deg.select(F.col("v").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("v").alias("b"), F.col("d").alias("db"))
    j = pairs.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = cut_lineage(j.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("w"),
    ))
    o1 = oriented.select("u", F.col("w").alias("x"))
    o2 = oriented.select("u", F.col("w").alias("y"))
    wedges = o1.join(o2, "u").where(F.col("x") < F.col("y"))
    closing = pairs.select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"))
    tri = wedges.join(closing, ["x", "y"])
    per = tri.select(F.explode(F.array("u", "x", "y")).alias("v")).groupBy("v").agg(
        F.count(F.lit(1)).alias("triangles"))
    verts = ends.distinct()
    return verts.join(per, "v", "left").select(F.col("v").alias("id"), F.coalesce("triangles", F.lit(0)).alias("triangles"))


def shortest_paths(edges: DataFrame, source) -> DataFrame:
    """Least-weight directed distances from ``source`` with the fewest edges among least-weight paths.

    Frontier relaxation: only vertices whose (distance, hops) improved last round relax their
    out-edges.  Returns ``(id, distance, hops)`` for reachable vertices, the source among them even if
    no edge leaves it.
    """
    e = cut_lineage(edges.groupBy("src", "dst").agg(F.min("weight").alias("w")))
    spark = edges.sparkSession
    best = spark.createDataFrame([(source, 0.0, 0)], "id long, distance double, hops int")
    best = cut_lineage(best)
    frontier = best
    for i in count(1):
        cand = frontier.join(e, frontier.id == e.src).select(
            F.col("dst").alias("id"), F.struct((F.col("distance") + F.col("w")).alias("distance"),
                                               (F.col("hops") + 1).alias("hops")).alias("c"))
        cand = cand.groupBy("id").agg(F.min("c").alias("c"))
        improved = keep_round(
            cand.join(best, "id", "left")
            .where(F.col("distance").isNull() | (F.col("c") < F.struct("distance", "hops")))
            .select("id", F.col("c.distance").alias("distance"), F.col("c.hops").alias("hops")), i
        )
        if improved.isEmpty():
            break
        best = keep_round(best.join(improved, "id", "left_anti").unionByName(improved), i)
        frontier = improved
    return best
