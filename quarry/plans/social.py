"""Follower-graph jobs over ``follows(src_id, dst_id, weight, since)`` and ``people``.

Unless stated otherwise the graph is the distinct (src_id, dst_id) pairs, directed from follower to
followed, and its vertices are the ids that appear in an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators.relational import with_scalars
from quarry.session import scratch_path
from quarry.sources.files import read_edges
from quarry.sources.tables import table


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return g.distinct_edges(table(spark, folder, "follows"))


def pagerank(spark: SparkSession, folder: str, iters: int = 10) -> DataFrame:
    """Ten rounds of the classic un-normalized PageRank; vertices that receive nothing drop out."""
    r = g.classic_pagerank(_edges(spark, folder), iters)
    return r.select(F.col("id").alias("person_id"), "rank")


def pagerank_converged(spark: SparkSession, folder: str, tol: float = 0.001) -> DataFrame:
    """PageRank of every vertex to tolerance, with the member's name (null when unknown)."""
    r = g.pagerank_to_tolerance(_edges(spark, folder), tol)
    people = table(spark, folder, "people").select(F.col("person_id").alias("id"), "name")
    return r.join(people, "id", "left").select(F.col("id").alias("person_id"), "name", "rank")


def stationary_rank(spark: SparkSession, folder: str, epsilon: float = 1.0 / 12) -> DataFrame:
    """Undamped stationary rank from the uniform start until the L1 change drops below epsilon."""
    ranks, rounds, change = g.stationary_rank(_edges(spark, folder), epsilon)
    return ranks.select(F.col("id").alias("person_id"), "rank", F.lit(rounds).cast("int").alias("rounds"),
                        F.lit(change).cast("double").alias("l1_change"))


def transitive_closure(spark: SparkSession, folder: str) -> DataFrame:
    c = g.transitive_closure(_edges(spark, folder))
    return c.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"))


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of each vertex (direction ignored), labelled by its least id, with the component size."""
    labels = g.connected_components(_edges(spark, folder))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("id").alias("person_id"), F.col("label").alias("component_id"), "size")


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph, and the total on every row."""
    e = _edges(spark, folder).where(F.col("src") != F.col("dst"))
    pairs = e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    per = g.triangle_counts(pairs)
    total = per.agg((F.sum("triangles") / 3).cast("long").alias("total"))
    return with_scalars(per, total).select(F.col("id").alias("person_id"), F.col("triangles").cast("long"), "total")


def shortest_paths(spark: SparkSession, folder: str, source: int = 1) -> DataFrame:
    """Least total weight of a directed path from ``source`` to every vertex (+inf when unreachable)."""
    f = table(spark, folder, "follows")
    verts = g.vertices_of(f.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")))
    e = f.where(F.col("weight").isNotNull()).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "weight")
    best = g.shortest_paths(e, source)
    return verts.join(best, "id", "left").select(
        F.col("id").alias("person_id"),
        F.coalesce("distance", F.lit(float("inf"))).alias("distance"),
        F.col("hops").cast("int").alias("hops"),
    )


def older_followers(spark: SparkSession, folder: str) -> DataFrame:
    """Per member, the number and mean age of followers strictly older than them."""
    e = _edges(spark, folder)
    ages = table(spark, folder, "people").where(F.col("age").isNotNull()).select("person_id", "age")
    j = e.join(ages.select(F.col("person_id").alias("src"), F.col("age").alias("src_age")), "src").join(
        ages.select(F.col("person_id").alias("dst"), F.col("age").alias("dst_age")), "dst")
    return j.where(F.col("src_age") > F.col("dst_age")).groupBy(F.col("dst").alias("person_id")).agg(
        F.count(F.lit(1)).alias("n_older"), F.avg("src_age").alias("mean_age"))


def adult_subgraph_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top k members by converged PageRank within the subgraph of members aged 18 to 120."""
    people = table(spark, folder, "people").where(F.col("age").isNotNull() & F.col("age").between(18, 120))
    kept = people.select(F.col("person_id").alias("id"))
    e = _edges(spark, folder)
    sub = e.join(kept.withColumnRenamed("id", "src"), "src", "left_semi").join(
        kept.withColumnRenamed("id", "dst"), "dst", "left_semi")
    r = g.pagerank_to_tolerance(sub, 0.001)
    top = r.orderBy(F.desc("rank"), "id").limit(k)
    named = top.join(people.select(F.col("person_id").alias("id"), "name", "age"), "id", "left")
    return named.select(
        F.row_number().over(Window.orderBy(F.desc("rank"), "id")).cast("int").alias("rank_position"),
        F.col("id").alias("person_id"), "name", "age", "rank")


def mutual_reach_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of members who can all reach each other along follows, named by their least id, with their size."""
    groups = g.mutual_reach(_edges(spark, folder))
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "label").select(F.col("id").alias("person_id"), F.col("label").alias("group_id"), "size")


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many vertices (all members plus ids in edges) have each total degree, zero included."""
    e = _edges(spark, folder)
    ends = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id")))
    deg = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    verts = table(spark, folder, "people").select(F.col("person_id").alias("id")).union(
        ends).distinct()
    full = verts.join(deg, "id", "left").select(F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))
    return full.groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def power_iteration_clusters(spark: SparkSession, folder: str, k: int = 5, iters: int = 20) -> DataFrame:
    """Power-iteration clustering of members from follow weights as symmetric affinities."""
    from pyspark.ml.clustering import PowerIterationClustering

    f = table(spark, folder, "follows").where(F.col("weight").isNotNull() & (F.col("src_id") != F.col("dst_id")))
    aff = f.select(F.least("src_id", "dst_id").alias("src"), F.greatest("src_id", "dst_id").alias("dst"),
                   F.abs("weight").alias("weight")).groupBy("src", "dst").agg(F.max("weight").alias("weight"))
    pic = PowerIterationClustering(k=k, maxIter=iters, weightCol="weight", initMode="degree")
    out = pic.assignClusters(aff)
    return out.select(F.col("id").alias("person_id"), F.col("cluster").cast("int"))


def follows_bucketed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save follows as a catalog table bucketed by follower (16 buckets, sorted by followee); read it back."""
    from quarry.sources.files import save_bucketed

    path = scratch_path(spark, "follows-bucketed")
    name = "follows_bucketed_" + path.rsplit("-", 1)[-1]
    return save_bucketed(table(spark, folder, "follows"), name, path, 16, "src_id", "dst_id").select(
        "src_id", "dst_id", "weight", "since")


# Expected-result SQL (DuckDB) ----------------------------------------------------------------------

_EDGES = "WITH e AS (SELECT DISTINCT src_id AS src, dst_id AS dst FROM follows)"

OLDER_FOLLOWERS_SQL = _EDGES + """
SELECT e.dst AS person_id, count(*) AS n_older, avg(s.age) AS mean_age
FROM e JOIN people s ON s.person_id = e.src JOIN people d ON d.person_id = e.dst
WHERE s.age IS NOT NULL AND d.age IS NOT NULL AND s.age > d.age GROUP BY e.dst
"""

DEGREE_HISTOGRAM_SQL = _EDGES + """
, ends AS (SELECT src AS id FROM e UNION ALL SELECT dst FROM e),
d AS (SELECT id, count(*) AS degree FROM ends GROUP BY id),
v AS (SELECT person_id AS id FROM people UNION SELECT id FROM ends)
SELECT CAST(coalesce(degree, 0) AS BIGINT) AS degree, count(*) AS n_vertices FROM v LEFT JOIN d USING (id) GROUP BY 1
"""

TRIANGLE_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT least(src_id, dst_id) AS a, greatest(src_id, dst_id) AS b FROM follows WHERE src_id <> dst_id),
t AS (SELECT p1.a AS x, p1.b AS y, p2.b AS z FROM p p1 JOIN p p2 ON p1.a = p2.a AND p1.b < p2.b
      JOIN p p3 ON p3.a = p1.b AND p3.b = p2.b),
v AS (SELECT a AS id FROM p UNION SELECT b FROM p),
c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id)
SELECT v.id AS person_id, CAST(coalesce(n, 0) AS BIGINT) AS triangles,
       CAST((SELECT count(*) FROM t) AS BIGINT) AS total FROM v LEFT JOIN c USING (id)
"""


def follow_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's role in the follow graph from set operations on follower and followee ids:
    'both' (intersection), 'follows_only' and 'followed_only' (differences); with distinct
    out- and in-degrees.  Their union is every id that appears in a follow."""
    e = _edges(spark, folder)
    followers = e.select(F.col("src").alias("person_id"))
    followed = e.select(F.col("dst").alias("person_id"))
    both = followers.intersect(followed).withColumn("role", F.lit("both"))
    only_out = followers.subtract(followed).withColumn("role", F.lit("follows_only"))
    only_in = followed.subtract(followers).withColumn("role", F.lit("followed_only"))
    roles = both.unionByName(only_out).unionByName(only_in)
    out_deg = e.groupBy(F.col("src").alias("person_id")).agg(F.count(F.lit(1)).alias("n_follows"))
    in_deg = e.groupBy(F.col("dst").alias("person_id")).agg(F.count(F.lit(1)).alias("n_followers"))
    return roles.join(out_deg, "person_id", "left").join(in_deg, "person_id", "left").select(
        "person_id", "role", F.coalesce("n_follows", F.lit(0)).alias("n_follows"),
        F.coalesce("n_followers", F.lit(0)).alias("n_followers"))


FOLLOW_ROLES_SQL = _EDGES + """
, o AS (SELECT src AS person_id, count(*) AS n_follows FROM e GROUP BY 1),
i AS (SELECT dst AS person_id, count(*) AS n_followers FROM e GROUP BY 1)
SELECT coalesce(o.person_id, i.person_id) AS person_id,
       CASE WHEN o.person_id IS NOT NULL AND i.person_id IS NOT NULL THEN 'both'
            WHEN o.person_id IS NOT NULL THEN 'follows_only' ELSE 'followed_only' END AS role,
       coalesce(n_follows, 0) AS n_follows, coalesce(n_followers, 0) AS n_followers
FROM o FULL OUTER JOIN i ON o.person_id = i.person_id
"""


def follow_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Follows written as a text edge list and read back as undirected pairs, with the lines and directions of each."""
    path = scratch_path(spark, "edge-list")
    table(spark, folder, "follows").select(F.concat_ws("\t", "src_id", "dst_id")).write.text(path)
    pair = F.least("src", "dst").alias("person_a"), F.greatest("src", "dst").alias("person_b")
    return read_edges(spark, path).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("src").cast("int").alias("n_directions"))


FOLLOW_EDGE_LIST_SQL = """
SELECT least(src_id, dst_id) AS person_a, greatest(src_id, dst_id) AS person_b, count(*) AS n_lines, CAST(count(DISTINCT src_id) AS INT) AS n_directions
FROM follows GROUP BY 1, 2
"""


def follow_suggestions(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """Up to ``most`` others for every member to follow, by how many of those they follow already do."""
    found = g.most_common_ahead(_edges(spark, folder).where("src <> dst"), most)
    return found.select(F.col("src").alias("person_id"), "rank", F.col("dst").alias("suggested_id"), "n_common")


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src_id AS src, dst_id AS dst FROM follows WHERE src_id <> dst_id),
c AS (SELECT a.src, b.dst, count(*) AS n_common FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY src ORDER BY n_common DESC, dst) AS INT) AS rank FROM c ANTI JOIN e USING (src, dst))
SELECT src AS person_id, rank, dst AS suggested_id, n_common FROM r WHERE rank <= 10
"""
