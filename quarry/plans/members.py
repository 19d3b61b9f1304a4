"""Member-table jobs over ``people``: group shares, densities, feature encodings, samples, round trips."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import with_scalars
from quarry.session import scratch_path
from quarry.sources.tables import table

AGE_BANDS = [-float("inf"), 18.0, 30.0, 50.0, 70.0, float("inf")]  # band edges, left-closed intervals


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "people")


def adult_members_by_color(spark: SparkSession, folder: str) -> DataFrame:
    """Members older than 21 per favourite colour (null is a group): count, share of all kept, mean age."""
    kept = _people(spark, folder).where(F.col("age") > 21)
    g = kept.groupBy("favorite_color").agg(F.count(F.lit(1)).alias("n"), F.avg("age").alias("mean_age"))
    total = kept.agg(F.count(F.lit(1)).alias("_all"))
    return with_scalars(g, total).select("favorite_color", "n", (F.col("n") / F.col("_all")).alias("share"), "mean_age")


def age_density(spark: SparkSession, folder: str, at=(18.0, 30.0, 45.0, 60.0, 75.0), bandwidth: float = 3.0) -> DataFrame:
    """Gaussian kernel density of stored ages at the given points, in one aggregate pass."""
    ages = _people(spark, folder).where(F.col("age").isNotNull())
    norm = bandwidth * math.sqrt(2 * math.pi)
    aggs = [F.avg(F.exp(-(((F.lit(x) - F.col("age")) / bandwidth) ** 2) / 2) / norm).alias(f"d{i}")
            for i, x in enumerate(at)]
    row = ages.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(float(x)).alias("x"), F.col(f"d{i}").alias("density"))
                                  for i, x in enumerate(at)]))
    return row.select(stacked.alias("s")).select("s.x", "s.density")


def discretize_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Binarize at 50 (strictly above), band by fixed edges, and cut into terciles.

    The q-cut is the smallest age with at least ceil(q n) ages at or below it; positions are exact
    integers and are located on the table of distinct ages with their counts.
    """
    from pyspark.ml.feature import Binarizer, Bucketizer

    p = _people(spark, folder).where(F.col("age").isNotNull()).select("person_id", "age",
                                                                     F.col("age").cast("double").alias("_a"))
    p = Binarizer(threshold=50.0, inputCol="_a", outputCol="over_50").transform(p)
    p = Bucketizer(splits=AGE_BANDS, inputCol="_a", outputCol="_band").transform(p)
    counts = p.groupBy("age").agg(F.count(F.lit(1)).alias("_c"))
    cum = counts.select("age", F.sum("_c").over(Window.orderBy("age")).alias("_cum"), F.sum("_c").over(Window.partitionBy()).alias("_n"))
    pos1 = F.floor((F.col("_n") + 2) / 3)
    pos2 = F.floor((2 * F.col("_n") + 2) / 3)
    cuts = cum.agg(F.min(F.when(F.col("_cum") >= pos1, F.col("age"))).alias("c1"),
                   F.min(F.when(F.col("_cum") >= pos2, F.col("age"))).alias("c2"))
    j = with_scalars(p, cuts)
    tercile = F.when(F.col("c1") == F.col("c2"), (F.col("age") >= F.col("c1")).cast("int")).otherwise(
        (F.col("age") >= F.col("c1")).cast("int") + (F.col("age") >= F.col("c2")).cast("int"))
    return j.select("person_id", "age", "over_50", F.col("_band").cast("int").alias("band"), tercile.alias("tercile"))


def encode_colors(spark: SparkSession, folder: str) -> DataFrame:
    """Index colours by frequency (ties by string), one-hot without the last category, and map back."""
    from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer
    from pyspark.ml.functions import vector_to_array

    p = _people(spark, folder).select("person_id", "favorite_color")
    known = p.where(F.col("favorite_color").isNotNull())
    indexer = StringIndexer(inputCol="favorite_color", outputCol="_idx", stringOrderType="frequencyDesc").fit(known)
    idx = indexer.transform(known)
    enc = OneHotEncoder(inputCols=["_idx"], outputCols=["_vec"], dropLast=True).fit(idx).transform(idx)
    back = IndexToString(inputCol="_idx", outputCol="color_back", labels=indexer.labels).transform(enc)
    coded = back.select("person_id", F.col("_idx").cast("int").alias("color_index"),
                        vector_to_array("_vec").alias("one_hot"), "color_back")
    nulls = p.where(F.col("favorite_color").isNull()).select(
        "person_id", F.lit(None).cast("int").alias("color_index"), F.lit(None).cast("array<double>").alias("one_hot"),
        F.lit(None).cast("string").alias("color_back"))
    return coded.unionByName(nulls)


def impute_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ages filled with the mean of stored ages, flagged."""
    from pyspark.ml.feature import Imputer

    p = _people(spark, folder).select("person_id", F.col("age").cast("double").alias("age"))
    out = Imputer(inputCols=["age"], outputCols=["age_filled"], strategy="mean").fit(p).transform(p)
    return out.select("person_id", "age_filled", F.col("age").isNull().alias("imputed"))


def sample_members(spark: SparkSession, folder: str, n: int = 1000, seed: int = 1) -> DataFrame:
    """Exactly min(n, N) members without replacement: the n smallest seeded hashes of the id."""
    p = _people(spark, folder)
    return p.orderBy(F.xxhash64("person_id", F.lit(seed)), "person_id").limit(n)


def members_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Members written as JSON lines (null fields omitted) and read back with an inferred schema."""
    from quarry.sources.files import read_json_lines, write_json_lines

    path = scratch_path(spark, "members-json")
    write_json_lines(_people(spark, folder), path)
    back = read_json_lines(spark, path)
    cols = ["person_id", "name", "age", "favorite_color", "favorite_numbers"]
    return back.select(*[F.col(c) if c in back.columns else F.lit(None).alias(c) for c in cols])


ADULT_MEMBERS_BY_COLOR_SQL = """
WITH k AS (SELECT * FROM people WHERE age > 21)
SELECT favorite_color, count(*) AS n, count(*) / (SELECT count(*) FROM k) AS share, avg(age) AS mean_age
FROM k GROUP BY favorite_color
"""

AGE_DENSITY_SQL = """
SELECT x, avg(exp(-(((x - age) / 3.0) ^ 2) / 2) / (3 * sqrt(2 * pi()))) AS density
FROM people, (VALUES (18.0::DOUBLE), (30.0::DOUBLE), (45.0::DOUBLE), (60.0::DOUBLE), (75.0::DOUBLE)) v(x) WHERE age IS NOT NULL GROUP BY x
"""

DISCRETIZE_AGES_SQL = """
WITH a AS (SELECT person_id, age FROM people WHERE age IS NOT NULL),
n AS (SELECT count(*) AS n FROM a),
s AS (SELECT age, row_number() OVER (ORDER BY age) AS pos FROM a),
c AS (SELECT (SELECT age FROM s, n WHERE pos = (n.n + 2) // 3) AS c1,
             (SELECT age FROM s, n WHERE pos = (2 * n.n + 2) // 3) AS c2)
SELECT person_id, age, CASE WHEN age > 50 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS over_50,
       CAST(CASE WHEN age < 18 THEN 0 WHEN age < 30 THEN 1 WHEN age < 50 THEN 2 WHEN age < 70 THEN 3 ELSE 4 END AS INTEGER) AS band,
       CAST(CASE WHEN c1 = c2 THEN (age >= c1)::INT ELSE (age >= c1)::INT + (age >= c2)::INT END AS INTEGER) AS tercile
FROM a, c
"""

IMPUTE_AGES_SQL = """
SELECT person_id, coalesce(CAST(age AS DOUBLE), (SELECT avg(age) FROM people)) AS age_filled, age IS NULL AS imputed
FROM people
"""

ENCODE_COLORS_SQL = """
WITH c AS (SELECT favorite_color, count(*) AS n FROM people WHERE favorite_color IS NOT NULL GROUP BY 1),
i AS (SELECT favorite_color, CAST(row_number() OVER (ORDER BY n DESC, favorite_color) - 1 AS INTEGER) AS idx FROM c),
m AS (SELECT count(*) AS m FROM c)
SELECT p.person_id, i.idx AS color_index,
       CASE WHEN i.idx IS NOT NULL THEN list_transform(range(0, m - 1), lambda j: CASE WHEN j = i.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) END AS one_hot,
       i.favorite_color AS color_back
FROM people p LEFT JOIN i USING (favorite_color), m
"""

MEMBERS_JSON_ROUNDTRIP_SQL = """
SELECT person_id, name, age, favorite_color, CAST(favorite_numbers AS BIGINT[]) AS favorite_numbers FROM people
"""
