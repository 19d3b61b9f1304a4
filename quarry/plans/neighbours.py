"""Jobs about which points lie close to each other, and which lie apart from all."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.neighbours import matrix, near_groups, nearest_to_keys
from quarry.plans.points import gram, points
from quarry.session import scratch_path, stage_table


def centroid_neighbours(spark: SparkSession, folder: str, most: int = 2) -> DataFrame:
    """The ``most`` points nearest to the centroid of each label, whatever their own label."""
    found, width = points(spark, folder, with_label=True)
    means = found.where("label IS NOT NULL").groupBy("label").agg(F.count("x"), *(F.avg(F.col("x")[i]) for i in range(width))).orderBy("label").collect()
    keys = np.array([list(r)[2:] for r in means], dtype=float).reshape(len(means), width)
    labels = F.array(*(F.lit(r.label) for r in means)).cast("array<int>")
    near = nearest_to_keys(found, keys, most)
    return near.join(found.select("vec_id", F.col("label").alias("point_label")), "vec_id").select(
        F.get(labels, F.col("key")).alias("label"), "rank", "vec_id", "point_label", "distance")


def near_duplicate_points(spark: SparkSession, folder: str, radius: float = 0.5) -> DataFrame:
    """For every point the number of others within ``radius``, and the nearest of them.  None is missed.

    Copies of one vector are counted before vectors are compared, so a large group of copies costs no more than one point.
    """
    found, width = points(spark, folder)
    vectors = stage_table(found.groupBy("x").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")),
                          "distinct-points")
    near = near_groups(vectors, width, radius).groupBy("vec_id").agg(F.sum("others").alias("others"), F.min(F.struct("distance", "nearest")).alias("best"))
    others = found.join(vectors.select("x", F.col("vec_id").alias("least")), "x").where("vec_id <> least").groupBy("least").agg(
        F.min("vec_id").alias("second"))
    summed = vectors.select("x", F.col("vec_id").alias("least"), "copies").join(near.withColumnRenamed("vec_id", "least"), "least", "left").join(
        others, "least", "left")
    twin = F.when(F.col("copies") > 1, F.when(F.col("vec_id") == F.col("least"), F.col("second")).otherwise(F.col("least")))
    return found.join(summed, "x").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_near"), F.coalesce(twin, "best.nearest").alias("nearest_id"),
        F.when(twin.isNotNull(), 0.0).otherwise(F.col("best.distance")).alias("nearest_distance"))


def unusual_points(spark: SparkSession, folder: str, directions: int = 5) -> DataFrame:
    """Place of every point along the main directions of the data (the left singular vectors), and its distance from what they explain."""
    found, width = points(spark, folder)
    if not width:
        return found.select("vec_id", F.lit(None).cast("array<double>").alias("u"), F.lit(None).cast("double").alias("residual"))
    values, vectors = np.linalg.eigh(gram(found, width))
    kept = [k for k in np.argsort(values)[::-1][:directions] if values[k] > 1e-9 * values.max()]
    main = vectors[:, kept] * np.sign(vectors[np.abs(vectors[:, kept]).argmax(axis=0), kept])
    scale = np.sqrt(values[kept])

    @F.arrow_udf("struct<u:array<double>,residual:double>")
    def explain(column: pa.Array) -> pa.Array:
        rows = matrix(column, width)
        along = rows @ main
        rest = np.sqrt(((rows - along @ main.T) ** 2).sum(axis=1))
        starts = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(kept))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(starts, pa.array((along / scale).ravel())), pa.array(rest)], ["u", "residual"])

    return found.select("vec_id", explain("x").alias("place")).select("vec_id", "place.*")


def component_summary(values: DataFrame) -> DataFrame:
    """Figures of every component over all rows of ``values(x)``."""
    each = values.select(F.posexplode("x").alias("at", "value"))
    return each.groupBy((F.col("at") + 1).alias("component")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") != 0).alias("n_nonzero"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max"))


def points_libsvm_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write labelled points as LIBSVM and as plain vector text, read both back and summarize their components.

    The two files must agree; the figures of the LIBSVM file are returned.
    """
    from pyspark.ml.functions import vector_to_array

    found, width = points(spark, folder, with_label=True)
    found = found.where("label IS NOT NULL")
    sparse, plain = scratch_path(spark, "points-libsvm"), scratch_path(spark, "points-text")
    entries = F.filter(F.transform("x", lambda v, i: F.when(v != 0, F.concat_ws(":", i + 1, v))), lambda e: e.isNotNull())
    found.select(F.concat_ws(" ", F.col("label").cast("string"), entries)).write.text(sparse)
    found.select(F.concat_ws(" ", F.col("label").cast("string"), F.col("x").cast("array<string>"))).write.text(plain)
    if found.isEmpty():
        return component_summary(found)
    read = spark.read.format("libsvm").option("numFeatures", width).load(sparse)
    first = component_summary(read.select(vector_to_array("features").alias("x")))
    parts = F.split("value", " ")
    second = component_summary(spark.read.text(plain).select(F.slice(parts, 2, width).cast("array<double>").alias("x")))
    exact = ["component", "n", "n_nonzero", "min", "max"]
    first = stage_table(first, "component-figures")
    if not first.select(exact).exceptAll(second.select(exact)).isEmpty():
        raise ValueError("the LIBSVM file and the vector text differ")
    return first


_VALID = """
WITH c AS (SELECT * FROM embeddings WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0),
d AS (SELECT len(embedding) AS d FROM c GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1),
p AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS x FROM c WHERE len(embedding) = (SELECT d FROM d))
"""

POINTS_LIBSVM_EXPORT_SQL = _VALID + """
, e AS (SELECT unnest(x) AS v, unnest(range(1, len(x) + 1)) AS component FROM p WHERE label IS NOT NULL)
SELECT CAST(component AS INT) AS component, count(*) AS n, count(*) FILTER (WHERE v <> 0) AS n_nonzero, avg(v) AS mean, min(v) AS min, max(v) AS max
FROM e GROUP BY component
"""

NEAR_DUPLICATE_POINTS_SQL = _VALID + """
, n AS (SELECT a.vec_id, b.vec_id AS other, sqrt(list_sum(list_transform(list_zip(a.x, b.x), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS away
        FROM p a JOIN p b ON a.vec_id <> b.vec_id AND list_inner_product(a.x, a.x) + list_inner_product(b.x, b.x) - 2 * list_inner_product(a.x, b.x) < 0.26)
SELECT p.vec_id, count(other) AS n_near, first(other ORDER BY away, other) AS nearest_id, min(away) AS nearest_distance
FROM p LEFT JOIN n ON p.vec_id = n.vec_id AND away <= 0.5 GROUP BY p.vec_id
"""
