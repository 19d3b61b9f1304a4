"""Click-stream batch jobs over ``page_views``: de-duplication, day-partitioned storage, feature
encodings, statistical tests and samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_upper_tail, kolmogorov_upper_tail
from quarry.operators import sampling
from quarry.session import scratch_path
from quarry.sources.files import read_by_day, utc_date, write_by_day
from quarry.sources.tables import table

VIEW_COLS = ["viewed_at", "url", "status", "zip_code", "user_id", "variant", "load_ms"]


def _views(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "page_views")


def distinct_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows (nulls equal to nulls) with the number of copies of each."""
    return _views(spark, folder).groupBy(*VIEW_COLS).agg(F.count(F.lit(1)).alias("n_copies"))


def page_views_by_day_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write views as Parquet with one folder per UTC day (twice: a rerun overwrites), read back."""
    v = _views(spark, folder)
    path = scratch_path(spark, "views-by-day")
    write_by_day(v, "viewed_at", path)
    write_by_day(v, "viewed_at", path)
    return read_by_day(spark, path, v.schema).select(*VIEW_COLS, "view_date")


def sql_stage(spark: SparkSession, folder: str) -> DataFrame:
    """A SQL statement as a pipeline stage: load time in seconds and a failure flag."""
    from pyspark.ml.feature import SQLTransformer

    stage = SQLTransformer(statement="SELECT *, load_ms / 1000 AS load_s, status >= 400 AS failed FROM __THIS__")
    return stage.transform(_views(spark, folder))


def formula_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode views by ``load_ms ~ url + status + variant + status:variant`` and summarize each encoding."""
    from pyspark.ml.feature import RFormula
    from pyspark.ml.functions import vector_to_array

    v = _views(spark, folder).where(F.col("variant").isNotNull()).withColumn("variant_num", F.col("variant").cast("double"))
    rf = RFormula(formula="load_ms ~ url + status + variant_num + status:variant_num",
                  stringIndexerOrderType="frequencyDesc")
    out = rf.fit(v).transform(v)
    return out.groupBy("url", "status", "variant").agg(
        F.first(vector_to_array("features")).alias("features"),
        F.count(F.lit(1)).alias("n"),
        F.avg("load_ms").alias("mean_label"))


def index_low_cardinality(spark: SparkSession, folder: str, max_categories: int = 20) -> DataFrame:
    """Numeric columns with at most 20 distinct non-null values, and the index of each value."""
    v = _views(spark, folder)
    cols = {"status": F.col("status").cast("double"), "zip_code": F.col("zip_code").cast("double"),
            "variant": F.col("variant").cast("double"), "load_ms": F.col("load_ms")}
    stacked = v.select(F.explode(F.array(*[F.struct(F.lit(k).alias("column"), e.alias("value")) for k, e in cols.items()])).alias("s"))
    values = stacked.select("s.column", "s.value").where(F.col("value").isNotNull()).distinct()
    sizes = values.groupBy("column").agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") <= max_categories)
    small = values.join(F.broadcast(sizes), "column")
    from pyspark.sql import Window

    return small.select("column", "value",
                        (F.dense_rank().over(Window.partitionBy("column").orderBy("value")) - 1).cast("int").alias("index"))


def _chi2_independence(df: DataFrame, feature, label: str):
    """Pearson chi-squared statistic from the non-zero cells: sum(o^2 / e) - n."""
    cells = df.groupBy(feature.alias("f"), F.col(label).alias("l")).agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("f").agg(F.sum("o").alias("rf"))
    cols = cells.groupBy("l").agg(F.sum("o").alias("cl"))
    n = cells.agg(F.sum("o")).first()[0] or 0
    stat = cells.join(rows, "f").join(cols, "l").agg(F.sum(F.col("o").cast("double") * F.col("o") / (F.col("rf").cast("double") * F.col("cl") / n))).first()[0]
    dof = (rows.count() - 1) * (cols.count() - 1)
    stat = (stat or 0.0) - n
    return float(stat), int(dof)


def status_chi2(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-squared independence of url and of zip code against HTTP status."""
    v = _views(spark, folder)
    out = []
    for name, frame in [("url", v), ("zip_code", v.where(F.col("zip_code").isNotNull()))]:
        stat, dof = _chi2_independence(frame, F.col(name), "status")
        out.append((name, stat, dof, chi2_upper_tail(stat, dof) if dof > 0 else float("nan")))
    return spark.createDataFrame(out, "feature string, statistic double, dof int, p_value double")


def weekday_uniformity(spark: SparkSession, folder: str) -> DataFrame:
    """Goodness of fit of views per UTC weekday against equal frequencies."""
    v = _views(spark, folder)
    wd = F.pmod(F.unix_date(utc_date("viewed_at")) + 3, F.lit(7))  # 0 = Monday
    counts = {r["d"]: r["c"] for r in v.groupBy(wd.alias("d")).agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    e = total / 7.0
    stat = sum((counts.get(d, 0) - e) ** 2 / e for d in range(7)) if total else float("nan")
    return spark.createDataFrame([(stat, 6, chi2_upper_tail(stat, 6))], "statistic double, dof int, p_value double")


def load_time_ks(spark: SparkSession, folder: str, mean: float = 5.5, sd: float = 0.5) -> DataFrame:
    """One-sample Kolmogorov-Smirnov test of ln(load_ms) against normal(mean, sd), asymptotic p-value."""
    from pyspark.ml.stat import KolmogorovSmirnovTest

    v = _views(spark, folder).where(F.col("load_ms") > 0).select(F.log("load_ms").alias("x"))
    n = v.count()
    d = KolmogorovSmirnovTest.test(v, "x", "norm", mean, sd).first()["statistic"] if n else float("nan")
    return spark.createDataFrame([(n, float(d), kolmogorov_upper_tail(math.sqrt(n) * d) if n else float("nan"))],
                                 "n bigint, statistic double, p_value double")


def sample_fraction(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    return sampling.bernoulli(_views(spark, folder), fraction, seed=7)


STRATUM_FRACTIONS = {200: 0.01, 404: 0.5}  # sampling rate per HTTP status; every other status: 1.0


def stratified_views_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly ceil(f * n) random rows per status."""
    f = F.lit(1.0)
    for status, rate in STRATUM_FRACTIONS.items():
        f = F.when(F.col("status") == status, F.lit(rate)).otherwise(f)
    return sampling.exact_per_stratum(_views(spark, folder), "status", f)


def sample_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every view of about one user in twenty, chosen by a fixed hash of the user id."""
    return sampling.by_key_hash(_views(spark, folder), "user_id", 20)


def survival_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Accelerated failure time model of page load time in seconds; failed loads (status >= 400) are
    censored.  Features: the site version.  Quantiles 0.3 and 0.6 of each version's predicted time."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.regression import AFTSurvivalRegression

    v = _views(spark, folder).where(F.col("variant").isNotNull() & (F.col("load_ms") > 0))
    d = v.select((F.col("load_ms") / 1000).alias("label"), F.when(F.col("status") < 400, 1.0).otherwise(0.0).alias("censor"),
                 F.col("variant").cast("double").alias("variant_num"), "variant")
    d = VectorAssembler(inputCols=["variant_num"], outputCol="features").transform(d)
    aft = AFTSurvivalRegression(quantileProbabilities=[0.3, 0.6], quantilesCol="quantiles")
    out = aft.fit(d).transform(d)
    return out.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n"), F.avg("censor").alias("share_observed"),
        F.first("prediction").alias("predicted_seconds"),
        F.first(vector_to_array("quantiles")).alias("quantiles"))


DISTINCT_PAGE_VIEWS_SQL = """
SELECT viewed_at, url, status, zip_code, user_id, variant, load_ms, count(*) AS n_copies
FROM page_views GROUP BY ALL
"""

PAGE_VIEWS_BY_DAY_WRITE_SQL = """
SELECT viewed_at, url, status, zip_code, user_id, variant, load_ms, CAST(viewed_at AT TIME ZONE 'UTC' AS DATE) AS view_date
FROM page_views
"""

SQL_STAGE_SQL = "SELECT *, load_ms / 1000 AS load_s, status >= 400 AS failed FROM page_views"

INDEX_LOW_CARDINALITY_SQL = """
WITH s AS (SELECT 'status' AS "column", CAST(status AS DOUBLE) AS value FROM page_views
           UNION ALL SELECT 'zip_code', CAST(zip_code AS DOUBLE) FROM page_views
           UNION ALL SELECT 'variant', CAST(variant AS DOUBLE) FROM page_views
           UNION ALL SELECT 'load_ms', load_ms FROM page_views),
d AS (SELECT DISTINCT "column", value FROM s WHERE value IS NOT NULL),
k AS (SELECT "column" FROM d GROUP BY 1 HAVING count(*) <= 20)
SELECT "column", value, CAST(dense_rank() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS index
FROM d WHERE "column" IN (SELECT "column" FROM k)
"""

FORMULA_FEATURES_SQL = """
WITH v AS (SELECT * FROM page_views WHERE variant IS NOT NULL),
c AS (SELECT url, count(*) AS n FROM v GROUP BY 1),
i AS (SELECT url, row_number() OVER (ORDER BY n DESC, url) - 1 AS idx FROM c),
m AS (SELECT count(*) AS m FROM c),
g AS (SELECT url, status, variant, count(*) AS n, avg(load_ms) AS mean_label FROM v GROUP BY 1, 2, 3)
SELECT g.url, g.status, g.variant,
       list_concat(list_transform(range(0, m - 1), lambda j: CASE WHEN j = i.idx THEN 1.0 ELSE 0.0 END),
                   [CAST(g.status AS DOUBLE), CAST(g.variant AS DOUBLE), g.status * CAST(g.variant AS DOUBLE)]) AS features,
       g.n, g.mean_label
FROM g JOIN i USING (url), m
"""
