"""Jobs over the shop's visitors: slow pages, how sure page timings are, returning customers, and what a member did."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path, stage_table
from quarry.sources.files import read_merged, utc_date
from quarry.sources.tables import table

#: Resamples of the visitors of a page.
RESAMPLES = 2000
#: Pages whose resampled sums a task holds at once.
HELD_PAGES = 500


def slow_view_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load-time limit of every page, the number of its views, and of those above the limit.

    The limits are learned by a pipeline stage; the fitted pipeline is saved, reloaded and applied to the same views.
    """
    from pyspark.ml import Pipeline, PipelineModel

    from quarry.functions.limits import KeyLimit

    views = table(spark, folder, "page_views").select("url", "load_ms")
    path = scratch_path(spark, "slow-view-model")
    Pipeline(stages=[KeyLimit(keyCol="url", valueCol="load_ms", outputCol="slow")]).fit(views).write().save(path)
    model = PipelineModel.load(path)
    counts = model.transform(views).groupBy("url").agg(F.count(F.lit(1)).alias("n_views"), F.count_if("slow").alias("n_slow"))
    limits = model.stages[0].limits.select(F.col("key").alias("url"), F.col("limit").alias("limit_ms"))
    return counts.join(limits, "url").select("url", "limit_ms", "n_views", "n_slow")


SLOW_VIEW_MODEL_SQL = """
WITH r AS (SELECT url, load_ms, cume_dist() OVER w AS share, row_number() OVER w AS r, count(*) OVER (PARTITION BY url) AS n,
                  count(*) OVER (PARTITION BY url ORDER BY load_ms) AS upto
           FROM page_views WINDOW w AS (PARTITION BY url ORDER BY load_ms)),
l AS (SELECT url, min(load_ms) AS limit_ms FROM r WHERE upto * 100 >= n * 95 GROUP BY url)
SELECT url, limit_ms, count(*) AS n_views, count(*) FILTER (WHERE load_ms > limit_ms) AS n_slow FROM page_views JOIN l USING (url) GROUP BY url, limit_ms
"""


def poisson_table() -> np.ndarray:
    """Draws from the Poisson distribution with mean one, each as often among 65,536 as it is likely."""
    chances, total, out = [np.exp(-1.0)], 1, []
    while chances[-1] > 2**-18:
        chances.append(chances[-1] / total)
        total += 1
    bounds = np.round(np.cumsum(chances) * 65536).astype(np.int64)
    for value, size in enumerate(np.diff(np.minimum(bounds, 65536), prepend=0)):
        out.append(np.full(size, value, dtype=np.uint8))
    return np.concatenate([*out, np.full(65536 - bounds.clip(max=65536)[-1], len(chances), dtype=np.uint8)])


def resampled_means(totals: DataFrame, key: str, resamples: int = RESAMPLES) -> DataFrame:
    """``key, mean`` for every resample of the units of each key, from ``totals(key, seed, sum, n)`` with one row per unit.

    Every unit is drawn with replacement: how often it occurs in a resample is a Poisson number, taken from a hash of its
    ``seed`` and the number of the resample.  The draws are thus the same in every run and wherever a row is, and units need not be gathered
    in one place.
    """
    draws = poisson_table()
    blocks = -(-resamples // 4)
    steps = (np.arange(1, blocks + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[None, :]

    def weights(seeds: np.ndarray) -> np.ndarray:
        mixed = seeds.view(np.uint64)[:, None] + steps
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return draws[(mixed ^ (mixed >> np.uint64(31))).view(np.uint16)][:, :resamples].astype(np.float64)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def flush() -> pa.RecordBatch:
            keys, sums = list(held), list(held.values())
            held.clear()
            place = np.tile(np.arange(resamples, dtype=np.int32), len(keys))
            total = np.concatenate(sums, axis=1) if sums else np.zeros((2, 0))
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(keys, dtype=object), resamples), pa.string()), pa.array(place),
                                               pa.array(total[0]), pa.array(total[1])], ["key", "resample", "sum", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                keys, seeds, *values = batch.slice(at, 1024).columns
                codes = keys.dictionary_encode()
                drawn, values = weights(seeds.to_numpy()), np.stack([v.to_numpy().astype(float) for v in values])
                for k, name in enumerate(codes.dictionary.to_pylist()):
                    rows = codes.indices.to_numpy() == k
                    held[name] = held.get(name, 0) + values[:, rows] @ drawn[rows]
                if len(held) >= HELD_PAGES:
                    yield flush()
        yield flush()

    parts = totals.select(key, "seed", "sum", "n").mapInArrow(add_up, "key string, resample int, sum double, n double")
    summed = parts.groupBy("key", "resample").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).where("n > 0")
    return summed.select(F.col("key").alias(key), (F.col("sum") / F.col("n")).alias("mean"))


def load_time_intervals(spark: SparkSession, folder: str, resamples: int = RESAMPLES) -> DataFrame:
    """Mean load time of every page with a 95% bootstrap interval that resamples visitors.

    One visitor's views are alike, so a resample draws visitors and takes all their views of the page.
    """
    views = table(spark, folder, "page_views").where(F.abs("load_ms") < float("inf"))
    visitors = stage_table(views.groupBy("url", "user_id").agg(F.sum("load_ms").alias("sum"), F.count(F.lit(1)).alias("n")).withColumn(
        "seed", F.xxhash64("url", "user_id")), "page-visitors")
    pages = visitors.groupBy("url").agg(F.count("user_id").alias("n_visitors"), F.sum("n").alias("n_views"),
                                        (F.sum("sum") / F.sum("n")).alias("mean_ms"))
    bounds = resampled_means(visitors, "url", resamples).groupBy("url").agg(
        F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    return pages.join(bounds, "url").select("url", "n_visitors", "n_views", "mean_ms", F.col("bounds")[0].alias("low_ms"),
                                            F.col("bounds")[1].alias("high_ms"))


def member_activity_log(spark: SparkSession, folder: str) -> DataFrame:
    """Views and orders as one log: each kind is stored in a folder of its own with its own columns, and all are read as one table."""
    views, orders = table(spark, folder, "page_views"), table(spark, folder, "baskets")
    root = scratch_path(spark, "activity")
    views.select(F.col("user_id").alias("member_id"), F.col("viewed_at").alias("at"), "url", "status").write.parquet(f"{root}/kind=view")
    orders.select(F.col("customer_id").alias("member_id"), F.col("placed_at").alias("at"), "basket_id", "items").write.parquet(f"{root}/kind=order")
    return read_merged(spark, root).select("kind", "member_id", "at", "url", "status", "basket_id", "items")


MEMBER_ACTIVITY_LOG_SQL = """
SELECT 'view' AS kind, user_id AS member_id, viewed_at AS at, url, status, NULL AS basket_id, NULL AS items FROM page_views
UNION ALL SELECT 'order', customer_id, placed_at, NULL, NULL, basket_id, items FROM baskets
"""


def week_start(ts: str):
    """The Monday of the UTC week of a timestamp."""
    days = F.unix_date(utc_date(ts))
    return F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))


RETENTION = """
WITH active AS (SELECT DISTINCT customer_id, week FROM global_temp.{view}),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS n_customers FROM cohorts GROUP BY cohort_week),
weeks AS (SELECT cohort_week, week, count(*) AS n_active FROM active JOIN cohorts USING (customer_id) GROUP BY cohort_week, week)
SELECT cohort_week, CAST(datediff(week, cohort_week) / 7 AS INT) AS weeks_since, n_customers, n_active, n_active / n_customers AS retention
FROM weeks JOIN sizes USING (cohort_week)
"""


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each week's new customers who order again, week by week.

    Orders are written as text and loaded into a catalog table.  A second session, such as another report of the same application, reads
    them through a global view.  The view and the table are dropped once the report is written.
    """
    name = f"orders_{uuid.uuid4().hex[:12]}"
    path = scratch_path(spark, "order-lines")
    table(spark, folder, "baskets").select("customer_id", F.unix_micros("placed_at").alias("placed_us")).write.option("sep", "\t").csv(path)
    spark.read.schema("customer_id bigint, placed_us bigint").option("sep", "\t").csv(path).write.saveAsTable(name)
    try:
        orders = spark.table(name).withColumn("at", F.timestamp_micros("placed_us"))
        orders.select("customer_id", week_start("at").alias("week")).createGlobalTempView(name)
        report = scratch_path(spark, "retention")
        spark.newSession().sql(RETENTION.format(view=name)).write.parquet(report)
    finally:
        spark.catalog.dropGlobalTempView(name)
        spark.sql(f"DROP TABLE {name}")
    return spark.read.schema("cohort_week date, weeks_since int, n_customers bigint, n_active bigint, retention double").parquet(report)


WEEKLY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', placed_at) AS DATE) AS week FROM baskets),
c AS (SELECT customer_id, min(week) AS cohort_week FROM a GROUP BY 1), s AS (SELECT cohort_week, count(*) AS n_customers FROM c GROUP BY 1)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INT) AS weeks_since, n_customers, count(*) AS n_active, count(*) / n_customers AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_week) GROUP BY cohort_week, week, n_customers
"""


DOCUMENT = ("person_id bigint, name string, age bigint, favorite_color string, favorite_numbers array<int>, follows array<bigint>, "
            "orders array<struct<basket_id:bigint,placed_at:timestamp,items:array<bigint>>>, views map<string,bigint>")
#: Keeps microseconds and the zone, so that times parse back to the same instant.
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def member_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per member with all the site holds on them: ``follows``, ``orders``, and ``views`` as a map from page to number."""
    people, follows, baskets, views = (table(spark, folder, n) for n in ("people", "follows", "baskets", "page_views"))
    followed = follows.select(F.col("src_id").alias("person_id"), "dst_id").distinct().groupBy("person_id").agg(
        F.array_sort(F.collect_list("dst_id")).alias("follows"))
    orders = baskets.select(F.col("customer_id").alias("person_id"), "basket_id", "placed_at", "items").distinct().groupBy("person_id").agg(
        F.collect_list(F.struct("basket_id", "placed_at", "items")).alias("orders"))
    pages = views.groupBy(F.col("user_id").alias("person_id"), "url").agg(F.count(F.lit(1)).alias("n")).groupBy("person_id").agg(
        F.map_from_entries(F.collect_list(F.struct("url", "n"))).alias("views"))
    joined = people.join(followed, "person_id", "left").join(orders, "person_id", "left").join(pages, "person_id", "left")
    return joined.withColumns({"follows": F.coalesce("follows", F.array()), "orders": F.coalesce("orders", F.array()),
                               "views": F.coalesce("views", F.create_map().cast("map<string,bigint>"))})


def member_data_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON document per member and summarize the documents as read back."""
    people = table(spark, folder, "people").columns
    path = scratch_path(spark, "member-documents")
    member_documents(spark, folder).select(F.to_json(F.struct(*people, "follows", "orders", "views"), TIMES).alias("value")).write.text(path)
    read = spark.read.text(path).select(F.from_json("value", DOCUMENT, TIMES).alias("d")).select("d.*")
    sizes = F.transform("orders", lambda o: F.greatest(F.size(o["items"]), F.lit(0)))
    pages = F.transform(F.map_entries("views"), lambda e: F.struct((-e["value"]).alias("n"), e["key"].alias("url")))
    return read.select(
        "person_id", "name", "age", "favorite_color", "favorite_numbers", "follows", F.size("orders").cast("long").alias("n_orders"),
        F.aggregate(sizes, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_items"),
        F.array_max(F.transform("orders", lambda o: o["placed_at"])).alias("last_order_at"),
        F.aggregate(F.map_values("views"), F.lit(0).cast("long"), lambda total, n: total + n).alias("n_views"), F.array_min(pages)["url"].alias("top_url"))


MEMBER_DATA_EXPORT_SQL = """
WITH f AS (SELECT src_id AS person_id, list(DISTINCT dst_id ORDER BY dst_id) AS follows FROM follows GROUP BY 1),
b AS (SELECT DISTINCT customer_id, basket_id, placed_at, items FROM baskets),
o AS (SELECT customer_id AS person_id, count(*) AS n_orders, sum(coalesce(len(items), 0)) AS n_items, max(placed_at) AS last_order_at FROM b GROUP BY 1),
p AS (SELECT user_id AS person_id, url, count(*) AS n FROM page_views GROUP BY 1, 2),
v AS (SELECT person_id, sum(n) AS n_views, first(url ORDER BY n DESC, url) AS top_url FROM p GROUP BY 1)
SELECT person_id, name, age, favorite_color, favorite_numbers, coalesce(follows, []) AS follows, coalesce(n_orders, 0) AS n_orders,
       CAST(coalesce(n_items, 0) AS BIGINT) AS n_items, last_order_at, CAST(coalesce(n_views, 0) AS BIGINT) AS n_views, top_url
FROM people LEFT JOIN f USING (person_id) LEFT JOIN o USING (person_id) LEFT JOIN v USING (person_id)
"""


def order_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """For every order, what the customer viewed since their previous one, and the last page before buying.

    Orders and views of a customer are read backwards in time in one pass: a view belongs to the order seen last.
    """
    orders = table(spark, folder, "baskets").select("customer_id", "placed_at", "basket_id").distinct().select(
        "customer_id", F.col("placed_at").alias("at"), F.struct("placed_at", "basket_id").alias("order"), F.lit(None).cast("string").alias("url"))
    views = table(spark, folder, "page_views").distinct().select(
        F.col("user_id").alias("customer_id"), F.col("viewed_at").alias("at"), F.lit(None).cast("struct<placed_at:timestamp,basket_id:bigint>").alias("order"), "url")
    backwards = Window.partitionBy("customer_id").orderBy(F.desc("at"), F.desc_nulls_last("order")).rowsBetween(Window.unboundedPreceding, 0)
    seen = orders.unionByName(views).withColumn("owner", F.last("order", ignorenulls=True).over(backwards))
    view = F.col("order").isNull()
    return seen.where("owner IS NOT NULL").groupBy("customer_id", "owner").agg(
        F.count_if(view).alias("n_views"), F.count_distinct(F.when(view, F.col("url"))).alias("n_urls"), F.min(F.when(view, F.col("at"))).alias("first_viewed_at"),
        F.max(F.when(view, F.struct("at", "url"))).alias("last")).select(
            "customer_id", "owner.*", "n_views", "n_urls", "first_viewed_at", F.col("last.url").alias("last_url"))


ORDER_JOURNEYS_SQL = """
WITH o AS (SELECT DISTINCT customer_id, placed_at, basket_id FROM baskets),
f AS (SELECT customer_id, placed_at, min(basket_id) AS basket_id FROM o GROUP BY 1, 2),
v AS (SELECT DISTINCT * FROM page_views),
m AS (SELECT f.*, v.viewed_at, v.url FROM v ASOF JOIN f ON v.user_id = f.customer_id AND v.viewed_at <= f.placed_at)
SELECT o.customer_id, o.placed_at, o.basket_id, count(viewed_at) AS n_views, count(DISTINCT url) AS n_urls, min(viewed_at) AS first_viewed_at,
       first(url ORDER BY viewed_at DESC, url DESC) AS last_url
FROM o LEFT JOIN m USING (customer_id, placed_at, basket_id) GROUP BY 1, 2, 3
"""
