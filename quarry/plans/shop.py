"""Shop basket jobs: frequent itemsets and rules, A-Priori, PCY, sequences, month comparison,
next-basket scores and a Bloom-filtered member view.

Baskets are first canonicalized: one per basket_id (the first row by placed_at, then items as text),
its item set the distinct non-null items (a null list is empty).  Support counts are inclusive:
an itemset is frequent when at least ceil(0.01 N) of the N baskets contain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import patterns as pt
from quarry.operators.relational import with_scalars
from quarry.session import stage_table
from quarry.sources.files import utc_date
from quarry.sources.tables import table

SUPPORT = 0.01


def baskets(spark: SparkSession, folder: str) -> DataFrame:
    return pt.canonical_baskets(table(spark, folder, "baskets"))


def _fpgrowth(b: DataFrame, s: int, n: int, confidence: float = 0.6):
    from pyspark.ml.fpm import FPGrowth

    # FPGrowth uses ceil(minSupport * N); half a basket below s makes that exactly s.
    fp = FPGrowth(itemsCol="items", minSupport=(s - 0.5) / n, minConfidence=confidence)
    return fp.fit(b)


def _fit(spark: SparkSession, folder: str):
    b = baskets(spark, folder).cache()
    n = b.count()
    s = pt.min_count(n, SUPPORT)
    return b, n, s, _fpgrowth(b, s, n)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    _, _, _, model = _fit(spark, folder)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_baskets"))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    _, _, _, model = _fit(spark, folder)
    r = model.associationRules
    return r.select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                    "confidence", "support", "lift")


def complete_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Items suggested by the rules each basket matches, excluding items it already holds."""
    b, _, _, model = _fit(spark, folder)
    out = model.transform(b)
    return out.select("basket_id", F.array_sort(F.array_distinct(F.coalesce("prediction", F.array().cast("array<bigint>")))).alias("suggestions"))


def apriori_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    b = baskets(spark, folder).cache()
    s = pt.min_count(b.count(), SUPPORT)
    return pt.apriori(b, s, 3).select(F.col("size").cast("int"), "items", "n_baskets")


def pcy_pairs(spark: SparkSession, folder: str) -> DataFrame:
    b = baskets(spark, folder).cache()
    s = pt.min_count(b.count(), SUPPORT)
    return pt.pcy(b, s)


def frequent_sequences(spark: SparkSession, folder: str, max_items: int = 5) -> DataFrame:
    """Frequent ordered sequences of baskets per customer (at most 5 items in total)."""
    filled = F.when(F.col("customer_id").isNotNull() & (F.size("items") > 0), F.struct("placed_at", "basket_id", "items"))
    customers = stage_table(baskets(spark, folder).groupBy("customer_id").agg(
        F.transform(F.array_sort(F.collect_list(filled)), lambda x: x["items"]).alias("sequence")), "customers")
    s = pt.min_count(customers.count(), SUPPORT)
    return pt.frequent_sequences(customers.where(F.size("sequence") > 0), s, max_items)


def monthly_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Items sold in October, November or both, with the number of baskets per month containing them."""
    b = baskets(spark, folder).withColumn("_m", F.month(utc_date("placed_at")))
    rows = b.where(F.col("_m").isin(10, 11)).select("_m", F.explode("items").alias("item_id"))
    g = rows.groupBy("item_id").agg(
        F.count(F.when(F.col("_m") == 10, 1)).alias("n_october"),
        F.count(F.when(F.col("_m") == 11, 1)).alias("n_november"))
    return g.select("item_id", (F.col("n_october") > 0).alias("in_october"), (F.col("n_november") > 0).alias("in_november"),
                    "n_october", "n_november")


def last_two_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """``customer_id, predicted, actual``: the item sets of each customer's last two non-empty baskets, in that order."""
    b = baskets(spark, folder).where(F.size("items") > 0)
    key = F.struct("placed_at", "basket_id")
    last = b.groupBy("customer_id").agg(F.max_by(F.struct("basket_id", "items"), key).alias("l"))
    rest = b.join(last.select("customer_id", F.col("l.basket_id").alias("basket_id")), ["customer_id", "basket_id"], "left_anti")
    prev = rest.groupBy("customer_id").agg(F.max_by("items", key).alias("predicted"))
    return prev.join(last.select("customer_id", F.col("l.items").alias("actual")), "customer_id")


def next_item_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per item of a last basket: how well the basket before it predicts the item, over all customers."""
    sides = F.explode(F.array_union("predicted", "actual")).alias("item_id")
    items = last_two_baskets(spark, folder).select(sides, "predicted", "actual").select(
        "item_id", F.array_contains("predicted", F.col("item_id")).alias("p"), F.array_contains("actual", F.col("item_id")).alias("a"))
    n = items.groupBy("item_id").agg(F.count_if(F.expr("p AND a")).alias("tp"), F.count_if(F.expr("p AND NOT a")).alias("fp"),
                                     F.count_if(F.expr("a AND NOT p")).alias("fn")).where("tp + fn > 0")
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return n.select("item_id", "tp", "fp", "fn", share(tp, tp + fp).alias("precision"), share(tp, tp + fn).alias("recall"),
                    (2 * tp / (2 * tp + fp + fn)).alias("f1"))


def reorder_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """How alike each customer's order is to the one before: Jaccard similarity of bags, so quantities count.
    Repeated rows of an order count once; orders without items are skipped."""
    order = ["customer_id", "placed_at", "basket_id"]
    rows = table(spark, folder, "baskets").select(*order, F.array_sort(F.filter("items", lambda x: x.isNotNull())).alias("bag"))
    items = rows.distinct().select(*order, F.explode(F.transform(
        F.array_distinct("bag"), lambda x: F.struct(x.alias("item"), F.size(F.filter("bag", lambda y: y == x)).alias("n")))).alias("i"))
    counts = items.groupBy(*order, F.col("i.item").alias("item")).agg(F.max("i.n").alias("n"))
    bags = counts.groupBy(*order).agg(F.map_from_entries(F.collect_list(F.struct("item", "n"))).alias("bag"), F.sum("n").alias("n_items"))
    w = Window.partitionBy("customer_id").orderBy("placed_at", "basket_id")
    steps = bags.withColumn("last", F.lag(F.struct("basket_id", "bag", "n_items")).over(w)).where("last IS NOT NULL")
    shared = F.aggregate(F.map_entries("bag"), F.lit(0).cast("long"), lambda s, e: s + F.least(
        e["value"], F.coalesce(F.try_element_at("last.bag", e["key"]), F.lit(0))))
    steps = steps.withColumn("shared", shared)
    return steps.select(*order, F.col("last.basket_id").alias("previous_id"), "n_items",
                        (F.col("shared") / (F.col("n_items") + F.col("last.n_items") - F.col("shared"))).alias("similarity"))


def next_basket_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-label scores of predicting each customer's last non-empty basket by the one before it."""
    pairs = last_two_baskets(spark, folder).cache()
    labels = pairs.select(F.explode(F.array_union("predicted", "actual")).alias("i")).agg(
        F.countDistinct("i").alias("n_labels"))
    inter = F.size(F.array_intersect("predicted", "actual"))
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg((F.array_sort("predicted") == F.array_sort("actual")).cast("double")).alias("subset_accuracy"),
        F.sum(F.size("predicted") + F.size("actual") - 2 * inter).alias("_sym"),
        F.sum(inter).alias("_tp"), F.sum(F.size("predicted")).alias("_np"), F.sum(F.size("actual")).alias("_na"),
    )
    agg = with_scalars(agg, labels)
    p = F.col("_tp") / F.col("_np")
    r = F.col("_tp") / F.col("_na")
    return agg.select(
        "n_customers", "subset_accuracy",
        (F.col("_sym") / (F.col("n_customers") * F.col("n_labels"))).alias("hamming_loss"),
        p.alias("micro_precision"), r.alias("micro_recall"), (2 * p * r / (p + r)).alias("micro_f1"))


def bloom_member_filter(spark: SparkSession, folder: str, bits_per_member: int = 8, hashes: int = 3) -> DataFrame:
    """Basket rows whose customer passes a Bloom filter of the members whose colour is exactly 'red'."""
    members = table(spark, folder, "people").where(F.col("favorite_color") == "red").select("person_id")
    n = members.count()
    n_bits = max(64, bits_per_member * n)
    words = pt.bloom_build(members, "person_id", n_bits, hashes)
    rows = table(spark, folder, "baskets").select("basket_id", "customer_id")
    passing = pt.bloom_probe(rows.select("customer_id").distinct(), "customer_id", words, n_bits, hashes)
    return rows.join(passing, "customer_id", "left_semi").select("basket_id", "customer_id")


_CANON = """
WITH c AS (SELECT basket_id, arg_min((customer_id, placed_at, items), (placed_at, CAST(items AS VARCHAR))) AS b
           FROM baskets GROUP BY basket_id),
k AS (SELECT basket_id, b[1] AS customer_id, b[2] AS placed_at,
             coalesce(list_sort(list_distinct(list_filter(b[3], lambda x: x IS NOT NULL))), []::BIGINT[]) AS items FROM c),
n AS (SELECT count(*) AS n, CAST(ceil(count(*) * 0.01 - 1e-9) AS BIGINT) AS s FROM k)
"""

MONTHLY_ITEM_SETS_SQL = _CANON + """
, r AS (SELECT month(placed_at) AS m, unnest(items) AS item_id FROM k WHERE month(placed_at) IN (10, 11))
SELECT item_id, count(*) FILTER (WHERE m = 10) > 0 AS in_october, count(*) FILTER (WHERE m = 11) > 0 AS in_november,
       count(*) FILTER (WHERE m = 10) AS n_october, count(*) FILTER (WHERE m = 11) AS n_november FROM r GROUP BY 1
"""

PCY_PAIRS_SQL = _CANON + """
, e AS (SELECT basket_id, unnest(items) AS item FROM k),
p AS (SELECT x.basket_id, x.item AS a, y.item AS b FROM e x JOIN e y ON x.basket_id = y.basket_id AND x.item < y.item),
fb AS (SELECT (a * b) % 100003 AS bucket FROM p GROUP BY 1 HAVING count(*) >= (SELECT s FROM n)),
fi AS (SELECT item FROM e GROUP BY 1 HAVING count(*) >= (SELECT s FROM n))
SELECT a AS item_a, b AS item_b, count(*) AS n_baskets, count(*) >= (SELECT s FROM n) AS frequent
FROM p WHERE (a * b) % 100003 IN (SELECT bucket FROM fb) AND a IN (SELECT item FROM fi) AND b IN (SELECT item FROM fi)
GROUP BY 1, 2
"""

APRIORI_ITEMSETS_SQL = _CANON + """
, e AS (SELECT basket_id, unnest(items) AS item FROM k),
l1 AS (SELECT item FROM e GROUP BY 1 HAVING count(*) >= (SELECT s FROM n)),
f AS (SELECT e.* FROM e JOIN l1 USING (item)),
l2 AS (SELECT x.item AS a, y.item AS b, count(*) AS c FROM f x JOIN f y ON x.basket_id = y.basket_id AND x.item < y.item
       GROUP BY 1, 2 HAVING count(*) >= (SELECT s FROM n)),
l3 AS (SELECT x.item AS a, y.item AS b, z.item AS c, count(*) AS cnt FROM f x JOIN f y ON x.basket_id = y.basket_id AND x.item < y.item
       JOIN f z ON z.basket_id = x.basket_id AND y.item < z.item GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT s FROM n))
SELECT 1 AS size, [item] AS items, count(*) AS n_baskets FROM e GROUP BY item HAVING count(*) >= (SELECT s FROM n)
UNION ALL SELECT 2, [a, b], c FROM l2
UNION ALL SELECT 3, [a, b, c], cnt FROM l3
"""

NEXT_BASKET_METRICS_SQL = _CANON + """
, r AS (SELECT customer_id, items, row_number() OVER (PARTITION BY customer_id ORDER BY placed_at DESC, basket_id DESC) AS rn
        FROM k WHERE len(items) > 0),
p AS (SELECT a.customer_id, b.items AS predicted, a.items AS actual FROM r a JOIN r b ON a.customer_id = b.customer_id
      WHERE a.rn = 1 AND b.rn = 2),
l AS (SELECT count(DISTINCT i) AS nl FROM (SELECT unnest(list_concat(predicted, actual)) AS i FROM p)),
m AS (SELECT count(*) AS nc, avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS sa,
             sum(len(predicted) + len(actual) - 2 * len(list_intersect(predicted, actual))) AS sym,
             sum(len(list_intersect(predicted, actual))) AS tp, sum(len(predicted)) AS np, sum(len(actual)) AS na FROM p)
SELECT nc AS n_customers, sa AS subset_accuracy, sym / (nc * nl) AS hamming_loss, tp / np AS micro_precision,
       tp / na AS micro_recall, 2 * (tp / np) * (tp / na) / (tp / np + tp / na) AS micro_f1 FROM m, l
"""
