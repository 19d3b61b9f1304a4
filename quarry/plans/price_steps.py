"""Jobs on how long spot prices hold: daily prices per zone, what a bid buys, and which zones move together.

A price holds from its time until the next time of its series.  Here a series is an instance type, a product and a zone, where zone
names are compared without surrounding white space and in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import spread
from quarry.operators.timeseries import valid_rows
from quarry.sources.price_log import SERIES_KEYS
from quarry.sources.tables import table

SERIES = ["instance_type", "product_description", "zone"]
HOUR, DAY = 3_600_000_000, 86_400_000_000  # in microseconds


def six_decimals(value: Column) -> Column:
    """``value`` rounded to six decimals, halves up, also where the last bits of a sum put it just below a half."""
    return F.round(F.round(value, 12), 6)


def zone_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Valid price rows with ``zone`` in place of the zone as written, and ``at``, the time in microseconds."""
    rows = valid_rows(table(spark, folder, "spot_prices"), SERIES_KEYS, "observed_at", "price")
    zone = F.lower(F.regexp_replace("availability_zone", r"^\s+|\s+$", ""))
    return rows.select("instance_type", "product_description", zone.alias("zone"), F.unix_micros("observed_at").alias("at"), "price")


def highest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The highest price of every series at each of its times."""
    return zone_prices(spark, folder).where(~F.isnan("price")).groupBy(*SERIES, "at").agg(F.max("price").alias("price"))


def price_steps(prices: DataFrame) -> DataFrame:
    """``prices`` (one row per series and time) with the time and price that follow in the series, null after its last time.

    A busy series can hold a large part of all rows, so rows are ordered within an hour, and only the first row of each hour
    is ordered within the series.
    """
    hour = F.floor(F.col("at") / HOUR)
    step = F.struct("at", "price")
    prices = prices.withColumn("hour", hour)
    heads = prices.groupBy(*SERIES, "hour").agg(F.min(step).alias("head"))
    heads = heads.select(*SERIES, "hour", F.lead("head").over(Window.partitionBy(*SERIES).orderBy("hour")).alias("later"))
    inside = F.lead(step).over(Window.partitionBy(*SERIES, "hour").orderBy("at"))
    following = F.coalesce("inside", "later")
    return prices.withColumn("inside", inside).join(heads, [*SERIES, "hour"]).select(
        *SERIES, "at", "price", following["at"].alias("next_at"), following["price"].alias("next_price"))


def daily_zone_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price of every series and UTC day, weighted by how long each price held, and the zone's place from the cheapest.

    Different prices at one time count as their mean.  The last price of a series holds until its day ends.
    """
    prices = zone_prices(spark, folder).distinct().groupBy(*SERIES, "at").agg(F.avg("price").alias("price"))
    day = F.floor(F.col("at") / DAY)
    end = F.coalesce("next_at", (day + 1) * DAY)
    held = price_steps(prices).select(*SERIES, "at", "price", end.alias("end"), F.explode(F.sequence(day, F.floor((end - 1) / DAY))).alias("day"))
    seconds = (F.least("end", (F.col("day") + 1) * DAY) - F.greatest("at", F.col("day") * DAY)) / 1_000_000
    daily = held.withColumn("seconds", seconds).groupBy("day", *SERIES).agg(
        six_decimals(F.sum(F.col("price") * F.col("seconds")) / F.sum("seconds")).alias("mean_price"), F.sum("seconds").alias("known_seconds"))
    cheapest = Window.partitionBy("day", "instance_type", "product_description").orderBy("mean_price")
    return daily.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), *SERIES, "mean_price", "known_seconds",
                        F.rank().over(cheapest).alias("price_rank"))


def running_sum(column: str, at: list[str], order: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*at).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))


def spot_bid_curve(spark: SparkSession, folder: str) -> DataFrame:
    """For every price of a series, taken as the bid: share of time an instance runs, how often it is interrupted, and the mean price paid.

    Time, cost and interruptions are summed per price and then added up from the lowest price on.  A rise from one price to another interrupts
    the bids from the lower price up to the higher one, so it counts once at the lower and is taken back at the higher.  The sums
    run within each cent, and over the totals of the cents.
    """
    steps = price_steps(highest_prices(spark, folder))
    rises = F.col("next_price") > F.col("price")
    length = F.coalesce(F.col("next_at") - F.col("at"), F.lit(0))
    here = F.struct(F.col("price").alias("bid"), length.alias("time"), (length * F.col("price")).alias("cost"), F.when(rises, 1).otherwise(0).alias("stops"))
    above = F.struct(F.col("next_price").alias("bid"), F.lit(0).cast("long").alias("time"), F.lit(0.0).alias("cost"), F.lit(-1).alias("stops"))
    sums = ["time", "cost", "stops"]
    bids = steps.select(*SERIES, F.inline(F.when(rises, F.array(here, above)).otherwise(F.array(here))))
    bids = bids.groupBy(*SERIES, "bid").agg(*(F.sum(c).alias(c) for c in sums)).withColumn("cent", F.floor(F.col("bid") * 100))
    cents = bids.groupBy(*SERIES, "cent").agg(*(F.sum(c).alias(c) for c in sums))
    whole = Window.partitionBy(*SERIES)
    cents = cents.select(*SERIES, "cent", F.sum("time").over(whole).alias("total"), *(
        (running_sum(c, SERIES, "cent") - F.col(c)).alias(f"{c}_below") for c in sums)).where("total > 0")
    curve = bids.select(*SERIES, "cent", "bid", *(running_sum(c, [*SERIES, "cent"], "bid").alias(c) for c in sums)).join(cents, [*SERIES, "cent"])
    time, cost, stops = (F.col(c) + F.col(f"{c}_below") for c in sums)
    return curve.select(*SERIES, "bid", (time / F.col("total")).alias("uptime_share"), stops.alias("n_interruptions"),
                        F.when(time > 0, cost / time).alias("mean_paid"))


def hourly_changes(prices: DataFrame) -> DataFrame:
    """``hour`` and ``change``: how much the price of a series at each full hour differs from the one an hour earlier."""
    last = F.coalesce(F.col("next_at") - 1, F.col("at"))
    first_hour, last_hour = F.ceil(F.col("at") / HOUR), F.floor(last / HOUR)
    hours = price_steps(prices).where(first_hour <= last_hour).select(*SERIES, "price", F.explode(F.sequence(first_hour, last_hour)).alias("hour"))
    before = F.lag("price").over(Window.partitionBy(*SERIES).orderBy("hour"))
    return hours.select(*SERIES, "hour", (F.col("price") - before).alias("change")).where("change IS NOT NULL")


def zone_comovement(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the hourly price changes of every two zones that offer the same instance type and product."""
    offer = ["instance_type", "product_description"]
    changes = spread(hourly_changes(highest_prices(spark, folder)), *offer, "hour")
    a, b = (changes.select(*offer, "hour", F.col("zone").alias(f"zone_{x}"), F.col("change").alias(x)) for x in "ab")
    pairs = a.join(b, [*offer, "hour"]).where("zone_a < zone_b").groupBy(*offer, "zone_a", "zone_b")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))  # F.corr fails where a zone never varies
    return pairs.agg(F.count(F.lit(1)).alias("n_hours"), F.when(varies, six_decimals(correlation)).alias("correlation"))


# Expected results in SQL (DuckDB dialect), used by the tests.

_VALID = r"""
WITH v AS (SELECT instance_type, product_description, lower(regexp_replace(availability_zone, '^\s+|\s+$', '', 'g')) AS zone, epoch_us(observed_at) AS us, price
           FROM spot_prices WHERE observed_at IS NOT NULL AND price IS NOT NULL AND instance_type IS NOT NULL
             AND product_description IS NOT NULL AND availability_zone IS NOT NULL)
"""

_HIGHEST = _VALID + """
, p AS (SELECT instance_type, product_description, zone, us, max(price) AS price FROM v WHERE NOT isnan(price) GROUP BY ALL),
s AS (SELECT *, lead(us) OVER w AS next_at, lead(price) OVER w AS next_price FROM p
      WINDOW w AS (PARTITION BY instance_type, product_description, zone ORDER BY us))
"""

DAILY_ZONE_PRICES_SQL = _VALID + """
, p AS (SELECT instance_type, product_description, zone, us, avg(DISTINCT price) AS price FROM v GROUP BY ALL),
s AS (SELECT *, coalesce(lead(us) OVER (PARTITION BY instance_type, product_description, zone ORDER BY us), (us // 86400000000 + 1) * 86400000000) AS until FROM p),
d AS (SELECT *, unnest(range(us // 86400000000, (until - 1) // 86400000000 + 1)) AS n FROM s),
t AS (SELECT *, (least(until, (n + 1) * 86400000000) - greatest(us, n * 86400000000)) / 1e6 AS held FROM d),
m AS (SELECT DATE '1970-01-01' + CAST(n AS INT) AS day, instance_type, product_description, zone, round(round(sum(price * held) / sum(held), 12), 6) AS mean_price,
             sum(held) AS known_seconds FROM t GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY day, instance_type, product_description ORDER BY mean_price) AS INT) AS price_rank FROM m
"""

SPOT_BID_CURVE_SQL = _HIGHEST + """
, b AS (SELECT DISTINCT instance_type, product_description, zone, price AS bid FROM p)
SELECT instance_type, product_description, zone, bid, coalesce(sum(next_at - us) FILTER (WHERE price <= bid), 0) / sum(next_at - us) AS uptime_share,
       count(*) FILTER (WHERE price <= bid AND next_price > bid) AS n_interruptions,
       sum(price * (next_at - us)) FILTER (WHERE price <= bid) / sum(next_at - us) FILTER (WHERE price <= bid) AS mean_paid
FROM b JOIN s USING (instance_type, product_description, zone) GROUP BY ALL HAVING sum(next_at - us) > 0
"""

ZONE_COMOVEMENT_SQL = _HIGHEST + """
, e AS (SELECT instance_type, product_description, zone, min(us) AS low, max(us) AS high FROM p GROUP BY ALL),
h AS (SELECT *, unnest(range((low + 3599999999) // 3600000000, high // 3600000000 + 1)) * 3600000000 AS us FROM e),
q AS (SELECT h.instance_type, h.product_description, h.zone, h.us, p.price FROM h ASOF JOIN p
      ON h.instance_type = p.instance_type AND h.product_description = p.product_description AND h.zone = p.zone AND h.us >= p.us),
c AS (SELECT n.instance_type, n.product_description, n.zone, n.us, n.price - o.price AS change FROM q n JOIN q o
      ON n.instance_type = o.instance_type AND n.product_description = o.product_description AND n.zone = o.zone AND n.us = o.us + 3600000000)
SELECT a.instance_type, a.product_description, a.zone AS zone_a, b.zone AS zone_b, count(*) AS n_hours,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN round(round(corr(a.change, b.change), 12), 6) END AS correlation
FROM c a JOIN c b ON a.instance_type = b.instance_type AND a.product_description = b.product_description AND a.us = b.us AND a.zone < b.zone GROUP BY ALL
"""
