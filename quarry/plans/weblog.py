"""Web server log jobs: per-client totals and hourly request counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import ACCESS_LOG_PATTERN, parse_access_log
from quarry.sources.tables import table


def access_log_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per (ip, user, request); unparsable lines share one all-null key."""
    p = parse_access_log(table(spark, folder, "access_log"))
    return p.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("bytes"))), F.lit(0)).cast("long").alias("total_bytes"),
    )


def hourly_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, failures (status >= 400) and bytes per UTC hour of good lines."""
    p = parse_access_log(table(spark, folder, "access_log")).where("good AND time IS NOT NULL")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("time") / 3600) * 3600)
    return p.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("n_failed"),
        F.sum("bytes").cast("long").alias("total_bytes"),
    )


_PARSED = f"""
WITH p AS (
  SELECT regexp_matches(line, '{ACCESS_LOG_PATTERN}') AS good,
         regexp_extract(line, '{ACCESS_LOG_PATTERN}', 1) AS ip,
         regexp_extract(line, '{ACCESS_LOG_PATTERN}', 3) AS u,
         regexp_extract(line, '{ACCESS_LOG_PATTERN}', 4) AS time_text,
         regexp_extract(line, '{ACCESS_LOG_PATTERN}', 5) AS request,
         regexp_extract(line, '{ACCESS_LOG_PATTERN}', 6) AS status,
         regexp_extract(line, '{ACCESS_LOG_PATTERN}', 7) AS bytes_text
  FROM access_log),
q AS (
  SELECT good,
         CASE WHEN good THEN ip END AS ip,
         CASE WHEN good THEN (CASE WHEN u LIKE '"%"' AND length(u) >= 2 THEN u[2:length(u) - 1] ELSE u END) END AS "user",
         CASE WHEN good THEN request END AS request,
         CAST(status AS INTEGER) AS status,
         CASE WHEN bytes_text = '-' THEN 0 ELSE TRY_CAST(bytes_text AS BIGINT) END AS bytes,
         time_text
  FROM p)
"""

ACCESS_LOG_STATS_SQL = _PARSED + """
SELECT ip, "user", request, count(*) AS n_requests,
       CAST(coalesce(sum(CASE WHEN good THEN bytes END), 0) AS BIGINT) AS total_bytes
FROM q GROUP BY ip, "user", request
"""

HOURLY_REQUESTS_SQL = _PARSED + """
, t AS (SELECT strptime(time_text, '%d/%b/%Y:%H:%M:%S %z') AS ts, status, bytes FROM q WHERE good)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS n_requests,
       count(*) FILTER (WHERE status >= 400) AS n_failed, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM t GROUP BY 1
"""
