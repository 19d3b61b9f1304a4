"""Streaming jobs over message lines and page views.

Each job takes the source folder(s) and schema, and a work folder for its checkpoint and output; it
processes all available files and returns its final result table.  None of them uses a watermark:
late rows still count, and the final state equals the same query run as a batch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import text as tx
from quarry.functions.distributions import student_t_two_sided
from quarry.operators.relational import with_scalars
from quarry.streaming import windows as sw
from quarry.streaming.runner import batches, file_stream, last_batch, latest_per_key, run_to_folder

BLOCKED_WORDS = ["a", "b", "c"]  # words dropped by the recoverable word count


def _words(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("text").isNotNull()).select(F.explode(tx.space_tokens(F.col("text"))).alias("word"))


def stream_word_count(spark: SparkSession, source: str, schema: T.StructType, work: str) -> DataFrame:
    """Running counts of space-separated tokens; the full table is emitted every batch."""
    counts = _words(file_stream(spark, source, schema)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    out = run_to_folder(counts, work, "complete")
    return last_batch(spark, out)


def windowed_word_count(spark: SparkSession, source: str, schema: T.StructType, work: str,
                        size: int = 3600, slide: int = 1800) -> DataFrame:
    """Word counts in windows of ``size`` seconds every ``slide`` seconds on the received time; the
    stream counts per (bucket, word) and the final table sums buckets into windows."""
    lines = file_stream(spark, source, schema).where(F.col("text").isNotNull())
    w = lines.select(sw.bucket_start("received_at", size, slide).alias("bucket"),
                     F.explode(tx.space_tokens(F.col("text"))).alias("word"))
    counts = w.groupBy("bucket", "word").agg(F.count(F.lit(1)).alias("count"))
    out = run_to_folder(counts, work, "update")
    state = latest_per_key(spark, out, ["bucket", "word"])
    return sw.roll_up(state, "bucket", ["word"], ["count"], size, slide)


def batch_counts(spark: SparkSession, source: str, schema: T.StructType, work: str) -> DataFrame:
    """Word counts and line counts within each micro-batch (not cumulative)."""

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        n = batch.agg(F.count(F.lit(1)).alias("n_events"))
        words = _words(batch).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        return with_scalars(words, n)

    out = run_to_folder(file_stream(spark, source, schema), work, "append", per_batch)
    return batches(spark, out).select("batch_id", "word", "count", "n_events")


def seeded_word_count(spark: SparkSession, source: str, schema: T.StructType, work: str,
                      seed: dict[str, int] | None = None) -> DataFrame:
    """Running counts that start from an initial state.  The seed is added when the state is read,
    never stored in it, so restarts from the checkpoint count it exactly once."""
    seed = {"hello": 1, "world": 1} if seed is None else seed
    counts = _words(file_stream(spark, source, schema)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    out = run_to_folder(counts, work, "update")
    state = latest_per_key(spark, out, ["word"])
    init = spark.createDataFrame(list(seed.items()), "word string, seed long")
    j = state.join(init, "word", "full")
    return j.select("word", (F.coalesce("count", F.lit(0)) + F.coalesce("seed", F.lit(0))).alias("count"))


def recoverable_word_count(spark: SparkSession, source: str, schema: T.StructType, work: str,
                           blocked: list[str] | None = None) -> DataFrame:
    """Per-batch counts of non-blocked words plus a dropped-word total, appended under the batch id;
    the result sums all batches (one row per word and one row with a null word for the dropped)."""
    blocked = BLOCKED_WORDS if blocked is None else blocked
    block = spark.createDataFrame([(w,) for w in blocked], "word string")

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        words = _words(batch)
        kept = words.join(F.broadcast(block), "word", "left_anti").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        dropped = words.join(F.broadcast(block), "word", "left_semi").agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(None).cast("string").alias("word"), "count")
        return kept.unionByName(dropped)

    out = run_to_folder(file_stream(spark, source, schema), work, "append", per_batch)
    return batches(spark, out).groupBy("word").agg(F.sum("count").cast("long").alias("count"))


def error_rate_by_zip(spark: SparkSession, source: str, schema: T.StructType, work: str,
                      size: int = 30, slide: int = 2, limit: float = 0.05) -> DataFrame:
    """Share of non-200 views per zip code in windows of ``size`` seconds every ``slide`` seconds.

    The stream keeps views and failures per (bucket, zip code), each view counted once; the final
    table sums buckets into the overlapping windows.
    """
    views = file_stream(spark, source, schema).where(F.col("zip_code").isNotNull())
    g = views.groupBy(sw.bucket_start("viewed_at", size, slide).alias("bucket"), "zip_code").agg(
        F.count(F.lit(1)).alias("n_views"), F.count(F.when(F.col("status") != 200, 1)).alias("n_errors"))
    out = run_to_folder(g, work, "update")
    state = latest_per_key(spark, out, ["bucket", "zip_code"])
    w = sw.roll_up(state, "bucket", ["zip_code"], ["n_views", "n_errors"], size, slide)
    rate = F.col("n_errors") / F.col("n_views")
    return w.select("window_start", "window_end", "zip_code", "n_views", rate.alias("error_rate"),
                    (rate > limit).alias("flagged"))


def active_users(spark: SparkSession, source: str, schema: T.StructType, work: str,
                 size: int = 15, slide: int = 2) -> DataFrame:
    """Exact distinct users per sliding window.  The stream keeps views per (bucket, user); the final
    table counts each user once per window that holds any of their buckets."""
    views = file_stream(spark, source, schema)
    g = views.groupBy(sw.bucket_start("viewed_at", size, slide).alias("bucket"), "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    out = run_to_folder(g, work, "update")
    state = latest_per_key(spark, out, ["bucket", "user_id"])
    per_user = sw.roll_up(state, "bucket", ["user_id"], ["n"], size, slide)
    return per_user.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").cast("long").alias("n_views"))


def enrich_views(spark: SparkSession, source: str, schema: T.StructType, work: str, people: DataFrame) -> DataFrame:
    """Stream-static join attaching member name and age to each view (unknown users dropped).

    Members are dealt by id in every micro-batch.  Without the hint Spark would send the whole table, which compresses well, through
    the driver to every task.
    """
    members = people.select(F.col("person_id").alias("user_id"), "name", "age").hint("merge")
    joined = file_stream(spark, source, schema).join(members, "user_id")
    out = run_to_folder(joined, work, "append")
    cols = ["viewed_at", "url", "status", "zip_code", "user_id", "variant", "load_ms", "name", "age"]
    return batches(spark, out).select(*cols)


def sentiment_top(spark: SparkSession, source: str, schema: T.StructType, work: str, lexicon: DataFrame) -> DataFrame:
    """Per batch: each lexicon word's count times its score, ranked from the highest."""
    from pyspark.sql import Window

    lex = lexicon.select("word", "score")

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        words = batch.where(F.col("text").isNotNull()).select(F.explode(tx.whitespace_tokens(F.col("text"))).alias("word"))
        scored = words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).join(lex, "word")
        scored = scored.withColumn("weighted", F.col("count") * F.col("score"))
        return scored.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("weighted"), "word")))

    out = run_to_folder(file_stream(spark, source, schema), work, "append", per_batch)
    return batches(spark, out).select("batch_id", "rank", "word", "count", "score", "weighted")


def grep_streams(spark: SparkSession, sources: list[str], schema: T.StructType, work: str, needle: str = "vin") -> DataFrame:
    """Union several feeds and count, per feed, all lines and the lines containing ``needle``."""
    streams = [file_stream(spark, s, schema) for s in sources]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    g = union.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.coalesce(F.col("text").contains(needle), F.lit(False)), 1)).alias("n_matching"))
    out = run_to_folder(g, work, "complete")
    return last_batch(spark, out)


BATCH_STATEMENT = (
    "SELECT source, count(*) AS n_lines, sum(size(split(coalesce(text, ''), ' '))) AS n_tokens "
    "FROM batch_lines GROUP BY source"
)


def batch_sql(spark: SparkSession, source: str, schema: T.StructType, work: str, statement: str = BATCH_STATEMENT) -> DataFrame:
    """Run a SQL statement over each micro-batch (as the view ``batch_lines``)."""

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.createOrReplaceTempView("batch_lines")
        return batch.sparkSession.sql(statement)

    out = run_to_folder(file_stream(spark, source, schema), work, "append", per_batch)
    return batches(spark, out)


def view_sessions(spark: SparkSession, source: str, schema: T.StructType, work: str, gap_seconds: int = 10) -> DataFrame:
    """Per-user sessions: a view at least ``gap_seconds`` after the previous one starts a new session.

    Spark merges session windows whose bounds touch, so the window gap is one microsecond short of
    the silence that splits sessions.
    """
    views = file_stream(spark, source, schema)
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    g = views.groupBy("user_id", F.session_window("viewed_at", gap).alias("s")).agg(
        F.min("viewed_at").alias("session_start"), F.max("viewed_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"))
    out = run_to_folder(g.drop("s"), work, "complete")
    final = last_batch(spark, out)
    return final.select("user_id", "session_start", "session_end", "n_events",
                        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1000).cast("long").alias("duration_ms"))


def page_health_windows(spark: SparkSession, source: str, schema: T.StructType, work: str, minutes: int = 10) -> DataFrame:
    """Views, failures and mean load time per page in windows that don't overlap."""
    g = file_stream(spark, source, schema).groupBy(F.window("viewed_at", f"{minutes} minutes").alias("w"), "url").agg(
        F.count(F.lit(1)).alias("n_views"), F.count_if(F.col("status") != 200).alias("n_failed"), F.avg("load_ms").alias("mean_load_ms"))
    out = run_to_folder(g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *g.columns[1:]), work, "update")
    return latest_per_key(spark, out, ["window_start", "window_end", "url"])


def online_ab_test(spark: SparkSession, source: str, schema: T.StructType, work: str) -> DataFrame:
    """Welch t-test of load time between the two site versions over everything streamed so far."""
    views = file_stream(spark, source, schema).where(
        F.col("variant").isNotNull() & F.col("load_ms").isNotNull() & ~F.isnan("load_ms"))
    g = views.groupBy("variant").agg(F.count(F.lit(1)).alias("n"), F.avg("load_ms").alias("mean"),
                                     F.var_samp("load_ms").alias("var"))
    out = run_to_folder(g, work, "complete")
    stats = {r["variant"]: r for r in last_batch(spark, out).collect()}  # two rows, one per version
    f, t = stats.get(False), stats.get(True)
    if f is None or t is None:
        row = (f["n"] if f else 0, t["n"] if t else 0, f["mean"] if f else None, t["mean"] if t else None, None, None, None)
    else:
        se2 = t["var"] / t["n"] + f["var"] / f["n"]
        tt = (t["mean"] - f["mean"]) / math.sqrt(se2)
        dof = se2 ** 2 / ((t["var"] / t["n"]) ** 2 / (t["n"] - 1) + (f["var"] / f["n"]) ** 2 / (f["n"] - 1))
        row = (f["n"], t["n"], f["mean"], t["mean"], tt, dof, student_t_two_sided(tt, dof))
    return spark.createDataFrame([row], "n_false bigint, n_true bigint, mean_false double, mean_true double, t double, dof double, p_value double")
