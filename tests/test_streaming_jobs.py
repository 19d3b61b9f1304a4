"""Streaming jobs: after all files are processed, the final state equals the same query as a batch."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.streaming import jobs, visits, windows


def _as_files(spark, df, n):
    """Writes the rows as n Parquet files, one write per slice, for a file-stream source."""
    folder = scratch_path(spark, "test-stream")
    keyed = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    for i in range(n):
        keyed.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)
    return folder


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def views(spark, sf001):
    return spark.read.parquet(f"{sf001}/page_views.parquet")


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return spark.read.parquet(f"{sf001}/message_lines.parquet")


def test_windowed_word_count(spark, lines):
    src = _as_files(spark, lines, 3)
    got = jobs.windowed_word_count(spark, src, lines.schema, scratch_path(spark, "w"))
    w = lines.where(F.col("text").isNotNull()).select(F.window("received_at", "1 hour", "30 minutes").alias("w"),
                                                     F.explode(F.split("text", " ", -1)).alias("word"))
    want = w.groupBy(F.col("w.start").alias("window_start"), "word").count()
    assert _rows(got, ["window_start", "word", "count"]) == _rows(want, ["window_start", "word", "count"])


def test_error_rate_and_active_users(spark, views):
    src = _as_files(spark, views, 3)
    got = jobs.error_rate_by_zip(spark, src, views.schema, scratch_path(spark, "e"))
    v = views.where(F.col("zip_code").isNotNull())
    want = v.groupBy(F.window("viewed_at", "30 seconds", "2 seconds").alias("w"), "zip_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("status") != 200).cast("double")).alias("r"))
    assert _rows(got, ["window_start", "zip_code", "n_views"]) == _rows(want.select(F.col("w.start").alias("s"), "zip_code", "n"), ["s", "zip_code", "n"])
    assert got.where((F.col("error_rate") > 0.05) != F.col("flagged")).count() == 0
    users = jobs.active_users(spark, src, views.schema, scratch_path(spark, "a"))
    want_u = views.groupBy(F.window("viewed_at", "15 seconds", "2 seconds").alias("w")).agg(
        F.countDistinct("user_id").alias("u"), F.count(F.lit(1)).alias("n"))
    assert _rows(users, ["window_start", "n_users", "n_views"]) == _rows(want_u.select(F.col("w.start").alias("s"), "u", "n"), ["s", "u", "n"])


@pytest.mark.parametrize("size,slide", [(30, 2), (15, 2), (10, 10)])
def test_windows_are_summed_without_a_copy_of_each_bucket(spark, monkeypatch, size, slide):
    monkeypatch.setattr(windows, "STRETCH", 5, raising=False)  # so that windows reach over several stretches
    step = windows.bucket_seconds(size, slide)
    rows = [(at * step, key, at % 3, at % 2) for key in (None, 1, 2) for at in range(-20, 150) if at * at % 7 < 3 and not 40 < at < 80]
    frame = spark.createDataFrame([*rows, (None, 1, 5, 5)], "bucket long, key int, n long, errors long")
    got = windows.roll_up(frame, "bucket", ["key"], ["n", "errors"], size, slide)
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
    want = {}
    for at, key, n, errors in rows:
        for start in range(at // slide * slide, at - size, -slide):
            before = want.get((start, key), (0, 0))
            want[start, key] = (before[0] + n, before[1] + errors)
    found = got.select(F.unix_seconds("window_start").alias("start"), F.unix_seconds("window_end").alias("end"), "key", "n", "errors").collect()
    assert len(found) == len(want) and {(r.start, r.key): (r.n, r.errors) for r in found} == want
    assert all(r.end - r.start == size for r in found)


def test_sessions_split_on_ten_seconds(spark, views):
    src = _as_files(spark, views, 2)
    got = jobs.view_sessions(spark, src, views.schema, scratch_path(spark, "s"))
    pdf = views.select("user_id", "viewed_at").toPandas().sort_values(["user_id", "viewed_at"])
    want = []
    for uid, g in pdf.groupby("user_id"):
        ts = list(g["viewed_at"])
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() >= 10:
                want.append((uid, n))
                start, n = t, 1
            else:
                n += 1
            prev = t
        want.append((uid, n))
    assert sorted((r["user_id"], r["n_events"]) for r in got.collect()) == sorted(want)


def test_grep_and_ab_test(spark, lines, views):
    feeds = [r[0] for r in lines.select("source").distinct().collect()]
    folders = [_as_files(spark, lines.where(F.col("source") == f), 2) for f in feeds]
    got = {r["source"]: (r["n_lines"], r["n_matching"]) for r in jobs.grep_streams(spark, folders, lines.schema, scratch_path(spark, "g")).collect()}
    want = {r["source"]: (r["a"], r["b"]) for r in lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("a"), F.count(F.when(F.col("text").contains("vin"), 1)).alias("b")).collect()}
    assert got == want
    src = _as_files(spark, views, 2)
    r = jobs.online_ab_test(spark, src, views.schema, scratch_path(spark, "ab")).first()
    pdf = views.toPandas().dropna(subset=["variant", "load_ms"])
    a, b = pdf[~pdf.variant.astype(bool)].load_ms, pdf[pdf.variant.astype(bool)].load_ms
    t = (b.mean() - a.mean()) / math.sqrt(b.var() / len(b) + a.var() / len(a))
    assert (r["n_false"], r["n_true"]) == (len(a), len(b)) and math.isclose(r["t"], t, rel_tol=1e-9)
    assert 0 <= r["p_value"] <= 1


def test_batch_counts_add_up(spark, lines):
    src = _as_files(spark, lines, 3)
    got = jobs.batch_counts(spark, src, lines.schema, scratch_path(spark, "b"))
    total = got.groupBy("word").agg(F.sum("count").alias("c"))
    want = lines.where(F.col("text").isNotNull()).select(F.explode(F.split("text", " ", -1)).alias("word")).groupBy("word").count()
    assert _rows(total, ["word", "c"]) == _rows(want, ["word", "count"])
    per_batch = got.select("batch_id", "n_events").distinct().agg(F.sum("n_events")).first()[0]
    assert per_batch == lines.count()


def test_visits_are_reported_corrected_and_resumed(spark):
    """Views made up for the test, in seconds after a full minute."""
    schema = "viewed_at timestamp, url string, status int, user_id long"
    source, work = scratch_path(spark, "live-views"), scratch_path(spark, "live-visits")

    def arrive(*rows):
        frame = spark.createDataFrame([(float(t), url, 200, user) for t, url, user in rows], "t double, url string, status int, user_id long")
        frame.select(F.timestamp_micros((F.lit(1_700_000_040_000_000) + F.col("t") * 1_000_000).cast("long")).alias("viewed_at"), "url", "status", "user_id"
                     ).coalesce(1).write.mode("append").parquet(source)
        found = visits.visit_endings(spark, source, spark.createDataFrame([], schema).schema, work)
        seconds = lambda t: round(t.timestamp() - 1_700_000_040, 3)
        return sorted((r.user_id, seconds(r.visit_start), seconds(r.visit_end), r.n_views, r.exit_url) for r in found.collect())

    assert arrive((0, "/a", 1), (4, "/b", 1), (4, "/c", 1), (13.9, "/a", 2)) == []
    first = (1, 0.0, 4.0, 3, "/c")
    assert arrive((14, "/a", 2)) == [first]  # user 1 was silent for ten seconds, and sends nothing
    assert arrive((30, "/x", 1), (45, "/y", 3)) == [first, (1, 30.0, 30.0, 1, "/x"), (2, 13.9, 14.0, 2, "/a")]
    # late views join the two visits of user 1 and extend the one of user 2
    late = arrive((12, "/l", 1), (21, "/l", 1), (23.5, "/z", 2), (5, "/q", 2))
    assert late == [(1, 0.0, 30.0, 6, "/x"), (2, 5.0, 23.5, 4, "/z")]
    assert arrive((36, "/w", 1), (44.5, "/w", 1)) == [(2, 5.0, 23.5, 4, "/z")]  # the visit of user 1 goes on
    assert arrive((54.5, "/v", 4)) == [(1, 0.0, 44.5, 8, "/w"), (2, 5.0, 23.5, 4, "/z")]


def _batches_of(spark, parts):
    """Each list of ``(source, text)`` lines, made up for the test, as one file and so one batch."""
    folder, schema = scratch_path(spark, "test-batches"), "source string, text string"
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
    return folder, spark.read.schema(schema).parquet(folder).schema


def test_words_of_each_batch_are_ranked_by_weight(spark):
    folder, schema = _batches_of(spark, [[("a", "good  Bad good"), ("a", None), ("b", "fine other")], [("a", "")], [("b", "bad\tfine fine")]])
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -3.0), ("fine", 4.0), ("unused", 9.0)], "word string, score double")
    got = jobs.sentiment_top(spark, folder, schema, scratch_path(spark, "sentiment"), lexicon)
    rows = {}
    for r in got.collect():
        rows.setdefault(r.batch_id, []).append((r["rank"], r.word, r["count"], r.score, r.weighted))
    assert [sorted(rows[k]) for k in sorted(rows)] == [
        [(1, "fine", 1, 4.0, 4.0), (2, "good", 2, 2.0, 4.0), (3, "bad", 1, -3.0, -3.0)], [(1, "fine", 2, 4.0, 8.0), (2, "bad", 1, -3.0, -3.0)]]


def test_statement_runs_on_each_batch_alone(spark):
    folder, schema = _batches_of(spark, [[("a", "one two"), ("a", None), ("b", "x")], [("a", "three")]])
    got = jobs.batch_sql(spark, folder, schema, scratch_path(spark, "batch-sql")).collect()
    first, second = sorted({r.batch_id for r in got})
    assert {(r.batch_id, r.source, r.n_lines, r.n_tokens) for r in got} == {(first, "a", 2, 3), (first, "b", 1, 1), (second, "a", 1, 1)}


def test_members_are_not_sent_whole_to_every_task(spark, monkeypatch, tmp_path, sf001):
    streams = []
    monkeypatch.setattr(jobs, "run_to_folder", lambda stream, work, mode: streams.append(stream) or f"{sf001}/missing")
    monkeypatch.setattr(jobs, "batches", lambda spark, out: spark.createDataFrame([], streams[0].schema))
    views, people = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("page_views", "people"))
    jobs.enrich_views(spark, str(tmp_path), views.schema, str(tmp_path), people)
    assert "strategy=merge" in streams[0]._jdf.queryExecution().analyzed().toString()
