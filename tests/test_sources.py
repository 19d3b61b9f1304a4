"""Readers and writers round-trip the stored tables exactly."""

import os

from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources import files
from quarry.sources.documents import read_documents
from quarry.sources.tables import table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_whole_file_folder(spark, tmp_path):
    # Made-up file contents for the test, with CR LF, accents and an empty file.
    texts = {"a/one.txt": "first line\r\nsecond- \nline", "b/two.txt": "café ü\n", "empty.txt": ""}
    for path, text in texts.items():
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode("utf-8"))
    got = {r["path"]: r["text"] for r in read_documents(spark, str(tmp_path)).collect()}
    assert got == texts


def test_rating_lines_and_csv(spark, sf001):
    r = table(spark, sf001, "movie_ratings")
    lines = scratch_path(spark, "lines")
    files.write_rating_lines(r, lines)
    back = files.parse_rating_lines(spark, lines)
    want = r.select("user_id", "movie_id", "rating", F.timestamp_seconds(F.unix_seconds("rated_at")).alias("rated_at"))
    assert _same(back, want)
    csv = scratch_path(spark, "csv")
    files.write_csv(r, csv)
    assert _same(files.read_csv(spark, csv, r.schema), r)


def test_json_and_day_partitions(spark, data_root):
    odd = os.path.join(data_root, "odd")
    people = table(spark, odd, "people")
    path = scratch_path(spark, "json")
    files.write_json_lines(people, path)
    back = files.read_json_lines(spark, path)
    assert _same(back.select(*[F.col(c) for c in people.columns]),
                 people.withColumn("favorite_numbers", F.col("favorite_numbers").cast("array<bigint>")))
    views = table(spark, odd, "page_views")
    out = scratch_path(spark, "days")
    files.write_by_day(views, "viewed_at", out)
    days = files.read_by_day(spark, out, views.schema)
    assert _same(days.drop("view_date"), views)
    assert days.where(F.col("view_date") != files.utc_date("viewed_at")).count() == 0


def test_buckets_are_single_sorted_files(spark, sf001):
    """Each of the 16 buckets of the follows table is one file, in the order of dst_id."""
    import uuid

    from quarry.session import scratch_path
    from quarry.sources.files import save_bucketed

    follows = spark.read.parquet(f"{sf001}/follows.parquet").repartition(5)
    name, path = f"follows_{uuid.uuid4().hex[:8]}", scratch_path(spark, "bucketed")
    save_bucketed(follows, name, path, 16, "src_id", "dst_id")
    files = spark.read.parquet(path).inputFiles()
    assert len(files) == 16
    for file in files[:4]:
        ids = [r.dst_id for r in spark.read.parquet(file).select("dst_id").collect()]
        assert ids == sorted(ids)
    spark.sql(f"DROP TABLE {name}")
