"""File sinks and sources: CSV, delimited text lines, JSON lines, day-partitioned Parquet, bucketed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; timestamps with their zone offset so they parse back to the same instant."""
    (df.write.mode("overwrite").option("header", True)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    return reader.schema(schema).csv(path) if schema is not None else reader.csv(path)


RATING_LINE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.LongType()),
    T.StructField("epoch", T.LongType()),
])


def write_rating_lines(df: DataFrame, path: str) -> None:
    """One ``user::movie::rating::epoch-seconds`` line per rating; a null rating is written empty."""
    line = F.concat_ws(
        "::",
        F.col("user_id").cast("string"),
        F.col("movie_id").cast("string"),
        F.coalesce(F.col("rating").cast("string"), F.lit("")),
        F.unix_seconds("rated_at").cast("string"),
    )
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def parse_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``user::movie::rating::epoch`` lines with a declared schema; empty fields become null."""
    parts = F.split(F.col("value"), "::", -1)
    typed = spark.read.text(path).select(
        *[F.nullif(F.get(parts, i), F.lit("")).try_cast(f.dataType).alias(f.name)
          for i, f in enumerate(RATING_LINE_SCHEMA.fields)]
    )
    return typed.select("user_id", "movie_id", "rating", F.timestamp_seconds("epoch").alias("rated_at"))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """``(src, dst)`` from text lines of two ids with white space between; other lines, such as comments, are left out."""
    parts = F.split(F.trim(F.translate("value", "\t", " ")), " +")
    ids = spark.read.text(path).select(*(F.get(parts, k).try_cast("bigint").alias(name) for k, name in enumerate(("src", "dst"))))
    return ids.where("src IS NOT NULL AND dst IS NOT NULL")


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row; null fields are omitted."""
    df.write.mode("overwrite").option("ignoreNullFields", True).json(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from the files (nested arrays and structs included)."""
    return spark.read.option("primitivesAsString", False).json(path)


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def write_by_day(df: DataFrame, ts: str, path: str, date_col: str = "view_date") -> None:
    """Parquet with one folder per UTC day of ``ts``; a rerun overwrites the target.

    Rows are range-partitioned by (day, time), so each task writes a contiguous slice of time into few
    day folders and a busy day is spread over several tasks instead of one.
    """
    (df.withColumn(date_col, utc_date(ts)).repartitionByRange(date_col, ts)
     .write.mode("overwrite").partitionBy(date_col).parquet(path))


def read_by_day(spark: SparkSession, path: str, schema: T.StructType, date_col: str = "view_date") -> DataFrame:
    """Read day folders back; the date comes from the folder name."""
    full = T.StructType(list(schema.fields) + [T.StructField(date_col, T.DateType())])
    return spark.read.schema(full).parquet(path)


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """All Parquet files under ``root`` as one table with the columns of all, null where a file lacks them; keys of
    ``key=value`` folder names are columns too."""
    return spark.read.option("mergeSchema", True).parquet(root)


def save_bucketed(df: DataFrame, name: str, path: str, buckets: int, by: str, sort_by: str) -> DataFrame:
    """Save as a catalog table bucketed by ``by`` and sorted by ``sort_by`` at ``path``; return the table.

    Rows are dealt by bucket first, so every bucket is one sorted file.
    """
    spark = df.sparkSession
    (df.repartition(buckets, by).write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, by).sortBy(sort_by).saveAsTable(name))
    return spark.table(name)
