"""Folders of text files read as one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """``(path, text)`` per file under ``root`` (sub-folders included); path is relative to root and
    text is the whole file decoded as UTF-8, line ends included.

    Whole-file input is used because the DataFrame file sources skip empty files, and an empty
    document is still a document (it has zero shingles, not no row).  The files are dealt over as many partitions as a
    shuffle has, where their number allows it.
    """
    sc = spark.sparkContext
    sc._jsc.hadoopConfiguration().set("mapreduce.input.fileinputformat.input.dir.recursive", "true")
    files = spark.createDataFrame(sc.wholeTextFiles(root, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path string, text string")
    prefix = root.rstrip("/") + "/"
    full = F.regexp_replace(F.col("path"), "^file:", "")
    rel = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30)).otherwise(full)
    return files.select(rel.alias("path"), "text")
