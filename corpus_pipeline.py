"""From raw documents to training batches: five stages, each written as Parquet and read back by the next.

Every stage works on all rows its predecessor kept.  All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import drop_leaks
from quarry.llm.line_dedup import remove_repeated_lines
from quarry.llm.packing import pack_documents
from quarry.llm.quality import keep_good
from quarry.llm.simhash import drop_near_duplicates
from quarry.session import stage_table
from quarry.sources.tables import table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality network does not reject."""
    return keep_good(docs, table(spark, folder, "labels"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without later repeats of long line runs; a document that consists of repeats alone goes."""
    cut = remove_repeated_lines(docs)
    kept = cut.where((F.col("removed_lines") == 0) | (F.trim(F.translate("text", "\n\r\t", "   ")) != ""))
    length = F.when(F.col("removed_lines") == 0, F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return kept.withColumn("n_chars", length).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training batches of the remaining documents."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents of ``folder``; returns the training batches."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name)
    return docs
