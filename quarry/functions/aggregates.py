"""User-defined aggregates with a mergeable state."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merged_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key, mean, n``: the mean of the non-null values of each key, null if there are none.

    The state is a pair (sum, count).  Tasks fold every batch of rows into one state per key; states add up in any
    order, so a hot key sends a few rows, not its values, through the shuffle.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = pa.Table.from_batches([batch]).group_by("key").aggregate([("value", "sum"), ("value", "count")])
            yield from states.select(["key", "value_sum", "value_count"]).rename_columns(["key", "total", "n"]).to_batches()

    rows = df.select(F.col(key).alias("key"), F.col(value).cast("double").alias("value"))
    states = rows.mapInArrow(fold, f"key {df.schema[key].dataType.simpleString()}, total double, n long")
    merged = states.groupBy("key").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return merged.select(F.col("key").alias(key), F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean"), "n")
