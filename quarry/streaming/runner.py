"""Running a streaming query to a durable, batch-keyed result folder.

Every micro-batch is written to ``<out>/batch_id=<n>`` with overwrite, so a batch replayed after a
failure replaces its own output instead of duplicating it.  The checkpoint keeps source offsets and
operator state; calling the same job again with the same work folder continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """New Parquet files in ``folder`` become micro-batches (oldest first)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_to_folder(stream: DataFrame, work: str, output_mode: str = "update",
                  per_batch: Callable[[DataFrame, int], DataFrame] | None = None, name: str = "out") -> str:
    """Process everything available now, writing each batch's rows under ``<work>/<name>``."""
    out = f"{work}/{name}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        frame = per_batch(batch, batch_id) if per_batch is not None else batch
        frame.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{work}/checkpoint-{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def batches(spark: SparkSession, out: str) -> DataFrame:
    """All written batches with their ``batch_id``."""
    return spark.read.parquet(out)


def latest_per_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Final state of an update-mode query: each key's row from the last batch that changed it."""
    b = batches(spark, out)
    values = [c for c in b.columns if c not in keys and c != "batch_id"]
    g = b.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def last_batch(spark: SparkSession, out: str) -> DataFrame:
    """Final state of a complete-mode query: the whole result table of the last batch."""
    b = batches(spark, out)
    last = b.agg(F.max("batch_id").alias("_m"))
    return b.join(F.broadcast(last), b.batch_id == last._m).drop("batch_id", "_m")
