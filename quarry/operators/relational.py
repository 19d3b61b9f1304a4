"""Relational building blocks that Spark lacks as a single call."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stage_table


def _in_ranges(df: DataFrame, order: list) -> DataFrame:
    """Rows with the number of their range partition as ``_pid``.

    The split points come from a sample and may differ each time the plan runs, so the rows are written
    once: everything computed from the result sees the same partitions.
    """
    return stage_table(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()), "ranges")


def assign_ids(df: DataFrame, order: list[str], id_col: str = "id") -> DataFrame:
    """Consecutive ids from 0 in ``order`` (like ``zipWithIndex``) without a single-partition window.

    Rows are range-partitioned by the order keys; each partition numbers its rows and adds the total
    count of the partitions before it (a table with one row per partition).
    """
    ranged = _in_ranges(df, order)
    w = Window.partitionBy("_pid").orderBy(*order)
    numbered = ranged.withColumn("_rn", F.row_number().over(w))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (F.col("_off") + F.col("_rn") - 1).cast("long"))
        .drop("_pid", "_rn", "_off")
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys``, or evenly without any, over the configured number of shuffle partitions, for steps that make many rows out of each.

    Adaptive execution merges partitions by the size of their input, which such a step exceeds many times
    over; a stated number of partitions is kept as it is.  Rows that are already dealt by the same keys stay in
    their merged partitions, so for those no keys should be given.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def even_parts(df: DataFrame, most: int) -> DataFrame:
    """Rows in partitions of about ``most`` rows at the most; tables of no more rows in all stay as they are.

    Repetitive columns compress so well that one partition of a stored table may hold very many rows, which take far more room
    once they are turned into vectors and cached.
    """
    parts = -(-df.count() // most)
    return df if parts <= 1 else df.repartition(max(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def latest_per_key(df: DataFrame, keys: list[str], value: str, ts: str) -> DataFrame:
    """One row per key with the value of the latest ``ts`` (equal times: the greater value)."""
    return df.groupBy(*keys).agg(
        F.max_by(F.col(value), F.struct(F.col(ts), F.col(value))).alias(value)
    )


def with_key_mean(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Adds the mean of ``value`` per ``key`` by aggregate-and-join (no window holding a whole key)."""
    means = df.groupBy(key).agg(F.avg(value).alias(out))
    return df.join(means, key)


def running_totals(df: DataFrame, order: list, cols: list[str], ascending: bool = True) -> DataFrame:
    """Adds ``cum_<col>``: sums over all rows up to and including each row in the global order.

    Rows are range-partitioned by the order; each partition sums within itself and adds the totals
    of the partitions before it (one small row per partition), so no window spans the whole table.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_keys = keys if ascending else [k.desc() for k in keys]
    ranged = _in_ranges(df, sort_keys)
    w = Window.partitionBy("_pid").orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(w).alias(f"_loc_{c}") for c in cols])
    totals = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    wo = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_tot_{c}").over(wo), F.lit(0)).alias(f"_off_{c}") for c in cols])
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols])


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (totals, counts) to every row as literals.

    The aggregate is evaluated once and its single row travels in the plan as constants.
    """
    rows = one_row.take(2)
    if len(rows) != 1:
        raise ValueError("expected exactly one row of scalars")
    row = rows[0]
    return df.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in one_row.schema.fields])


def dense_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """``(col, out)``: each distinct value of ``col`` numbered 0..n-1 as an int, for estimators such as
    ALS that need int-range ids whatever the stored ids are."""
    ids = assign_ids(df.select(col).distinct(), [col], out)
    return ids.select(col, F.col(out).cast("int").alias(out))
