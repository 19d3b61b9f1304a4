"""Sampling that stays exact and reproducible on skewed, repartitioned data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key(df: DataFrame, seed: int) -> Column:
    """A per-row pseudo-random 64-bit key: repeated rows get different keys, recomputation the same ones."""
    return F.xxhash64(*[F.col(c) for c in df.columns], F.monotonically_increasing_id(), F.lit(seed))


def bernoulli(df: DataFrame, fraction: float, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def by_key_hash(df: DataFrame, key: str, modulus: int = 20, seed: int = 0) -> DataFrame:
    """All rows of about one key in ``modulus``, chosen by a fixed hash (works on streams too)."""
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(modulus)) == 0)


def exact_per_stratum(df: DataFrame, stratum: str, fraction: Column, seed: int = 3, buckets: int = 1024) -> DataFrame:
    """Exactly ``ceil(f * n)`` random rows of each stratum of ``n`` rows.

    Rows get a random key; keys are split into ``buckets`` ranges.  Bucket counts per stratum (a small
    table) locate the range where the quota is reached: rows in earlier ranges are all kept, and only
    that one range per stratum is ranked, so no window ever holds a whole (possibly huge) stratum.
    """
    cols = df.columns
    keyed = df.withColumn("_k", row_key(df, seed)).withColumn(
        "_b", F.pmod(F.col("_k"), F.lit(buckets)).cast("int"))
    counts = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(stratum).orderBy("_b")
    cum = counts.select(stratum, "_b", "_c",
                        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                        F.sum("_c").over(Window.partitionBy(stratum)).alias("_n"))
    cum = cum.withColumn("_quota", F.ceil(fraction * F.col("_n"))).withColumn(
        "_before", F.coalesce("_before", F.lit(0)))
    cum = cum.withColumn("_take", F.greatest(F.lit(0), F.least(F.col("_c"), F.col("_quota") - F.col("_before"))))
    plan = cum.where(F.col("_take") > 0).select(stratum, "_b", "_take", "_c")
    j = keyed.join(plan, [stratum, "_b"])
    whole = j.where(F.col("_take") == F.col("_c"))
    part = j.where(F.col("_take") < F.col("_c")).withColumn(
        "_r", F.row_number().over(Window.partitionBy(stratum, "_b").orderBy("_k"))).where(F.col("_r") <= F.col("_take"))
    return whole.select(*cols).unionByName(part.select(*cols))
