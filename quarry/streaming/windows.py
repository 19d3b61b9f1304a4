"""Sliding windows built from non-overlapping buckets.

A sliding window of ``size`` every ``slide`` seconds is a union of buckets of ``gcd(size, slide)``
seconds.  Streams aggregate each event into exactly one bucket (no copy per window), and the final
table rolls bucket aggregates up into every window that contains them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import spread

#: Windows that running totals go through before they start anew.
STRETCH = 4096


def bucket_seconds(size: int, slide: int) -> int:
    return math.gcd(size, slide)


def bucket_start(ts: str, size: int, slide: int) -> Column:
    """Start (epoch seconds) of the bucket holding ``ts``."""
    b = bucket_seconds(size, slide)
    return (F.floor(F.unix_micros(F.col(ts)) / F.lit(b * 1_000_000)) * b).cast("long")


def window_starts(bucket: Column, size: int, slide: int) -> Column:
    """Starts (epoch seconds) of every window [w, w + size), w a multiple of ``slide``, that contains
    the bucket [bucket, bucket + gcd)."""
    b = bucket_seconds(size, slide)
    first = F.ceil((bucket + F.lit(b - size)) / F.lit(slide)) * slide
    last = F.floor(bucket / F.lit(slide)) * slide
    return F.sequence(first.cast("long"), last.cast("long"), F.lit(slide).cast("long"))


def roll_up(buckets: DataFrame, bucket_col: str, keys: list[str], sums: list[str], size: int, slide: int) -> DataFrame:
    """Window totals from bucket totals: ``window_start``, ``window_end`` and the summed columns, which hold whole numbers.

    A bucket adds its values at its first window and takes them back after its last one, so that running totals give every window
    without a copy of the bucket in each.  They start anew every ``STRETCH`` windows, so a very common key is shared out too.
    """
    stretch = STRETCH * slide
    starts = window_starts(F.col(bucket_col), size, slide)
    held = buckets.select(*keys, *sums, F.array_min(starts).alias("_first"), F.array_max(starts).alias("_last"))
    stretches = F.sequence(F.floor(F.col("_first") / stretch), F.floor(F.col("_last") / stretch))
    held = spread(held.select("*", F.explode(stretches).alias("_stretch")), *keys, "_stretch")

    begin = F.greatest("_first", F.col("_stretch") * stretch)
    end = F.least(F.col("_last") + slide, (F.col("_stretch") + 1) * stretch)
    change = lambda at, sign: F.struct(at.alias("_at"), F.lit(sign).alias("_held"), *[(F.col(c) * sign).alias(c) for c in sums])
    changes = held.select(*keys, "_stretch", F.explode(F.array(change(begin, 1), change(end, -1))).alias("_c")).select(*keys, "_stretch", "_c.*")
    so_far = Window.partitionBy(*keys, "_stretch").orderBy("_at")
    totals = changes.select(*keys, "_at", F.lead("_at").over(so_far).alias("_next"), *[F.sum(c).over(so_far).alias(c) for c in ["_held", *sums]])
    # Of several changes at one time, the last has the total of all.
    w = totals.where((F.col("_held") > 0) & (F.col("_next") > F.col("_at"))).select(
        F.explode(F.sequence("_at", F.col("_next") - slide, F.lit(slide).cast("long"))).alias("_w"), *keys, *sums)
    return w.select(F.timestamp_seconds("_w").alias("window_start"), F.timestamp_seconds(F.col("_w") + size).alias("window_end"),
                    *keys, *sums)
