"""Visits to the shop, reported as soon as the visitor has been silent for long enough.

All visits are kept in the state of the stream, so a view that arrives late can still extend, join or withdraw visits
that were reported before.  Visitors are dealt to groups that share a state, so that a batch is worked through for many of them at
once.  A timer per group fires when the newest view of all visitors is far enough past the first visit there that may end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.streaming.runner import file_stream, latest_per_key, run_to_folder

STATE = ("users array<bigint>, starts array<bigint>, ends array<bigint>, views array<bigint>, urls array<string>, statuses array<int>, "
         "ended array<boolean>")
REPORT = ["visit_start", "visit_end", "n_views", "exit_url", "exit_status"]
VISIT = ["user_id", *REPORT]
#: Groups that visitors are dealt to.
GROUPS = 256


def merge_visits(visits: pd.DataFrame, silence: int) -> pd.DataFrame:
    """Visits of the same user with less than ``silence`` microseconds between them joined; of several last views at one time, the one
    with the greatest url and then the greatest status counts."""
    visits = visits.sort_values(["user_id", "visit_start"], ignore_index=True)
    before = visits.groupby("user_id")["visit_end"].cummax().shift(fill_value=0)
    opens = (visits["user_id"] != visits["user_id"].shift()) | (visits["visit_start"] - before >= silence)
    visits["visit"] = opens.cumsum()
    whole = visits.groupby("visit").agg({"user_id": "first", "visit_start": "min", "visit_end": "max", "n_views": "sum"})
    exits = visits.sort_values(["visit", "visit_end", "exit_url", "exit_status"]).drop_duplicates("visit", keep="last").set_index("visit")
    return whole.join(exits[["exit_url", "exit_status"]]).reset_index(drop=True)


def visit_endings(spark: SparkSession, source: str, schema: T.StructType, work: str, silence_seconds: int = 10) -> DataFrame:
    """One row per ended visit: ``user_id, visit_start, visit_end, n_views, exit_url, exit_status``.

    A visit has ended when anyone's view comes at least ``silence_seconds`` after its last one.  The state grows with the number of visits,
    since a view may arrive however late.
    """
    silence = silence_seconds * 1_000_000

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs() * 1000
        held = pd.DataFrame(dict(zip([*VISIT, "ended"], state.get if state.exists else [[]] * 7, strict=True)))
        held = held.astype(dict.fromkeys(VISIT[:4], "int64") | {"exit_url": object, "exit_status": "int64", "ended": bool})
        visits = held[VISIT]
        if not state.hasTimedOut:
            views = pd.concat([batch[batch["at"].notna()] for batch in batches])
            at = views["at"].astype("int64")
            new = pd.DataFrame({"user_id": views["user"], "visit_start": at, "visit_end": at, "n_views": 1, "exit_url": views["url"],
                                "exit_status": views["status"].astype("int64")})
            visits = merge_visits(pd.concat([visits, new]) if len(visits) else new, silence)
        ended = now - visits["visit_end"] >= silence
        reported = held.loc[held["ended"], VISIT]
        known = pd.MultiIndex.from_frame(reported)
        fresh = visits[ended & ~pd.MultiIndex.from_frame(visits).isin(known)]
        still = pd.MultiIndex.from_frame(visits.loc[ended, VISIT[:2]])
        gone = reported[~pd.MultiIndex.from_frame(reported[VISIT[:2]]).isin(still)]
        gone = gone.assign(visit_end=gone["visit_start"], n_views=0, exit_url="", exit_status=0)
        if len(visits):
            state.update((*(visits[c].tolist() for c in VISIT), ended.tolist()))
            if not ended.all():
                next_end = int(visits.loc[~ended, "visit_end"].min()) + silence
                state.setTimeoutTimestamp(max(next_end // 1000 - 1, now // 1000, 1))
        rows = pd.concat([fresh, gone])
        yield rows.assign(user_id=None) if key[1] else rows

    # Every view comes twice: once to be counted, without a time that could make it late, and once to move the clock.
    views = file_stream(spark, source, schema)
    at = F.unix_micros("viewed_at")
    none = F.lit(None)
    twice = F.array(F.struct(none.cast("timestamp").alias("clock"), at.alias("at"), "url", "status"),
                    F.struct(F.col("viewed_at").alias("clock"), none.cast("long").alias("at"), none.cast("string").alias("url"), none.cast("int").alias("status")))
    group = F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).alias("group")
    ticking = views.select(group, F.col("user_id").isNull().alias("unknown"), F.coalesce("user_id", F.lit(0)).cast("long").alias("user"),
                           F.explode(twice).alias("v")).select("group", "unknown", "user", "v.*").withWatermark("clock", "0 seconds")
    found = ticking.groupBy("group", "unknown").applyInPandasWithState(
        update, "user_id bigint, visit_start bigint, visit_end bigint, n_views bigint, exit_url string, exit_status int", STATE, "update",
        GroupStateTimeout.EventTimeTimeout)
    final = latest_per_key(spark, run_to_folder(found, work, "update"), ["user_id", "visit_start"]).where("n_views > 0")
    return final.select("user_id", *(F.timestamp_micros(c).alias(c) for c in REPORT[:2]), *REPORT[2:])
