"""Prices that hold until the next one, and daily loads of log files, on small histories made up for the test."""

import datetime as dt

import pytest

from quarry.plans import price_steps


def price(at: str, value: float | None, zone: str = "a", file: str = "2017-10-01.gz") -> dict:
    moment = dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc)
    return {"record_type": "SPOTPRICE", "price": value, "observed_at": moment, "instance_type": "m", "product_description": "Linux",
            "availability_zone": zone, "source_file": file}


def test_daily_price_is_weighted_by_time(spark, tables):
    folder = tables(spot_prices=[
        price("2017-10-01T12:00", 1.0), price("2017-10-01T18:00", 3.0, " A "), price("2017-10-03T06:00", 5.0), price("2017-10-03T06:00", 7.0),
        price("2017-10-01T12:00", 1.5, "b"), price("2017-10-01T12:00", None, "b")])
    rows = {(str(r.day), r.zone): (r.mean_price, r.known_seconds, r.price_rank) for r in price_steps.daily_zone_prices(spark, folder).collect()}
    assert rows == {("2017-10-01", "a"): (2.0, 43200.0, 2), ("2017-10-01", "b"): (1.5, 43200.0, 1), ("2017-10-02", "a"): (3.0, 86400.0, 1),
                    ("2017-10-03", "a"): (5.25, 86400.0, 1)}


def test_bids(spark, tables):
    values = [2.0, 1.0, 3.0, 1.0, 2.0, 1.001]  # an hour each, the last for no time
    rows = [price(f"2017-10-01T{h:02}:30", v) for h, v in enumerate(values)]
    folder = tables(spot_prices=rows + rows[:3] + [price("2017-10-01T01:30", 0.5), price("2017-10-01T00:00", 9.0, "once")])
    curve = {r.bid: (r.uptime_share, r.n_interruptions, r.mean_paid) for r in price_steps.spot_bid_curve(spark, folder).collect()}
    assert curve == {1.0: (0.4, 2, 1.0), 1.001: (0.4, 2, 1.0), 2.0: (0.8, 1, 1.5), 3.0: (1.0, 0, pytest.approx(1.8))}


def test_zones_that_move_together(spark, tables):
    moves = [1.0, 2.0, 2.0, 5.0, 4.0]
    rows = [price(f"2017-10-01T{h:02}:00", v, "up") for h, v in enumerate(moves)]
    rows += [price(f"2017-10-01T{h:02}:00", 9 - v, "down") for h, v in enumerate(moves) if h != 2]  # holds over the hour without a price
    rows += [price("2017-10-01T00:10", 1.0, "flat"), price("2017-10-01T04:10", 1.0, "flat")]
    pairs = {(r.zone_a, r.zone_b): (r.n_hours, r.correlation) for r in price_steps.zone_comovement(spark, tables(spot_prices=rows)).collect()}
    assert pairs == {("down", "up"): (4, -1.0), ("down", "flat"): (3, None), ("flat", "up"): (3, None)}
