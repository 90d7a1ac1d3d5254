"""The reporting clock and zone conversions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wagerlens.functions.clock import Clock, local_from_utc, ntz, utc_from_local


def test_clock_anchors():
    c = Clock(dt.datetime(2024, 7, 1, 9, 0))
    assert c.as_of == dt.date(2024, 7, 1)
    assert c.yesterday == dt.date(2024, 6, 30)
    assert c.now_utc == dt.datetime(2024, 6, 30, 23, 0)
    assert c.week_start == dt.date(2024, 7, 1)
    assert c.last_week_start == dt.date(2024, 6, 24)
    assert c.last_month_start == dt.date(2024, 6, 1)
    assert c.load_window() == (dt.date(2024, 6, 30), dt.date(2024, 7, 1))
    sunday = Clock(dt.datetime(2024, 6, 30, 12, 0))
    assert sunday.week_start == dt.date(2024, 6, 24)


def test_zone_conversions_follow_daylight_saving(spark):
    df = spark.range(1).select(
        local_from_utc(ntz("2024-06-30 23:00:00")).alias("winter"),
        local_from_utc(ntz("2024-01-10 23:00:00")).alias("summer"),
        utc_from_local(ntz("2024-07-01 09:00:00")).alias("back"),
    )
    row = df.first()
    assert row.winter == dt.datetime(2024, 7, 1, 9, 0)
    assert row.summer == dt.datetime(2024, 1, 11, 10, 0)
    assert row.back == dt.datetime(2024, 6, 30, 23, 0)
    assert df.select(F.col("winter").cast("string")).first()[0] == "2024-07-01 09:00:00"
