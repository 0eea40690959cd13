"""Odd click messages and time zones, with lines made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from shopbeam.functions.clicktime import day_in_zone
from shopbeam.functions.wallclock import wall_clock_start
from shopbeam.sources.clicks import decode_clicks, reject_clicks

SCHEMA = "record_id long, broker_time timestamp, line string"


def log(spark, *lines):
    return spark.createDataFrame([(i, dt.datetime(2026, 3, 2), x) for i, x in enumerate(lines)], SCHEMA)


def test_oversized_times_decode_to_null(spark):
    rows = decode_clicks(log(spark, "1772000000000000000 a c u 1", "1" * 22 + " a c u 1"), keep_epoch_ms=True).collect()
    assert [(r["event_time"], r["epoch_ms"]) for r in rows] == [(None, None)] * 2


def test_newline_after_the_time_is_rejected(spark):
    lines = log(spark, "1772000000000\n a c u 1")
    assert decode_clicks(lines).count() == 0
    assert [r["reason"] for r in reject_clicks(lines).collect()] == ["bad_time"]


def test_day_in_another_zone(spark):
    clicks = decode_clicks(log(spark, "1772409600000 a c u 1"), keep_epoch_ms=True)
    days = clicks.select(day_in_zone().alias("utc"), day_in_zone(zone="America/New_York").alias("ny")).first()
    assert (days["utc"] - days["ny"]).days == 1


def test_hours_keep_wall_clock_time_where_daylight_saving_begins(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = F.lit("2026-03-08 02:31:12").cast("timestamp_ntz")
        rows = spark.range(1).select(wall_clock_start(t, "hour").alias("h"), wall_clock_start(t, "minute").alias("m"))
        assert [k for _, k in rows.dtypes] == ["timestamp_ntz"] * 2
        assert tuple(rows.first()) == (dt.datetime(2026, 3, 8, 2), dt.datetime(2026, 3, 8, 2, 31))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
