"""Distinct users of ads over any range of days, from one stored summary per day and ad.

A summary is a HyperLogLog sketch of the users who clicked. Sketches merge, so
a user who clicks on several days of a range counts once, and adding the same
clicks again changes nothing. With 2^14 registers the standard error is 0.8%.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopbeam.plans.ads import clicks

REGISTERS_LOG2 = 14
# The reporting week, its first half and its weekend.
DEFAULT_RANGES = (("2026-03-02", "2026-03-08"), ("2026-03-03", "2026-03-05"), ("2026-03-07", "2026-03-08"))


def add_days(ads_log: DataFrame, store: str) -> None:
    """Adds the clicks of ``ads_log`` to the summaries in ``store``, without reading or changing those there.

    Clicks that arrive later for a day get a summary of their own beside its first.
    """
    daily = clicks(ads_log).where("date is not null").groupBy("date", "ad_id").agg(
        F.hll_sketch_agg("user_id", F.lit(REGISTERS_LOG2)).alias("users")
    )
    daily.repartition("date").write.mode("append").partitionBy("date").parquet(store)


def range_reach(spark: SparkSession, store: str, ranges: Iterable[tuple[str, str]] = DEFAULT_RANGES) -> DataFrame:
    """Estimated distinct users per range and ad; ranges are first and last days, both inclusive."""
    days = [tuple(dt.date.fromisoformat(str(d)) for d in r) for r in dict.fromkeys(map(tuple, ranges))]
    asked = spark.createDataFrame(days, "first_day date, last_day date").where("first_day <= last_day").select(
        "*", F.explode(F.sequence("first_day", "last_day")).alias("date")
    )
    stored = spark.read.schema("ad_id string, users binary, date date").parquet(store)
    # The asked ranges are a parameter: one row per range and day.
    return stored.join(F.broadcast(asked), "date").groupBy("first_day", "last_day", "ad_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("user_estimate")
    )
