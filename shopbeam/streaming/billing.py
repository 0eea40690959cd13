"""Clicks counted once for billing, however often the topic delivers them.

Copies of a click are equal in all five fields, so also in the click's own
time. Spark remembers every click until the watermark says that no further
copy can be in time, then forgets it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopbeam.functions.clicktime import day_in_zone
from shopbeam.sources.clicks import split_clicks
from shopbeam.streaming.clicks import StreamRun
from shopbeam.streaming.runner import start

MAX_DELAY_HOURS = 24
# Records arrive in the order of broker_time, so one in time is never more than the delay behind the latest click.
# A second more keeps those at exactly that distance.
CLICK_WATERMARK = f"{MAX_DELAY_HOURS * 3600 + 1} seconds"


def in_time() -> Column:
    """Whether a click reached the broker within the allowed delay after it was made, and not before."""
    delay_ms = F.unix_micros("broker_time") - F.col("epoch_ms") * 1000
    return delay_ms.between(0, MAX_DELAY_HOURS * 3_600_000_000)


def start_unique_clicks(raw: DataFrame, run: StreamRun, trigger: str | None = None) -> StreamingQuery:
    """Adds every click that was not counted before to its day and ad; each micro-batch stores its increments."""
    store = run.store("unique_clicks", ["date", "ad_id"])
    once = (
        split_clicks(raw, keep_line=True)
        .where(in_time())
        .withWatermark("event_time", CLICK_WATERMARK)
        .dropDuplicates(["click_line", "event_time"])
        .select(day_in_zone().alias("date"), "ad_id")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch.groupBy("date", "ad_id").agg(F.count(F.lit(1)).alias("click_count")), batch_id)

    return start(once, run.checkpoint("unique_clicks"), "append", write, trigger)


def unique_clicks(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Clicks per day and ad, each counted once."""
    return run.store("unique_clicks", ["date", "ad_id"]).summed(spark, "click_count")
