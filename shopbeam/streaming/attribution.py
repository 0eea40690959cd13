"""Orders credited, while both stream in, to the ad their user clicked last.

Clicks and orders meet in a stream-stream join on the user and a time range.
Watermarks on both sides tell Spark when a click or an order can meet nothing
more, and it drops them from its state. How the streams interleave changes
nothing: an order meets all clicks of its last 24 hours sooner or later, and
the latest of them wins in the store of credits.

Rows are also dealt out by slots of six hours: an order waits in each slot
that its time range touches. So the clicks of a bot user are spread over many
tasks, and each order only looks at slots where its click can be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopbeam.functions.actions import kind
from shopbeam.functions.timerange import action_time
from shopbeam.functions.wallclock import wall_clock_ms
from shopbeam.sources.clicks import split_clicks
from shopbeam.streaming.billing import CLICK_WATERMARK, in_time
from shopbeam.streaming.clicks import StreamRun
from shopbeam.streaming.runner import start

HOURS = 24
SLOT_SECONDS = 6 * 3600
# Actions arrive by the day they were filed under, which is that of their time or the next.
ORDER_WATERMARK = "2 days"


def _slot(seconds: F.Column) -> F.Column:
    return F.floor(seconds / SLOT_SECONDS)


def filed_in_time() -> F.Column:
    """Whether an action was filed under the day of its time or the day after."""
    return F.date_diff(F.col("date").try_cast("date"), F.to_date(action_time())).between(0, 1)


def start_attribution(raw: DataFrame, actions: DataFrame, run: StreamRun, trigger: str | None = None) -> StreamingQuery:
    """Stores, after every micro-batch, the best click that it found for each order."""
    store = run.store("order_credits", ["action_id"])
    clicks = split_clicks(raw).where(in_time()).withWatermark("event_time", CLICK_WATERMARK).select(
        F.col("user_id").alias("clicked_by"), "ad_id", F.col("event_time").alias("click_time"),
        _slot(F.unix_seconds("event_time")).alias("click_slot"),
    )
    seconds = F.unix_seconds("order_time")
    orders = (
        actions.where((kind() == "order") & filed_in_time())
        .select(
            "action_id", F.col("user_id").cast("string").alias("user_id"),
            F.timestamp_millis(wall_clock_ms(action_time())).alias("order_time"),
        )
        .withWatermark("order_time", ORDER_WATERMARK)
        .select("*", F.explode(F.sequence(_slot(seconds - HOURS * 3600), _slot(seconds))).alias("slot"))
    )
    met = orders.join(clicks, F.expr(f"""
        user_id = clicked_by AND slot = click_slot
        AND click_time <= order_time AND order_time <= click_time + INTERVAL {HOURS} HOURS
    """)).select("action_id", "click_time", "ad_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(_last_click(batch), batch_id)

    return start(met, run.checkpoint("attribution"), "append", write, trigger)


def _last_click(met: DataFrame) -> DataFrame:
    """The latest click of each order; of clicks at the same time that on the smallest ad."""
    best = F.min(F.struct((-F.unix_micros("click_time")).alias("before"), "ad_id", "click_time")).alias("best")
    return met.groupBy("action_id").agg(best).select("action_id", "best.ad_id", "best.click_time")


def order_credits(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The ad credited with each order and when it was clicked; orders without a click have no row."""
    return _last_click(run.store("order_credits", ["action_id"]).history(spark))
