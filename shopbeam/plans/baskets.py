"""Shopping behaviour across actions: product pairs, category funnels, retention, ad attribution.

An order is an action of kind ``order`` (see ``functions.actions``). The log
may deliver an action more than once; rows with the same action_id are one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopbeam.functions.actions import id_tokens, item_ids, kind
from shopbeam.functions.timerange import DEFAULT_END, DEFAULT_START, action_time, in_range
from shopbeam.functions.wallclock import wall_clock_ms
from shopbeam.operators.neighbours import cosine_neighbours, recommended_items
from shopbeam.operators.topk import top_n_per_group
from shopbeam.sinks.staging import staged
from shopbeam.sources.clicks import split_clicks

MS_PER_HOUR = 3_600_000
# Parts of the look-back of an order in which its last click is searched apart.
SLOTS = 8


def products_ordered_together(actions: DataFrame, n: int = 5) -> DataFrame:
    """For each product the ``n`` others most often in the same order, with their share of its orders.

    An order holds its list's distinct products, so pairs are formed within
    one row and pre-aggregated in the task that reads it. The row that pairs
    a product with itself counts all of the product's orders.
    """
    orders = actions.where(kind() == "order").select("action_id", "order_product_ids").dropDuplicates(["action_id"])
    products = F.array_distinct(id_tokens("order_product_ids"))
    pairs = (
        orders.select(products.alias("products"))
        .select("products", F.explode("products").alias("product_id"))
        .select("product_id", F.explode("products").alias("other_product_id"))
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("together_count"))
    )
    itself = F.col("product_id") == F.col("other_product_id")
    totals = pairs.where(itself).select("product_id", F.col("together_count").alias("orders"))
    best = top_n_per_group(
        pairs.where(~itself), ["product_id"], [F.col("together_count").desc(), F.col("other_product_id").asc()], n
    )
    return best.join(totals, "product_id").select(
        "product_id", "other_product_id", "rank", "together_count",
        (F.col("together_count") / F.col("orders")).alias("share"),
    )


def category_purchase_funnel(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per clicked category: sessions that clicked it, then ordered from it, then paid for it.

    Each step is the earliest time at or after the step before it. These are
    minima per (session, category), found by two more aggregations over the
    distinct times of each step, so a huge session is never sorted in one task.
    """
    t = action_time()
    events = (
        actions.where(in_range(t, start, end))
        .select("session_id", t.alias("t"), kind().alias("kind"), F.explode(item_ids("category")).alias("category_id"))
        .distinct()
    )
    group = ["session_id", "category_id"]

    def first_after(before: DataFrame, limit: str, step: str, name: str) -> DataFrame:
        """``before`` with the time of each group's first ``step`` at or after ``limit``."""
        later = events.where(F.col("kind") == step).select(
            F.col("session_id").alias("_session"), F.col("category_id").alias("_category"), F.col("t").alias("_t")
        )
        on = (
            F.col("session_id").eqNullSafe(F.col("_session"))
            & (F.col("category_id") == F.col("_category"))
            & (F.col("_t") >= F.col(limit))
        )
        kept = [c for c in before.columns if c not in group]
        return before.join(later, on, "left").groupBy(*group).agg(
            *[F.min(c).alias(c) for c in kept], F.min("_t").alias(name)
        )

    clicked = events.where(F.col("kind") == "click").groupBy(*group).agg(F.min("t").alias("clicked"))
    steps = first_after(first_after(clicked, "clicked", "order", "ordered"), "ordered", "pay", "paid")
    return steps.groupBy("category_id").agg(
        F.count("clicked").alias("clicked_sessions"),
        F.count("ordered").alias("ordered_sessions"),
        F.count("paid").alias("paid_sessions"),
    )


def user_retention(actions: DataFrame) -> DataFrame:
    """Per day users were first seen and number of days after it: how many of them were active.

    A user has one row per active day before any window, so heavy users cost no more than others.
    """
    days = actions.select("user_id", F.to_date(action_time()).alias("day")).where("day is not null").distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (
        days.withColumn("first_day", first)
        .groupBy("first_day", F.date_diff("day", "first_day").alias("days_after"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_users", cohort).withColumn(
        "retention_pct", F.expr("(100 * active_users) div cohort_users")
    )


def user_product_recommendations(actions: DataFrame, neighbours: int = 20, n: int = 10) -> DataFrame:
    """For each user the ``n`` best products not clicked yet, by what users with the same clicks also clicked.

    Two products are as similar as the cosine of their sets of users. A product
    hands its similarity on to its ``neighbours`` closest others, and a user's
    score for a product sums what the clicked ones hand on to it.
    """
    clicked = actions.where("click_product_id <> -1").select(
        F.col("user_id").alias("user"), F.col("click_product_id").alias("item")
    )
    clicked = staged(clicked.distinct(), "product-clicks")
    closest = staged(cosine_neighbours(clicked, neighbours), "product-neighbours")
    return recommended_items(clicked, closest, n).select(
        F.col("user").alias("user_id"), F.col("item").alias("product_id"), "score", "rank"
    )


def ad_order_attribution(ads_log: DataFrame, actions: DataFrame, zone: str = "UTC", hours: int = 24) -> DataFrame:
    """Per ad: its clicks, and the orders whose user clicked it last in the ``hours`` before ordering.

    Clicks and orders are dealt out by user and slot of an eighth of
    ``hours``. An order is listed in every slot that its last click may lie in,
    and the latest of the answers wins. So a bot user's clicks are spread over
    many tasks. Only clicks of users with orders are dealt out, reduced to
    one per user and millisecond.
    """
    span = hours * MS_PER_HOUR
    step = span // SLOTS
    clicks = split_clicks(ads_log).select("user_id", "ad_id", "epoch_ms")
    orders = (
        actions.where(kind() == "order")
        .select("action_id", F.col("user_id").cast("string").alias("user_id"), wall_clock_ms(action_time(), zone).alias("ms"))
        .where("ms is not null")
        .dropDuplicates(["action_id"])
    )
    slot = F.floor(F.col("ms") / step)
    marks = (
        clicks.where("epoch_ms is not null")
        .join(orders.select("user_id").distinct(), "user_id", "left_semi")
        .groupBy("user_id", F.col("epoch_ms").alias("ms"))
        .agg(F.min("ad_id").alias("ad_id"))
        .select("user_id", "ms", slot.alias("slot"), F.lit(None).cast("bigint").alias("action_id"), "ad_id")
    )
    asked = orders.select(
        "user_id", "ms", F.explode(F.sequence(slot - SLOTS, slot)).alias("slot"), "action_id",
        F.lit(None).cast("string").alias("ad_id"),
    )
    # At equal times a click comes before the order that it may earn.
    order = [F.col("ms"), F.col("action_id").asc_nulls_first()]
    before = Window.partitionBy("user_id", "slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    click = F.when(F.col("action_id").isNull(), F.struct("ms", "ad_id"))
    credited = (
        marks.unionByName(asked)
        .withColumn("click", F.last(click, ignorenulls=True).over(before))
        .where(F.col("action_id").isNotNull() & (F.col("ms") - F.col("click.ms") <= span))
        .groupBy("action_id")
        .agg(F.max("click")["ad_id"].alias("ad_id"))
        .groupBy("ad_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return (
        clicks.groupBy("ad_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .join(credited, "ad_id", "left")
        .select("ad_id", "click_count", F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"))
    )
