"""Product, search and traffic reports over the page-action log.

Each report is one aggregation over the actions (with Spark's partial
aggregation in every task), followed where needed by a join of the already
aggregated rows to a dimension table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopbeam.functions.actions import item_ids, kind, kind_counts
from shopbeam.functions.timerange import DEFAULT_END, DEFAULT_START, action_time
from shopbeam.functions.wallclock import wall_clock_start
from shopbeam.operators.ranks import with_rank
from shopbeam.operators.topk import top_n
from shopbeam.plans.categories import actions_in_range, rank_order

COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]

# Leading and trailing white space in the Unicode sense.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def product_counts(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Clicks, orders and payments per product id (as text) within the range."""
    events = actions_in_range(actions, start, end).select(
        kind().alias("kind"), F.explode(item_ids("product")).alias("product_id")
    )
    return events.groupBy("product_id").agg(*kind_counts())


def product_top10(
    actions: DataFrame, products: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = 10
) -> DataFrame:
    """The ``n`` leading products with their catalog names, ranked 1..n."""
    best = top_n(product_counts(actions, start, end), rank_order("product_id"), n)
    names = products.select(
        F.col("product_id").cast("string").alias("product_id"), "product_name"
    )
    # The ranking has at most n rows: broadcast it to cut the catalog down to
    # those products first, then attach the few names to the ranking.
    ranked_names = names.join(F.broadcast(best.select("product_id")), "product_id", "left_semi")
    return best.join(ranked_names, "product_id", "left").select(
        "product_id", "product_name", *COUNT_COLUMNS, "rank"
    )


def normalized_keyword() -> F.Column:
    """The search keyword trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(F.col("search_keyword"), _EDGE_SPACE, ""))


def search_keyword_top10(
    actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = 10
) -> DataFrame:
    """The ``n`` most searched keywords, ignoring case and surrounding white space."""
    searches = (
        actions_in_range(actions, start, end)
        .where(F.col("search_keyword").isNotNull())
        .select(normalized_keyword().alias("keyword"))
        .where(F.col("keyword") != "")
    )
    counts = searches.groupBy("keyword").agg(F.count(F.lit(1)).alias("search_count"))
    return top_n(counts, [F.col("search_count").desc(), F.col("keyword").asc()], n)


def user_daily_summary(actions: DataFrame) -> DataFrame:
    """Per user and calendar day of action time: actions, distinct sessions and rows of each kind."""
    rows = actions.select(
        "user_id", "session_id", F.to_date(action_time()).alias("day"), kind().alias("kind")
    )
    return rows.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("action_count"),
        F.countDistinct("session_id").alias("session_count"),
        *kind_counts(),
    )


def hourly_action_counts(actions: DataFrame) -> DataFrame:
    """Per hour of action time: actions, searches, rows of each kind and distinct users."""
    rows = actions.select(
        wall_clock_start(action_time(), "hour").alias("hour_start"),
        "user_id",
        "search_keyword",
        kind().alias("kind"),
    )
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("action_count"),
        F.count("search_keyword").alias("search_count"),
        *kind_counts(),
        F.countDistinct("user_id").alias("user_count"),
    )


def page_daily_visitors_approx(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar day and page: exact visits and estimated distinct visitors (HyperLogLog++)."""
    rows = actions.select(F.to_date(action_time()).alias("day"), "page_id", "user_id")
    return rows.groupBy("day", "page_id").agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("visitor_estimate"),
    )


def user_activity_deciles(actions: DataFrame, groups: int = 10) -> DataFrame:
    """Every user's number of actions, place among all users by it, and tenth of that order, 1 for the most active.

    Larger tenths come first. Ranks are exact, and no task sorts all users.
    """
    users = actions.groupBy("user_id").agg(F.count(F.lit(1)).alias("action_count"))
    ranked = with_rank(users, [F.col("action_count").desc(), F.col("user_id").asc()], rank="activity_rank", total="users")
    # The first ``larger`` groups hold one user more than the others.
    size, larger, before = F.expr(f"users div {groups}"), F.col("users") % groups, F.col("activity_rank") - 1
    in_larger = larger * (size + 1)
    group = F.when(before < in_larger, F.floor(before / (size + 1))).otherwise(
        larger + F.floor((before - in_larger) / F.greatest(size, F.lit(1)))
    )
    return ranked.select("user_id", "action_count", "activity_rank", (group + 1).cast("int").alias("decile"))


def session_length_quantiles_approx(actions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day of a session's first action: sessions and approximate p50, p90, p99 of their lengths.

    Lengths are per-session counts (pre-aggregated in every task, so a huge
    session costs nothing extra); quantiles use Spark's mergeable
    Greenwald-Khanna summaries with rank error ``1 / accuracy``.
    """
    sessions = actions.select("session_id", action_time().alias("t")).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("length"), F.min("t").alias("first_t")
    )
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (
        sessions.groupBy(F.to_date("first_t").alias("day"))
        .agg(F.count(F.lit(1)).alias("session_count"), q.alias("q"))
        .select(
            "day",
            "session_count",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )

