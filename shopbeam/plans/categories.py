"""Category rankings over the page-action log.

All counts come from one pass over the in-range actions: each action is
unnested into one event per category it touches (``category_events``), and
the three measures are conditional counts of one aggregation, so Spark runs
a partial aggregate in every task and shuffles only one row per category and
task. Rankings are deterministic: ties fall to the category id as text.

Joins to the user and city tables happen after aggregation, so the shuffle
they need carries aggregated rows, not actions, and a hot user or city
cannot skew it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopbeam.functions.actions import is_click, item_ids, kind, kind_counts
from shopbeam.functions.timerange import DEFAULT_END, DEFAULT_START, action_time, in_range
from shopbeam.operators.topk import top_n, top_n_per_group


def rank_order(id_col: str = "category_id") -> list[F.Column]:
    """Clicks, then orders, then payments, descending; ties by id ascending as text."""
    return [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col(id_col).asc(),
    ]


COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]


def actions_in_range(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The actions with ``start <= action_time <= end``, all columns unchanged."""
    return actions.where(in_range(action_time(), start, end))


def action_kinds(actions: DataFrame) -> DataFrame:
    """Each action's id and kind ('click', 'order', 'pay' or 'none')."""
    return actions.select("action_id", kind().alias("kind"))


def _events(actions: DataFrame, item: str, keep: list[str]) -> DataFrame:
    return actions.select(
        *keep,
        kind().alias("kind"),
        F.explode(item_ids(item)).alias(f"{item}_id"),
    )


def category_events(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per (action, category it touches): action_id, category_id, kind."""
    return _events(actions_in_range(actions, start, end), "category", ["action_id"]).select(
        "action_id", "category_id", "kind"
    )


def _counts(events: DataFrame, keys: list[str]) -> DataFrame:
    return events.groupBy(*keys).agg(*kind_counts())


def category_counts(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Clicks, orders and payments per category within the range."""
    events = _events(actions_in_range(actions, start, end), "category", [])
    return _counts(events, ["category_id"])


def new_task_id() -> str:
    """A fresh run id, one text per run."""
    return str(uuid.uuid4())


def category_top10(
    actions: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    n: int = 10,
    task_id: str | None = None,
) -> DataFrame:
    """The ``n`` leading categories by clicks, then orders, then payments, tagged with a run id."""
    task_id = task_id or new_task_id()
    best = top_n(category_counts(actions, start, end), rank_order(), n, rank_col=None)
    return best.select(F.lit(task_id).alias("task_id"), "category_id", *COUNT_COLUMNS)


def _top_categories(actions: DataFrame, start, end, n: int) -> DataFrame:
    # At most n rows by construction, so broadcasting it is safe at any scale.
    best = top_n(category_counts(actions, start, end), rank_order(), n, rank_col=None)
    return F.broadcast(best.select("category_id"))


def _clicks(actions: DataFrame, start, end) -> DataFrame:
    return actions_in_range(actions, start, end).where(is_click()).withColumn(
        "category_id", F.col("click_category_id").cast("string")
    )


def top_category_clicks(
    actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = 10
) -> DataFrame:
    """In-range clicks on one of the ``n`` top categories: action_id, session_id, category_id."""
    clicks = _clicks(actions, start, end)
    top = _top_categories(actions, start, end, n)
    return clicks.join(top, "category_id", "left_semi").select(
        "action_id", "session_id", "category_id"
    )


def category_session_counts(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Clicks per (category, session); a null session is one group."""
    return (
        _clicks(actions, start, end)
        .groupBy("category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def category_session_top10(
    actions: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    n: int = 10,
    task_id: str | None = None,
) -> DataFrame:
    """For each of the ``n`` top categories, its ``n`` sessions with most clicks, tagged with a run id."""
    task_id = task_id or new_task_id()
    top = _top_categories(actions, start, end, n)
    counts = (
        _clicks(actions, start, end)
        .join(top, "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    ranked = top_n_per_group(
        counts,
        ["category_id"],
        [F.col("click_count").desc(), F.col("session_id").asc_nulls_last()],
        n,
    )
    return ranked.select(
        F.lit(task_id).alias("task_id"), "category_id", "session_id", "click_count", "rank"
    )


def _day() -> F.Column:
    return F.to_date(action_time())


def category_daily_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per (calendar day of action_time, category), whole log."""
    events = _events(actions.withColumn("day", _day()), "category", ["day"])
    return _counts(events, ["day", "category_id"])


def category_top10_by_day(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading categories of each day, ranked 1..n."""
    return top_n_per_group(category_daily_counts(actions), ["day"], rank_order(), n).select(
        "day", "category_id", *COUNT_COLUMNS, "rank"
    )


def category_counts_by_city(actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    events = _events(actions_in_range(actions, start, end), "category", ["city_id"])
    return _counts(events, ["city_id", "category_id"])


def category_top10_by_area(
    actions: DataFrame, cities: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = 10
) -> DataFrame:
    """The ``n`` leading categories of each sales area; actions of unknown cities are dropped."""
    per_city = category_counts_by_city(actions, start, end)
    per_area = (
        per_city.join(cities.select("city_id", "area"), "city_id")
        .groupBy("area", "category_id")
        .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    )
    return top_n_per_group(per_area, ["area"], rank_order(), n).select(
        "area", "category_id", *COUNT_COLUMNS, "rank"
    )


def category_counts_by_gender(
    actions: DataFrame, users: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Clicks, orders and payments per (user gender as stored, category).

    Unknown users and null genders form one null group.
    """
    events = _events(actions_in_range(actions, start, end), "category", ["user_id"])
    per_user = _counts(events, ["user_id", "category_id"])
    return (
        per_user.join(users.select("user_id", "gender"), "user_id", "left")
        .groupBy("gender", "category_id")
        .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    )


def category_product_top10(
    actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END, n: int = 10
) -> DataFrame:
    """For each of the ``n`` top categories, its ``n`` most clicked products."""
    top = _top_categories(actions, start, end, n)
    prod = F.col("click_product_id")
    counts = (
        _clicks(actions, start, end)
        .where(prod.isNotNull() & (prod != -1))
        .join(top, "category_id", "left_semi")
        .groupBy("category_id", F.col("click_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    return top_n_per_group(
        counts, ["category_id"], [F.col("click_count").desc(), F.col("product_id").asc()], n
    ).select("category_id", "product_id", "click_count", "rank")


def user_category_top3(
    actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END, k: int = 3
) -> DataFrame:
    """For each user, the ``k`` categories they clicked most."""
    counts = (
        _clicks(actions, start, end)
        .groupBy("user_id", "category_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    return top_n_per_group(
        counts, ["user_id"], [F.col("click_count").desc(), F.col("category_id").asc()], k
    ).select("user_id", "category_id", "click_count", "rank")


def category_session_reach_approx(
    actions: DataFrame, start=DEFAULT_START, end=DEFAULT_END, rsd: float = 0.01
) -> DataFrame:
    """Exact clicks and estimated distinct non-null sessions per clicked category.

    The estimate is a HyperLogLog++ sketch merged across tasks, so no
    (category, session) pairs are shuffled.
    """
    return _clicks(actions, start, end).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.approx_count_distinct("session_id", rsd).cast("double").alias("session_estimate"),
    )
