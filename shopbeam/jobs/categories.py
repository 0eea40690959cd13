"""Category, product and user rankings over the page-action log, as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopbeam.config import checkpoint_root
from shopbeam.functions.timerange import DEFAULT_END, DEFAULT_START, Condition
from shopbeam.plans import categories as C
from shopbeam.sinks.tables import append_table
from shopbeam.sources.tables import read_actions, read_cities, read_users


def table_location(spark: SparkSession, table: str) -> str:
    """Where a job's result table lives: under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tables/{table}"


def actions_in_range(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return C.actions_in_range(read_actions(spark, folder), start, end)


def action_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return C.action_kinds(read_actions(spark, folder))


def category_events(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return C.category_events(read_actions(spark, folder), start, end)


def category_counts(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return C.category_counts(read_actions(spark, folder), start, end)


def category_top10(
    spark: SparkSession,
    folder: str,
    condition: str | None = None,
    n: int = 10,
    task_id: str | None = None,
    table: str = "category_top10",
) -> DataFrame:
    """Rank the top categories for the run's condition and append them to ``table``.

    ``condition`` is the run's JSON condition object (``startDate``,
    ``endDate``); returns the rows stored under this run's task id.
    """
    cond = Condition.from_json(condition) if condition else Condition()
    task_id = task_id or C.new_task_id()
    ranking = C.category_top10(read_actions(spark, folder), cond.start, cond.end, n, task_id)
    return append_table(ranking, table, "task_id", task_id, table_location(spark, table))


def top_category_clicks(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    return C.top_category_clicks(read_actions(spark, folder), start, end, n)


def category_session_counts(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return C.category_session_counts(read_actions(spark, folder), start, end)


def category_session_top10(
    spark: SparkSession,
    folder: str,
    condition: str | None = None,
    n: int = 10,
    task_id: str | None = None,
    table: str = "category_top10_session_count",
) -> DataFrame:
    """Top sessions of each top category for the run's condition, appended to ``table``."""
    cond = Condition.from_json(condition) if condition else Condition()
    task_id = task_id or C.new_task_id()
    ranking = C.category_session_top10(read_actions(spark, folder), cond.start, cond.end, n, task_id)
    return append_table(ranking, table, "task_id", task_id, table_location(spark, table))


def category_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return C.category_daily_counts(read_actions(spark, folder))


def category_top10_by_day(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return C.category_top10_by_day(read_actions(spark, folder), n)


def category_top10_by_area(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    return C.category_top10_by_area(read_actions(spark, folder), read_cities(spark, folder), start, end, n)


def category_counts_by_gender(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return C.category_counts_by_gender(read_actions(spark, folder), read_users(spark, folder), start, end)


def category_product_top10(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    return C.category_product_top10(read_actions(spark, folder), start, end, n)


def user_category_top3(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 3) -> DataFrame:
    return C.user_category_top3(read_actions(spark, folder), start, end, k)


def category_session_reach_approx(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return C.category_session_reach_approx(read_actions(spark, folder), start, end)
