"""Product, search and traffic report jobs over the page-action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopbeam.config import run_folder
from shopbeam.functions.timerange import DEFAULT_END, DEFAULT_START
from shopbeam.jobs.categories import table_location
from shopbeam.plans import activity as A
from shopbeam.plans import load as L
from shopbeam.sinks.tables import replace_table
from shopbeam.sources.tables import read_actions, read_products


def product_counts(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return A.product_counts(read_actions(spark, folder), start, end)


def product_top10(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10) -> DataFrame:
    return A.product_top10(read_actions(spark, folder), read_products(spark, folder), start, end, n)


def search_keyword_top10(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END,
                         n: int = 10) -> DataFrame:
    return A.search_keyword_top10(read_actions(spark, folder), start, end, n)


def user_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.user_daily_summary(read_actions(spark, folder))


def hourly_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.hourly_action_counts(read_actions(spark, folder))


def page_daily_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    return A.page_daily_visitors_approx(read_actions(spark, folder))


def session_length_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return A.session_length_quantiles_approx(read_actions(spark, folder))


def visit_action_load(spark: SparkSession, folder: str, table: str = "user_visit_action_typed") -> DataFrame:
    """Load the raw action log into a typed table, replacing its content; quarantine unparsed rows.

    Quarantined rows keep their raw text, under the checkpoint root, so that
    they can be repaired. Returns the stored table.
    """
    actions = read_actions(spark, folder)
    L.quarantined_actions(actions).write.parquet(run_folder(spark, "visit_action_load/quarantine"))
    return replace_table(L.loadable_actions(actions), table, table_location(spark, table))


def user_activity_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return A.user_activity_deciles(read_actions(spark, folder))
