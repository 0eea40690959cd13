"""Jobs on shopping behaviour: product pairs, funnels, retention, recommendations and ad attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopbeam.functions.timerange import DEFAULT_END, DEFAULT_START
from shopbeam.plans import baskets as B
from shopbeam.sources.tables import read_actions, read_ads_log


def products_ordered_together(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return B.products_ordered_together(read_actions(spark, folder), n)


def category_purchase_funnel(spark: SparkSession, folder: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return B.category_purchase_funnel(read_actions(spark, folder), start, end)


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    return B.user_retention(read_actions(spark, folder))


def user_product_recommendations(spark: SparkSession, folder: str, neighbours: int = 20, n: int = 10) -> DataFrame:
    return B.user_product_recommendations(read_actions(spark, folder), neighbours, n)


def ad_order_attribution(spark: SparkSession, folder: str, zone: str = "UTC", hours: int = 24) -> DataFrame:
    return B.ad_order_attribution(read_ads_log(spark, folder), read_actions(spark, folder), zone, hours)
