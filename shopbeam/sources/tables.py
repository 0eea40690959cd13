"""The shop's tables, with their declared schemas, and how to read them.

Tables are read by name from a folder holding ``<name>.parquet`` files or
folders. Reading with the declared schema (never inferring it) keeps column
types stable across files and lets Spark prune columns and push filters
into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_VISIT_ACTION = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

ADS_LOG = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("gender", T.StringType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

CITY_INFO = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

BLACKLIST_SEED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

BLACKLIST_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "user_visit_action": USER_VISIT_ACTION,
    "ads_log": ADS_LOG,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "blacklist_seed": BLACKLIST_SEED,
    "blacklist_edits": BLACKLIST_EDITS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_visit_action")


def read_ads_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ads_log")


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_info")


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_info")


def read_cities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_info")


def read_blacklist_seed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "blacklist_seed")
