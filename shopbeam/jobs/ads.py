"""Ad-click report and blacklist jobs over the whole click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopbeam.config import run_folder
from shopbeam.plans import ads as A
from shopbeam.plans import blacklist as B
from shopbeam.plans import reach as R
from shopbeam.sinks.tables import write_lines
from shopbeam.sources.clicks import click_lines, reject_clicks, split_clicks
from shopbeam.sources.tables import read_ads_log, read_blacklist_seed


def ads_log_decode(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Decode the click log into a clean clicks table and a quarantine of rejected records.

    Both go under ``out_folder`` (by default a fresh folder under the
    checkpoint root): ``clean`` holds the clicks, ``quarantine`` the rejected
    records with their line and reason. Returns the clean clicks as stored.
    """
    out = out_folder or run_folder(spark, "ads_log_decode")
    log = read_ads_log(spark, folder)
    split_clicks(log).write.mode("overwrite").parquet(f"{out}/clean")
    reject_clicks(log).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean").select(
        "record_id", "broker_time", "event_time", "area", "city", "user_id", "ad_id"
    )


def ad_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return reject_clicks(read_ads_log(spark, folder))


def ad_click_lines_publish(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Re-render valid clicks as messages and write them as text lines to ``out_folder``."""
    lines = click_lines(read_ads_log(spark, folder))
    write_lines(lines, out_folder or run_folder(spark, "ad_click_lines"))
    return lines


def ad_city_daily_counts(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    return A.ad_city_daily_counts(read_ads_log(spark, folder), zone)


def ad_area_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_area_daily_counts(read_ads_log(spark, folder))


def ad_area_top3(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_area_top3(read_ads_log(spark, folder))


def ad_area_top3_json(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_area_top3_json(read_ads_log(spark, folder))


def ad_city_top3(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_city_top3(read_ads_log(spark, folder))


def ad_hourly_area_top3(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_hourly_area_top3(read_ads_log(spark, folder))


def ad_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_bucket_counts(read_ads_log(spark, folder))


def ad_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_sliding_counts(read_ads_log(spark, folder))


def ad_arrival_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_arrival_window_counts(read_ads_log(spark, folder))


def ad_click_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_click_trend(read_ads_log(spark, folder))


def area_daily_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return A.area_daily_clicks(read_ads_log(spark, folder))


def ad_daily_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_daily_reach_approx(read_ads_log(spark, folder))


def ad_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_heavy_hitters_approx(read_ads_log(spark, folder))


def user_ad_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.user_ad_counts(read_ads_log(spark, folder))


def blacklist_users(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    return A.blacklist_users(read_ads_log(spark, folder), threshold)


def blacklist_replay(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    return B.blacklist_replay(read_ads_log(spark, folder), read_blacklist_seed(spark, folder), threshold)


def blacklist_bans(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    return B.blacklist_bans(read_ads_log(spark, folder), read_blacklist_seed(spark, folder), threshold)


def blacklist_filtered_clicks(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    kept = B.blacklist_filtered_clicks(read_ads_log(spark, folder), read_blacklist_seed(spark, folder),
                                       threshold)
    return kept.select("record_id", "user_id", "ad_id", "event_time")


def clean_area_city_ad_daily_counts(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    return B.clean_area_city_ad_daily_counts(read_ads_log(spark, folder), read_blacklist_seed(spark, folder),
                                             threshold)


def seed_blacklist_filter(spark: SparkSession, folder: str) -> DataFrame:
    return B.seed_blacklist_filter(read_ads_log(spark, folder), read_blacklist_seed(spark, folder))


def ad_click_cube(spark: SparkSession, folder: str) -> DataFrame:
    return A.ad_click_cube(read_ads_log(spark, folder))


def ad_range_reach_approx(spark: SparkSession, folder: str, ranges=R.DEFAULT_RANGES) -> DataFrame:
    """Summarizes the click log's users per day and ad in a fresh store, and answers the ranges from it."""
    store = run_folder(spark, "ad_daily_users")
    R.add_days(read_ads_log(spark, folder), store)
    return R.range_reach(spark, store, ranges)
