"""Streaming jobs run over a folder of tables: the table is read as a file
stream, processed to its end, and the final stored result returned.

A job keeps its checkpoints and stores in ``run_path``. Given the folder of an
earlier run, it goes on from there and reads only what is new; without one, it
starts in a fresh folder.

In production the same ``start_*`` functions run on the Kafka topic with a
5-second trigger; see ``shopbeam.sources.streams.kafka_ads_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopbeam.config import run_folder
from shopbeam.sources.streams import read_actions_stream, read_ads_log_stream, read_blacklist_edits_stream
from shopbeam.sources.tables import read_blacklist_seed
from shopbeam.streaming import attribution as SA
from shopbeam.streaming import billing as SU
from shopbeam.streaming import blacklist as SB
from shopbeam.streaming import bursts as SBU
from shopbeam.streaming import categories as SC
from shopbeam.streaming import clicks as S
from shopbeam.streaming import visits as SV
from shopbeam.streaming.runner import run_to_end


def _run(spark: SparkSession, name: str, run_path: str | None) -> S.StreamRun:
    return S.StreamRun(run_path or run_folder(spark, name))


def _clicks_with_quarantine(spark, folder, run, starter, **kw):
    raw = read_ads_log_stream(spark, folder)
    q = S.start_quarantine(raw, run)
    main = starter(raw, run, **kw)
    run_to_end(main)
    run_to_end(q)


def area_city_ad_daily_stream(spark: SparkSession, folder: str, zone: str = "UTC", run_path: str | None = None) -> DataFrame:
    run = _run(spark, "area_city_ad_daily_stream", run_path)
    _clicks_with_quarantine(spark, folder, run, S.start_daily_totals, zone=zone)
    return S.daily_totals(spark, run)


def area_city_ad_increment_totals(spark: SparkSession, folder: str, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "area_city_ad_increment_totals", run_path)
    run_to_end(S.start_increment_totals(read_ads_log_stream(spark, folder), run))
    return S.increment_totals(spark, run)


def area_city_ad_count_changes(spark: SparkSession, folder: str, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "area_city_ad_count_changes", run_path)
    run_to_end(S.start_count_changes(read_ads_log_stream(spark, folder), run))
    return S.count_changes(spark, run)


def area_top3_ads_stream(spark: SparkSession, folder: str, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "area_top3_ads_stream", run_path)
    _clicks_with_quarantine(spark, folder, run, S.start_area_top3)
    return S.area_top3(spark, run)


def ad_bucket_counts_stream(spark: SparkSession, folder: str, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "ad_bucket_counts_stream", run_path)
    run_to_end(S.start_bucket_counts(read_ads_log_stream(spark, folder), run))
    return S.bucket_counts(spark, run)


def ad_bucket_counts_watermarked(spark: SparkSession, folder: str, lateness: str = "10 minutes", run_path: str | None = None) -> DataFrame:
    run = _run(spark, "ad_bucket_counts_watermarked", run_path)
    run_to_end(S.start_bucket_counts(read_ads_log_stream(spark, folder), run, watermark=lateness))
    return S.bucket_counts(spark, run)


def ad_sliding_counts_stream(spark: SparkSession, folder: str, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "ad_sliding_counts_stream", run_path)
    run_to_end(S.start_sliding_counts(read_ads_log_stream(spark, folder), run))
    return S.sliding_counts(spark, run)


def ad_click_trend_stream(spark: SparkSession, folder: str, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "ad_click_trend_stream", run_path)
    _clicks_with_quarantine(spark, folder, run, S.start_click_trend)
    return S.click_trend(spark, run)


def ad_blacklist_stream(spark: SparkSession, folder: str, threshold: int = 100, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "ad_blacklist_stream", run_path)
    raw = read_ads_log_stream(spark, folder)
    q = S.start_quarantine(raw, run)
    run_to_end(SB.start_blacklist(raw, read_blacklist_seed(spark, folder), run, threshold))
    run_to_end(q)
    return SB.blacklist_counters(spark, run)


def blacklist_live_edits(spark: SparkSession, folder: str, threshold: int = 100, run_path: str | None = None) -> DataFrame:
    """The blacklist stream with the bans that operators add by hand while it runs."""
    run = _run(spark, "blacklist_live_edits", run_path)
    raw, edits = read_ads_log_stream(spark, folder), read_blacklist_edits_stream(spark, folder)
    run_to_end(SB.start_blacklist(raw, read_blacklist_seed(spark, folder), run, threshold, edits=edits))
    return SB.blacklist_counters(spark, run)


def category_top10_stream(spark: SparkSession, folder: str, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "category_top10_stream", run_path)
    run_to_end(SC.start_category_top10(read_actions_stream(spark, folder), run))
    return SC.category_top10(spark, run)


def ad_unique_clicks_stream(spark: SparkSession, folder: str, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "ad_unique_clicks_stream", run_path)
    run_to_end(SU.start_unique_clicks(read_ads_log_stream(spark, folder), run))
    return SU.unique_clicks(spark, run)


def ad_order_attribution_stream(spark: SparkSession, folder: str, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "ad_order_attribution_stream", run_path)
    run_to_end(SA.start_attribution(read_ads_log_stream(spark, folder), read_actions_stream(spark, folder), run))
    return SA.order_credits(spark, run)


def user_visits_stream(spark: SparkSession, folder: str, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "user_visits_stream", run_path)
    run_to_end(SV.start_visits(read_actions_stream(spark, folder), run))
    return SV.visits(spark, run)


def ad_click_bursts_stream(spark: SparkSession, folder: str, run_path: str | None = None) -> DataFrame:
    run = _run(spark, "ad_click_bursts_stream", run_path)
    run_to_end(SBU.start_bursts(read_ads_log_stream(spark, folder), run))
    return SBU.bursts(spark, run)
