"""The self-updating click-fraud blacklist, computed over the whole click log.

The stream processes micro-batch ``b`` (records with
``floor(unix seconds of broker_time / 5) = b``) in increasing order. Seed
users are banned from the start. In each batch, clicks of users banned
before it are dropped and every other click adds 1 to its (user, ad)
counter; after the batch, a user with any counter at or above the threshold
is banned for all later batches. The banning batch counts in full.

No batch-by-batch loop is needed: a user is never banned before their own
counters reach the threshold, so until then all their clicks count. Their
ban batch is therefore the first batch at which the running count of any of
their (user, ad) pairs over *unfiltered* clicks reaches the threshold, and a
click survives when its batch is at or before that. Running counts are taken
over clicks pre-aggregated per (user, ad, batch), so a bot user's millions of
clicks reduce to one row per ad and batch before any window sees them, and only
for users whose total on some ad reaches the threshold; nobody else can be banned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopbeam.functions.clicktime import day_in_zone, micro_batch
from shopbeam.sinks.staging import staged
from shopbeam.sources.clicks import decode_clicks


def batched_clicks(ads_log: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Valid clicks with their micro-batch number ``batch_no``."""
    return decode_clicks(ads_log, keep_epoch_ms=True).withColumn(
        "batch_no", micro_batch("broker_time", batch_seconds)
    )


def _seed_users(seed: DataFrame) -> DataFrame:
    return seed.select("user_id").distinct()


def unseeded_clicks(ads_log: DataFrame, seed: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Valid clicks of users not on the seed list, with their batch number."""
    return batched_clicks(ads_log, batch_seconds).join(_seed_users(seed), "user_id", "left_anti")


def _slot_counts(ads_log: DataFrame, seed: DataFrame, batch_seconds: int) -> DataFrame:
    """Clicks per (user, ad, batch) of users not on the seed list, stored: all else follows from these."""
    clicks = unseeded_clicks(ads_log, seed, batch_seconds)
    counts = clicks.groupBy("user_id", "ad_id", "batch_no").agg(F.count(F.lit(1)).alias("clicks"))
    return staged(counts, "slot-counts")


def _suspects(totals: DataFrame, threshold: int) -> DataFrame:
    """Users with an ad at or above the threshold: these, and no others, end up banned."""
    return totals.where(F.col("click_count") >= threshold).select("user_id").distinct()


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_id", "ad_id").agg(F.sum("clicks").alias("click_count"))


def ban_counters(counts: DataFrame, threshold: int = 100) -> DataFrame:
    """Per (user, ad, batch) of the users who get banned: clicks, and the user's ban batch."""
    # One shuffle on the user serves both windows below.
    per_batch = counts.join(_suspects(_totals(counts), threshold), "user_id", "left_semi").repartition("user_id")
    running = F.sum("clicks").over(
        Window.partitionBy("user_id", "ad_id").orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_running = per_batch.withColumn("running", running)
    ban_batch = F.min(F.when(F.col("running") >= threshold, F.col("batch_no"))).over(
        Window.partitionBy("user_id")
    )
    return with_running.withColumn("ban_batch", ban_batch)


def blacklist_replay(ads_log: DataFrame, seed: DataFrame, threshold: int = 100,
                     batch_seconds: int = 5) -> DataFrame:
    """Final per (user, ad) counters of the blacklist stream, and whether the user ends banned."""
    counts = _slot_counts(ads_log, seed, batch_seconds)
    totals = _totals(counts)
    never_banned = totals.join(_suspects(totals, threshold), "user_id", "left_anti")
    banned = _totals(ban_counters(counts, threshold).where(F.col("batch_no") <= F.col("ban_batch")))
    return never_banned.withColumn("banned", F.lit(False)).unionByName(banned.withColumn("banned", F.lit(True)))


def threshold_bans(ads_log: DataFrame, seed: DataFrame, threshold: int = 100,
                   batch_seconds: int = 5) -> DataFrame:
    """Users banned by the threshold: user_id, ban_batch."""
    return (
        ban_counters(_slot_counts(ads_log, seed, batch_seconds), threshold)
        .groupBy("user_id")
        .agg(F.min("ban_batch").alias("ban_batch"))
    )


def blacklist_bans(ads_log: DataFrame, seed: DataFrame, threshold: int = 100,
                   batch_seconds: int = 5) -> DataFrame:
    """Every banned user: seed users (source 'seed', no batch) and threshold bans."""
    seeds = seed.select(
        "user_id", F.lit("seed").alias("source"), F.lit(None).cast("bigint").alias("ban_batch")
    ).distinct()
    found = threshold_bans(ads_log, seed, threshold, batch_seconds).select(
        "user_id", F.lit("threshold").alias("source"), "ban_batch"
    )
    return seeds.unionByName(found)


def blacklist_filtered_clicks(ads_log: DataFrame, seed: DataFrame, threshold: int = 100,
                              batch_seconds: int = 5) -> DataFrame:
    """The clicks that survive the blacklist: record_id, user_id, ad_id, event_time (plus area, city, day).

    The per-user ban table is joined to the clicks. Adaptive execution
    broadcasts it when its measured size is small, and otherwise splits the
    partitions of heavy users in the shuffled join.
    """
    bans = threshold_bans(ads_log, seed, threshold, batch_seconds)
    kept = (
        unseeded_clicks(ads_log, seed, batch_seconds)
        .join(bans, "user_id", "left")
        .where(F.col("ban_batch").isNull() | (F.col("batch_no") <= F.col("ban_batch")))
    )
    return kept.select("record_id", "user_id", "ad_id", "event_time", "area", "city", "epoch_ms")


def clean_area_city_ad_daily_counts(ads_log: DataFrame, seed: DataFrame, threshold: int = 100,
                                    batch_seconds: int = 5) -> DataFrame:
    """Daily clicks per area, city and ad over the clicks that survive the blacklist."""
    kept = blacklist_filtered_clicks(ads_log, seed, threshold, batch_seconds)
    return (
        kept.withColumn("date", day_in_zone())
        .groupBy("date", "area", "city", "ad_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def seed_blacklist_filter(ads_log: DataFrame, seed: DataFrame) -> DataFrame:
    """Valid clicks of users not on the fixed seed list; no new bans are made."""
    return (
        decode_clicks(ads_log)
        .join(_seed_users(seed), "user_id", "left_anti")
        .select("record_id", "user_id", "ad_id", "event_time")
    )
