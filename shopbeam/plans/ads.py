"""Ad-click reports over the decoded click log.

Every report starts from ``decode_clicks`` (malformed messages are set apart
there) and is one aggregation keyed on ad, area, city, day or time bucket,
all with small key spaces, so partial aggregation in every task shrinks the
shuffle to one row per key and task. Rankings keep at most k rows per group
with ``row_number``, ties broken by ad id as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopbeam.functions.clicktime import bucket_start, day_in_zone, floor_ms, floor_ms_col, hour_start
from shopbeam.operators.topk import top_n_per_group
from shopbeam.sources.clicks import decode_clicks

# Clicks, by their number in the log, whose mixes one task of the cube counts.
CUBE_TASK_CLICKS = 1 << 15


def clicks(ads_log: DataFrame) -> DataFrame:
    """Valid clicks with their epoch milliseconds and UTC day."""
    return decode_clicks(ads_log, keep_epoch_ms=True).withColumn("date", day_in_zone())


def _count(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count"))


def _ad_order() -> list[F.Column]:
    return [F.col("click_count").desc(), F.col("ad_id").asc()]


def ad_city_daily_counts(ads_log: DataFrame, zone: str = "UTC") -> DataFrame:
    """Clicks per (day in ``zone``, area, city, ad)."""
    c = decode_clicks(ads_log, keep_epoch_ms=True).withColumn("date", day_in_zone(zone=zone))
    return _count(c, ["date", "area", "city", "ad_id"])


def ad_area_daily_counts(ads_log: DataFrame) -> DataFrame:
    """Clicks per (UTC day, area, ad), summed over cities."""
    return _count(clicks(ads_log), ["date", "area", "ad_id"])


def ad_area_top3(ads_log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads of each day and area, ranked 1..k."""
    return top_n_per_group(ad_area_daily_counts(ads_log), ["date", "area"], _ad_order(), k).select(
        "date", "area", "ad_id", "click_count", "rank"
    )


def ranking_json(ranked: DataFrame, group: list[str]) -> DataFrame:
    """One compact JSON object per group, ad id to click count in rank order.

    ``ranked`` holds at most k rows per group (``ad_id``, ``click_count``,
    ``rank``), so collecting a group's entries is bounded by k.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "ad_id", "click_count")))
    as_map = F.map_from_entries(
        F.transform(entries, lambda e: F.struct(e["ad_id"], e["click_count"]))
    )
    return ranked.groupBy(*group).agg(F.to_json(as_map).alias("top3_json"))


def ad_area_top3_json(ads_log: DataFrame, k: int = 3) -> DataFrame:
    """Each day's and area's top ads as one JSON ranking, such as {"7":12,"31":9,"4":9}."""
    return ranking_json(ad_area_top3(ads_log, k), ["date", "area"])


def ad_bucket_counts(ads_log: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Clicks per ad and epoch-aligned event-time bucket, however late they arrived."""
    c = decode_clicks(ads_log, keep_epoch_ms=True)
    return _count(c.withColumn("bucket_start", bucket_start(bucket_ms=bucket_seconds * 1000)),
                  ["ad_id", "bucket_start"])


def _sliding(c: DataFrame, time_ms: F.Column, length_s: int, slide_s: int) -> DataFrame:
    """Counts per ad in windows ``[s, s + length)`` for every ``s`` a multiple of ``slide``.

    Clicks are first counted per ad and slide-long pane (partial aggregation
    in every task); each pane count is then added to the ``length / slide``
    windows that contain the pane. Only pane counts are multiplied, never
    clicks, and no window is emitted without a click.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    slide_ms, panes = slide_s * 1000, length_s // slide_s
    per_pane = c.groupBy("ad_id", floor_ms_col(time_ms, slide_ms).alias("pane")).agg(
        F.count(F.lit(1)).alias("n")
    )
    spread = per_pane.select(
        "ad_id", "pane", "n", F.explode(F.sequence(F.lit(0), F.lit(panes - 1))).alias("k")
    ).withColumn("start_ms", F.col("pane") - F.col("k") * F.lit(slide_ms))
    return spread.groupBy("ad_id", "start_ms").agg(F.sum("n").alias("click_count")).select(
        "ad_id",
        F.timestamp_millis("start_ms").alias("window_start"),
        F.timestamp_millis(F.col("start_ms") + F.lit(length_s * 1000)).alias("window_end"),
        "click_count",
    )


def ad_sliding_counts(ads_log: DataFrame, length_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Clicks per ad in event-time windows of ``length_s`` seconds sliding by ``slide_s``."""
    c = decode_clicks(ads_log, keep_epoch_ms=True)
    return _sliding(c, F.col("epoch_ms"), length_s, slide_s)


def ad_arrival_window_counts(ads_log: DataFrame, length_s: int = 60, slide_s: int = 10) -> DataFrame:
    """Clicks per ad in sliding windows placed by arrival (broker) time."""
    c = decode_clicks(ads_log)
    return _sliding(c, F.unix_millis("broker_time"), length_s, slide_s)


def ad_click_trend(
    ads_log: DataFrame,
    bucket_seconds: int = 10,
    window_seconds: int = 60,
    k: int = 6,
    end_ms: int | None = None,
) -> DataFrame:
    """Each ad's counts in the latest ``k`` non-empty buckets of the window ``[E - L, E)``.

    ``E`` defaults to the end of the bucket holding the latest click time; it
    is computed as a scalar subquery, so the plan stays one job.
    """
    b_ms, l_ms = bucket_seconds * 1000, window_seconds * 1000
    c = decode_clicks(ads_log, keep_epoch_ms=True)
    if end_ms is None:
        end = c.agg(F.max(floor_ms("epoch_ms", b_ms)) + F.lit(b_ms)).scalar()
    else:
        end = F.lit(int(end_ms))
    recent = c.where((F.col("epoch_ms") >= end - F.lit(l_ms)) & (F.col("epoch_ms") < end))
    counts = _count(recent.withColumn("bucket_start", bucket_start(bucket_ms=b_ms)),
                    ["ad_id", "bucket_start"])
    return top_n_per_group(counts, ["ad_id"], [F.col("bucket_start").desc()], k).select(
        "ad_id", "bucket_start", "click_count"
    )


def ad_hourly_area_top3(ads_log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads of each UTC hour and area."""
    c = decode_clicks(ads_log, keep_epoch_ms=True).withColumn("hour_start", hour_start())
    counts = _count(c, ["hour_start", "area", "ad_id"])
    return top_n_per_group(counts, ["hour_start", "area"], _ad_order(), k).select(
        "hour_start", "area", "ad_id", "click_count", "rank"
    )


def ad_city_top3(ads_log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads of each day and city."""
    counts = _count(clicks(ads_log), ["date", "area", "city", "ad_id"])
    return top_n_per_group(counts, ["date", "area", "city"], _ad_order(), k).select(
        "date", "area", "city", "ad_id", "click_count", "rank"
    )


def area_daily_clicks(ads_log: DataFrame) -> DataFrame:
    """Per day and area: clicks and exact numbers of distinct users and ads."""
    return clicks(ads_log).groupBy("date", "area").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.countDistinct("ad_id").alias("ad_count"),
    )


def ad_daily_reach_approx(ads_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, area and ad: exact clicks and estimated distinct users (HyperLogLog++)."""
    return clicks(ads_log).groupBy("date", "area", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("user_estimate"),
    )


def ad_heavy_hitters_approx(ads_log: DataFrame, share: float = 0.01) -> DataFrame:
    """Each day's ads drawing at least ``share`` of the day's clicks, with their click counts.

    Counts per (day, ad) are exact: the partial aggregate in every task
    already reduces the clicks to one row per ad and day, so the shuffle
    grows with the number of ads, not clicks, and no sketch is needed. The
    day total comes from a window over those aggregated rows.
    """
    per_ad = _count(clicks(ads_log), ["date", "ad_id"])
    day_total = F.sum("click_count").over(Window.partitionBy("date"))
    return (
        per_ad.withColumn("day_total", day_total)
        .where(F.col("click_count") >= F.lit(share) * F.col("day_total"))
        .select("date", "ad_id", F.col("click_count").cast("double").alias("est_clicks"))
    )


def user_ad_counts(ads_log: DataFrame) -> DataFrame:
    """Every user's clicks on every ad, unfiltered."""
    return _count(decode_clicks(ads_log), ["user_id", "ad_id"])


def blacklist_users(ads_log: DataFrame, threshold: int = 100) -> DataFrame:
    """Users with at least ``threshold`` clicks on some single ad, and their largest count."""
    return (
        user_ad_counts(ads_log)
        .where(F.col("click_count") >= threshold)
        .groupBy("user_id")
        .agg(F.max("click_count").alias("max_click_count"))
    )


def ad_click_cube(ads_log: DataFrame) -> DataFrame:
    """Clicks and distinct users for every mix of day, area, city and ad; null stands for all values of a column.

    Clicks are first counted per user and full key, in one scan. These counts
    are dealt out by user, so a task finds all mixes of its users by itself,
    and no user list is ever held. There are as many tasks as keep each one's
    share, and so its memory, the same for logs of any length.
    """
    keys = ["date", "area", "city", "ad_id"]
    base = clicks(ads_log).groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("clicks"))
    types = {field.name: field.dataType for field in base.schema}
    mixes = [
        F.struct(F.lit(mask).alias("mix"), *[
            (F.lit(None).cast(types[k]) if mask >> i & 1 else F.col(k)).alias(k) for i, k in enumerate(keys)
        ])
        for mask in range(2 ** len(keys))
    ]
    per_user = (
        base.repartition(ads_log.count() // CUBE_TASK_CLICKS + 1, "user_id")
        .select("user_id", "clicks", F.inline(F.array(*mixes)))
        .groupBy("mix", *keys, "user_id")
        .agg(F.sum("clicks").alias("clicks"))
    )
    return per_user.groupBy("mix", *keys).agg(
        F.sum("clicks").alias("click_count"), F.count(F.lit(1)).alias("user_count")
    ).drop("mix")
