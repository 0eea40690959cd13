"""Streaming click jobs: running totals, rankings, buckets and windows.

Each job decodes the raw click stream (rejected records go to their own
quarantine sink), keeps its running state in Spark's state store (checkpointed
with the source offsets) and, after every micro-batch, writes the keys that
changed into an idempotent key-value store (``sinks.kvstore``). A retried
micro-batch rewrites its own rows; a restarted query resumes from its
checkpoint with the same totals.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopbeam.functions.clicktime import bucket_start, day_in_zone, micro_batch
from shopbeam.operators.topk import top_n_per_group
from shopbeam.plans.ads import ranking_json
from shopbeam.sinks.kvstore import ParquetKeyValueStore
from shopbeam.sources.clicks import reject_clicks, split_clicks
from shopbeam.streaming.runner import start

DAY_KEYS = ["date", "area", "city", "ad_id"]


@dataclass
class StreamRun:
    """Where one streaming job keeps its checkpoints, stores and quarantine."""

    folder: str

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def store(self, name: str, keys) -> ParquetKeyValueStore:
        return ParquetKeyValueStore(f"{self.folder}/stores/{name}", keys)

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine"


def decoded(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid clicks of a raw stream with epoch milliseconds, day and micro-batch number."""
    return split_clicks(raw).withColumn("date", day_in_zone(zone=zone)).withColumn(
        "batch_no", micro_batch("broker_time")
    )


def start_quarantine(raw: DataFrame, run: StreamRun, trigger: str | None = None) -> StreamingQuery:
    """Append rejected records (record_id, line, reason) to the run's quarantine folder."""
    return start(reject_clicks(raw), run.checkpoint("quarantine"), mode="append", trigger=trigger,
                 path=run.quarantine)


def start_daily_totals(raw: DataFrame, run: StreamRun, zone: str = "UTC",
                       trigger: str | None = None) -> StreamingQuery:
    """Running clicks per (day, area, city, ad); changed keys upserted as absolute totals."""
    store = run.store("daily_totals", DAY_KEYS)
    counts = decoded(raw, zone).groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("click_count"))
    return start(counts, run.checkpoint("daily_totals"), "update", store.write_batch, trigger)


def daily_totals(spark: SparkSession, run: StreamRun) -> DataFrame:
    return run.store("daily_totals", DAY_KEYS).latest(spark)


def start_increment_totals(raw: DataFrame, run: StreamRun, trigger: str | None = None) -> StreamingQuery:
    """Counts per 5-second batch of arrival and (day, area, city, ad), stored as that batch's increments.

    Each micro-batch is counted on its own (no state), so the only state is
    the store: a retried batch replaces its increments, never adds twice.
    """
    store = run.store("increments", DAY_KEYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("batch_no", *DAY_KEYS).agg(F.count(F.lit(1)).alias("click_count"))
        store.write_batch(counts, batch_id)

    return start(decoded(raw), run.checkpoint("increments"), "append", write, trigger)


def increment_totals(spark: SparkSession, run: StreamRun) -> DataFrame:
    return run.store("increments", DAY_KEYS).summed(spark, "click_count")


def partial_counts(keys: list[str]):
    """Counts the rows of each Arrow batch per ``keys``, so that few rows are shuffled for a hot key."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.Table.from_batches([batch]).group_by(keys).aggregate([([], "count_all")])
            yield from counts.rename_columns([*keys, "clicks"]).to_batches()

    return count


def _running_totals(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds a city's clicks of one day to its ads' totals, one arrival batch after the other."""
    totals = json.loads(state.get[0]) if state.exists else {}
    counts = pd.concat(list(chunks)).groupby(["batch_no", "ad_id"])["clicks"].sum()
    rows = []
    for (batch_no, ad_id), n in counts.items():
        totals[ad_id] = totals.get(ad_id, 0) + int(n)
        rows.append((batch_no, *key, ad_id, totals[ad_id]))
    state.update((json.dumps(totals),))
    yield pd.DataFrame(rows, columns=["batch_no", *DAY_KEYS, "click_count"])


def start_count_changes(raw: DataFrame, run: StreamRun, trigger: str | None = None) -> StreamingQuery:
    """The running total of every (day, area, city, ad) key after each 5-second batch of arrival that changed it.

    A Spark micro-batch may hold several arrival batches; each gets its own
    rows. Totals are kept per day and city, so the state that a micro-batch
    reads does not grow with history.
    """
    store = run.store("changes", ["batch_no", *DAY_KEYS])
    keys = ["batch_no", *DAY_KEYS]
    counted = decoded(raw).select(*keys).mapInArrow(
        partial_counts(keys), "batch_no long, date date, area string, city string, ad_id string, clicks long"
    )
    totals = counted.groupBy("date", "area", "city").applyInPandasWithState(
        _running_totals, "batch_no long, date date, area string, city string, ad_id string, click_count long",
        "totals string", "update", GroupStateTimeout.NoTimeout,
    )
    return start(totals, run.checkpoint("changes"), "update", store.write_batch, trigger)


def count_changes(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Rows (batch_no, key) for every arrival batch that changed a key, with its running total."""
    return run.store("changes", ["batch_no", *DAY_KEYS]).latest(spark)


def start_area_top3(raw: DataFrame, run: StreamRun, k: int = 3,
                    trigger: str | None = None) -> StreamingQuery:
    """Running clicks per (day, area, ad); after each batch the touched (day, area) rankings are rebuilt.

    Spark's state holds the totals and hands on those that changed. Totals
    only grow, so an ad enters a ranking only when its own total changed:
    the last leaders and the changed totals give the same ranking as all
    history. Leaders are at most ``k`` rows per day and area.
    """
    leaders = run.store("area_leaders", ["date", "area", "ad_id"])
    rankings = run.store("area_top3", ["date", "area"])
    group = ["date", "area"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = leaders.batch(batch.sparkSession, batch_id - 1, batch.schema)
        totals = batch.unionByName(before).groupBy(*group, "ad_id").agg(F.max("click_count").alias("click_count"))
        ranked = top_n_per_group(totals, group, [F.col("click_count").desc(), F.col("ad_id").asc()], k).persist()
        leaders.write_batch(ranked.select(*batch.columns), batch_id)
        touched = batch.select(*group).distinct()
        rankings.write_batch(ranking_json(ranked.join(touched, group, "left_semi"), group), batch_id)
        ranked.unpersist()
        batch.unpersist()

    counts = decoded(raw).groupBy("date", "area", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    return start(counts, run.checkpoint("area_top3"), "update", write, trigger)


def area_top3(spark: SparkSession, run: StreamRun) -> DataFrame:
    return run.store("area_top3", ["date", "area"]).latest(spark)


def start_bucket_counts(raw: DataFrame, run: StreamRun, bucket_seconds: int = 10,
                        watermark: str | None = None, trigger: str | None = None,
                        name: str = "buckets") -> StreamingQuery:
    """Running clicks per (ad, event-time bucket); changed buckets upserted.

    Without a watermark every bucket stays open forever, so late clicks of
    any age count. With ``watermark`` (for example ``"10 minutes"``) Spark
    drops the state of buckets that end before it and ignores later clicks
    for them.
    """
    store = run.store(name, ["ad_id", "bucket_start"])
    clicks = decoded(raw)
    if watermark:
        clicks = clicks.withWatermark("event_time", watermark)
        w = F.window("event_time", f"{bucket_seconds} seconds")
        counts = clicks.groupBy("ad_id", w.alias("w")).agg(F.count(F.lit(1)).alias("click_count")).select(
            "ad_id", F.col("w.start").alias("bucket_start"), "click_count"
        )
    else:
        counts = clicks.groupBy("ad_id", bucket_start(bucket_ms=bucket_seconds * 1000).alias("bucket_start")).agg(
            F.count(F.lit(1)).alias("click_count")
        )
    return start(counts, run.checkpoint(name), "update", store.write_batch, trigger)


def bucket_counts(spark: SparkSession, run: StreamRun, name: str = "buckets") -> DataFrame:
    return run.store(name, ["ad_id", "bucket_start"]).latest(spark)


def start_sliding_counts(raw: DataFrame, run: StreamRun, length: str = "60 seconds",
                         slide: str = "10 seconds", trigger: str | None = None) -> StreamingQuery:
    """Running clicks per (ad, sliding event-time window); changed windows upserted."""
    store = run.store("sliding", ["ad_id", "window_start"])
    w = F.window("event_time", length, slide)
    counts = decoded(raw).groupBy("ad_id", w.alias("w")).agg(F.count(F.lit(1)).alias("click_count")).select(
        "ad_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "click_count"
    )
    return start(counts, run.checkpoint("sliding"), "update", store.write_batch, trigger)


def sliding_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    return run.store("sliding", ["ad_id", "window_start"]).latest(spark)


def start_click_trend(raw: DataFrame, run: StreamRun, bucket_seconds: int = 10, window_seconds: int = 60,
                      k: int = 6, trigger: str | None = None) -> StreamingQuery:
    """Running clicks per (ad, 10-second bucket); after each batch every ad's latest series is published.

    The series of an ad holds its non-empty buckets inside ``[E - L, E)``,
    where ``E`` ends the bucket of the latest click seen so far, at most
    ``k`` of them, as one array per ad; an ad that has none left gets an empty array.
    The window only moves on, so its buckets are those of the last window and
    the changed ones.
    """
    recent_buckets = run.store("trend_buckets", ["ad_id", "bucket_start"])
    series = run.store("trend_series", ["ad_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        before = recent_buckets.batch(batch.sparkSession, batch_id - 1, batch.schema)
        totals = batch.unionByName(before).groupBy("ad_id", "bucket_start").agg(F.max("click_count").alias("click_count"))
        totals = totals.persist()
        recent = _trend(totals, bucket_seconds, window_seconds, k)
        recent_buckets.write_batch(recent, batch_id)
        recent = recent.withColumn("point", F.struct("bucket_start", "click_count"))
        # collect_list leaves out the nulls of ads without a recent bucket.
        per_ad = totals.select("ad_id").distinct().join(recent, "ad_id", "left").groupBy("ad_id").agg(
            F.array_sort(F.collect_list("point")).alias("series")
        )
        series.write_batch(per_ad, batch_id)
        totals.unpersist()

    counts = decoded(raw).groupBy(
        "ad_id", bucket_start(bucket_ms=bucket_seconds * 1000).alias("bucket_start")
    ).agg(F.count(F.lit(1)).alias("click_count"))
    return start(counts, run.checkpoint("trend"), "update", write, trigger)


def _trend(bucket_totals: DataFrame, bucket_seconds: int, window_seconds: int, k: int) -> DataFrame:
    end = bucket_totals.agg(F.max("bucket_start")).scalar() + F.expr(f"INTERVAL {bucket_seconds} SECONDS")
    start_ = end - F.expr(f"INTERVAL {window_seconds} SECONDS")
    recent = bucket_totals.where((F.col("bucket_start") >= start_) & (F.col("bucket_start") < end))
    return top_n_per_group(recent, ["ad_id"], [F.col("bucket_start").desc()], k).select(
        "ad_id", "bucket_start", "click_count"
    )


def click_trend(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The final trend: one row per (ad, bucket) of the latest published window."""
    return run.store("trend_buckets", ["ad_id", "bucket_start"]).last_batch(spark)
