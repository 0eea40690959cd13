"""Streaming jobs equal their batch counterparts, replay in many micro-batches,
and resume from checkpoints without counting twice."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from shopbeam.jobs import ads as JA
from shopbeam.jobs import categories as JC
from shopbeam.jobs import streams as JS
from shopbeam.sources.streams import read_ads_log_stream
from shopbeam.sources.tables import ADS_LOG, BLACKLIST_SEED
from shopbeam.streaming import blacklist as SB
from shopbeam.streaming import clicks as S
from shopbeam.streaming.runner import run_to_end
from tests.compare import spark_rows

PAIRS = [
    (JS.area_city_ad_daily_stream, JA.ad_city_daily_counts),
    (JS.area_city_ad_increment_totals, JA.ad_city_daily_counts),
    (JS.area_top3_ads_stream, JA.ad_area_top3_json),
    (JS.ad_bucket_counts_stream, JA.ad_bucket_counts),
    (JS.ad_sliding_counts_stream, JA.ad_sliding_counts),
    (JS.ad_click_trend_stream, JA.ad_click_trend),
    (JS.ad_blacklist_stream, JA.blacklist_replay),
    (JS.category_top10_stream, JC.category_counts),
]


def _same(a, b, cols):
    assert sorted(spark_rows(a, cols)) == sorted(spark_rows(b, cols))


@pytest.mark.parametrize("stream_job,batch_job", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_stream_equals_batch(spark, sf001, stream_job, batch_job):
    got = stream_job(spark, sf001)
    want = batch_job(spark, sf001)
    if stream_job is JS.category_top10_stream:
        want = want.orderBy(F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"),
                            "category_id").limit(10)
    _same(got, want, got.columns)


def test_count_changes_last_row_is_total(spark, sf001):
    changes = JS.area_city_ad_count_changes(spark, sf001)
    keys = ["date", "area", "city", "ad_id"]
    last = changes.groupBy(*keys).agg(F.max_by("click_count", "batch_no").alias("click_count"))
    _same(last, JA.ad_city_daily_counts(spark, sf001), keys + ["click_count"])


def test_watermarked_buckets_within_bounds(spark, sf001):
    got = {(r.ad_id, r.bucket_start): r.click_count
           for r in JS.ad_bucket_counts_watermarked(spark, sf001).collect()}
    full = {(r.ad_id, r.bucket_start): r.click_count for r in JA.ad_bucket_counts(spark, sf001).collect()}
    assert set(got) <= set(full)
    assert all(0 < n <= full[k] for k, n in got.items())
    assert sum(got.values()) > 0.9 * sum(full.values())


def _t(seconds):
    return dt.datetime(2026, 3, 4, 12, 0, 0) + dt.timedelta(seconds=seconds)


def _write_batches(spark, folder, batches, first=0):
    """Each batch is one parquet file of ads_log rows; files are made up for this test."""
    for i, rows in enumerate(batches, start=first):
        df = spark.createDataFrame(rows, ADS_LOG).coalesce(1)
        df.write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")


def _line(sec, area, city, user, ad):
    ms = int((_t(sec) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    return f"{ms} {area} {city} {user} {ad}"


def test_blacklist_replay_in_micro_batches_and_restart(spark, tmp_path):
    # Made-up clicks: user 1 reaches 3 clicks on ad 1 in arrival slot 1, so
    # their later clicks are dropped; user 9 is on the seed list.
    rows = [
        [(1, 0, _t(0), _line(0, "north", "alpha", 1, 1)), (2, 0, _t(1), _line(1, "north", "alpha", 1, 1)),
         (3, 0, _t(2), _line(2, "north", "beta", 2, 2)), (4, 0, _t(3), None)],
        [(5, 0, _t(6), _line(6, "north", "beta", 1, 1)), (6, 0, _t(7), _line(7, "north", "alpha", 1, 2)),
         (7, 0, _t(8), _line(8, "north", "beta", 2, 2)), (8, 0, _t(9), _line(9, "x", "y", 9, 1))],
        [(9, 0, _t(11), _line(11, "north", "alpha", 1, 2)), (10, 0, _t(12), _line(12, "north", "beta", 3, 4))],
    ]
    src = str(tmp_path / "src")
    os.makedirs(src)
    seed = spark.createDataFrame([("9", _t(-100))], BLACKLIST_SEED)
    run = S.StreamRun(str(tmp_path / f"run-{uuid.uuid4().hex}"))

    _write_batches(spark, src, rows[:2])
    stream = read_ads_log_stream(spark, f"{src}/part-*/*.parquet", table=False, max_files_per_trigger=1)
    run_to_end(SB.start_blacklist(stream, seed, run, threshold=3))
    # Restart from the checkpoint with one more file.
    spark.createDataFrame(rows[2], ADS_LOG).coalesce(1).write.parquet(f"{src}/part-002")
    stream = read_ads_log_stream(spark, f"{src}/part-*/*.parquet", table=False, max_files_per_trigger=1)
    run_to_end(SB.start_blacklist(stream, seed, run, threshold=3))

    got = sorted(tuple(r) for r in SB.blacklist_counters(spark, run).collect())
    assert got == [("1", "1", 3, True), ("1", "2", 1, True), ("2", "2", 2, False), ("3", "4", 1, False)]


def test_daily_totals_restart_does_not_double_count(spark, tmp_path):
    rows = [[(i, 0, _t(i), _line(i, "east", "c", 1, i % 2)) for i in range(b * 5, b * 5 + 5)] for b in range(3)]
    src = str(tmp_path / "src")
    _write_batches(spark, src, rows[:2])
    run = S.StreamRun(str(tmp_path / "run"))
    run_to_end(S.start_daily_totals(read_ads_log_stream(spark, f"{src}/part-*/*.parquet", table=False, max_files_per_trigger=1), run))
    _write_batches(spark, src, rows[2:], first=2)
    run_to_end(S.start_daily_totals(read_ads_log_stream(spark, f"{src}/part-*/*.parquet", table=False, max_files_per_trigger=1), run))
    got = sorted((r.ad_id, r.click_count) for r in S.daily_totals(spark, run).collect())
    assert got == [("0", 8), ("1", 7)]


@pytest.mark.parametrize("stream_job,batch_job", PAIRS[:7], ids=[p[0].__name__ for p in PAIRS[:7]])
def test_job_resumes_in_its_folder(spark, tmp_path, stream_job, batch_job):
    # Made-up clicks: users 0 to 2 on ads 0 and 1; the second file arrives between the two runs.
    rows = [[(i, 0, _t(i), _line(i, "east", "c", i % 3, i % 2)) for i in range(b * 40, b * 40 + 40)] for b in range(2)]
    folder, run = str(tmp_path), str(tmp_path / "run")
    spark.createDataFrame([("9", _t(-100))], BLACKLIST_SEED).write.parquet(f"{folder}/blacklist_seed.parquet")
    kw = {"threshold": 5} if stream_job is JS.ad_blacklist_stream else {}
    for part in rows:
        spark.createDataFrame(part, ADS_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/ads_log.parquet")
        got = stream_job(spark, folder, run_path=run, **kw)
        _same(got, batch_job(spark, folder, **kw), got.columns)


def test_stores_hold_increments_by_batch_and_clear_old_trends(spark, tmp_path):
    # Made-up clicks: ad 1 is clicked only in the first file, ad 2 two minutes later.
    run = S.StreamRun(str(tmp_path / "run"))
    _write_batches(spark, str(tmp_path / "src"), [
        [(1, 0, _t(0), _line(0, "n", "a", 1, 1)), (2, 0, _t(5), _line(0, "n", "a", 1, 1))],
        [(3, 0, _t(120), _line(120, "n", "a", 1, 2))],
    ])
    for starter in (S.start_increment_totals, S.start_click_trend):
        raw = read_ads_log_stream(spark, f"{tmp_path}/src/part-*/*.parquet", table=False, max_files_per_trigger=1)
        run_to_end(starter(raw, run))
    stored = run.store("increments", []).history(spark)
    first = int(_t(0).replace(tzinfo=dt.timezone.utc).timestamp()) // 5
    assert sorted((r.batch_no - first, r.ad_id, r.click_count) for r in stored.collect()) == [
        (0, "1", 1), (1, "1", 1), (24, "2", 1)
    ]
    series = {r.ad_id: len(r.series) for r in run.store("trend_series", ["ad_id"]).latest(spark).collect()}
    assert series == {"1": 0, "2": 1}
