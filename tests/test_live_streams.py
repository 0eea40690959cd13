"""Streams without a batch counterpart against SQL, in one piece and cut into files with a restart."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopbeam.jobs import streams as J
from shopbeam.plans import streams_sql as S
from shopbeam.sources.clicks import split_clicks
from shopbeam.sources.streams import read_actions_stream, read_ads_log_stream
from shopbeam.sources.tables import SCHEMAS, read_table
from shopbeam.streaming.attribution import start_attribution
from shopbeam.streaming.billing import start_unique_clicks
from shopbeam.streaming.bursts import bursts, flagged_pairs, start_bursts
from shopbeam.streaming.clicks import StreamRun
from shopbeam.streaming.runner import run_to_end
from shopbeam.streaming.visits import start_visits, visits
from tests.compare import assert_same, duck

CASES = [
    (J.ad_unique_clicks_stream, S.AD_UNIQUE_CLICKS_SQL),
    (J.ad_order_attribution_stream, S.AD_ORDER_CREDITS_SQL),
    (J.user_visits_stream, S.USER_VISITS_SQL),
]
NAMES = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=NAMES)
def test_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


def _arrive(spark, source, folder, piece, pieces):
    """Adds one of several pieces of both logs to ``folder``, in the order in which they arrive."""
    for name, order in (("ads_log", "broker_time"), ("user_visit_action", "date")):
        rows = read_table(spark, source, name)
        place = F.percent_rank().over(Window.orderBy(order))
        part = rows.withColumn("place", F.least(F.floor(place * pieces), F.lit(pieces - 1))).where(F.col("place") == piece)
        part.drop("place").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("job,sql", CASES, ids=NAMES)
def test_cut_into_micro_batches_and_restarted(spark, sf0001, tmp_path, job, sql):
    # Each piece is read by a new run that resumes the one before.
    for piece in range(4):
        _arrive(spark, sf0001, tmp_path, piece, 4)
        got = job(spark, str(tmp_path), run_path=str(tmp_path / "run"))
    assert assert_same(got, duck(sf0001), sql) > 0


def _expected_bursts(clicks):
    """(user, ad, start, duration, clicks) by going through each pair's instants one by one."""
    pairs = {}
    for at, user, ad in clicks:
        pairs.setdefault((user, ad), []).append(at.timestamp())
    for (user, ad), times in pairs.items():
        score, last, burst = 0.0, 0.0, None
        for t in sorted(set(times)):
            if burst and t - last >= 3600 * math.log2(score / 5):
                yield user, ad, burst[0], last + 3600 * math.log2(score / 5) - burst[0], burst[1]
                burst = None
            n = times.count(t)
            score, last = score * 0.5 ** ((t - last) / 3600) + n, t
            burst = (burst[0], burst[1] + n) if burst else (t, n) if score >= 10 else None
        if burst:
            yield user, ad, burst[0], last + 3600 * math.log2(score / 5) - burst[0], burst[1]


@pytest.mark.parametrize("folder_name,pieces", [("sf0.01", 1), ("sf0.01", 3), ("odd", 1)])
def test_bursts_match_plain_python(spark, data_root, tmp_path, folder_name, pieces):
    folder = f"{data_root}/{folder_name}"
    for piece in range(pieces):
        _arrive(spark, folder, tmp_path, piece, pieces)
        found = J.ad_click_bursts_stream(spark, str(tmp_path), run_path=str(tmp_path / "run")).collect()
    clicks = [(r.broker_time, r.user_id, r.ad_id) for r in split_clicks(read_table(spark, folder, "ads_log")).collect()]
    want = sorted(_expected_bursts(clicks))
    got = sorted((r.user_id, r.ad_id, r.started_at.timestamp(), r.duration_seconds, r.click_count) for r in found)
    assert len(got) > 0 and [(*g[:3], g[4]) for g in got] == [(*w[:3], w[4]) for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], abs=1e-3)


def _line(day, user, ad):
    at = dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
    return at, f"{int(at.timestamp() * 1000)} n c {user} {ad}"


def test_state_is_dropped_and_flags_are_lifted(spark, tmp_path):
    # Made-up logs: on each of three days, four days apart, another user clicks an ad twelve times and orders once.
    for day in (2, 6, 10):
        at, line = _line(day, day, 1)
        clicks = [(day * 100 + i, 0, at + dt.timedelta(seconds=i), line) for i in range(12)]
        order = (day, f"2026-03-{day:02d}", day, "s", 1, f"2026-03-{day:02d} 13:00:00", None, -1, -1, "7", "1", None, None, 1)
        spark.createDataFrame(clicks, SCHEMAS["ads_log"]).coalesce(1).write.parquet(f"{tmp_path}/ads/part-{day:02d}")
        spark.createDataFrame([order], SCHEMAS["user_visit_action"]).coalesce(1).write.parquet(f"{tmp_path}/actions/part-{day:02d}")
    run = StreamRun(str(tmp_path / "run"))

    def logs():
        return (read_ads_log_stream(spark, f"{tmp_path}/ads/part-*/*.parquet", False, 1),
                read_actions_stream(spark, f"{tmp_path}/actions/part-*/*.parquet", False, 1))

    def left_in_state(query):
        run_to_end(query)
        return [op["numRowsTotal"] for op in query.lastProgress["stateOperators"]]

    assert left_in_state(start_unique_clicks(logs()[0], run)) == [1]
    assert left_in_state(start_visits(logs()[1], run)) == [1]
    # The twelve clicks and the order of the last day; the order waits in five slots.
    assert left_in_state(start_attribution(*logs(), run)) == [17]
    run_to_end(start_bursts(logs()[0], run))
    assert {r.user_id for r in bursts(spark, run).collect()} == {"2", "6", "10"}
    assert [r.user_id for r in flagged_pairs(spark, run).collect()] == ["10"]


def test_visits_of_many_users_are_kept_together(spark, tmp_path):
    # Made-up actions: 6000 users act twice within the pause.
    rows = [(user * 2 + i, "2026-03-02", user, "s", 1, f"2026-03-02 13:0{i}:00", None, -1, -1, None, None, None, None, 1)
            for user in range(6000) for i in range(2)]
    spark.createDataFrame(rows, SCHEMAS["user_visit_action"]).coalesce(1).write.parquet(f"{tmp_path}/actions")
    run = StreamRun(str(tmp_path / "run"))
    query = start_visits(read_actions_stream(spark, f"{tmp_path}/actions", False), run)
    run_to_end(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2048
    assert visits(spark, run).where("action_count = 2").count() == 6000
