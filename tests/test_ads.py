import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopbeam.jobs import activity as JA
from shopbeam.jobs import ads as J
from shopbeam.plans import activity_sql as AS
from shopbeam.plans import ads as A
from shopbeam.plans import ads_sql as S
from shopbeam.sources.tables import ADS_LOG
from tests.compare import assert_same, duck, duck_rows

CASES = [
    ("ads_log_decode", J.ads_log_decode, S.ADS_LOG_DECODE_SQL),
    ("ad_log_rejects", J.ad_log_rejects, S.AD_LOG_REJECTS_SQL),
    ("ad_click_lines_publish", J.ad_click_lines_publish, S.AD_CLICK_LINES_PUBLISH_SQL),
    ("ad_city_daily_counts", J.ad_city_daily_counts, S.AD_CITY_DAILY_COUNTS_SQL),
    ("ad_area_daily_counts", J.ad_area_daily_counts, S.AD_AREA_DAILY_COUNTS_SQL),
    ("ad_area_top3", J.ad_area_top3, S.AD_AREA_TOP3_SQL),
    ("ad_area_top3_json", J.ad_area_top3_json, S.AD_AREA_TOP3_JSON_SQL),
    ("ad_city_top3", J.ad_city_top3, S.AD_CITY_TOP3_SQL),
    ("ad_hourly_area_top3", J.ad_hourly_area_top3, S.AD_HOURLY_AREA_TOP3_SQL),
    ("ad_bucket_counts", J.ad_bucket_counts, S.AD_BUCKET_COUNTS_SQL),
    ("ad_sliding_counts", J.ad_sliding_counts, S.AD_SLIDING_COUNTS_SQL),
    ("ad_arrival_window_counts", J.ad_arrival_window_counts, S.AD_ARRIVAL_WINDOW_COUNTS_SQL),
    ("ad_click_trend", J.ad_click_trend, S.AD_CLICK_TREND_SQL),
    ("area_daily_clicks", J.area_daily_clicks, S.AREA_DAILY_CLICKS_SQL),
    ("user_ad_counts", J.user_ad_counts, S.USER_AD_COUNTS_SQL),
    ("blacklist_users", J.blacklist_users, S.BLACKLIST_USERS_SQL),
    ("seed_blacklist_filter", J.seed_blacklist_filter, S.SEED_BLACKLIST_FILTER_SQL),
    ("blacklist_replay", J.blacklist_replay, S.BLACKLIST_REPLAY_SQL),
    ("blacklist_bans", J.blacklist_bans, S.BLACKLIST_BANS_SQL),
    ("blacklist_filtered_clicks", J.blacklist_filtered_clicks, S.BLACKLIST_FILTERED_CLICKS_SQL),
    ("clean_area_city_ad_daily_counts", J.clean_area_city_ad_daily_counts,
     S.CLEAN_AREA_CITY_AD_DAILY_COUNTS_SQL),
    ("ad_click_cube", J.ad_click_cube, S.AD_CLICK_CUBE_SQL),
    ("user_activity_deciles", JA.user_activity_deciles, AS.USER_ACTIVITY_DECILES_SQL),
    ("product_counts", JA.product_counts, AS.PRODUCT_COUNTS_SQL),
    ("product_top10", JA.product_top10, AS.PRODUCT_TOP10_SQL),
    ("search_keyword_top10", JA.search_keyword_top10, AS.SEARCH_KEYWORD_TOP10_SQL),
    ("user_daily_summary", JA.user_daily_summary, AS.USER_DAILY_SUMMARY_SQL),
    ("hourly_action_counts", JA.hourly_action_counts, AS.HOURLY_ACTION_COUNTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder_name, name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


def _within(got, want, key_len, rel):
    want_map = {r[:key_len]: r[key_len:] for r in want}
    got_map = {tuple(r)[:key_len]: tuple(r)[key_len:] for r in got}
    assert set(got_map) == set(want_map)
    for k, (exact_count, exact_distinct) in want_map.items():
        count, est = got_map[k]
        assert count == exact_count
        assert abs(est - exact_distinct) <= rel * exact_distinct, (k, est, exact_distinct)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_estimates_within_5_percent(spark, data_root, folder_name):
    from shopbeam.jobs import categories as JC
    folder = f"{data_root}/{folder_name}"
    con = duck(folder)
    _within(JA.page_daily_visitors_approx(spark, folder).collect(),
            duck_rows(con, AS.PAGE_DAILY_VISITORS_EXACT_SQL), 2, 0.05)
    _within(JC.category_session_reach_approx(spark, folder).collect(),
            duck_rows(con, AS.CATEGORY_SESSION_REACH_EXACT_SQL), 1, 0.05)
    exact = duck_rows(con, """WITH c AS (""" + S.ADS_LOG_DECODE_SQL + """)
        SELECT CAST(event_time AS DATE), area, ad_id, count(*), CAST(count(DISTINCT user_id) AS DOUBLE)
        FROM c GROUP BY 1, 2, 3""")
    _within(J.ad_daily_reach_approx(spark, folder).collect(), exact, 3, 0.05)


def test_session_length_quantiles_rank_bound(spark, sf001):
    from collections import defaultdict
    lengths = defaultdict(list)
    for day, n in duck_rows(duck(sf001), AS.SESSION_LENGTHS_SQL):
        lengths[day].append(n)
    out = {r.day: r for r in JA.session_length_quantiles_approx(spark, sf001).collect()}
    assert set(out) == set(lengths)
    for day, ls in lengths.items():
        ls.sort()
        n = len(ls)
        assert out[day].session_count == n
        for q, v in ((0.5, out[day].p50), (0.9, out[day].p90), (0.99, out[day].p99)):
            ranks = [i + 1 for i, x in enumerate(ls) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (day, q, v)


def test_heavy_hitters_bounds(spark, sf001):
    exact = duck_rows(duck(sf001), """WITH c AS (""" + S.ADS_LOG_DECODE_SQL + """),
        d AS (SELECT CAST(event_time AS DATE) AS date, ad_id, count(*) AS n FROM c GROUP BY 1, 2)
        SELECT date, ad_id, n, sum(n) OVER (PARTITION BY date) FROM d""")
    got = {(r.date, r.ad_id): r.est_clicks for r in J.ad_heavy_hitters_approx(spark, sf001).collect()}
    for date, ad, n, total in exact:
        if n >= 0.01 * total:
            assert abs(got[(date, ad)] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert (date, ad) not in got


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_visit_action_load(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    loaded = JA.visit_action_load(spark, folder, table=f"typed_{folder_name.replace('.', '_')}")
    assert assert_same(loaded, duck(folder), AS.VISIT_ACTION_LOAD_SQL) > 0
    assert dict(loaded.dtypes)["action_time"] == "timestamp_ntz"
    n = loaded.count()
    # Loading again replaces the content instead of appending.
    again = JA.visit_action_load(spark, folder, table=f"typed_{folder_name.replace('.', '_')}")
    assert again.count() == n


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_range_reach_within_5_percent(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    exact = {r[:3]: r[4] for r in duck_rows(duck(folder), S.AD_RANGE_REACH_EXACT_SQL)}
    got = {tuple(r)[:3]: r.user_estimate for r in J.ad_range_reach_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_new_days_leave_stored_summaries_alone(spark, tmp_path):
    import datetime as dt
    import os

    from shopbeam.plans import reach
    from shopbeam.sources.tables import ADS_LOG

    def log(day, users):  # made-up clicks of one ad
        ms = int(dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc).timestamp() * 1000)
        return spark.createDataFrame([(u, 0, dt.datetime(2026, 3, day), f"{ms} n c {u} 1") for u in users], ADS_LOG)

    store = str(tmp_path / "reach")
    reach.add_days(log(2, range(4000)), store)
    stored = {f: os.stat(f).st_mtime_ns for f in map(str, (tmp_path / "reach").rglob("*.parquet"))}
    reach.add_days(log(3, range(2000, 6000)), store)
    reach.add_days(log(2, range(100)), store)  # late copies
    assert stored.items() <= {f: os.stat(f).st_mtime_ns for f in map(str, (tmp_path / "reach").rglob("*.parquet"))}.items()
    got = reach.range_reach(spark, store, [("2026-03-02", "2026-03-03"), ("2026-03-02", "2026-03-02")] * 2).collect()
    estimates = sorted(r.user_estimate for r in got)
    assert len(got) == 2 and abs(estimates[0] - 4000) < 200 and abs(estimates[1] - 6000) < 300


@pytest.mark.parametrize("users", [0, 3, 10, 27])
def test_deciles_of_few_users(spark, users):
    from shopbeam.plans import activity

    rows = spark.range(users).select(F.col("id").alias("user_id"))
    sizes = [users // 10 + (k < users % 10) for k in range(10)]
    got = sorted((r.activity_rank, r.user_id, r.decile) for r in activity.user_activity_deciles(rows).collect())
    assert got == [(i + 1, i, d) for i, d in enumerate(d for d, n in enumerate(sizes, 1) for _ in range(n))]


def test_a_longer_log_gives_the_cube_more_tasks(spark, monkeypatch):
    # Made-up clicks: 50 users click two ads each.
    log = spark.createDataFrame(
        [(i, 0, dt.datetime(2026, 3, 4), f"1772625600000 north x {i % 50} {i % 4}") for i in range(100)], ADS_LOG
    )
    monkeypatch.setattr(A, "CUBE_TASK_CLICKS", 10, raising=False)
    cube = A.ad_click_cube(log)
    # Each task gets the clicks of some users and counts all mixes of them without another shuffle by user.
    dealt = [line for line in cube._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hash" in line]
    assert [", 11)" in line for line in dealt if "user_id" in line] == [True, False]
    total = cube.where("date is null and area is null and city is null and ad_id is null").collect()
    assert [(r.click_count, r.user_count) for r in total] == [(100, 50)]
