"""Product pairs, funnels, retention and ad attribution, against SQL and on small made-up rows."""

import datetime as dt
from pathlib import Path

import pytest

from shopbeam.config import checkpoint_root
from shopbeam.jobs import baskets as J
from shopbeam.operators.neighbours import cosine_neighbours, recommended_items
from shopbeam.plans import baskets as B
from shopbeam.plans import baskets_sql as S
from shopbeam.sources.tables import ADS_LOG, USER_VISIT_ACTION
from tests.compare import assert_same, duck

CASES = [
    (J.products_ordered_together, S.PRODUCTS_ORDERED_TOGETHER_SQL),
    (J.category_purchase_funnel, S.CATEGORY_PURCHASE_FUNNEL_SQL),
    (J.user_retention, S.USER_RETENTION_SQL),
    (J.user_product_recommendations, S.USER_PRODUCT_RECOMMENDATIONS_SQL),
    (J.ad_order_attribution, S.AD_ORDER_ATTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


def _order(i, user, time, products="1,2"):
    return (i, "2026-03-04", user, "s", 1, time, None, -1, -1, "7", products, None, None, 1)


@pytest.fixture
def new_york_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_credits_do_not_depend_on_the_session_zone(spark, new_york_session):
    test_order_goes_to_the_last_click_within_a_day(spark)


def test_order_goes_to_the_last_click_within_a_day(spark):
    # Made-up clicks and orders of one user, times in New York, where 12:00 is 17:00 UTC.
    noon = int(dt.datetime(2026, 3, 4, 17, tzinfo=dt.timezone.utc).timestamp() * 1000)
    clicks = [(noon, "b"), (noon, "a"), (noon - 1, "c"), (noon + 86_400_000, "d")]
    log = spark.createDataFrame(
        [(i, 0, dt.datetime(2026, 3, 4), f"{ms} north x 1 {ad}") for i, (ms, ad) in enumerate(clicks)], ADS_LOG
    )
    orders = [
        _order(1, 1, "2026-03-04 12:00:00"), _order(1, 1, "2026-03-04 12:00:00"), _order(2, 1, "2026-03-04 11:59:59"),
        _order(3, 1, "2026-03-05 12:00:00"), _order(4, 1, "2026-03-06 12:00:01"), _order(5, 2, "2026-03-04 12:00:00"),
        _order(6, 1, "2026-03-05 11:59:59"),
    ]
    got = B.ad_order_attribution(log, spark.createDataFrame(orders, USER_VISIT_ACTION), "America/New_York")
    assert {r.ad_id: (r.click_count, r.order_count) for r in got.collect()} == {
        "a": (1, 2), "b": (1, 0), "c": (1, 0), "d": (1, 1)
    }


def test_pairs_count_an_order_once(spark):
    # Made-up orders: one is delivered twice, one repeats an id, one holds a single product.
    orders = [_order(1, 1, "x", "1,2"), _order(1, 1, "x", "1,2"), _order(2, 1, "x", "2,,1,1"), _order(3, 1, "x", "1")]
    got = B.products_ordered_together(spark.createDataFrame(orders, USER_VISIT_ACTION))
    assert sorted(tuple(r) for r in got.collect()) == [("1", "2", 1, 2, 2 / 3), ("2", "1", 1, 2, 1.0)]


def _click(i, user, product):
    return (i, "2026-03-04", user, "s", 1, "2026-03-04 12:00:00", None, 1, product, None, None, None, None, 1)


def _stored_bytes(spark):
    return sum(p.stat().st_size for p in Path(checkpoint_root(spark)).rglob("*.parquet"))


def test_pairs_of_products_are_not_stored(spark):
    # Made-up clicks: two users clicked all of 1500 products, so each product has a user in common with each other.
    rows = [_click(user * 1500 + p, user, p) for user in (1, 2) for p in range(1500)] + [_click(9000, 3, 7)]
    before = _stored_bytes(spark)
    got = B.user_product_recommendations(spark.createDataFrame(rows, USER_VISIT_ACTION)).collect()
    assert [(r.user_id, r.product_id, r.rank) for r in sorted(got, key=lambda r: r.rank)] == [
        (3, p, i + 1) for i, p in enumerate(p for p in range(11) if p != 7)
    ]
    assert _stored_bytes(spark) - before < 1_000_000


def test_recommendations_do_not_depend_on_the_cut(spark):
    # Made-up clicks of 40 users on 60 products.
    clicks = spark.range(600).selectExpr("id * id % 41 AS user", "id * 7 % 61 * id % 60 AS item").distinct()
    closest = cosine_neighbours(clicks, 5)
    whole, cut = (
        sorted((r.user, r.item, r.rank, round(r.score, 9)) for r in recommended_items(clicks, table, 4, rows).collect())
        for table, rows in ((closest, 1000), (cosine_neighbours(clicks, 5, block_items=6), 40))
    )
    assert whole == cut and len(whole) > 0
