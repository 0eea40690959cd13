import pytest

from shopbeam.jobs import categories as J
from shopbeam.plans import categories_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("actions_in_range", J.actions_in_range, S.ACTIONS_IN_RANGE_SQL, None),
    ("action_kinds", J.action_kinds, S.ACTION_KINDS_SQL, None),
    ("category_events", J.category_events, S.CATEGORY_EVENTS_SQL, None),
    ("category_counts", J.category_counts, S.CATEGORY_COUNTS_SQL, None),
    ("top_category_clicks", J.top_category_clicks, S.TOP_CATEGORY_CLICKS_SQL, None),
    ("category_session_counts", J.category_session_counts, S.CATEGORY_SESSION_COUNTS_SQL, None),
    ("category_daily_counts", J.category_daily_counts, S.CATEGORY_DAILY_COUNTS_SQL, None),
    ("category_top10_by_day", J.category_top10_by_day, S.CATEGORY_TOP10_BY_DAY_SQL, None),
    ("category_top10_by_area", J.category_top10_by_area, S.CATEGORY_TOP10_BY_AREA_SQL, None),
    ("category_counts_by_gender", J.category_counts_by_gender, S.CATEGORY_COUNTS_BY_GENDER_SQL, None),
    ("category_product_top10", J.category_product_top10, S.CATEGORY_PRODUCT_TOP10_SQL, None),
    ("user_category_top3", J.user_category_top3, S.USER_CATEGORY_TOP3_SQL, None),
    ("category_top10", J.category_top10, S.CATEGORY_TOP10_COUNTS_SQL,
     ["category_id", "click_count", "order_count", "pay_count"]),
    ("category_session_top10", J.category_session_top10, S.CATEGORY_SESSION_TOP10_SQL,
     ["category_id", "session_id", "click_count", "rank"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder_name, name, job, sql, cols):
    folder = f"{data_root}/{folder_name}"
    n = assert_same(job(spark, folder), duck(folder), sql, cols)
    assert n > 0


def test_category_top10_carries_one_task_id(spark, sf001):
    out = J.category_top10(spark, sf001, task_id="run-1")
    assert {r.task_id for r in out.collect()} == {"run-1"}
    assert out.count() == 10


def test_range_bounds_are_optional_and_inclusive(spark, sf001):
    from shopbeam.functions.timerange import Condition
    from shopbeam.sources.tables import read_actions
    from shopbeam.plans import categories as C

    actions = read_actions(spark, sf001)
    total = actions.count()
    assert C.actions_in_range(actions, None, None).count() == total
    assert C.actions_in_range(actions, "  ", "").count() == total
    wide = C.actions_in_range(actions, "2026-03-01", None).count()
    narrow = C.actions_in_range(actions, "2026-03-04", None).count()
    assert narrow <= wide <= total
    one = actions.where("action_time = '2026-03-05 10:00:00'").count()
    exact = C.actions_in_range(actions, "2026-03-05 10:00:00", "2026-03-05 10:00:00").count()
    assert exact == one
    cond = Condition.from_json('{"startDate": "", "endDate": null, "targetPageFlow": "3,4"}')
    assert (cond.start, cond.end, cond.path) == (None, None, (3, 4))
    assert Condition.from_json("{}").start == "2026-03-03 00:00:00"


def test_kinds_and_tokens_on_edge_rows(spark):
    from shopbeam.plans import categories as C
    from shopbeam.sources.tables import USER_VISIT_ACTION

    # Made-up rows: a click that also has an order list, a null click with an
    # order list, an empty order list, lists with empty and repeated tokens.
    def row(i, click, orders, pays):
        return (i, "2026-03-04", 1, "s", 1, "2026-03-04 10:00:00", None, click, -1, orders, None, pays, None, 1)

    rows = [row(1, 5, "7", None), row(2, None, "1,,2,", None), row(3, -1, "", None),
            row(4, -1, None, "2,2"), row(5, -1, None, None)]
    actions = spark.createDataFrame(rows, USER_VISIT_ACTION)
    kinds = {r.action_id: r.kind for r in C.action_kinds(actions).collect()}
    assert kinds == {1: "click", 2: "order", 3: "order", 4: "pay", 5: "none"}
    counts = {tuple(r)[0]: tuple(r)[1:] for r in C.category_counts(actions, None, None).collect()}
    assert counts == {"5": (1, 0, 0), "1": (0, 1, 0), "2": (0, 1, 2)}
