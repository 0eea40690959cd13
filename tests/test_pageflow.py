import pytest

from shopbeam.jobs import pageflow as J
from shopbeam.plans import pageflow as P
from shopbeam.plans import pageflow_sql as S
from shopbeam.sources.tables import USER_VISIT_ACTION
from tests.compare import assert_same, duck

CASES = [
    ("page_visits", J.page_visits, S.PAGE_VISITS_SQL),
    ("page_transitions", J.page_transitions, S.PAGE_TRANSITIONS_SQL),
    ("path_page_visits", J.path_page_visits, S.PATH_PAGE_VISITS_SQL),
    ("path_step_jumps", J.path_step_jumps, S.PATH_STEP_JUMPS_SQL),
    ("page_jump_conversion", J.page_jump_conversion, S.PAGE_JUMP_CONVERSION_SQL),
    ("page_path_funnel", J.page_path_funnel, S.PAGE_PATH_FUNNEL_SQL),
    ("page_pair_conversion", J.page_pair_conversion, S.PAGE_PAIR_CONVERSION_SQL),
    ("page_jump_conversion_by_day", J.page_jump_conversion_by_day, S.PAGE_JUMP_CONVERSION_BY_DAY_SQL),
    ("multi_path_conversion", J.multi_path_conversion, S.MULTI_PATH_CONVERSION_SQL),
    ("session_entry_exit", J.session_entry_exit, S.SESSION_ENTRY_EXIT_SQL),
    ("session_summary", J.session_summary, S.SESSION_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder_name, name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


def _actions(spark, rows):
    """Small action rows: (action_id, session_id, action_time, page_id)."""
    full = [(a, "2026-03-04", 1, s, p, t, None, -1, -1, None, None, None, None, 1) for a, s, t, p in rows]
    return spark.createDataFrame(full, USER_VISIT_ACTION)


def test_jumps_form_before_page_filter_and_truncate(spark):
    rows = [
        (1, "s1", "2026-03-04 10:00:00", 1),
        (2, "s1", "2026-03-04 10:00:05", 9),
        (3, "s1", "2026-03-04 10:00:07", 2),
        (4, "s2", "2026-03-04 11:00:00", 1),
        (5, "s2", "2026-03-04 11:00:01", 2),
        (6, "s2", "2026-03-04 11:00:01", 3),
        (7, "s2", "2026-03-04 11:00:09", 1),
    ]
    out = P.page_jump_conversion(_actions(spark, rows), path="1,2,3,4")
    got = sorted(tuple(r) for r in out.collect())
    # 1 -> 9 -> 2 is no 1-2 jump; visits of page 1 include the session end.
    assert got == [(1, 2, 1, 3, 33), (2, 3, 1, 2, 50)]


def test_jumps_cross_chunks_and_keep_null_session(spark):
    # One session over many minutes, plus null-session rows forming one session.
    rows = [(i, "big", f"2026-03-04 10:{i:02d}:00", i % 3 + 1) for i in range(50)]
    rows += [(100, None, "2026-03-04 12:00:00", 5), (101, None, "2026-03-04 12:30:00", 6)]
    pairs = P.jumps(P._visits(_actions(spark, rows), None, None))
    got = sorted(tuple(r) for r in pairs.collect())
    want = sorted([(i % 3 + 1, (i + 1) % 3 + 1) for i in range(49)] + [(5, 6)])
    assert got == want


def test_repeated_rows_jump_to_their_own_page(spark):
    rows = [(1, "s", "2026-03-04 10:00:00", 4), (1, "s", "2026-03-04 10:00:00", 4)]
    out = P.page_transitions(_actions(spark, rows)).collect()
    assert [tuple(r) for r in out] == [(4, 4, 1)]


def test_conversion_lines(spark):
    rows = [(1, "s", "2026-03-04 10:00:00", 1), (2, "s", "2026-03-04 10:00:01", 2)]
    conv = P.page_jump_conversion(_actions(spark, rows), path=[1, 2])
    assert [r.value for r in P.conversion_lines(conv).collect()] == ["1-2:100"]


def test_bounce_needs_one_row(spark):
    rows = [(1, "a", "2026-03-04 10:00:00", 3), (2, "b", "2026-03-04 10:00:00", 3),
            (2, "b", "2026-03-04 10:00:00", 3)]
    out = {r.page_id: tuple(r)[1:] for r in P.session_entry_exit(_actions(spark, rows)).collect()}
    assert out == {3: (2, 2, 1)}


def test_path_funnel_in_small_chunks_equals_a_walk(spark):
    import random

    rng = random.Random(3)
    # Made-up visits: one session holds half of them, one has no id; many share a second; the path repeats a page.
    rows = [
        (i, "2026-03-04", 1, rng.choice(["big"] * 9 + [None, *"abcdefgh"]), rng.randint(1, 6),
         f"2026-03-04 10:00:{rng.randint(0, 59):02d}", None, -1, -1, None, None, None, None, 1)
        for i in range(400)
    ]
    path = (2, 4, 2, 1, 6, 9)
    sessions = {}
    for r in sorted(rows, key=lambda r: (r[5], r[0], r[4])):
        taken = sessions.setdefault(r[3], [0])
        taken[0] += taken[0] < len(path) and path[taken[0]] == r[4]
    got = P.page_path_funnel(spark.createDataFrame(rows, USER_VISIT_ACTION), path=path, chunk_rows=4).collect()
    assert sorted(map(tuple, got)) == [
        (k, page, sum(t[0] >= k for t in sessions.values())) for k, page in enumerate(path, 1)
    ]
