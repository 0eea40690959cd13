"""Reference SQL (DuckDB dialect) for page flow and sessions, with default parameters.

Range 2026-03-03 to 2026-03-08, path 1,2,3,4,5,6,7; for the multi-path form
the paths ``checkout`` (1..7) and ``browse`` (2,4,2,8). Views are named after
the tables. Tests run them in DuckDB and compare results.
"""

_RANGED = """ranged AS (
  SELECT *, TRY_CAST(action_time AS TIMESTAMP) AS t FROM user_visit_action
  WHERE TRY_CAST(action_time AS TIMESTAMP) >= TIMESTAMP '2026-03-03 00:00:00'
    AND TRY_CAST(action_time AS TIMESTAMP) <= TIMESTAMP '2026-03-08 00:00:00'
)"""

_JUMPS = """seq AS (
  SELECT page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY t, action_id, page_id) AS to_page
  FROM ranged
), jumps AS (SELECT from_page, to_page FROM seq WHERE to_page IS NOT NULL)"""

_VISITS = """visits AS (
  SELECT page_id AS from_page, CAST(count(*) AS BIGINT) AS visit_count FROM ranged GROUP BY page_id
)"""

_STEPS = """steps AS (
  SELECT DISTINCT a AS from_page, b AS to_page
  FROM (SELECT unnest([1, 2, 3, 4, 5, 6]) AS a, unnest([2, 3, 4, 5, 6, 7]) AS b)
)"""

PAGE_VISITS_SQL = f"""WITH {_RANGED}
SELECT page_id, CAST(count(*) AS BIGINT) AS visit_count FROM ranged GROUP BY page_id"""

PAGE_TRANSITIONS_SQL = f"""WITH {_RANGED}, {_JUMPS}
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS jump_count FROM jumps GROUP BY from_page, to_page"""

PATH_PAGE_VISITS_SQL = f"""WITH {_RANGED}
SELECT page_id, CAST(count(*) AS BIGINT) AS visit_count FROM ranged
WHERE page_id IN (1, 2, 3, 4, 5, 6, 7) GROUP BY page_id"""

PATH_STEP_JUMPS_SQL = f"""WITH {_RANGED}, {_JUMPS}, {_STEPS}
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS jump_count
FROM jumps JOIN steps USING (from_page, to_page) GROUP BY from_page, to_page"""

PAGE_JUMP_CONVERSION_SQL = f"""WITH {_RANGED}, {_JUMPS}, {_STEPS}, {_VISITS}, j AS (
  SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS jump_count
  FROM jumps JOIN steps USING (from_page, to_page) GROUP BY from_page, to_page
)
SELECT from_page, to_page, jump_count, visit_count, (100 * jump_count) // visit_count AS conversion_pct
FROM j JOIN visits USING (from_page)"""

PAGE_PAIR_CONVERSION_SQL = f"""WITH {_RANGED}, {_JUMPS}, {_VISITS}, j AS (
  SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS jump_count FROM jumps GROUP BY from_page, to_page
)
SELECT from_page, to_page, jump_count, visit_count, (100 * jump_count) // visit_count AS conversion_pct
FROM j JOIN visits USING (from_page)"""

PAGE_JUMP_CONVERSION_BY_DAY_SQL = f"""WITH a AS (
  SELECT *, TRY_CAST(action_time AS TIMESTAMP) AS t FROM user_visit_action
  WHERE TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL
), d AS (SELECT *, CAST(t AS DATE) AS day FROM a), seq AS (
  SELECT day, page_id AS from_page,
         lead(page_id) OVER (PARTITION BY session_id, day ORDER BY t, action_id, page_id) AS to_page
  FROM d
), {_STEPS}, j AS (
  SELECT day, from_page, to_page, CAST(count(*) AS BIGINT) AS jump_count
  FROM seq JOIN steps USING (from_page, to_page) GROUP BY day, from_page, to_page
), v AS (
  SELECT day, page_id AS from_page, CAST(count(*) AS BIGINT) AS visit_count FROM d GROUP BY day, page_id
)
SELECT day, from_page, to_page, jump_count, visit_count, (100 * jump_count) // visit_count AS conversion_pct
FROM j JOIN v USING (day, from_page)"""

MULTI_PATH_CONVERSION_SQL = f"""WITH {_RANGED}, {_JUMPS}, {_VISITS}, steps AS (
  SELECT DISTINCT * FROM (VALUES
    ('checkout', 1, 2), ('checkout', 2, 3), ('checkout', 3, 4), ('checkout', 4, 5),
    ('checkout', 5, 6), ('checkout', 6, 7),
    ('browse', 2, 4), ('browse', 4, 2), ('browse', 2, 8)) AS s(path_name, from_page, to_page)
), j AS (
  SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS jump_count FROM jumps GROUP BY from_page, to_page
)
SELECT path_name, from_page, to_page, jump_count, visit_count,
       (100 * jump_count) // visit_count AS conversion_pct
FROM steps JOIN j USING (from_page, to_page) JOIN visits USING (from_page)"""

SESSION_ENTRY_EXIT_SQL = f"""WITH {_RANGED}, s AS (
  SELECT session_id,
         arg_min(page_id, (t, action_id, page_id)) AS first_page,
         arg_max(page_id, (t, action_id, page_id)) AS last_page,
         count(*) AS n
  FROM ranged GROUP BY session_id
), m AS (
  SELECT first_page AS page_id, 1 AS e, 0 AS x, 0 AS b FROM s
  UNION ALL
  SELECT last_page, 0, 1, CASE WHEN n = 1 THEN 1 ELSE 0 END FROM s
)
SELECT page_id, CAST(sum(e) AS BIGINT) AS entry_count, CAST(sum(x) AS BIGINT) AS exit_count,
       CAST(sum(b) AS BIGINT) AS bounce_count
FROM m GROUP BY page_id"""

SESSION_SUMMARY_SQL = f"""WITH {_RANGED}, k AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL THEN 'order'
                 WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'none' END AS kind
  FROM ranged
)
SELECT session_id, CAST(count(*) AS BIGINT) AS action_count,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count,
       CAST(count(search_keyword) AS BIGINT) AS search_count,
       CAST(count(DISTINCT page_id) AS BIGINT) AS distinct_pages,
       min(t) AS first_time, max(t) AS last_time,
       CAST(date_diff('second', min(t), max(t)) AS BIGINT) AS duration_seconds
FROM k GROUP BY session_id"""

PAGE_PATH_FUNNEL_SQL = f"""WITH RECURSIVE {_RANGED}, placed AS (
  SELECT coalesce('=' || session_id, '') AS session, page_id,
         row_number() OVER (PARTITION BY session_id ORDER BY t, action_id, page_id) AS place
  FROM ranged
), path AS (SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS page_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS step
), reached AS (
  SELECT session, 1 AS step, min(place) AS place FROM placed WHERE page_id = 1 GROUP BY session
  UNION ALL
  SELECT r.session, any_value(r.step) + 1, min(p.place)
  FROM reached r JOIN path ON path.step = r.step + 1
    JOIN placed p ON p.session = r.session AND p.place > r.place AND p.page_id = path.page_id
  GROUP BY r.session
)
SELECT path.step, path.page_id, count(session) AS session_count
FROM path LEFT JOIN reached ON reached.step = path.step GROUP BY path.step, path.page_id"""
