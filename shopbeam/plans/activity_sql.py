"""Reference SQL (DuckDB dialect) for product, search and traffic reports, with default parameters.

Range 2026-03-03 to 2026-03-08, n = 10. The ``*_EXACT_SQL`` constants give the
exact values that the approximate reports estimate. Views are named after the
tables. Tests run them in DuckDB and compare results.
"""

_KIND = """CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL THEN 'order'
         WHEN pay_category_ids IS NOT NULL THEN 'pay' ELSE 'none' END"""

_ALL = f"""all_actions AS (
  SELECT *, TRY_CAST(action_time AS TIMESTAMP) AS t, {_KIND} AS kind FROM user_visit_action
)"""

_RANGED = _ALL + """, ranged AS (
  SELECT * FROM all_actions
  WHERE t >= TIMESTAMP '2026-03-03 00:00:00' AND t <= TIMESTAMP '2026-03-08 00:00:00'
)"""

_COUNTS = """CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
  CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
  CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count"""

PRODUCT_COUNTS_SQL = f"""WITH {_RANGED}, ev AS (
  SELECT CAST(click_product_id AS VARCHAR) AS product_id, kind FROM ranged
  WHERE kind = 'click' AND click_product_id IS NOT NULL AND click_product_id <> -1
  UNION ALL
  SELECT unnest(list_filter(string_split(order_product_ids, ','), lambda x: x <> '')), kind
  FROM ranged WHERE kind = 'order'
  UNION ALL
  SELECT unnest(list_filter(string_split(pay_product_ids, ','), lambda x: x <> '')), kind
  FROM ranged WHERE kind = 'pay'
)
SELECT product_id, {_COUNTS} FROM ev GROUP BY product_id"""

PRODUCT_TOP10_SQL = f"""WITH c AS ({PRODUCT_COUNTS_SQL}), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, product_id)
    AS INTEGER) AS rank FROM c
)
SELECT r.product_id, p.product_name, click_count, order_count, pay_count, rank
FROM r LEFT JOIN product_info p ON CAST(p.product_id AS VARCHAR) = r.product_id
WHERE rank <= 10"""

SEARCH_KEYWORD_TOP10_SQL = f"""WITH {_RANGED}, k AS (
  SELECT lower(regexp_replace(search_keyword, '^\\s+|\\s+$', '', 'g')) AS keyword FROM ranged
  WHERE search_keyword IS NOT NULL
), c AS (
  SELECT keyword, CAST(count(*) AS BIGINT) AS search_count FROM k WHERE keyword <> '' GROUP BY keyword
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY search_count DESC, keyword) AS INTEGER) AS rank FROM c
)
SELECT * FROM r WHERE rank <= 10"""

USER_DAILY_SUMMARY_SQL = f"""WITH {_ALL}
SELECT user_id, CAST(t AS DATE) AS day, CAST(count(*) AS BIGINT) AS action_count,
       CAST(count(DISTINCT session_id) AS BIGINT) AS session_count, {_COUNTS}
FROM all_actions GROUP BY user_id, CAST(t AS DATE)"""

HOURLY_ACTION_COUNTS_SQL = f"""WITH {_ALL}
SELECT date_trunc('hour', t) AS hour_start, CAST(count(*) AS BIGINT) AS action_count,
       CAST(count(search_keyword) AS BIGINT) AS search_count, {_COUNTS},
       CAST(count(DISTINCT user_id) AS BIGINT) AS user_count
FROM all_actions GROUP BY date_trunc('hour', t)"""

PAGE_DAILY_VISITORS_EXACT_SQL = f"""WITH {_ALL}
SELECT CAST(t AS DATE) AS day, page_id, CAST(count(*) AS BIGINT) AS visit_count,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS visitor_estimate
FROM all_actions GROUP BY 1, 2"""

CATEGORY_SESSION_REACH_EXACT_SQL = f"""WITH {_RANGED}
SELECT CAST(click_category_id AS VARCHAR) AS category_id, CAST(count(*) AS BIGINT) AS click_count,
       CAST(count(DISTINCT session_id) AS DOUBLE) AS session_estimate
FROM ranged WHERE kind = 'click' GROUP BY 1"""

SESSION_LENGTHS_SQL = f"""WITH {_ALL}
SELECT CAST(min(t) AS DATE) AS day, count(*) AS length FROM all_actions GROUP BY session_id"""

VISIT_ACTION_LOAD_SQL = """SELECT action_id, TRY_CAST(date AS DATE) AS date, user_id, session_id, page_id,
  TRY_CAST(action_time AS TIMESTAMP) AS action_time, search_keyword,
  CASE WHEN click_category_id <> -1 THEN click_category_id END AS click_category_id,
  CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
  list_filter(string_split(order_category_ids, ','), lambda x: x <> '') AS order_category_ids,
  list_filter(string_split(order_product_ids, ','), lambda x: x <> '') AS order_product_ids,
  list_filter(string_split(pay_category_ids, ','), lambda x: x <> '') AS pay_category_ids,
  list_filter(string_split(pay_product_ids, ','), lambda x: x <> '') AS pay_product_ids,
  city_id
FROM user_visit_action
WHERE TRY_CAST(date AS DATE) IS NOT NULL AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL"""

USER_ACTIVITY_DECILES_SQL = """WITH users AS (
  SELECT user_id, count(*) AS action_count FROM user_visit_action GROUP BY user_id
)
SELECT user_id, action_count, row_number() OVER ranked AS activity_rank, CAST(ntile(10) OVER ranked AS INTEGER) AS decile
FROM users WINDOW ranked AS (ORDER BY action_count DESC, user_id)"""
