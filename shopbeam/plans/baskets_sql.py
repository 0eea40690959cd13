"""Reference SQL (DuckDB dialect) for shopping behaviour, with default parameters.

Range 2026-03-03 to 2026-03-08, five partners per product, ten recommendations
from 20 neighbours, clicks of the last 24 hours, times in UTC. Views are named
after the tables.
"""

_ORDERS = """orders_once AS (
  SELECT action_id, any_value(user_id) AS user_id, any_value(order_product_ids) AS ids,
         any_value(TRY_CAST(action_time AS TIMESTAMP)) AS t
  FROM user_visit_action
  WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NOT NULL
  GROUP BY action_id
)"""

PRODUCTS_ORDERED_TOGETHER_SQL = f"""WITH {_ORDERS}, held AS (
  SELECT DISTINCT action_id, unnest(list_filter(string_split(ids, ','), lambda x: x <> '')) AS p FROM orders_once
), pairs AS (
  SELECT a.p AS product_id, b.p AS other_product_id, count(*) AS together_count
  FROM held a JOIN held b ON a.action_id = b.action_id AND a.p <> b.p GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY together_count DESC, other_product_id)
    AS INTEGER) AS rank FROM pairs
), totals AS (SELECT p, count(*) AS n FROM held GROUP BY p)
SELECT product_id, other_product_id, rank, together_count, together_count / CAST(n AS DOUBLE) AS share
FROM ranked JOIN totals ON p = product_id WHERE rank <= 5"""

CATEGORY_PURCHASE_FUNNEL_SQL = """WITH ranged AS (
  SELECT *, TRY_CAST(action_time AS TIMESTAMP) AS t, coalesce(session_id, '(none)') AS s FROM user_visit_action
  WHERE TRY_CAST(action_time AS TIMESTAMP) BETWEEN TIMESTAMP '2026-03-03' AND TIMESTAMP '2026-03-08'
), c AS (
  SELECT s, CAST(click_category_id AS VARCHAR) AS category_id, min(t) AS clicked
  FROM ranged WHERE click_category_id <> -1 GROUP BY 1, 2
), o AS (
  SELECT s, t, unnest(list_filter(string_split(order_category_ids, ','), lambda x: x <> '')) AS category_id
  FROM ranged WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NOT NULL
), p AS (
  SELECT s, t, unnest(list_filter(string_split(pay_category_ids, ','), lambda x: x <> '')) AS category_id
  FROM ranged WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NULL
    AND pay_category_ids IS NOT NULL
), co AS (
  SELECT c.s, c.category_id, min(o.t) AS ordered
  FROM c LEFT JOIN o ON o.s = c.s AND o.category_id = c.category_id AND o.t >= clicked GROUP BY 1, 2
), cop AS (
  SELECT co.s, co.category_id, min(ordered) AS ordered, min(p.t) AS paid
  FROM co LEFT JOIN p ON p.s = co.s AND p.category_id = co.category_id AND p.t >= ordered GROUP BY 1, 2
)
SELECT category_id, count(*) AS clicked_sessions, count(ordered) AS ordered_sessions, count(paid) AS paid_sessions
FROM cop GROUP BY category_id"""

USER_RETENTION_SQL = """WITH days AS (
  SELECT DISTINCT user_id, CAST(TRY_CAST(action_time AS TIMESTAMP) AS DATE) AS day FROM user_visit_action
  WHERE TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL
), firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id),
cohorts AS (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day)
SELECT first_day, CAST(date_diff('day', first_day, day) AS INTEGER) AS days_after, count(*) AS active_users,
       any_value(cohort_users) AS cohort_users, 100 * count(*) // any_value(cohort_users) AS retention_pct
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first_day) GROUP BY 1, 2"""

USER_PRODUCT_RECOMMENDATIONS_SQL = """WITH clicked AS (
  SELECT DISTINCT user_id, click_product_id AS p FROM user_visit_action WHERE click_product_id <> -1
), totals AS (SELECT p, count(*) AS n FROM clicked GROUP BY p), pairs AS (
  SELECT a.p, b.p AS q, count(*) AS n FROM clicked a JOIN clicked b ON a.user_id = b.user_id AND a.p <> b.p GROUP BY 1, 2
), likeness AS (
  SELECT pairs.p, q, pairs.n / sqrt(CAST(x.n AS DOUBLE) * y.n) AS similarity
  FROM pairs JOIN totals x ON x.p = pairs.p JOIN totals y ON y.p = q
), near AS (
  SELECT * FROM likeness QUALIFY row_number() OVER (PARTITION BY p ORDER BY round(similarity, 9) DESC, q) <= 20
), scores AS (
  SELECT user_id, q AS product_id, sum(similarity) AS score FROM clicked JOIN near USING (p)
  WHERE NOT EXISTS (SELECT 1 FROM clicked c WHERE c.user_id = clicked.user_id AND c.p = q) GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) AS INTEGER) AS rank
FROM scores QUALIFY rank <= 10"""

AD_ORDER_ATTRIBUTION_SQL = f"""WITH {_ORDERS}, fields AS (
  SELECT string_split(line, ' ') AS f FROM ads_log WHERE line IS NOT NULL
), clicks AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS ms, f[4] AS user_id, f[5] AS ad_id FROM fields
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+') AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
), met AS (
  SELECT action_id, ad_id, row_number() OVER (PARTITION BY action_id ORDER BY ms DESC, ad_id) AS place
  FROM orders_once o JOIN clicks c
    ON c.user_id = CAST(o.user_id AS VARCHAR) AND ms <= epoch_ms(t) AND epoch_ms(t) - ms <= 86400000
), credited AS (SELECT ad_id, count(*) AS order_count FROM met WHERE place = 1 GROUP BY ad_id)
SELECT ad_id, count(*) AS click_count, coalesce(any_value(order_count), 0) AS order_count
FROM clicks LEFT JOIN credited USING (ad_id) GROUP BY ad_id"""
