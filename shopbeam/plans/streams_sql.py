"""Reference SQL (DuckDB dialect) for the final results of streams that no batch report equals.

Default parameters: clicks in time within 24 hours, orders credited to clicks of
the last 24 hours, visits split by pauses of 30 minutes. Views are named after
the tables; DuckDB's session time zone must be UTC.
"""

_IN_TIME = """fields AS (
  SELECT string_split(line, ' ') AS f, broker_time FROM ads_log WHERE line IS NOT NULL
), clicks AS (
  SELECT array_to_string(f[1:5], ' ') AS click, TRY_CAST(f[1] AS BIGINT) AS ms, f[4] AS user_id, f[5] AS ad_id
  FROM fields
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+') AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
    AND epoch_us(broker_time) - TRY_CAST(f[1] AS BIGINT) * 1000 BETWEEN 0 AND 86400000000
)"""

_FILED = """filed AS (
  SELECT *, TRY_CAST(action_time AS TIMESTAMP) AS t FROM user_visit_action
  WHERE date_diff('day', CAST(TRY_CAST(action_time AS TIMESTAMP) AS DATE), TRY_CAST(date AS DATE)) BETWEEN 0 AND 1
)"""

AD_UNIQUE_CLICKS_SQL = f"""WITH {_IN_TIME}
SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS date, ad_id, count(DISTINCT click) AS click_count
FROM clicks GROUP BY 1, 2"""

AD_ORDER_CREDITS_SQL = f"""WITH {_IN_TIME}, {_FILED}, orders_once AS (
  SELECT DISTINCT action_id, CAST(user_id AS VARCHAR) AS user_id, epoch_ms(t) AS ordered FROM filed
  WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NOT NULL
), met AS (
  SELECT action_id, ad_id, ms, row_number() OVER (PARTITION BY action_id ORDER BY ms DESC, ad_id) AS place
  FROM orders_once JOIN clicks USING (user_id) WHERE ms <= ordered AND ordered - ms <= 86400000
)
SELECT action_id, ad_id, make_timestamp(ms * 1000) AS click_time FROM met WHERE place = 1"""

USER_VISITS_SQL = f"""WITH {_FILED}, marked AS (
  SELECT user_id, t, coalesce(t - lag(t) OVER w >= INTERVAL 30 MINUTES, true) AS begins FROM filed
  WINDOW w AS (PARTITION BY user_id ORDER BY t)
), numbered AS (
  SELECT user_id, t, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM marked
)
SELECT user_id, min(t) AS visit_start, max(t) AS visit_end, count(*) AS action_count
FROM numbered GROUP BY user_id, visit"""
