"""Reference SQL (DuckDB dialect) for the category rankings, with default parameters.

Each constant states what the matching function in ``categories`` returns,
for the range 2026-03-03 to 2026-03-08 and n = 10, over views named after
the tables. Tests run them in DuckDB and compare results.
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


def _events(src: str, keep: str) -> str:
    return f"""ev AS (
  SELECT {keep} CAST(click_category_id AS VARCHAR) AS category_id, kind FROM {src} WHERE kind = 'click'
  UNION ALL
  SELECT {keep} unnest(list_filter(string_split(order_category_ids, ','), lambda x: x <> '')), kind
  FROM {src} WHERE kind = 'order'
  UNION ALL
  SELECT {keep} unnest(list_filter(string_split(pay_category_ids, ','), lambda x: x <> '')), kind
  FROM {src} WHERE kind = 'pay'
)"""


_COUNTS = """CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
  CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
  CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count"""

_RANK = "click_count DESC, order_count DESC, pay_count DESC, category_id"

ACTIONS_IN_RANGE_SQL = f"""WITH {_RANGED}
SELECT action_id, date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
  click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
FROM ranged"""

ACTION_KINDS_SQL = f"""WITH {_ALL} SELECT action_id, kind FROM all_actions"""

CATEGORY_EVENTS_SQL = f"""WITH {_RANGED}, {_events('ranged', 'action_id,')}
SELECT action_id, category_id, kind FROM ev"""

CATEGORY_COUNTS_SQL = f"""WITH {_RANGED}, {_events('ranged', '')}
SELECT category_id, {_COUNTS} FROM ev GROUP BY category_id"""

CATEGORY_TOP10_COUNTS_SQL = f"""SELECT * FROM ({CATEGORY_COUNTS_SQL}) ORDER BY {_RANK} LIMIT 10"""

_CLICKS = """clicks AS (
  SELECT action_id, session_id, user_id, click_product_id, CAST(click_category_id AS VARCHAR) AS category_id
  FROM ranged WHERE kind = 'click'
)"""

_TOP = f"""top AS (
  SELECT category_id FROM ({CATEGORY_COUNTS_SQL}) ORDER BY {_RANK} LIMIT 10
)"""

TOP_CATEGORY_CLICKS_SQL = f"""WITH {_RANGED}, {_CLICKS}, {_TOP}
SELECT action_id, session_id, category_id FROM clicks WHERE category_id IN (SELECT category_id FROM top)"""

CATEGORY_SESSION_COUNTS_SQL = f"""WITH {_RANGED}, {_CLICKS}
SELECT category_id, session_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks
GROUP BY category_id, session_id"""

CATEGORY_SESSION_TOP10_SQL = f"""WITH {_RANGED}, {_CLICKS}, {_TOP}, c AS (
  SELECT category_id, session_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks
  WHERE category_id IN (SELECT category_id FROM top) GROUP BY category_id, session_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id
    ORDER BY click_count DESC, session_id ASC NULLS LAST) AS INTEGER) AS rank FROM c
)
SELECT category_id, session_id, click_count, rank FROM r WHERE rank <= 10"""

CATEGORY_DAILY_COUNTS_SQL = f"""WITH {_ALL}, dayed AS (SELECT *, CAST(t AS DATE) AS day FROM all_actions),
{_events('dayed', 'day,')}
SELECT day, category_id, {_COUNTS} FROM ev GROUP BY day, category_id"""

CATEGORY_TOP10_BY_DAY_SQL = f"""WITH d AS ({CATEGORY_DAILY_COUNTS_SQL}), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY {_RANK}) AS INTEGER) AS rank FROM d
)
SELECT * FROM r WHERE rank <= 10"""

CATEGORY_TOP10_BY_AREA_SQL = f"""WITH {_RANGED}, located AS (
  SELECT ranged.*, city_info.area FROM ranged JOIN city_info USING (city_id)
), {_events('located', 'area,')}, c AS (
  SELECT area, category_id, {_COUNTS} FROM ev GROUP BY area, category_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY {_RANK}) AS INTEGER) AS rank FROM c
)
SELECT * FROM r WHERE rank <= 10"""

CATEGORY_COUNTS_BY_GENDER_SQL = f"""WITH {_RANGED}, g AS (
  SELECT ranged.*, user_info.gender FROM ranged LEFT JOIN user_info USING (user_id)
), {_events('g', 'gender,')}
SELECT gender, category_id, {_COUNTS} FROM ev GROUP BY gender, category_id"""

CATEGORY_PRODUCT_TOP10_SQL = f"""WITH {_RANGED}, {_CLICKS}, {_TOP}, c AS (
  SELECT category_id, click_product_id AS product_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks
  WHERE category_id IN (SELECT category_id FROM top) AND click_product_id IS NOT NULL AND click_product_id <> -1
  GROUP BY category_id, click_product_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, product_id)
    AS INTEGER) AS rank FROM c
)
SELECT * FROM r WHERE rank <= 10"""

USER_CATEGORY_TOP3_SQL = f"""WITH {_RANGED}, {_CLICKS}, c AS (
  SELECT user_id, category_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY user_id, category_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY click_count DESC, category_id)
    AS INTEGER) AS rank FROM c
)
SELECT * FROM r WHERE rank <= 3"""
