"""Reference SQL (DuckDB dialect) for the ad-click reports and the blacklist, with default parameters.

UTC days, 10-second buckets, 60-second windows sliding by 10 seconds, top 3,
ban threshold 100, 5-second micro-batches. Views are named after the tables;
DuckDB's session time zone must be UTC. Tests run them and compare results.
"""

_VALID = """parsed AS (
  SELECT record_id, broker_time, line, string_split(line, ' ') AS f FROM ads_log
), valid AS (
  SELECT record_id, broker_time, TRY_CAST(f[1] AS BIGINT) AS ms, f[2] AS area, f[3] AS city,
         f[4] AS user_id, f[5] AS ad_id
  FROM parsed
  WHERE line IS NOT NULL AND len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+')
    AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
), clicks AS (
  SELECT *, make_timestamp(ms * 1000) AS event_time, CAST(make_timestamp(ms * 1000) AS DATE) AS date
  FROM valid
)"""

ADS_LOG_DECODE_SQL = f"""WITH {_VALID}
SELECT record_id, broker_time, event_time, area, city, user_id, ad_id FROM clicks"""

AD_LOG_REJECTS_SQL = """WITH parsed AS (
  SELECT record_id, line, string_split(line, ' ') AS f FROM ads_log
)
SELECT record_id, line,
  CASE WHEN line IS NULL THEN 'null'
       WHEN len(f) < 5 THEN 'short'
       WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'bad_time'
       WHEN f[2] = '' OR f[3] = '' OR f[4] = '' OR f[5] = '' THEN 'empty_field' END AS reason
FROM parsed
WHERE line IS NULL OR len(f) < 5 OR NOT regexp_full_match(f[1], '[0-9]+')
   OR f[2] = '' OR f[3] = '' OR f[4] = '' OR f[5] = ''"""

AD_CLICK_LINES_PUBLISH_SQL = f"""WITH {_VALID}
SELECT record_id, concat_ws(' ', CAST(ms AS VARCHAR), area, city, user_id, ad_id) AS value
FROM valid"""

AD_CITY_DAILY_COUNTS_SQL = f"""WITH {_VALID}
SELECT date, area, city, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks
GROUP BY date, area, city, ad_id"""

AD_AREA_DAILY_COUNTS_SQL = f"""WITH {_VALID}
SELECT date, area, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY date, area, ad_id"""

AD_AREA_TOP3_SQL = f"""WITH c AS ({AD_AREA_DAILY_COUNTS_SQL}), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, area ORDER BY click_count DESC, ad_id)
    AS INTEGER) AS rank FROM c
)
SELECT date, area, ad_id, click_count, rank FROM r WHERE rank <= 3"""

AD_AREA_TOP3_JSON_SQL = f"""WITH t AS ({AD_AREA_TOP3_SQL})
SELECT date, area,
  '{{' || string_agg('"' || ad_id || '":' || CAST(click_count AS VARCHAR), ',' ORDER BY rank) || '}}'
    AS top3_json
FROM t GROUP BY date, area"""

AD_CITY_TOP3_SQL = f"""WITH c AS ({AD_CITY_DAILY_COUNTS_SQL}), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date, area, city ORDER BY click_count DESC, ad_id)
    AS INTEGER) AS rank FROM c
)
SELECT date, area, city, ad_id, click_count, rank FROM r WHERE rank <= 3"""

AD_HOURLY_AREA_TOP3_SQL = f"""WITH {_VALID}, c AS (
  SELECT make_timestamp((ms // 3600000) * 3600000 * 1000) AS hour_start, area, ad_id,
         CAST(count(*) AS BIGINT) AS click_count
  FROM clicks GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour_start, area ORDER BY click_count DESC, ad_id)
    AS INTEGER) AS rank FROM c
)
SELECT hour_start, area, ad_id, click_count, rank FROM r WHERE rank <= 3"""

AD_BUCKET_COUNTS_SQL = f"""WITH {_VALID}
SELECT ad_id, make_timestamp((ms // 10000) * 10000 * 1000) AS bucket_start,
       CAST(count(*) AS BIGINT) AS click_count
FROM clicks GROUP BY 1, 2"""


def _sliding_sql(ms_expr: str) -> str:
    return f"""WITH {_VALID}, w AS (
  SELECT ad_id, ({ms_expr} // 10000) * 10000 - k * 10000 AS s
  FROM clicks, (SELECT unnest(range(0, 6)) AS k)
)
SELECT ad_id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 60000) * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS click_count
FROM w GROUP BY ad_id, s"""


AD_SLIDING_COUNTS_SQL = _sliding_sql("ms")

AD_ARRIVAL_WINDOW_COUNTS_SQL = _sliding_sql("CAST(epoch_ms(broker_time) AS BIGINT)")

AD_CLICK_TREND_SQL = f"""WITH {_VALID}, e AS (
  SELECT (max(ms) // 10000 + 1) * 10000 AS end_ms FROM clicks
), c AS (
  SELECT ad_id, (ms // 10000) * 10000 AS b, CAST(count(*) AS BIGINT) AS click_count
  FROM clicks, e WHERE ms >= end_ms - 60000 AND ms < end_ms GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY b DESC) AS rn FROM c
)
SELECT ad_id, make_timestamp(b * 1000) AS bucket_start, click_count FROM r WHERE rn <= 6"""

AREA_DAILY_CLICKS_SQL = f"""WITH {_VALID}
SELECT date, area, CAST(count(*) AS BIGINT) AS click_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS user_count, CAST(count(DISTINCT ad_id) AS BIGINT) AS ad_count
FROM clicks GROUP BY date, area"""

USER_AD_COUNTS_SQL = f"""WITH {_VALID}
SELECT user_id, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY user_id, ad_id"""

BLACKLIST_USERS_SQL = f"""WITH c AS ({USER_AD_COUNTS_SQL})
SELECT user_id, max(click_count) AS max_click_count FROM c WHERE click_count >= 100 GROUP BY user_id"""

SEED_BLACKLIST_FILTER_SQL = f"""WITH {_VALID}
SELECT record_id, user_id, ad_id, event_time FROM clicks
WHERE user_id NOT IN (SELECT user_id FROM blacklist_seed)"""

# The blacklist in closed form: a user's ban batch is the first batch where the
# running count of one of their (user, ad) pairs reaches the threshold.
_BANS = f"""WITH {_VALID}, b AS (
  SELECT *, CAST(floor(epoch_us(broker_time) / 5000000) AS BIGINT) AS batch_no FROM clicks
  WHERE user_id NOT IN (SELECT user_id FROM blacklist_seed)
), per AS (
  SELECT user_id, ad_id, batch_no, count(*) AS n FROM b GROUP BY 1, 2, 3
), run AS (
  SELECT *, sum(n) OVER (PARTITION BY user_id, ad_id ORDER BY batch_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM per
), bans AS (
  SELECT user_id, min(batch_no) AS ban_batch FROM run WHERE running >= 100 GROUP BY user_id
), kept AS (
  SELECT b.* FROM b LEFT JOIN bans USING (user_id) WHERE ban_batch IS NULL OR batch_no <= ban_batch
)"""

BLACKLIST_REPLAY_SQL = f"""{_BANS}
SELECT user_id, ad_id, CAST(count(*) AS BIGINT) AS click_count,
       bool_or(user_id IN (SELECT user_id FROM bans)) AS banned
FROM kept GROUP BY user_id, ad_id"""

BLACKLIST_BANS_SQL = f"""{_BANS}
SELECT user_id, 'seed' AS source, CAST(NULL AS BIGINT) AS ban_batch FROM blacklist_seed
UNION ALL
SELECT user_id, 'threshold', ban_batch FROM bans"""

BLACKLIST_FILTERED_CLICKS_SQL = f"""{_BANS}
SELECT record_id, user_id, ad_id, event_time FROM kept"""

CLEAN_AREA_CITY_AD_DAILY_COUNTS_SQL = f"""{_BANS}
SELECT date, area, city, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM kept
GROUP BY date, area, city, ad_id"""

AD_CLICK_CUBE_SQL = f"""WITH {_VALID}
SELECT date, area, city, ad_id, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM clicks GROUP BY CUBE (date, area, city, ad_id) HAVING count(*) > 0"""

AD_RANGE_REACH_EXACT_SQL = f"""WITH {_VALID}, ranges AS (
  SELECT unnest([DATE '2026-03-02', DATE '2026-03-03', DATE '2026-03-07']) AS first_day,
         unnest([DATE '2026-03-08', DATE '2026-03-05', DATE '2026-03-08']) AS last_day
)
SELECT first_day, last_day, ad_id, count(*) AS click_count, count(DISTINCT user_id) AS users
FROM clicks JOIN ranges ON date BETWEEN first_day AND last_day GROUP BY first_day, last_day, ad_id"""
