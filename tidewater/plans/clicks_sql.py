"""Reference SQL (DuckDB dialect) for the click-message jobs, over ``click_messages``."""

# Valid click events: JSON object, non-empty string uid, whole 32-bit click_count.
CLICK_EVENTS_SQL = r"""
WITH p AS (
  SELECT topic, partition, "offset", value, timestamp, CASE WHEN json_valid(value) THEN value END AS j
  FROM click_messages
), t AS (
  SELECT *, json_type(j, '$.uid') AS ut, j->>'$.uid' AS uid, json_type(j, '$.click_count') AS ct,
         j->>'$.click_count' AS cs, j->>'$.event_time' AS et, j->>'$.os_type' AS os_type
  FROM p WHERE json_type(j) = 'OBJECT'
), n AS (
  SELECT *, CASE WHEN ct IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                 THEN TRY_CAST(trim(cs) AS DECIMAL(38, 18)) END AS cn
  FROM t
)
SELECT topic, partition, "offset", uid,
       CASE WHEN regexp_full_match(et, '[0-9]{1,15}') THEN make_timestamp(CAST(et AS BIGINT) * 1000) END AS event_time,
       os_type, CAST(cn AS INTEGER) AS click_count, timezone('UTC', timestamp) AS timestamp
FROM n
WHERE ut = 'VARCHAR' AND length(uid) > 0 AND cn = floor(cn) AND cn BETWEEN -2147483648 AND 2147483647
"""

CLICK_EVENT_PARSE_SQL = CLICK_EVENTS_SQL

UNIQUE_CLICK_EVENTS_SQL = f"SELECT DISTINCT * FROM ({CLICK_EVENTS_SQL})"

CLICK_INGEST_DEDUP_SQL = f"""
SELECT topic, partition, "offset", uid, click_count, os_type, event_time, timestamp FROM ({UNIQUE_CLICK_EVENTS_SQL})
"""

BATCH_USER_CLICKS_SQL = f"""
SELECT make_timestamp(CAST(s * 1000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((s + 10) * 1000000 AS BIGINT)) AS window_end, uid, sum(click_count) AS clicks
FROM (SELECT floor(epoch(timestamp) / 10) * 10 AS s, uid, click_count FROM ({CLICK_EVENTS_SQL}))
GROUP BY s, uid
"""

USER_CLICK_TOTALS_SQL = f"""
SELECT uid, count(*) AS events, sum(click_count) AS clicks FROM ({UNIQUE_CLICK_EVENTS_SQL}) GROUP BY uid
"""

CLICK_EVENT_TIME_WINDOWS_SQL = f"""
SELECT date_trunc('minute', event_time) AS window_start, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS events, sum(click_count) AS clicks, count(DISTINCT uid) AS users
FROM ({UNIQUE_CLICK_EVENTS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

CLICK_OS_SHARE_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', timestamp) AS hour, os_type, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('hour', timestamp)) AS share
FROM ({UNIQUE_CLICK_EVENTS_SQL}) GROUP BY 1, 2
"""

CLICK_LATE_EVENT_SHARE_SQL = f"""
SELECT date_trunc('hour', timestamp) AS hour, count(*) AS events,
       count(*) FILTER (WHERE (epoch_us(timestamp) - epoch_us(event_time)) / 1e6 > 60) AS late,
       count(*) FILTER (WHERE (epoch_us(timestamp) - epoch_us(event_time)) / 1e6 > 60) / count(*) AS late_share,
       max((epoch_us(timestamp) - epoch_us(event_time)) / 1e6) AS max_delay_seconds
FROM ({UNIQUE_CLICK_EVENTS_SQL}) GROUP BY 1
"""

CLICK_USER_RETENTION_SQL = f"""
SELECT uid, min(h) AS first_hour, max(h) AS last_hour, count(DISTINCT h) AS active_hours, count(*) AS events
FROM (SELECT uid, date_trunc('hour', timestamp) AS h FROM ({UNIQUE_CLICK_EVENTS_SQL})) GROUP BY uid
"""

CLICK_SESSIONS_SQL = f"""
WITH e AS (SELECT uid, event_time, click_count FROM ({CLICK_INGEST_DEDUP_SQL}) WHERE event_time IS NOT NULL),
p AS (SELECT *, lag(event_time) OVER (PARTITION BY uid ORDER BY event_time) AS before FROM e),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR event_time - before >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
      OVER (PARTITION BY uid ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit FROM p)
SELECT uid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events, CAST(sum(click_count) AS BIGINT) AS clicks
FROM s GROUP BY uid, visit
"""

CLICK_TRAFFIC_SPIKES_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", date_trunc('minute', timezone('UTC', timestamp)) AS minute FROM click_messages),
c AS (SELECT minute, count(*) AS events FROM r GROUP BY minute),
every AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM c),
n AS (SELECT minute, events, coalesce(events, 0) AS n FROM every LEFT JOIN c USING (minute)),
s AS (SELECT minute, events, count(*) OVER hour AS minutes, avg(n) OVER hour AS mean, stddev_pop(n) OVER hour AS spread
      FROM n WINDOW hour AS (ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT minute, events, CASE WHEN minutes = 60 THEN mean END AS expected,
       CASE WHEN minutes = 60 AND spread > 0 THEN (events - mean) / spread END AS score
FROM s WHERE events IS NOT NULL
"""
