"""Reference SQL (DuckDB dialect) stating what the search-log jobs return.

Each statement reads the raw ``query_log`` line table; tests run them next to
the Spark jobs and compare results.
"""

# Valid lines of the search log: six tab-separated fields, integer rank and sequence.
VALID_SEARCH_LOG_SQL = r"""
WITH f AS (
  SELECT path, line_no, string_split(line, chr(9)) AS f FROM query_log
), t AS (
  SELECT path, line_no, f, trim(f[4], ' ') AS r, trim(f[5], ' ') AS s FROM f WHERE len(f) >= 6
)
SELECT path, line_no, f[1] AS access_time, f[2] AS user_id, f[3] AS query_word,
       CAST(r AS INTEGER) AS hit_rank, CAST(s AS INTEGER) AS hit_sequence, f[6] AS hit_url
FROM t
WHERE regexp_full_match(r, '-?[0-9]+') AND regexp_full_match(s, '-?[0-9]+')
  AND TRY_CAST(r AS INTEGER) IS NOT NULL AND TRY_CAST(s AS INTEGER) IS NOT NULL
"""

SEARCH_LOG_INGEST_SQL = f"SELECT * FROM ({VALID_SEARCH_LOG_SQL})"

SEARCH_USER_COUNTS_SQL = f"SELECT user_id AS UserID, count(*) AS PotNum FROM ({VALID_SEARCH_LOG_SQL}) GROUP BY 1"

SEARCH_LOG_PREVIEW_SQL = f"SELECT * FROM ({VALID_SEARCH_LOG_SQL}) ORDER BY path, line_no LIMIT 10"

SEARCH_TOP_QUERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY searches DESC, query_word) AS INTEGER) AS rank, query_word, searches
FROM (SELECT query_word, count(*) AS searches FROM ({VALID_SEARCH_LOG_SQL}) GROUP BY 1)
ORDER BY searches DESC, query_word LIMIT 10
"""

SEARCH_TOP_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY searches DESC, user_id) AS INTEGER) AS rank, user_id, searches
FROM (SELECT user_id, count(*) AS searches FROM ({VALID_SEARCH_LOG_SQL}) GROUP BY 1)
ORDER BY searches DESC, user_id LIMIT 10
"""

SEARCH_HOURLY_VOLUME_SQL = f"""
SELECT CAST(substr(access_time, 1, 2) AS INTEGER) AS hour, count(*) AS searches, count(DISTINCT user_id) AS users
FROM ({VALID_SEARCH_LOG_SQL})
WHERE regexp_full_match(access_time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND CAST(substr(access_time, 1, 2) AS INTEGER) BETWEEN 0 AND 23
GROUP BY 1
"""

SEARCH_CLICK_POSITIONS_SQL = f"""
SELECT hit_rank, count(*) AS searches, count(*) / sum(count(*)) OVER () AS share
FROM ({VALID_SEARCH_LOG_SQL}) GROUP BY 1
"""

FIRST_RESULT_CLICK_RATE_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE hit_rank = 1) AS matches,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE hit_rank = 1) / count(*) END AS rate
FROM ({VALID_SEARCH_LOG_SQL})
"""

SEARCH_SESSIONS_PER_USER_SQL = f"""
WITH s AS (
  SELECT user_id, CAST(substr(access_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(access_time, 4, 2) AS INTEGER) * 60
         + CAST(substr(access_time, 7, 2) AS INTEGER) AS second
  FROM ({VALID_SEARCH_LOG_SQL})
  WHERE regexp_full_match(access_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), d AS (
  SELECT user_id, second, count(*) AS n FROM s GROUP BY 1, 2
), g AS (
  SELECT user_id, n, CASE WHEN lag(second) OVER (PARTITION BY user_id ORDER BY second) IS NULL
                            OR second - lag(second) OVER (PARTITION BY user_id ORDER BY second) > 1800 THEN 1 ELSE 0 END AS start
  FROM d
)
SELECT user_id, sum(n) AS searches, CAST(sum(start) AS BIGINT) AS sessions FROM g GROUP BY user_id
"""

SEARCH_NEXT_QUERIES_SQL = f"""
WITH s AS (
  SELECT DISTINCT user_id, access_time, query_word FROM ({VALID_SEARCH_LOG_SQL})
  WHERE regexp_full_match(access_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), n AS (
  SELECT user_id, query_word, lead(query_word) OVER (PARTITION BY user_id ORDER BY access_time, query_word) AS next_word FROM s
)
SELECT query_word, next_word, count(*) AS steps, count(DISTINCT user_id) AS users
FROM n WHERE query_word <> next_word GROUP BY 1, 2
"""

SEARCH_LOG_MERGE_RETRIES_SQL = r"""
WITH n AS (SELECT path, line_no, line, regexp_extract(path, '[^/]*$') AS name FROM query_log),
p AS (SELECT *, starts_with(name, 'retry-') AS retry, left(path, length(path) - length(name)) AS folder FROM n)
SELECT path, line_no, line FROM p
WINDOW same AS (PARTITION BY folder, line)
QUALIFY NOT retry OR (bool_and(retry) OVER same AND path = min(path) OVER same)
"""
