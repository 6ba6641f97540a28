"""Reference SQL (DuckDB dialect) for the word-message jobs, over ``word_messages``."""

# Words of a value under the single-space rule (trailing empty words dropped).
WORDS_OF_VALUE = (
    "CASE WHEN value IS NULL THEN []::VARCHAR[] WHEN value = '' THEN [''] "
    "WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END"
)

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({WORDS_OF_VALUE}) AS word FROM word_messages) GROUP BY word
"""

TOKENIZE_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", CAST(pos - 1 AS INTEGER) AS pos, words[pos] AS word
FROM (SELECT topic, partition, "offset", {WORDS_OF_VALUE} AS words FROM word_messages) m,
     range(1, len(words) + 1) r(pos)
"""

# The start of every 10 s window sliding by 2 s that holds a timestamp: five per row.
SLIDING_STARTS = "unnest([0, 1, 2, 3, 4]) AS k"
SLIDING_START_OF = "floor(epoch(timestamp) / 2) * 2 - 2 * k"

SLIDING_WORDS = f"""
SELECT {SLIDING_START_OF} AS s, word
FROM (SELECT timestamp, unnest({WORDS_OF_VALUE}) AS word FROM word_messages), (SELECT {SLIDING_STARTS})
"""

SLIDING_WORD_COUNT_SQL = f"""
SELECT make_timestamp(CAST(s * 1000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((s + 10) * 1000000 AS BIGINT)) AS window_end, word, count(*) AS n
FROM ({SLIDING_WORDS}) GROUP BY s, word
"""

TOP_WORDS_PER_WINDOW_SQL = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT window_start, word, n, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS rank
  FROM ({SLIDING_WORD_COUNT_SQL})
) WHERE rank <= 10
"""

SLIDING_MESSAGE_COUNT_SQL = f"""
SELECT make_timestamp(CAST(s * 1000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((s + 10) * 1000000 AS BIGINT)) AS window_end, count(*) AS messages
FROM (SELECT {SLIDING_START_OF} AS s FROM word_messages, (SELECT {SLIDING_STARTS})) GROUP BY s
"""

BATCH_WORD_COUNT_SQL = f"""
SELECT make_timestamp(CAST(s * 1000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((s + 1) * 1000000 AS BIGINT)) AS window_end, word, count(*) AS n
FROM (SELECT floor(epoch(timestamp)) AS s, unnest({WORDS_OF_VALUE}) AS word FROM word_messages)
GROUP BY s, word
"""

MIRROR_WORD_MESSAGES_SQL = "SELECT CAST(NULL AS VARCHAR) AS key, value FROM word_messages WHERE value IS NOT NULL"
