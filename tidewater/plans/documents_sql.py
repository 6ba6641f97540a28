"""Reference SQL (DuckDB dialect) for the document word jobs."""

# The ten most frequent words: pieces between spaces, CR and LF, empties dropped.
TOP_WORDS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(regexp_split_to_array(text, '[ \r\n]')) AS word FROM documents WHERE text IS NOT NULL)
  WHERE word <> '' GROUP BY word
)
ORDER BY n DESC, word LIMIT 10
"""
