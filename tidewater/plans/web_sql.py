"""Reference SQL (DuckDB dialect) for the page-link jobs, over ``web_pages``."""

PAGE_LINKS_SQL = r"""
SELECT DISTINCT url, link FROM (
  SELECT url, substr(q, 2, length(q) - 2) AS link
  FROM (SELECT url, unnest(regexp_extract_all(coalesce(html, ''), '(?:src|href)=("[^"]+"|''[^'']+'')', 1)) AS q FROM web_pages)
) WHERE NOT (starts_with(link, '#') OR starts_with(link, 'javascript:') OR starts_with(link, 'mailto:'))
"""

# scheme, host and port of a page url.
_PARTS = r"'^([A-Za-z][A-Za-z0-9+.\-]*)://([^/:?#]*)(?::([0-9]*))?'"

RESOLVED_LINKS_SQL = f"""
WITH l AS (
  SELECT url, link,
         nullif(regexp_extract(url, {_PARTS}, 1), '') AS scheme,
         regexp_extract(url, {_PARTS}, 2) AS host,
         regexp_extract(url, {_PARTS}, 3) AS port,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://(.*)$', 1) AS rest
  FROM ({PAGE_LINKS_SQL})
), r AS (
  SELECT url, CASE
    WHEN scheme IS NULL THEN NULL
    WHEN starts_with(link, '//') THEN scheme || ':' || link
    WHEN starts_with(link, '/') THEN scheme || '://' || host || CASE WHEN port IN ('', '80') THEN '' ELSE ':' || port END || link
    WHEN starts_with(link, 'http:') OR starts_with(link, 'https:') THEN link
    WHEN contains(rest, '/') THEN regexp_replace(url, '[^/]*$', '') || link
    ELSE url || '/' || link END AS target
  FROM l
)
SELECT DISTINCT url, target FROM r WHERE target IS NOT NULL
"""

HTML_PAGES_SQL = r"""
SELECT url, timezone('UTC', fetched_at) AS fetched_at, status, html FROM web_pages
WHERE headers['Content-Type'] IS NOT NULL
  AND headers['Content-Type'] IS NOT NULL AND headers['Content-Type'] <> ''
  AND regexp_matches(headers['Content-Type'], '\btext/html\b')
"""

LINK_FRONTIER_SQL = f"""
SELECT DISTINCT target AS url FROM ({RESOLVED_LINKS_SQL})
WHERE (starts_with(target, 'http://') OR starts_with(target, 'https://'))
  AND target NOT IN (SELECT url FROM web_pages)
"""

PAGE_INLINK_COUNTS_SQL = f"SELECT target, count(DISTINCT url) AS pages FROM ({RESOLVED_LINKS_SQL}) GROUP BY target"

# Breadth-first crawl from the hub pages, following only html pages, three levels deep.
REACHABLE_PAGES_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT r.url, r.target FROM ({RESOLVED_LINKS_SQL}) r
  WHERE r.url IN (SELECT url FROM ({HTML_PAGES_SQL})) AND r.target IN (SELECT url FROM web_pages)
), walk(url, depth) AS (
  SELECT DISTINCT url, 0 FROM web_pages WHERE regexp_extract(url, {_PARTS}, 2) = 'hub.portal.test'
  UNION
  SELECT e.target, w.depth + 1 FROM walk w JOIN edges e ON e.url = w.url WHERE w.depth < 3
)
SELECT url, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY url
"""

PAGE_HOST_LINKS_SQL = f"""
SELECT src_host, dst_host, count(DISTINCT url) AS pages, count(*) AS links
FROM (
  SELECT url,
         CASE WHEN regexp_extract(url, {_PARTS}, 1) <> '' THEN regexp_extract(url, {_PARTS}, 2) END AS src_host,
         CASE WHEN regexp_extract(target, {_PARTS}, 1) <> '' THEN regexp_extract(target, {_PARTS}, 2) END AS dst_host
  FROM ({RESOLVED_LINKS_SQL})
) WHERE src_host IS NOT NULL AND dst_host IS NOT NULL
GROUP BY 1, 2
"""

BROKEN_PAGE_LINKS_SQL = f"""
WITH latest AS (
  SELECT url, status FROM web_pages QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, status DESC NULLS LAST) = 1
)
SELECT r.url, r.target, l.status FROM ({RESOLVED_LINKS_SQL}) r JOIN latest l ON l.url = r.target WHERE l.status >= 400
"""
