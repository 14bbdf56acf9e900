"""Reference SQL (DuckDB dialect) for the listing jobs that need no HTML parsing."""

FETCHED_OK_PAGES_SQL = """
SELECT url, status, html, fetched_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY url ORDER BY fetched_at DESC, html DESC NULLS LAST) AS rn
  FROM fetched_pages
) WHERE rn = 1 AND status = 200 AND html IS NOT NULL"""
