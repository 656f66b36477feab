"""DuckDB reference SQL for the page queries that do not require HTML parsing."""

PAGE_FRONTIER = r"""
WITH counted AS (
    SELECT *, unnest(generate_series(1, coalesce(nb_pages, 2))) AS page
    FROM crawl_targets
    WHERE contains(url_template, '{}') AND coalesce(nb_pages, 2) BETWEEN 1 AND 100
), bounded AS (
    SELECT *, regexp_extract(url_template, '\[([0-9]{1,6})-([0-9]{1,6})\]', ['low', 'high']) AS bounds
    FROM crawl_targets
    WHERE NOT contains(url_template, '{}')
), ranged AS (
    SELECT *, unnest(generate_series(try_cast(bounds.low AS BIGINT), try_cast(bounds.high AS BIGINT))) AS page
    FROM bounded
)
SELECT target_id, page, source, replace(url_template, '{}', page::VARCHAR) AS url FROM counted
UNION ALL
SELECT target_id, page, source, regexp_replace(url_template, '\[[0-9]{1,6}-[0-9]{1,6}\]', page::VARCHAR)
FROM ranged
"""

CURRENT_PAGES = """
WITH all_fetches AS (
    SELECT 'listing' AS kind, * FROM listing_pages UNION SELECT 'detail', * FROM detail_pages
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY kind, url) AS fetches FROM all_fetches
)
SELECT kind, url, fetch_id, fetched_at, strlen(html) AS html_bytes, fetches
FROM counted
WHERE html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
