"""DuckDB SQL reference queries for the filter and feed plans."""

from quotemill.plans import shared_sql as sql

_DISPLAYED_QUOTES = sql.filter_with_fallback(
    "stored_quotes", "source_id", sql.is_crop("commodity")
)

FILTER_AGRICULTURAL_BY_NAME = f"""
WITH named AS (SELECT *, {sql.name("commodity")} AS commodity_name FROM {sql.STRICT_QUOTES})
SELECT source_id, run_at, row_idx, commodity_name, price, change_frac, is_fallback
FROM {sql.filter_with_fallback("named", "source_id, run_at", sql.is_crop("commodity_name"))}"""

FILTER_BY_WATCHLIST = f"""
WITH lists AS (
    SELECT list_id, list(nullif(lower({sql.trim("term")}), '')) AS terms
    FROM watch_terms GROUP BY ALL
), judged AS (
    SELECT *, coalesce(
        list_contains(if(list_id IS NULL, {sql.CROPS}, terms), {sql.name("commodity")}), false
    ) AS is_watched
    FROM stored_quotes LEFT JOIN quote_sources USING (source_id) LEFT JOIN lists USING (list_id)
)
SELECT source_id, row_idx, commodity, price, change_frac, is_fallback
FROM {sql.filter_with_fallback("judged", "source_id", "is_watched")}"""

WATCHLIST_TERM_HITS = f"""
WITH listed AS (
    SELECT DISTINCT list_id, lower({sql.trim("term")}) AS term FROM watch_terms
), cells AS (
    SELECT source_id, lower(commodity) AS cell, count(DISTINCT (run_at, row_idx)) AS n
    FROM raw_quotes GROUP BY ALL
)
SELECT list_id, term, CAST(coalesce(sum(n), 0) AS BIGINT) AS substring_rows,
    CAST(coalesce(sum(n) FILTER (cell = term), 0) AS BIGINT) AS exact_rows,
    count(DISTINCT source_id) AS n_sources
FROM listed LEFT JOIN cells ON contains(cell, term) WHERE term <> '' GROUP BY list_id, term"""

PRICE_FEED = f"""
WITH bars AS (
    SELECT *, min(row_idx) OVER bar AS first_idx, sum(price) OVER bar AS bar_total
    FROM {_DISPLAYED_QUOTES} WINDOW bar AS (PARTITION BY source_id, commodity)
)
SELECT source_id, row_idx, commodity, price,
    CAST(dense_rank() OVER (PARTITION BY source_id ORDER BY first_idx) - 1 AS INTEGER) AS bar_no,
    bar_total, if(is_fallback, 'All', 'Agricultural') || ' Commodity Prices' AS chart_title
FROM bars"""

CHANGE_FEED = f"""
SELECT source_id, row_idx, commodity, change_frac, if(change_frac > 0, 'green', 'red') AS colour,
    CAST(CAST(CAST(change_frac AS VARCHAR) AS DECIMAL(34, 4)) * 100 AS DECIMAL(34, 2)) || '%'
        AS change_label
FROM {_DISPLAYED_QUOTES}"""

FEED_STATUS = f"""
WITH held AS (
    SELECT source_id, count(*) AS n_held FROM stored_quotes GROUP BY ALL
), shown AS (
    SELECT source_id, if(is_fallback, 'all', 'agricultural') AS kind, count(*) AS n_shown,
        max(quoted_at) AS last_quoted_at
    FROM {_DISPLAYED_QUOTES} GROUP BY ALL
)
SELECT source_id, coalesce(kind, 'no_data') AS status, coalesce(n_held, 0) AS stored_rows,
    coalesce(n_shown, 0) AS shown_rows, last_quoted_at,
    if(kind IS NULL, 'No data',
        'Last Updated: ' || coalesce({sql.stamp_text("last_quoted_at")}, 'Unknown')) AS last_update
FROM held JOIN shown USING (source_id) FULL JOIN quote_sources USING (source_id)"""

ANSWER_REFRESH_REQUESTS = f"""
WITH runs AS (
    SELECT source_id, run_at, list(commodity ORDER BY row_idx) AS shown
    FROM {sql.filter_with_fallback(sql.STRICT_QUOTES, "source_id, run_at", sql.is_crop("commodity"))}
    GROUP BY ALL
), served AS (
    SELECT request_id, requested_at, run_at, CAST(coalesce(page_no, 0) AS BIGINT) * 10 AS skipped,
        CASE WHEN skipped >= 0 THEN shown[skipped + 1:skipped + 10] END AS page
    FROM (SELECT DISTINCT * FROM refresh_requests) requests
    ASOF LEFT JOIN runs ON requests.source_id = runs.source_id AND requested_at >= run_at
)
SELECT request_id, run_at AS served_run_at,
    (epoch_us(requested_at) - epoch_us(run_at)) // 1000000 AS age_seconds,
    coalesce(len(page), 0) AS page_rows, page[1] AS first_commodity
FROM served"""
