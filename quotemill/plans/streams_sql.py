"""DuckDB SQL for the expected output of the streaming services once all input is processed."""

from quotemill.plans import shared_sql as sql

STREAM_CLEAN_QUOTES = f"SELECT * EXCLUDE (row_idx) FROM {sql.STRICT_QUOTES}"

STREAM_SNAPSHOT_STATISTICS = f"""
SELECT source_id, run_at, {sql.SUMMARY_STATISTICS} FROM {sql.STRICT_QUOTES} GROUP BY source_id, run_at
QUALIFY run_at = max(run_at) OVER (PARTITION BY source_id)"""

STREAM_WINDOW_PRICES = f"""
SELECT time_bucket(INTERVAL 30 MINUTE, run_at) AS window_start, commodity, count(*) AS n_quotes,
    avg(price) AS average_price, min(price) AS min_price, max(price) AS max_price
FROM {sql.PRICED_ROWS} GROUP BY ALL"""

STREAM_UPTIME_SESSIONS = """
WITH gaps AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY source_id ORDER BY fetched_at)
        + INTERVAL 45 MINUTE AS after_gap
    FROM raw_pages
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY source_id ORDER BY fetched_at) AS nth
    FROM gaps
)
SELECT source_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_pages,
    count(*) FILTER (html IS NULL OR http_status IS NULL OR http_status >= 400) AS n_failed
FROM numbered GROUP BY source_id, nth"""
