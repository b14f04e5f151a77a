"""DuckDB SQL for the expected contents of the tables written by the storage queries."""

from quotemill.plans import shared_sql as sql

EXPORT_CSV_SNAPSHOTS = f"""
SELECT source_id, row_idx, nullif(commodity, '') AS commodity, price, change_frac,
    date_trunc('second', quoted_at) AS quoted_at,
    {", ".join(f"nullif({column}, '') AS {column}" for column in sql.TEXT_COLUMNS.split(", "))}
FROM stored_quotes"""

LOAD_RELATIONAL_TABLE = f"""
SELECT source_id, row_idx, run_at, commodity, if(isfinite(price), price, NULL) AS price,
    if(isfinite(change_frac), change_frac, NULL) AS change_frac, quoted_at, {sql.TEXT_COLUMNS}
FROM {sql.LENIENT_QUOTES} QUALIFY run_at = max(run_at) OVER (PARTITION BY source_id)"""

REPLACE_SOURCE_SNAPSHOTS = f"""
WITH newest AS (
    SELECT * FROM {sql.STRICT_QUOTES} QUALIFY run_at = max(run_at) OVER (PARTITION BY source_id)
), newer AS (
    SELECT * FROM newest WHERE NOT EXISTS (
        SELECT 1 FROM stored_quotes held
        WHERE held.source_id = newest.source_id AND held.run_at >= newest.run_at
    )
)
SELECT source_id, row_idx, run_at, {sql.VALUE_COLUMNS}, 'new' AS origin FROM newer
UNION ALL
SELECT source_id, row_idx, run_at, {sql.VALUE_COLUMNS}, 'stored'
FROM stored_quotes WHERE source_id NOT IN (SELECT source_id FROM newer)"""

UPSERT_LATEST_PRICES = f"""
WITH offers AS (
    SELECT source_id, commodity, arg_min(price, row_idx) AS price,
        arg_min(run_at, row_idx) AS run_at, true AS was_stored
    FROM stored_quotes WHERE price > 0 GROUP BY source_id, commodity
    UNION ALL
    SELECT source_id, commodity, price, run_at, false FROM {sql.TICKS}
)
SELECT source_id, commodity, price, run_at,
    CASE WHEN was_stored THEN 'kept' WHEN bool_or(was_stored) OVER series THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM offers WINDOW series AS (PARTITION BY source_id, commodity)
QUALIFY row_number() OVER (series ORDER BY run_at DESC, was_stored DESC) = 1"""

BACKFILL_QUOTE_HISTORY = f"""
WITH lenient AS (
    SELECT source_id FROM quote_sources WHERE rule_profile = 'zero_fill'
), history AS (
    SELECT *, 'zero_fill' AS rule_profile FROM {sql.LENIENT_QUOTES}
    WHERE source_id IN (SELECT source_id FROM lenient)
    UNION ALL
    SELECT *, 'null_keep' FROM {sql.STRICT_QUOTES}
    WHERE source_id NOT IN (SELECT source_id FROM lenient)
)
SELECT CAST(run_at AS DATE) AS run_date, rule_profile, count(DISTINCT source_id) AS n_sources,
    count(DISTINCT (source_id, run_at)) AS n_runs, count(*) AS n_quotes,
    count(*) FILTER (price > 0) AS n_priced, max(run_at) AS last_run_at
FROM history GROUP BY ALL"""
