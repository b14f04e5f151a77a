"""DuckDB SQL reference queries for the data cleaning plans."""

from quotemill.plans import shared_sql as sql

CLEAN_QUOTES_NULL_KEEP = f"SELECT * FROM {sql.STRICT_QUOTES}"

CLEAN_QUOTES_ZERO_FILL = f"SELECT * FROM {sql.LENIENT_QUOTES}"

RECLEAN_STORED_QUOTES = f"""
SELECT source_id, run_at, min(row_idx) AS row_idx, commodity,
    CASE WHEN price > 0 THEN price END AS price,
    greatest(-1, least(1, coalesce(change_frac, 0))) AS change_frac,
    coalesce(quoted_at, run_at) AS quoted_at, {sql.TEXT_COLUMNS}
FROM stored_quotes
GROUP BY ALL"""

COMMODITY_CATALOG = f"""
WITH cells AS (
    SELECT *, {sql.name("commodity")} AS commodity_name,
        string_split({sql.trim("commodity")}, chr(10)) AS lines
    FROM raw_quotes
)
SELECT commodity_name, if(len(lines) > 1, {sql.trim("lines[-1]")}, '') AS unit,
    count(DISTINCT source_id) AS n_sources, count(DISTINCT (source_id, run_at)) AS n_runs,
    min(run_at) AS first_seen, max(run_at) AS last_seen,
    {sql.is_crop("commodity_name")} AS is_agricultural
FROM cells WHERE commodity_name <> '' GROUP BY ALL"""

REPEATED_QUOTES = f"""
SELECT source_id, run_at, min(row_idx) AS row_idx, commodity, count(*) AS n_copies,
    count(DISTINCT row_idx) AS n_positions
FROM {sql.STRICT_ROWS} WHERE commodity IS NOT NULL
GROUP BY source_id, run_at, {sql.VALUE_COLUMNS} HAVING count(*) > 1"""

QUARANTINE_BAD_CELLS = f"""
WITH cells AS (
    SELECT DISTINCT source_id, run_at, row_idx,
        unnest(['commodity', 'price', 'change', 'timestamp']) AS field_name,
        unnest([commodity, price_text, change_text, stamp_text]) AS raw_text
    FROM raw_quotes
), readings AS (
    SELECT *, {sql.extract_number("raw_text")} AS price, {sql.parse_strict_percent("raw_text")} AS change,
        {sql.stamp("raw_text")} AS stamp
    FROM cells
)
SELECT source_id, run_at, row_idx, field_name,
    CASE WHEN raw_text IS NULL THEN 'missing'
        WHEN field_name = 'price' AND price IS NULL THEN 'unreadable'
        WHEN field_name = 'price' AND price <= 0 THEN 'not_positive'
        WHEN field_name = 'change' AND change IS NULL THEN 'unreadable'
        WHEN field_name = 'change' AND abs(change) > 100 THEN 'clipped'
        WHEN field_name = 'timestamp' AND stamp IS NULL THEN 'unreadable'
    END AS reason, raw_text
FROM readings WHERE reason IS NOT NULL"""

RUN_COUNTERS = f"""
WITH scraped AS (
    SELECT source_id, run_at, count(*) AS rows_in, count(*) - count(commodity) AS null_commodities,
        count(commodity) FILTER (price IS NULL) AS invalid_prices
    FROM {sql.STRICT_ROWS} GROUP BY ALL
), cleaned AS (
    SELECT source_id, run_at, count(*) AS kept,
        count(*) FILTER ({sql.is_crop("commodity")}) AS crops
    FROM {sql.STRICT_QUOTES} GROUP BY ALL
)
SELECT scraped.*, rows_in - null_commodities - coalesce(kept, 0) AS repeats_removed,
    coalesce(kept, 0) AS rows_out, coalesce(crops, 0) AS agricultural_rows,
    CASE WHEN kept IS NULL THEN 'empty' WHEN crops = 0 THEN 'no_agricultural'
        ELSE 'ok' END AS status
FROM scraped LEFT JOIN cleaned USING (source_id, run_at)"""

COMPARE_PROFILES = f"""
SELECT source_id, count(a.commodity) AS null_keep_rows, count(b.commodity) AS zero_fill_rows,
    avg(a.price) AS null_keep_average, avg(b.price) AS zero_fill_average,
    count(a.row_idx - b.row_idx) FILTER (a.price IS DISTINCT FROM b.price) AS price_differs,
    count(a.row_idx - b.row_idx) FILTER (a.change_frac IS DISTINCT FROM b.change_frac)
        AS change_differs,
    count(a.row_idx - b.row_idx) FILTER (a.quoted_at IS DISTINCT FROM b.quoted_at) AS time_differs
FROM {sql.STRICT_QUOTES} a FULL JOIN {sql.LENIENT_QUOTES} b USING (source_id, run_at, row_idx)
GROUP BY source_id"""

PARSE_PERIOD_CHANGES = f"""
WITH cells AS (
    SELECT DISTINCT source_id, run_at, row_idx,
        unnest(['weekly', 'monthly', 'ytd', 'yoy']) AS period_name, commodity,
        unnest([weekly_text, monthly_text, ytd_text, yoy_text]) AS cell
    FROM raw_quotes WHERE commodity IS NOT NULL
)
SELECT * EXCLUDE (cell), {sql.parse_strict_percent("cell")} / 100 + 0 AS change_frac
FROM cells WHERE isfinite(change_frac)"""

RESOLVE_QUOTE_DATES = f"""
WITH cells AS (
    SELECT DISTINCT source_id, run_at, row_idx, lower({sql.trim("date_text")}) AS spelling,
        CAST(run_at AS DATE) AS run_date
    FROM raw_quotes WHERE commodity IS NOT NULL
), ages AS (
    SELECT run_date, CAST(unnest(range(366)) AS INTEGER) AS age_days
    FROM (SELECT DISTINCT run_date FROM cells)
), calendar AS (
    SELECT DISTINCT *, run_date - age_days AS trade_date,
        lower(unnest([strftime(trade_date, '%b/%d'), strftime(trade_date, '%b/%-d')])) AS spelling
    FROM ages
)
SELECT source_id, run_at, row_idx, max(trade_date) AS trade_date, min(age_days) AS age_days
FROM cells LEFT JOIN calendar USING (run_date, spelling) GROUP BY source_id, run_at, row_idx"""

PREVIEW_RUNS = f"""
SELECT source_id, run_at,
    CAST(row_number() OVER (PARTITION BY source_id, run_at ORDER BY row_idx) AS INT) AS sample_no,
    row_idx, commodity, price, change_frac
FROM {sql.STRICT_QUOTES} QUALIFY sample_no <= 2"""

SCHEDULE_AUDIT = """
WITH runs AS (
    SELECT source_id, run_at, min(landed_at) AS landed_at FROM raw_quotes GROUP BY ALL
), gaps AS (
    SELECT source_id, epoch_us(run_at) - epoch_us(lag(run_at) OVER in_order) AS gap,
        landed_at > min(landed_at)
            OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken
    FROM runs WINDOW in_order AS (PARTITION BY source_id ORDER BY run_at)
)
SELECT source_id, count(*) AS n_runs,
    CAST(sum(greatest(floor(gap / 1800e6 + 0.5) - 1, 0)) AS BIGINT) AS missed_runs,
    max(gap) // 1000000 AS longest_gap_seconds, count(*) FILTER (overtaken) AS overtaken_runs
FROM gaps GROUP BY source_id"""
