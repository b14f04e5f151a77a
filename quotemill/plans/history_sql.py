"""DuckDB SQL reference queries for the price history plans."""

from quotemill.plans import shared_sql as sql

RUN_TO_RUN_CHANGES = f"""
WITH ticks AS {sql.TICKS}, pairs AS (
    SELECT *, lag(run_at) OVER (PARTITION BY source_id ORDER BY run_at) AS previous_run_at
    FROM (SELECT DISTINCT source_id, run_at FROM ticks) QUALIFY previous_run_at IS NOT NULL
), earlier AS (
    SELECT pairs.*, commodity, price AS old_price
    FROM pairs JOIN ticks ON ticks.source_id = pairs.source_id AND ticks.run_at = previous_run_at
), later AS (
    SELECT pairs.*, commodity, price AS new_price FROM pairs JOIN ticks USING (source_id, run_at)
)
SELECT source_id, run_at, commodity, previous_run_at,
    CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed'
        ELSE 'repriced' END AS change_kind, old_price, new_price
FROM earlier FULL JOIN later USING (source_id, run_at, previous_run_at, commodity)
WHERE old_price IS DISTINCT FROM new_price"""

PRICE_VALIDITY_PERIODS = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, commodity ORDER BY run_at)
        - row_number() OVER (PARTITION BY source_id, commodity, price ORDER BY run_at) AS island
    FROM {sql.TICKS}
)
SELECT source_id, commodity, min(run_at) AS valid_from,
    lead(min(run_at)) OVER (PARTITION BY source_id, commodity ORDER BY min(run_at)) AS valid_to,
    max(run_at) AS last_seen_at, price, count(*) AS n_ticks
FROM islands GROUP BY source_id, commodity, price, island"""

DAILY_PRICE_BARS = f"""
WITH bars AS (
    SELECT source_id, commodity, CAST(run_at AS DATE) AS run_date,
        first(price ORDER BY run_at) AS open_price, max(price) AS high_price,
        min(price) AS low_price, last(price ORDER BY run_at) AS close_price, count(*) AS n_ticks
    FROM {sql.TICKS} GROUP BY ALL
)
SELECT *,
    lag(close_price) OVER (PARTITION BY source_id, commodity ORDER BY run_date) AS previous_close
FROM bars"""

ROLLING_PRICE_STATISTICS = f"""
SELECT *, count(*) OVER recent AS n_ticks, avg(price) OVER recent AS average_price,
    min(price) OVER recent AS min_price, max(price) OVER recent AS max_price
FROM {sql.TICKS}
WINDOW recent AS (
    PARTITION BY source_id, commodity ORDER BY epoch_us(run_at) RANGE 86399999999 PRECEDING
)"""

FIT_PRICE_TRENDS = f"""
WITH timed AS (
    SELECT *, (epoch_us(run_at) - epoch_us(min(run_at) OVER (PARTITION BY source_id, commodity)))
        / 3600e6 AS elapsed
    FROM {sql.TICKS}
)
SELECT source_id, commodity, count(*) AS n_ticks,
    if(min(price) = max(price), 0, regr_slope(price, elapsed)) AS slope_per_hour,
    max(run_at) + INTERVAL 30 MINUTE AS forecast_at,
    avg(price) + slope_per_hour * (max(elapsed) + 0.5 - avg(elapsed)) AS forecast_price
FROM timed GROUP BY source_id, commodity HAVING count(*) >= 3"""

DAILY_TOP_MOVERS = f"""
WITH closes AS (
    SELECT CAST(run_at AS DATE) AS run_date, {sql.name("commodity")} AS commodity_name, source_id,
        first(change_frac ORDER BY run_at DESC, row_idx) AS closing
    FROM {sql.STRICT_QUOTES} GROUP BY ALL
), medians AS (
    SELECT run_date, commodity_name, {sql.lower_median("closing")} AS change_frac,
        count(*) AS n_sources
    FROM closes WHERE commodity_name <> '' GROUP BY run_date, commodity_name
)
SELECT run_date, if(change_frac > 0, 'gainer', 'loser') AS side,
    CAST(row_number() OVER (
        PARTITION BY run_date, change_frac > 0 ORDER BY abs(change_frac) DESC, commodity_name
    ) AS INTEGER) AS place, commodity_name, change_frac, n_sources
FROM medians WHERE change_frac <> 0 QUALIFY place <= 10"""

CROSS_SOURCE_OUTLIERS = f"""
WITH ticks AS (
    SELECT *, CAST(run_at AS DATE) AS run_date FROM {sql.TICKS}
), per_source AS (
    SELECT commodity, run_date, {sql.lower_median("price")} AS middle
    FROM ticks GROUP BY commodity, run_date, source_id
), consensus AS (
    SELECT commodity, run_date, {sql.lower_median("middle")} AS consensus_price,
        count(*) AS n_sources
    FROM per_source GROUP BY commodity, run_date
)
SELECT source_id, run_at, commodity, price, consensus_price, n_sources
FROM ticks JOIN consensus USING (commodity, run_date)
WHERE price > 2 * consensus_price OR 2 * price < consensus_price"""

AGRICULTURAL_CORRELATIONS = f"""
WITH changes AS (
    SELECT source_id, run_at, {sql.name("commodity")} AS term, arg_min(change_frac, row_idx) AS x
    FROM {sql.STRICT_QUOTES} WHERE abs(change_frac) < 1 GROUP BY ALL
), pairs AS (
    SELECT term_a, unnest({sql.CROPS}) AS term_b FROM (SELECT unnest({sql.CROPS}) AS term_a)
), together AS (
    SELECT a.term AS term_a, b.term AS term_b, a.x, b.x AS y
    FROM changes a JOIN changes b USING (source_id, run_at)
    WHERE {sql.is_crop("a.term")} AND {sql.is_crop("b.term")}
)
SELECT term_a, term_b, count(x) AS n_runs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN together USING (term_a, term_b)
WHERE term_a < term_b GROUP BY term_a, term_b"""
