"""DuckDB SQL reference queries for the exact statistics plans."""

from quotemill.plans import shared_sql as sql

_METRIC_TEMPLATES = {
    "mean_value": "avg({0})",
    "std_value": "stddev_samp({0})",
    "min_value": "min({0})",
    "p25": "quantile_cont({0}, 0.25)",
    "p50": "quantile_cont({0}, 0.5)",
    "p75": "quantile_cont({0}, 0.75)",
    "max_value": "max({0})",
}
_PROFILE_TEMPLATE = "'{0}' AS column_name, count({0}) AS n_values, " + ", ".join(
    f"if(abs({expr}) < 1e-12, 0, {expr}) AS {alias}"
    for alias, expr in _METRIC_TEMPLATES.items()
)

OVERALL_STATISTICS = f"""
SELECT 'null_keep' AS rule_profile, {sql.SUMMARY_STATISTICS} FROM {sql.STRICT_QUOTES}
UNION ALL
SELECT 'zero_fill', {sql.SUMMARY_STATISTICS} FROM {sql.LENIENT_QUOTES}"""

RUN_STATISTICS = f"""
SELECT source_id, run_at, {sql.SUMMARY_STATISTICS} FROM {sql.STRICT_QUOTES} GROUP BY ALL"""

SNAPSHOT_STATISTICS_LONG = f"""
SELECT source_id,
    unnest(['Total Commodities', 'Average Price', 'Max Price', 'Min Price', 'Positive Changes',
        'Negative Changes']) AS metric,
    unnest([total_commodities, average_price, max_price, min_price, positive_changes,
        negative_changes]) AS metric_value
FROM (SELECT source_id, {sql.SUMMARY_STATISTICS} FROM stored_quotes GROUP BY source_id)"""

RUN_COLUMN_PROFILES = f"""
WITH quotes AS {sql.STRICT_QUOTES}
SELECT source_id, run_at, {_PROFILE_TEMPLATE.format("price")} FROM quotes GROUP BY source_id, run_at
UNION ALL
SELECT source_id, run_at, {_PROFILE_TEMPLATE.format("change_frac")} FROM quotes GROUP BY source_id, run_at"""

OVERALL_COLUMN_PROFILE = f"""
WITH quotes AS {sql.STRICT_QUOTES}
SELECT {_PROFILE_TEMPLATE.format("price")} FROM quotes
UNION ALL
SELECT {_PROFILE_TEMPLATE.format("change_frac")} FROM quotes"""
