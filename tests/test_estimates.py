"""Tests that sketch-based estimates are within their stated error bounds of the exact results."""

from collections import Counter

from pyspark.sql.functions import col, when

from quotemill.operators import estimates
from quotemill.plans import shared_sql, statistics
from tests.brute_force import CROPS
from tests.support import run_duckdb_query

NAMED_ROWS_SQL = f"""
    SELECT source_id, CAST(run_at AS DATE) AS run_date, {shared_sql.name("commodity")} AS spelling
    FROM raw_quotes WHERE spelling <> ''"""


def test_approx_price_quartiles(spark, data_dir):
    prices_sql = f"SELECT commodity, list(price) AS prices FROM {shared_sql.PRICED_ROWS} GROUP BY ALL"
    prices_by_commodity = {
        row["commodity"]: row["prices"]
        for row in run_duckdb_query(data_dir, prices_sql)
    }
    result = statistics.approx_price_profile(spark, data_dir).collect()
    assert sorted(row.commodity for row in result) == sorted(prices_by_commodity)
    for row in result:
        prices = prices_by_commodity[row.commodity]
        assert row.n_prices == len(prices)
        assert (row.min_price, row.max_price) == (min(prices), max(prices))
        assert row.p25 <= row.p50 <= row.p75
        for quantile, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert value in prices
            assert sum(price < value for price in prices) <= (quantile + 0.01) * len(
                prices
            )
            assert sum(price <= value for price in prices) >= (quantile - 0.01) * len(
                prices
            )


def test_approx_daily_coverage(spark, data_dir):
    rows = [tuple(row.values()) for row in run_duckdb_query(data_dir, NAMED_ROWS_SQL)]
    result = statistics.approx_daily_coverage(spark, data_dir).collect()
    assert sorted(row.run_date for row in result) == sorted({day for _, day, _ in rows})
    for run_date, *approx_counts in result:
        distinct_sets = (
            {name for _, day, name in rows if day == run_date},
            {(source, name) for source, day, name in rows if day == run_date},
            {(source, name) for source, day, name in rows if day <= run_date},
        )
        for estimate, exact_count in zip(
            approx_counts, map(len, distinct_sets), strict=True
        ):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def check_frequent_names(result_df, exact_counts):
    reported = {row.commodity_name: row for row in result_df.collect()}
    total = exact_counts.total()
    assert {
        name for name in exact_counts if exact_counts[name] >= 0.01 * total
    } <= reported.keys()
    for name, row in reported.items():
        assert exact_counts[name] >= 0.009 * total
        assert abs(row.estimated_rows - exact_counts[name]) <= 0.001 * total
        assert row.is_agricultural == (name in CROPS)


def test_approx_frequent_names(spark, data_dir):
    exact_counts = Counter(
        row["spelling"] for row in run_duckdb_query(data_dir, NAMED_ROWS_SQL)
    )
    check_frequent_names(
        statistics.approx_frequent_commodities(spark, data_dir), exact_counts
    )


def test_frequent_names_when_cardinality_far_exceeds_sketch_size(spark):
    bucket = col("id") % 10_000
    name = (
        when(bucket < 100, "corn")
        .when(bucket < 189, "tin")
        .otherwise(col("id").cast("string"))
    )
    raw_df = spark.range(400_000, numPartitions=4).select(name.alias("commodity"))
    exact_counts = Counter(raw_df.toArrow()["commodity"].to_pylist())
    check_frequent_names(estimates.estimate_frequent_names(raw_df), exact_counts)
