"""Queries that compute exact and approximate (sketch-based) quote statistics."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import estimates, statistics
from quotemill.operators.cleaning import RUN_KEY, clean_quotes, apply_per_run
from quotemill.operators.ticks import to_ticks
from quotemill.operators.trimming import compute_trimmed_statistics
from quotemill.sources.tables import read_table


def overall_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six summary statistics over all quotes for each rule profile."""
    return statistics.summarize_by_profile(read_table(spark, data_dir, "raw_quotes"))


def run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six summary statistics for each run using the strict profile."""
    raw_quotes = read_table(spark, data_dir, "raw_quotes")
    return apply_per_run(
        raw_quotes, lambda df: statistics.summarize(clean_quotes(df), RUN_KEY)
    )


def snapshot_statistics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each stored snapshot's statistics to one labelled row per metric for reporting."""
    stored_quotes = read_table(spark, data_dir, "stored_quotes")
    return statistics.unpivot_statistics(
        statistics.summarize(stored_quotes, ["source_id"])
    )


def run_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles of price and change per run."""
    return statistics.describe_runs(read_table(spark, data_dir, "raw_quotes"))


def overall_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of price and change over all runs."""
    return statistics.describe_quotes(
        apply_per_run(read_table(spark, data_dir, "raw_quotes"), clean_quotes)
    )


def trimmed_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's price mean and range, trimming outliers that remain after cleaning."""
    return compute_trimmed_statistics(
        to_ticks(read_table(spark, data_dir, "raw_quotes"))
    )


def approx_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per commodity."""
    return estimates.estimate_price_quartiles(read_table(spark, data_dir, "raw_quotes"))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of commodity names and price series."""
    return estimates.estimate_daily_coverage(read_table(spark, data_dir, "raw_quotes"))


def approx_frequent_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which commodity names account for at least 1% of all rows, and flag the crops."""
    return estimates.estimate_frequent_names(read_table(spark, data_dir, "raw_quotes"))
