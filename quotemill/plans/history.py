"""Queries that analyze price history over time and across sources."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import markets, price_history
from quotemill.operators.ticks import to_ticks
from quotemill.outputs import Outputs
from quotemill.sources.tables import read_table


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commodities added, removed or repriced between a source's consecutive runs."""
    return price_history.diff_consecutive_runs(
        to_ticks(read_table(spark, data_dir, "raw_quotes"))
    )


def price_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the price history as SCD Type 2 rows, one per period of constant price."""
    periods = price_history.validity_periods(
        to_ticks(read_table(spark, data_dir, "raw_quotes"))
    )
    return (
        Outputs.for_job(spark, "price_validity_periods")
        .table("periods")
        .replace(periods)
    )


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices per source and commodity."""
    return price_history.compute_daily_ohlc(
        to_ticks(read_table(spark, data_dir, "raw_quotes"))
    )


def rolling_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max price over a trailing 24-hour window for each tick."""
    return price_history.rolling_statistics(
        to_ticks(read_table(spark, data_dir, "raw_quotes"))
    )


def fit_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear price trend per source and commodity, and extrapolate it to the next run."""
    return price_history.fit_linear_trends(
        to_ticks(read_table(spark, data_dir, "raw_quotes"))
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers across all sources."""
    return markets.rank_top_movers(read_table(spark, data_dir, "raw_quotes"))


def cross_source_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far from the cross-source median, e.g. from digit errors or decimal commas."""
    return markets.find_price_outliers(
        to_ticks(read_table(spark, data_dir, "raw_quotes"))
    )


def agricultural_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily price changes for each pair of crops."""
    return markets.compute_crop_correlations(read_table(spark, data_dir, "raw_quotes"))
