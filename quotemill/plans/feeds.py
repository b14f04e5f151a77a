"""Queries that filter quotes and build dashboard feeds."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import feeds, filters
from quotemill.outputs import Outputs
from quotemill.sources.tables import read_table


def filter_agricultural_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each run to crops by name, ignoring units. Keep all rows if none match."""
    return filters.filter_crops_by_name(read_table(spark, data_dir, "raw_quotes"))


def filter_by_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each stored snapshot by its source's watchlist. Keep all rows if none match."""
    return filters.apply_watchlist_filter(
        read_table(spark, data_dir, "stored_quotes"),
        read_table(spark, data_dir, "quote_sources"),
        read_table(spark, data_dir, "watch_terms"),
    )


def watchlist_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical matches per watchlist term to find unmatched and overly broad terms."""
    raw_quotes = read_table(spark, data_dir, "raw_quotes")
    return filters.count_term_hits(
        raw_quotes, read_table(spark, data_dir, "watch_terms")
    )


def price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for each source's price bar chart."""
    return feeds.price_bars(read_table(spark, data_dir, "stored_quotes"))


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for each source's price change bar chart."""
    return feeds.build_change_bars(read_table(spark, data_dir, "stored_quotes"))


def feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard status line for each source."""
    stored_quotes = read_table(spark, data_dir, "stored_quotes")
    return feeds.build_dashboard_status(
        stored_quotes, read_table(spark, data_dir, "quote_sources")
    )


def display_table_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each display table as pages of labels and JSON records, and return them exploded."""
    pages = feeds.build_display_pages(read_table(spark, data_dir, "stored_quotes"))
    saved_pages = (
        Outputs.for_job(spark, "display_table_pages").table("pages").replace(pages)
    )
    return feeds.explode_display_pages(saved_pages)


def answer_refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run served for each logged refresh request, with its age and a page summary."""
    requests = read_table(spark, data_dir, "refresh_requests")
    return feeds.replay_refresh_requests(
        requests, read_table(spark, data_dir, "raw_quotes")
    )
