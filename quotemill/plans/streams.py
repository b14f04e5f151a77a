"""Queries that run a streaming service over all available input and return its saved output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from quotemill.functions.commodities import is_crop
from quotemill.operators.scraping import PAGE_QUOTE_VALUE_COLUMNS, explode_run_quotes
from quotemill.outputs import Outputs
from quotemill.profiles import BY_SETTINGS, NULL_KEEP, ZERO_FILL
from quotemill.streaming.csv_files import DashboardStatusService
from quotemill.streaming.pages import SnapshotService, UptimeService
from quotemill.streaming.quotes import (
    QuoteHistoryService,
    SnapshotStatisticsService,
    WindowPriceService,
)


def recurring_service_null_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes in each source's strict snapshot, flagging those shown on its dashboard."""
    service = SnapshotService(
        Outputs.for_job(spark, "recurring_service_null_keep"), NULL_KEEP
    )
    quotes = explode_run_quotes(service.catch_up(data_dir).current())
    on_dashboard = is_crop("commodity").alias("on_dashboard")
    return quotes.select(
        "source_id", "row_idx", "page_id", *PAGE_QUOTE_VALUE_COLUMNS, on_dashboard
    )


def recurring_service_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard state for each source's lenient snapshot."""
    service = SnapshotService(
        Outputs.for_job(spark, "recurring_service_zero_fill"), ZERO_FILL
    )
    dashboards = service.catch_up(data_dir).dashboards()
    return dashboards.select(
        "source_id",
        "page_id",
        "snapshot_rows",
        "shown_rows",
        array_max("price_series.price").alias("max_shown_price"),
        col("price_title").alias("chart_title"),
        "last_update",
    )


def recurring_service_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six summary statistics of each source's snapshot, using its own rule profile."""
    outputs = Outputs.for_job(spark, "recurring_service_by_settings")
    return (
        SnapshotService(outputs, BY_SETTINGS, data_dir).catch_up(data_dir).statistics()
    )


def recurring_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard's message and last-update label, based on its latest CSV file."""
    service = DashboardStatusService(
        Outputs.for_job(spark, "recurring_dashboard_refresh")
    )
    columns = (
        "source_id",
        "file_id",
        "shown_rows",
        "message",
        "last_update",
        "show_alert",
    )
    return service.catch_up(data_dir).current().select(*columns)


def stream_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned quote history, deduplicated across redeliveries and restarts."""
    service = QuoteHistoryService(Outputs.for_job(spark, "stream_clean_quotes"))
    return service.catch_up(data_dir).current()


def stream_snapshot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six summary statistics of each source's latest run."""
    service = SnapshotStatisticsService(
        Outputs.for_job(spark, "stream_snapshot_statistics")
    )
    return service.catch_up(data_dir).current()


def stream_window_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics per commodity and 30-minute window, including late-arriving rows."""
    service = WindowPriceService(Outputs.for_job(spark, "stream_window_prices"))
    return service.catch_up(data_dir).current()


def stream_uptime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uptime sessions of each source's scraper."""
    service = UptimeService(Outputs.for_job(spark, "stream_uptime_sessions"))
    return service.catch_up(data_dir).current()
