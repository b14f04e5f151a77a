"""Queries that write, read and validate the CSV snapshots used by dashboards."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs.scrape import scrape_and_save
from quotemill.operators import csv_snapshots
from quotemill.operators.cleaning import with_rule_profile
from quotemill.operators.dashboards import (
    explode_display_records,
    build_file_dashboards,
    build_saved_dashboards,
    explode_shown_records,
)
from quotemill.operators.reconciliation import compare_saved_snapshots
from quotemill.operators.scraping import is_accepted, scrape_pages
from quotemill.outputs import Outputs
from quotemill.profiles import BY_SETTINGS, NULL_KEEP, ZERO_FILL, Profile
from quotemill.sources.tables import read_documents, read_table


def render_csv_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each accepted page as a dashboard CSV, cleaned with its source's rule profile."""
    runs = scrape_pages(_read_pages_with_profile(spark, data_dir), BY_SETTINGS)
    return csv_snapshots.render_csv_files(runs.filter(is_accepted()))


def publish_dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each source's snapshot to its dashboard CSV file and return the file contents."""
    outputs = Outputs.for_job(spark, "publish_dashboard_files")
    snapshots = scrape_and_save(
        _read_pages_with_profile(spark, data_dir), BY_SETTINGS, outputs
    ).snapshots
    files = outputs.dashboard_files.read().join(snapshots, "source_id")
    return files.select("source_id", "page_id", "csv_text")


def scrape_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape the pages, build each source's dashboard from its saved CSV, and return its rows."""
    outputs = Outputs.for_job(spark, "scrape_to_dashboard_job")
    scrape_and_save(_read_pages_with_profile(spark, data_dir), BY_SETTINGS, outputs)
    sources = read_table(spark, data_dir, "quote_sources").select("source_id")
    files = outputs.dashboard_files.read().join(sources, "source_id", "full")
    return explode_display_records(
        outputs.table("dashboards").replace(build_saved_dashboards(files))
    )


def reconcile_saved_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources whose CSV file and database rows are out of sync, and report which is newer."""
    stored_quotes = read_table(spark, data_dir, "stored_quotes")
    return compare_saved_snapshots(
        read_table(spark, data_dir, "csv_files"), stored_quotes
    )


def read_csv_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid CSV files into one typed table, regardless of their individual schemas."""
    return csv_snapshots.read_records(read_documents(spark, data_dir, "csv_files"))


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each CSV file as missing, empty, partially written or valid for a dashboard."""
    return csv_snapshots.validate_files(read_table(spark, data_dir, "csv_files"))


def dashboard_job_null_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each file's dashboard using the strict profile and return the displayed records."""
    return explode_shown_records(
        _save_dashboards(spark, data_dir, NULL_KEEP), "message", "last_update"
    )


def dashboard_job_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each file's dashboard using the lenient profile and return the displayed records."""
    dashboards = _save_dashboards(spark, data_dir, ZERO_FILL)
    return explode_shown_records(dashboards, "title_prefix", "last_update")


def _read_pages_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = read_table(spark, data_dir, "quote_sources")
    return with_rule_profile(read_documents(spark, data_dir, "raw_pages"), sources)


def _save_dashboards(spark: SparkSession, data_dir: str, profile: Profile) -> DataFrame:
    """Write one row per file with its status, labels, chart series and display table."""
    dashboards = build_file_dashboards(
        read_documents(spark, data_dir, "csv_files"), profile
    )
    outputs = Outputs.for_job(spark, f"dashboard_job_{profile.name}")
    return outputs.table("dashboards").replace(dashboards)
