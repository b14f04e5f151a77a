"""Queries that clean scraped rows and report on data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.operators import board_texts, names, quality
from quotemill.operators.cleaning import clean_quotes, apply_per_run
from quotemill.operators.flat_tables import clean_table
from quotemill.outputs import Outputs
from quotemill.profiles import NULL_KEEP, ZERO_FILL
from quotemill.sources.tables import read_table, ensure_min_parallelism


def clean_quotes_null_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quotes with the strict rules: null out invalid prices, clip changes and deduplicate."""
    return clean_quotes(
        ensure_min_parallelism(read_table(spark, data_dir, "raw_quotes")), NULL_KEEP
    )


def clean_quotes_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quotes with the lenient rules: zero-fill missing values, skip clipping, deduplicate."""
    return clean_quotes(
        ensure_min_parallelism(read_table(spark, data_dir, "raw_quotes")), ZERO_FILL
    )


def reclean_stored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the strict rules to the stored table, which contains rows written by both profiles."""
    stored_df = read_table(spark, data_dir, "stored_quotes")
    renamed_df = stored_df.withColumnRenamed("quoted_at", "timestamp")
    cleaned_df = clean_table(
        renamed_df, NULL_KEEP, col("run_at"), in_percent=False, order="row_idx"
    )
    return cleaned_df.toDF(*stored_df.columns)


def commodity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct commodity name and unit pairs quoted on the price boards."""
    return names.catalog(read_table(spark, data_dir, "raw_quotes"))


def group_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each commodity name so term lists can match misspellings."""
    return names.cluster_spelling_variants(read_table(spark, data_dir, "raw_quotes"))


def repeated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplication removes: duplicate deliveries and duplicate listings."""
    return apply_per_run(
        read_table(spark, data_dir, "raw_quotes"), quality.find_repeats
    )


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the cells that strict cleaning would silently alter, and return that table."""
    invalid_cells_df = quality.find_invalid_cells(
        read_table(spark, data_dir, "raw_quotes")
    )
    return (
        Outputs.for_job(spark, "quarantine_bad_cells")
        .table("quarantine")
        .replace(invalid_cells_df)
    )


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, dropped, repaired and kept in each run."""
    return apply_per_run(
        read_table(spark, data_dir, "raw_quotes"), quality.count_run_rows
    )


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the strict and lenient cleaning results differ for each source."""
    return quality.diff_cleaning_profiles(read_table(spark, data_dir, "raw_quotes"))


def parse_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse weekly, monthly, year-to-date and year-on-year changes as numbers, in long format."""
    return board_texts.period_changes(read_table(spark, data_dir, "raw_quotes"))


def resolve_quote_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the full date of each quote's last trade and its age in days."""
    return board_texts.infer_trade_dates(read_table(spark, data_dir, "raw_quotes"))


def preview_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two cleaned rows of each run as a spot check."""
    raw_df = read_table(spark, data_dir, "raw_quotes")
    return apply_per_run(
        raw_df, lambda df: quality.get_first_quotes_per_run(clean_quotes(df))
    )


def schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's adherence to the 30-minute schedule."""
    return quality.audit_schedule(read_table(spark, data_dir, "raw_quotes"))
