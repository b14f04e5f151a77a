"""Queries on grids: tables extracted from pages with their original headers."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import grids
from quotemill.profiles import NULL_KEEP, ZERO_FILL
from quotemill.sources.tables import read_documents, read_table


def align_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad, truncate or generate each table's header to match the width of its rows."""
    return grids.repair_headers(read_table(spark, data_dir, "raw_grids"))


def name_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all tables to one row per cell, with its column name and run timestamp."""
    return grids.explode_named_cells(read_table(spark, data_dir, "raw_grids"))


def map_roles_null_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each table's commodity, price and change columns using strict header keywords."""
    return grids.column_roles(read_table(spark, data_dir, "raw_grids"), NULL_KEEP)


def map_roles_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each table's commodity, price and change columns using lenient header keywords."""
    return grids.column_roles(read_table(spark, data_dir, "raw_grids"), ZERO_FILL)


def grid_quotes_null_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed quotes from tables of any layout, keeping missing prices as null."""
    return grids.extract_grid_quotes(
        read_documents(spark, data_dir, "raw_grids"), NULL_KEEP
    )


def grid_quotes_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed quotes from tables whose width matches their header, filling nulls with 0."""
    return grids.extract_grid_quotes(
        read_documents(spark, data_dir, "raw_grids"), ZERO_FILL
    )


def validate_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table lists crops, both by exact match and with units stripped."""
    return grids.count_crop_rows(read_table(spark, data_dir, "raw_grids"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header changes per source and flag those that affect the column role mapping."""
    return grids.detect_header_drift(read_table(spark, data_dir, "raw_grids"))
