"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill import filesystem

_log = logging.getLogger(__name__)

SCHEMAS = {
    "quote_sources": "source_id bigint, url string, rule_profile string, list_id bigint",
    "watch_terms": "list_id bigint, term string",
    "pages": "page_id bigint, url string, html string",
    "raw_pages": """
        page_id bigint, source_id bigint, url string, fetched_at timestamp_ntz, http_status int,
        html string""",
    "raw_grids": """
        grid_id bigint, source_id bigint, fetched_at timestamp_ntz, headers array<string>,
        body_rows array<array<string>>""",
    "raw_quotes": """
        source_id bigint, run_at timestamp_ntz, row_idx int, commodity string, price_text string,
        day_text string, change_text string, weekly_text string, monthly_text string,
        ytd_text string, yoy_text string, date_text string, stamp_text string,
        landed_at timestamp_ntz""",
    "csv_files": "file_id bigint, source_id bigint, written_at timestamp_ntz, csv_text string",
    "stored_quotes": """
        source_id bigint, run_at timestamp_ntz, row_idx int, commodity string, price double,
        change_frac double, quoted_at timestamp_ntz, day_text string, weekly_text string,
        monthly_text string, ytd_text string, yoy_text string, date_text string""",
    "refresh_requests": """
        request_id bigint, source_id bigint, requested_at timestamp_ntz, cause string,
        page_no int""",
}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a Parquet file or directory, using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source."""
    if not filesystem.exists(spark, f"{data_dir}/{table_name}.parquet"):
        _log.warning("%s has no table %s so far", data_dir, table_name)
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # File streams need a directory or a glob. The braces make a glob, so a single file works too.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to keep the cores busy. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_documents(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of pages, grids or files, repartitioning if needed as parsing dominates cost."""
    return ensure_min_parallelism(read_table(spark, data_dir, table_name))
