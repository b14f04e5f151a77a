"""Reconcile each source's CSV file with its database rows. Both should come from the same run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode_outer,
    greatest,
    least,
    lit,
    nullif,
    when,
)

from quotemill.operators.csv_snapshots import parse_records, with_parsed_csv
from quotemill.operators.latest import get_latest_per_source


def compare_saved_snapshots(files_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare each source's latest file with its stored rows, reporting matches and sync status.

    Identical rows from both sides are counted in one aggregation, which avoids a row-level join.
    """
    latest_files_df = with_parsed_csv(
        get_latest_per_source(files_df, "written_at", "file_id")
    )
    quotes = explode_outer(parse_records(col("file"))).alias("quote")
    match_keys = ["source_id", "commodity", "price", "change_frac"]
    records_df = latest_files_df.select("source_id", "file_id", quotes).select(
        "source_id",
        "file_id",
        "quote.*",
        when(col("quote").isNotNull(), "file").alias("side"),
    )
    combined_df = records_df.select(
        *match_keys, "quoted_at", "side", "file_id"
    ).unionByName(
        stored_df.select(*match_keys, "quoted_at", lit("table").alias("side")),
        allowMissingColumns=True,
    )

    in_file = col("side") == "file"
    in_table = col("side") == "table"
    grouped = combined_df.withColumn("commodity", nullif("commodity", lit(""))).groupBy(
        *match_keys
    )
    row_counts_df = grouped.agg(
        F.max("file_id").alias("file_id"),
        count_if(in_file).alias("file_rows"),
        count_if(in_table).alias("table_rows"),
        F.max(when(in_file, col("quoted_at"))).alias("file_time"),
        F.max(when(in_table, col("quoted_at"))).alias("table_time"),
    )
    source_counts_df = row_counts_df.groupBy("source_id").agg(
        F.max("file_id").alias("file_id"),
        F.sum("file_rows").alias("file_rows"),
        F.sum("table_rows").alias("table_rows"),
        F.sum(least("file_rows", "table_rows")).alias("matched_rows"),
        F.max("file_time").alias("file_time"),
        F.max("table_time").alias("table_time"),
    )
    max_rows = greatest("file_rows", "table_rows")
    status = (
        when(max_rows == 0, "no_data")
        .when(col("table_rows") == 0, "file_only")
        .when(col("file_rows") == 0, "table_only")
        .when(col("matched_rows") == max_rows, "in_step")
        .when(col("file_time") > col("table_time"), "file_ahead")
        .when(col("table_time") > col("file_time"), "table_ahead")
        .otherwise("differs")
    )
    return source_counts_df.withColumn("status", status)
