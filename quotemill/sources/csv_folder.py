"""Readers for directories of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    make_valid_utf8,
    regexp_extract,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from quotemill import filesystem
from quotemill.sources.tables import SCHEMAS, create_empty_df


def read_csv_folder(
    spark: SparkSession, path: str, pattern: str = "*.csv"
) -> DataFrame:
    """Read the matching files at or under ``path``, one per row, using the ``csv_files`` schema.

    ``file_id`` is a hash of the file's path and ``written_at`` is its modification time in UTC.
    ``source_id`` is parsed from a ``source_id=N`` partition directory, if there is one. Returns an
    empty DataFrame if the path does not exist.
    """
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, SCHEMAS["csv_files"])
    files_df = spark.read.load(
        path,
        "binaryFile",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
        ignoreMissingFiles=True,
    )
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros("modificationTime")
    return files_df.select(
        xxhash64("path").alias("file_id"),
        regexp_extract("path", r"/source_id=(-?[0-9]+)/", 1)
        .try_cast("long")
        .alias("source_id"),
        (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).alias("written_at"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )


def read_flat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size that share a header into a single DataFrame.

    A schema inference pass finds the numeric columns, which must bypass the text cleaning rules.
    All other columns are read as strings. Returns an empty DataFrame if the path does not exist.
    """
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, "commodity string")
    options = {"header": True, "multiLine": True, "escape": '"'}
    inferred_schema = spark.read.csv(path, inferSchema=True, **options).schema
    fields = [
        (
            field
            if isinstance(field.dataType, NumericType)
            else StructField(field.name, StringType())
        )
        for field in inferred_schema
    ]
    return spark.read.csv(path, StructType(fields), **options)
