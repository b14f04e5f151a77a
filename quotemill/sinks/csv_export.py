"""CSV exports that round-trip without data loss."""

from pyspark.sql import SparkSession

from quotemill.sinks.versioned import VersionedTable

# Spark's defaults would escape quotes with a backslash, trim cells and end records at any line
# break. An explicit line separator also keeps the reader from rewriting CRLF inside quotes.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # Multi-line CSV files are not splittable, so keep each one small enough for a single task.
    "maxRecordsPerFile": "1000000",
}


def csv_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a versioned table of CSV files with a header row.

    Empty strings read back as null, and timestamps are truncated to whole seconds.
    """
    return VersionedTable(spark, path, "csv", CSV_OPTIONS)
