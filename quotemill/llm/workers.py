"""Executor setup for operators that use Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import quotemill
from quotemill import filesystem
from quotemill.session import limit_python_batches
from quotemill.workspace import new_temp_path

_SOURCE_ARCHIVE_NAME = "quotemill-sources.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap their batch size unless the session already does."""
    limit_python_batches(spark)

    package_dir = Path(quotemill.__file__).parent
    sc = spark.sparkContext
    # If the package is not a directory, it was imported from an archive Spark has already shipped.
    if package_dir.is_dir() and not any(
        file.endswith(_SOURCE_ARCHIVE_NAME) for file in sc.listFiles
    ):
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        archive_path = f"{new_temp_path(spark, 'sources')}/{_SOURCE_ARCHIVE_NAME}"
        filesystem.write_bytes(spark, archive_path, zip_buffer.getvalue())
        sc.addPyFile(archive_path)
