"""Sink for the scrape job's dashboard CSV files: one per source, each with its own header."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, left, length, lit
from pyspark.sql.types import StructType

from quotemill import filesystem
from quotemill.sinks.versioned import SourceUpsertTable
from quotemill.sources.csv_folder import read_csv_folder
from quotemill.sources.tables import SCHEMAS

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DashboardFiles(SourceUpsertTable):
    """Writes the ``csv_text`` of each ``source_id`` to a file in ``VERSION/source_id=N/``."""

    file_format: str = "text"

    def read(self, schema: StructType | str | None = SCHEMAS["csv_files"]) -> DataFrame:
        """Read only the latest file for each source, using the ``csv_files`` schema."""
        return super().read(schema)

    def _write_layer(self, df: DataFrame) -> str:
        # Drop the trailing newline, since the text writer appends its own.
        value = left("csv_text", length("csv_text") - 1).alias("value")
        parallelism = self.spark.sparkContext.defaultParallelism
        text_df = df.select("source_id", value).repartition(parallelism)
        if local_path := filesystem.mounted_path(self.spark, self.path):
            version = self._next_name()
            _write_local_files(text_df, Path(local_path, version))
            return version
        return self._write(text_df, ["source_id"])

    def _read_layer(self, version: str, schema: StructType | str | None) -> DataFrame:
        files_df = read_csv_folder(
            self.spark, f"{self.path}/{version}", pattern="part-*"
        )
        return (
            files_df.select(schema.names)
            if isinstance(schema, StructType)
            else files_df
        )


def _write_local_files(text_df: DataFrame, version_dir: Path) -> None:
    """Write each source's ``value`` from the executors like the text writer, bypassing Hadoop.

    Without its native library, Hadoop spawns a process for every directory, file and checksum it
    creates on a mounted disk, then moves the directories one by one on commit. Here each file is
    written to a temporary path and atomically renamed to a fixed name, so tasks are idempotent.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                partition_dir = version_dir / f"source_id={row['source_id']}"
                partition_dir.mkdir(exist_ok=True)
                temp_path = partition_dir / f".{uuid.uuid4().hex}"
                temp_path.write_bytes(row["content"])
                temp_path.replace(partition_dir / "part-00000.txt")
            yield batch.select(["source_id"])

    version_dir.mkdir(parents=True)
    files_df = text_df.select(
        coalesce(col("source_id").cast("string"), lit(_NULL_PARTITION_VALUE)).alias(
            "source_id"
        ),
        concat_ws("", "value", lit("\n")).cast("binary").alias("content"),
    )
    files_df.mapInArrow(write_files, "source_id string").write.save(
        format="noop", mode="append"
    )
