"""Append-only Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill import filesystem
from quotemill.sources.tables import create_empty_df


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table at ``path``, optionally partitioned by the ``partition_by`` columns."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame) -> None:
        if self.partition_by:
            # Rebalance, or every task would write a small file to each partition with late rows.
            df = df.hint("rebalance", *self.partition_by)
        df.write.parquet(self.path, mode="append", partitionBy=list(self.partition_by))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        if not filesystem.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)
