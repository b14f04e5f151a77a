"""Base class for streaming services: file source, trigger and checkpointing.

Input can arrive arbitrarily late, so no watermark can bound Spark's state store. Each service keeps
its state in its output tables instead. Merges into those tables must be idempotent, because a
micro-batch interrupted by a shutdown is replayed on restart.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.times import MINUTE, RUN_PERIOD
from quotemill.outputs import Outputs
from quotemill.sources.tables import SCHEMAS, create_empty_df, stream_table


@dataclass
class Service(ABC):
    """Incrementally updates the tables in ``outputs`` from new files in one input table."""

    input_table: ClassVar[str]
    outputs: Outputs

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the output tables."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the service's currently stored result."""

    def start(
        self, data_dir: str, once: bool = False, max_files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Process the available input, then trigger every 30 minutes unless ``once`` is set."""
        stream = stream_table(
            self.outputs.spark, data_dir, self.input_table, max_files_per_batch
        )
        trigger_interval = f"{RUN_PERIOD // MINUTE} minutes"
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.outputs.path("progress"))
            .trigger(
                **(
                    {"availableNow": True}
                    if once
                    else {"processingTime": trigger_interval}
                )
            )
            .start()
        )

    def catch_up(self, data_dir: str, max_files_per_batch: int | None = None) -> Self:
        """Process all input that has arrived since the last run, then stop."""
        self.start(data_dir, True, max_files_per_batch).awaitTermination()
        return self

    def no_input(self) -> DataFrame:
        """Return an empty input DataFrame, used to derive the output table schemas."""
        return create_empty_df(self.outputs.spark, SCHEMAS[self.input_table])
