"""Skew-resistant lags and running aggregates over each key's rows in time order.

A plain window sorts all rows of a key in a single task, and one hot source can account for a third
of a table. Instead, each key's timeline is split into time blocks. Windows run within a block, and
only boundary rows are combined across blocks. The largest window partition is therefore one block
of one key, or a few rows for each block in the time span.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    first,
    greatest,
    lead,
    least,
    row_number,
    when,
    zeroifnull,
)

from quotemill.functions.times import MINUTE, SECOND, time_bucket_index

_MAX_BLOCK_DURATION = 10 * MINUTE
_PARTITIONS_AT_MAX_BLOCK_DURATION = 200


def get_block_duration(spark: SparkSession) -> timedelta:
    """Return the block duration: ten minutes, down to one second as shuffle partitions increase.

    Larger inputs need more partitions, so this keeps a hot key's block at the same small fraction
    of a partition.
    """
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        SECOND,
        _MAX_BLOCK_DURATION
        * min(1, _PARTITIONS_AT_MAX_BLOCK_DURATION / num_partitions),
    )


class Lag(NamedTuple):
    """The value that ``column`` had ``steps`` rows earlier."""

    column: str
    steps: int = 1


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over preceding rows, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_min(value: Column) -> RunningAggregate:
    """Define the minimum over preceding rows, which is null if there are none."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column) -> RunningAggregate:
    """Define the maximum over preceding rows, which is null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def running_count(condition: Column) -> RunningAggregate:
    """Define the count of preceding rows that satisfy ``condition``."""
    return RunningAggregate(
        condition.cast("long"), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


@dataclass(frozen=True)
class Timeline:
    """The rows of each key, ordered by ``time`` and then ``ties``. ``time`` must not be null."""

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    backwards: bool = False

    def in_blocks(self, rows: DataFrame) -> DataFrame:
        """Add the ``_block`` time bucket column required by the windows below."""
        block_duration = get_block_duration(rows.sparkSession)
        return rows.withColumn(
            "_block", time_bucket_index(col(self.time), block_duration)
        )

    def within_block(self) -> WindowSpec:
        return self._window("_block")

    def in_lanes(self, rows: DataFrame, is_boundary: Column) -> DataFrame:
        """Add the ``_lane`` partition column: null for boundary rows, otherwise ``_block``.

        This puts all boundary rows of a key in the same window partition.
        """
        return rows.withColumn("_lane", when(~is_boundary, col("_block")))

    def within_lane(self) -> WindowSpec:
        return self._window("_lane")

    def _window(self, partition_col: str) -> WindowSpec:
        direction = desc if self.backwards else asc
        order_cols = [direction(name) for name in (self.time, *self.ties)]
        return Window.partitionBy(*self.keys, partition_col).orderBy(*order_cols)

    def with_lags(self, rows: DataFrame, **lags: Lag) -> DataFrame:
        """Add a column for each lag, null where the key has too few preceding rows."""
        max_steps = max(lag.steps for lag in lags.values())
        block_window = self.within_block()
        rank = col("_rank")
        block_lags_df = self.in_blocks(rows).withColumns(
            {
                "_rank": row_number().over(block_window),
                "_near_end": lead(self.time, max_steps).over(block_window).isNull(),
                **{name: F.lag(*lag).over(block_window) for name, lag in lags.items()},
            }
        )
        lane_window = self.within_lane()
        merged_df = self.in_lanes(
            block_lags_df, (rank <= max_steps) | col("_near_end")
        ).withColumns(
            {
                name: when(rank <= lag.steps, F.lag(*lag).over(lane_window)).otherwise(
                    col(name)
                )
                for name, lag in lags.items()
            }
        )
        return merged_df.select(*rows.columns, *lags)

    def with_running(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add a column for each aggregate, computed over the key's strictly preceding rows.

        The first row of each block holds the block's partial aggregate. These rows are aggregated
        across preceding blocks, and the result is merged into every row of the current block.
        """
        block_window = self.within_block()
        preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
        whole_block = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding_blocks = self.within_lane().rowsBetween(Window.unboundedPreceding, -1)
        block_cols = {"_rank": row_number().over(block_window)}
        prefix_cols = {}
        merged_cols = {}
        for name, (value, aggregate, merge) in aggregates.items():
            block_cols[name] = aggregate(value).over(preceding_rows)
            block_cols[f"_block_{name}"] = aggregate(value).over(whole_block)
            prefix_cols[f"_before_{name}"] = aggregate(col(f"_block_{name}")).over(
                preceding_blocks
            )
            merged_cols[name] = merge(
                col(name), first(f"_before_{name}").over(block_window)
            )
        partials_df = self.in_lanes(
            self.in_blocks(rows).withColumns(block_cols), col("_rank") == 1
        )
        return (
            partials_df.withColumns(prefix_cols)
            .withColumns(merged_cols)
            .select(*rows.columns, *aggregates)
        )
