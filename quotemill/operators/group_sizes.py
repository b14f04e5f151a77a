"""Group size checks, so that only groups known to be small are processed in a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.operators.joins import materialize_lookup_or_none, skew_join

MAX_GROUP_ROWS_SETTING = "spark.quotemill.maxGroupRows"
ROWS_PER_TASK = 200_000

_DEFAULT_MAX_GROUP_ROWS = "20000"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum row count for a group that is sorted or collected in one task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, _DEFAULT_MAX_GROUP_ROWS))


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count targeting ``ROWS_PER_TASK`` rows each, at least one per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(df.count() / ROWS_PER_TASK))


def find_large_groups(
    df: DataFrame, keys: Sequence[str], scale: int = 1
) -> DataFrame | None:
    """Return the keys with more than :func:`max_group_rows` rows, or None if there are none.

    Triggers a Spark job that reads only the key columns and pre-aggregates before the shuffle.
    ``scale`` multiplies the limit, for rows much narrower than a quote.
    """
    limit = scale * max_group_rows(df.sparkSession)
    sizes = df.groupBy(*keys).count()
    return materialize_lookup_or_none(sizes.filter(col("count") > limit).drop("count"))


def route_by_group_size(
    df: DataFrame,
    large_keys: DataFrame | None,
    small_fn: Callable[[DataFrame], DataFrame],
    large_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``large_fn`` to rows matching ``large_keys``, ``small_fn`` to the rest, and union."""
    if large_keys is None:
        return small_fn(df)
    small_result = small_fn(skew_join(df, large_keys, large_keys.columns, "left_anti"))
    return small_result.unionByName(
        large_fn(skew_join(df, large_keys, large_keys.columns, "left_semi"))
    )
