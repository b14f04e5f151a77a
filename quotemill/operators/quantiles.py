"""Exact quantiles per group, for groups of any size.

Spark's exact ``percentile`` holds a whole group in memory, so groups are routed by size instead.
Groups known to be small are sorted as arrays. The rest are aggregated into counts per value and per
narrow bucket of values, and only the few buckets that contain a target rank are sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    get,
    log,
    sort_array,
    when,
)

from quotemill.operators.group_sizes import route_by_group_size, find_large_groups
from quotemill.workspace import materialize

# Bucket width is 1/10,000 of the value, so prices of any magnitude are bucketed evenly.
_BUCKETS_PER_LOG_UNIT = 10_000


@dataclass(frozen=True)
class QuantileSpec:
    """Named quantile fractions, and whether to interpolate between values or use the lower one."""

    fractions: Mapping[str, float]
    interpolate: bool

    def ranks(self, count: Column) -> list[Column]:
        """Return the zero-based floor and ceiling ranks for each fraction."""
        positions = [(count - 1) * fraction for fraction in self.fractions.values()]
        return [
            round_fn(position) for position in positions for round_fn in (floor, ceil)
        ]

    def columns(self, count: Column, ranked_values: Sequence[Column]) -> list[Column]:
        """Build the quantile columns from the values at :meth:`ranks`."""
        columns = []
        bounds = zip(ranked_values[::2], ranked_values[1::2])
        for (name, fraction), (low, high) in zip(self.fractions.items(), bounds):
            interpolated = low + ((count - 1) * fraction % 1) * (high - low)
            value = (
                when(low != high, interpolated).otherwise(low)
                if self.interpolate
                else low
            )
            columns.append(value.alias(name))
        return columns


QUARTILES = QuantileSpec({"p25": 0.25, "p50": 0.5, "p75": 0.75}, interpolate=True)
LOWER_MEDIAN = QuantileSpec({"median": 0.5}, interpolate=False)


def compute_quantiles(
    df: DataFrame, keys: Sequence[str], spec: QuantileSpec
) -> DataFrame:
    """Compute ``n_values`` and the quantiles of the ``value`` column for each group.

    Null values are ignored, and keys must not be null. ``df`` is scanned more than once, so it
    should be materialized.
    """
    return route_by_group_size(
        df,
        find_large_groups(df, keys),
        lambda small_df: compute_quantiles_by_sorting(
            small_df.repartition(*keys), keys, spec
        ),
        lambda large_df: compute_quantiles_from_histogram(
            build_histogram(large_df, keys), keys, spec
        ),
    )


def compute_quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    spec: QuantileSpec,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Like :func:`compute_quantiles`, for groups known to be small. Also computes ``extra_aggs``."""
    grouped_df = df.groupBy(*keys).agg(
        F.count("value").alias("n_values"),
        *extra_aggs,
        sort_array(collect_list("value")).alias("ordered"),
    )
    count = col("n_values")
    ranked_values = [get("ordered", rank.cast("int")) for rank in spec.ranks(count)]
    return grouped_df.select("*", *spec.columns(count, ranked_values)).drop("ordered")


def build_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize the count of each ``value`` per group as ``weight``. Nulls have weight 0."""
    counts_df = df.groupBy(*keys, "value").agg(F.count("value").alias("weight"))
    return materialize(counts_df, "histogram")


def compute_quantiles_from_histogram(
    histogram: DataFrame, keys: Sequence[str], spec: QuantileSpec
) -> DataFrame:
    """Compute quantiles from a histogram, for groups that may be far too large for one task."""
    value, weight, start_rank, count = map(
        col, ("value", "weight", "before", "n_values")
    )
    bucket_keys = [*keys, "value_range"]
    histogram = histogram.withColumn("value_range", _log_bucket(value))
    rank_conditions = [
        (start_rank <= rank) & (rank < start_rank + weight)
        for rank in spec.ranks(count)
    ]

    group_window = Window.partitionBy(*keys)
    target_buckets_df = (
        histogram.groupBy(*bucket_keys)
        .agg(F.sum(weight).alias("weight"))
        .withColumn(
            "before", F.sum(weight).over(group_window.orderBy("value_range")) - weight
        )
        .withColumn("n_values", F.sum(weight).over(group_window))
        .filter(reduce(or_, rank_conditions) | (count == 0))
        .drop("weight")
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("value")
    ranked_values = [F.max(when(condition, value)) for condition in rank_conditions]
    return (
        histogram.join(target_buckets_df, bucket_keys)
        .withColumn("before", start_rank + F.sum(weight).over(bucket_window) - weight)
        .groupBy(*keys, count)
        .agg(*spec.columns(count, ranked_values))
    )


def _log_bucket(value: Column) -> Column:
    """Map a value to a non-decreasing bucket index. No double has a logarithm below -750."""
    magnitude = floor((log(F.abs(value)) + 750) * _BUCKETS_PER_LOG_UNIT)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
