"""Summary statistics and column profiles of typed quotes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from quotemill.functions.arrays import named_struct
from quotemill.operators.cleaning import (
    RUN_KEY,
    clean_both_ways,
    clean_quotes,
    apply_per_run,
)
from quotemill.operators.joins import materialize_lookup, skew_join
from quotemill.operators.quantiles import (
    QUARTILES,
    build_histogram,
    compute_quantiles_from_histogram,
    compute_quantiles_by_sorting,
)
from quotemill.profiles import PROFILES

# The six summary statistics and their labels in reports.
STATISTIC_LABELS = {
    "total_commodities": "Total Commodities",
    "average_price": "Average Price",
    "max_price": "Max Price",
    "min_price": "Min Price",
    "positive_changes": "Positive Changes",
    "negative_changes": "Negative Changes",
}

_PROFILED_COLUMNS = ("price", "change_frac")
_PROFILE_METRICS = (
    "mean_value",
    "std_value",
    "min_value",
    "p25",
    "p50",
    "p75",
    "max_value",
)
_ZERO_TOLERANCE = 1e-12


def summarize(quotes_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the six summary statistics per key, or as a single row if there are no keys.

    Every quote has a commodity, so a null-commodity row can be a placeholder for an empty group.
    """
    change = col("change_frac")
    return quotes_df.groupBy(*keys).agg(
        count("commodity").alias("total_commodities"),
        avg("price").alias("average_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        count_if(change > 0).alias("positive_changes"),
        count_if(change < 0).alias("negative_changes"),
    )


def unpivot_statistics(stats_df: DataFrame) -> DataFrame:
    """Unpivot each row of :func:`summarize` into six rows of ``metric`` and ``metric_value``."""
    keys = [name for name in stats_df.columns if name not in STATISTIC_LABELS]
    metrics = [
        col(name).cast("double").alias(label)
        for name, label in STATISTIC_LABELS.items()
    ]
    return stats_df.unpivot(keys, metrics, "metric", "metric_value")


def summarize_by_profile(raw_df: DataFrame) -> DataFrame:
    """Summarize all rows under each cleaning profile. Always returns one row per profile."""
    profiles_df = _values_to_df(raw_df, "rule_profile", PROFILES)
    quotes_df = apply_per_run(raw_df, clean_both_ways).unionByName(
        profiles_df, allowMissingColumns=True
    )
    return summarize(quotes_df, ["rule_profile"])


def describe_runs(raw_df: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, range and exact quartiles of price and change per cleaned run."""
    keys = [*RUN_KEY, "column_name"]
    extra_aggs = [
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    profile_df = apply_per_run(
        raw_df,
        lambda df: compute_quantiles_by_sorting(
            _unpivot_profiled_columns(clean_quotes(df)), keys, QUARTILES, extra_aggs
        ),
        lambda df: _describe_large_groups(
            _unpivot_profiled_columns(clean_quotes(df)), keys
        ),
    )
    return _normalize_profile_metrics(profile_df, keys)


def describe_quotes(quotes_df: DataFrame) -> DataFrame:
    """Profile price and change across all quotes. Always returns one row per profiled column."""
    keys = ["column_name"]
    columns_df = _values_to_df(quotes_df, "column_name", _PROFILED_COLUMNS)
    profile_df = columns_df.join(
        _describe_large_groups(_unpivot_profiled_columns(quotes_df), keys), keys, "left"
    )
    return _normalize_profile_metrics(profile_df.fillna({"n_values": 0}), keys)


def _values_to_df(
    reference_df: DataFrame, column_name: str, values: Iterable[str]
) -> DataFrame:
    single_row_df = reference_df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(explode(lit(list(values))).alias(column_name))


def _unpivot_profiled_columns(quotes_df: DataFrame) -> DataFrame:
    """Return one row per quote and profiled column. Unlike ``unpivot``, preserves partitioning."""
    structs = [
        named_struct(column_name=lit(name), value=col(name))
        for name in _PROFILED_COLUMNS
    ]
    return quotes_df.select(*RUN_KEY, inline(array(*structs)))


def _describe_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    histogram = build_histogram(df, keys)
    value = col("value")
    weight = col("weight")
    quartiles_df = compute_quantiles_from_histogram(histogram, keys, QUARTILES)
    # Center on the median for numerical stability: it is within one standard deviation of the mean.
    offset = value - col("p50")
    n = col("n_values")
    sum_squares = F.sum(weight * offset * offset) - try_divide(
        F.sum(weight * offset) ** 2, n
    )
    return (
        skew_join(histogram, materialize_lookup(quartiles_df), keys)
        .groupBy(*quartiles_df.columns)
        .agg(
            try_divide(F.sum(weight * value), n).alias("mean_value"),
            sqrt(try_divide(sum_squares, n - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def _normalize_profile_metrics(profile_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace floating-point noise with 0 and NaN metrics with null."""
    is_constant = (col("min_value") == col("max_value")) & (col("n_values") > 1)
    stddev = when(is_constant, 0.0).otherwise(col("std_value"))
    metrics = [
        when(F.abs(name) < _ZERO_TOLERANCE, 0.0)
        .when(~isnan(name), col(name))
        .alias(name)
        for name in _PROFILE_METRICS
    ]
    return profile_df.withColumn("std_value", stddev).select(
        *keys, "n_values", *metrics
    )
