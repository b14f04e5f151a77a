"""Price statistics after iteratively removing outliers until none remain (sigma clipping).

Trimming operates on a histogram of distinct prices. A commodity with few distinct prices is trimmed
to convergence in a single array expression. One with too many for an array stays distributed, at
the cost of a few small jobs per round.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    element_at,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from quotemill.functions.arrays import let, once, named_struct, total
from quotemill.operators.group_sizes import route_by_group_size, find_large_groups
from quotemill.operators.joins import (
    materialize_lookup,
    materialize_lookup_or_none,
    skew_join,
)
from quotemill.workspace import checkpoint, materialize

MAX_DEVIATIONS = 3

# A histogram bin (price and count) is about a tenth the size of a quote row.
_BINS_PER_ROW = 10


def compute_trimmed_statistics(ticks_df: DataFrame) -> DataFrame:
    """Compute original and retained tick counts, rounds and trimmed price stats per commodity."""
    histogram = checkpoint(
        ticks_df.groupBy("commodity", "price").agg(F.count("*").alias("weight"))
    )
    large_groups = find_large_groups(histogram, ["commodity"], scale=_BINS_PER_ROW)
    return route_by_group_size(
        histogram, large_groups, _trim_with_arrays, _trim_with_iterative_jobs
    )


def _is_outlier(price: Column, mean: Column, sum_squares: Column, n: Column) -> Column:
    """Check whether a price is an outlier, given the sum of squared deviations of ``n`` ticks."""
    threshold = MAX_DEVIATIONS * sqrt(try_divide(sum_squares, n - 1))
    return coalesce(F.abs(price - mean) > threshold, lit(False))


def _total_weight(bins: Column) -> Column:
    return total(bins, lambda entry: entry["weight"])


def _weighted_mean(bins: Column) -> Column:
    return total(
        bins, lambda entry: entry["weight"] * entry["price"], "double"
    ) / _total_weight(bins)


def _trim_outliers_once(bins: Column) -> Column:
    def drop_outliers(mean: Column) -> Column:
        sum_squares = total(
            bins, lambda e: e["weight"] * F.pow(e["price"] - mean, 2), "double"
        )
        return let(
            named_struct(squares=sum_squares, n=_total_weight(bins)),
            lambda stats: F.filter(
                bins,
                lambda e: ~_is_outlier(e["price"], mean, stats["squares"], stats["n"]),
            ),
        )

    return let(_weighted_mean(bins), drop_outliers)


def _trim_with_arrays(histogram: DataFrame) -> DataFrame:
    bins, retained_bins = col("bins"), col("kept")

    def filter_bins(bounds: Column) -> Column:
        return F.filter(
            bins, lambda entry: entry["price"].between(bounds["low"], bounds["high"])
        )

    def build_state(
        remaining_bins: Column, n_rounds: Column, converged: Column
    ) -> Column:
        low, high = (element_at(remaining_bins, idx)["price"] for idx in (1, -1))
        return named_struct(
            low=low, high=high, size=size(remaining_bins), cuts=n_rounds, done=converged
        )

    def trim_step(state: Column, _: Column) -> Column:
        def update_state(remaining_bins: Column) -> Column:
            was_trimmed = size(remaining_bins) < state["size"]
            return build_state(
                remaining_bins, state["cuts"] + was_trimmed.cast("int"), ~was_trimmed
            )

        next_state = let(let(filter_bins(state), _trim_outliers_once), update_state)
        return when(state["done"], state).otherwise(next_state)

    # Each round removes at least one price, so one step per price guarantees convergence. Spark
    # copies the state at each step, so it stores only the bounds of the remaining prices.
    trimmed_df = (
        histogram.groupBy("commodity")
        .agg(sort_array(collect_list(struct("price", "weight"))).alias("bins"))
        .withColumn(
            "end",
            once(
                aggregate(bins, build_state(bins, lit(0), size(bins) == 1), trim_step)
            ),
        )
        .withColumn("kept", filter_bins(col("end")))
    )
    return trimmed_df.select(
        "commodity",
        _total_weight(bins).alias("n_ticks"),
        _total_weight(retained_bins).alias("n_kept"),
        col("end.cuts").alias("n_rounds"),
        _weighted_mean(retained_bins).alias("average_price"),
        array_min(retained_bins["price"]).alias("min_price"),
        array_max(retained_bins["price"]).alias("max_price"),
    )


def _trim_with_iterative_jobs(histogram: DataFrame) -> DataFrame:
    price, weight, mean, n = map(col, ("price", "weight", "average_price", "n_kept"))
    round_stats = []
    for n_rounds in count():
        stats_df = histogram.groupBy("commodity").agg(
            F.sum(weight).alias("n_kept"),
            lit(n_rounds).alias("n_rounds"),
            (F.sum(weight * price) / F.sum(weight)).alias("average_price"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
        round_stats.append(materialize_lookup(stats_df))
        deviations_df = (
            skew_join(histogram, round_stats[-1], ["commodity"])
            .groupBy(*stats_df.columns)
            .agg(F.sum(weight * F.pow(price - mean, 2)).alias("squares"))
        )
        min_is_outlier, max_is_outlier, price_is_outlier = (
            _is_outlier(col(name), mean, col("squares"), n)
            for name in ("min_price", "max_price", "price")
        )
        unconverged_df = materialize_lookup_or_none(
            deviations_df.filter(min_is_outlier | max_is_outlier)
        )
        if unconverged_df is None:
            break
        retained_df = skew_join(histogram, unconverged_df, ["commodity"]).filter(
            ~price_is_outlier
        )
        histogram = materialize(retained_df.select(*histogram.columns), "trim-kept")

    final_stats = F.min(struct(*stats_df.columns[1:])).alias("last")
    grouped = reduce(DataFrame.union, round_stats).groupBy("commodity")
    return grouped.agg(F.max(n).alias("n_ticks"), final_stats).select(
        "commodity", "n_ticks", "last.*"
    )
