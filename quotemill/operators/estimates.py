"""Approximate aggregations using mergeable sketches, in one pass with fixed memory per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from quotemill.functions.commodities import is_crop
from quotemill.operators.cleaning import run_date
from quotemill.operators.names import extract_commodity_names
from quotemill.operators.quantiles import QUARTILES
from quotemill.operators.ticks import priced_rows

HEAVY_HITTER_THRESHOLD = 0.01

# Gives a rank error of 0.1 percent.
_QUANTILE_ACCURACY = 1_000
# 2^14 registers give a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14
# Keeps the count error below 0.05 percent of the total row count.
_MAX_TRACKED_NAMES = 10_000
_COUNT_RELATIVE_ERROR = 0.0005
# Per-task sketches are pre-merged into this many groups so that no single task merges them all.
_NUM_MERGE_GROUPS = 256


def estimate_price_quartiles(raw: DataFrame) -> DataFrame:
    """Return the exact price count, min and max and the approximate quartiles per commodity."""
    fractions = QUARTILES.fractions
    quartiles = percentile_approx("price", list(fractions.values()), _QUANTILE_ACCURACY)
    return (
        priced_rows(raw)
        .distinct()
        .groupBy("commodity")
        .agg(
            count("*").alias("n_prices"),
            F.min("price").alias("min_price"),
            *(quartiles[index].alias(name) for index, name in enumerate(fractions)),
            F.max("price").alias("max_price"),
        )
    )


def estimate_daily_coverage(raw: DataFrame) -> DataFrame:
    """Estimate distinct names and (source, name) series per day, plus cumulative distinct series.

    The running union reads one sketch per calendar day, regardless of the number of input rows.
    """
    series_hash = xxhash64("source_id", "commodity_name")
    daily_sketches = (
        extract_commodity_names(raw)
        .groupBy(run_date())
        .agg(
            hll_sketch_agg("commodity_name", _HLL_LOG_REGISTERS).alias("names"),
            hll_sketch_agg(series_hash, _HLL_LOG_REGISTERS).alias("series"),
        )
    )
    cumulative_sketch = hll_union_agg("series").over(Window.orderBy("run_date"))
    return daily_sketches.select(
        "run_date",
        hll_sketch_estimate("names").alias("n_names"),
        hll_sketch_estimate("series").alias("n_series"),
        hll_sketch_estimate(cumulative_sketch).alias("series_to_date"),
    )


def estimate_frequent_names(
    raw: DataFrame, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Return the names found in at least ``min_share`` of the rows, with estimated row counts."""
    threshold = min_share - _COUNT_RELATIVE_ERROR
    if threshold <= 2 * _COUNT_RELATIVE_ERROR:
        raise ValueError(
            f"a share of {min_share} is too small for the sketch to tell apart"
        )
    max_tracked = lit(_MAX_TRACKED_NAMES)
    k = lit(int(1 / (threshold - _COUNT_RELATIVE_ERROR)) + 1)
    partial_sketches = (
        extract_commodity_names(raw)
        .withColumn("part", spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("part")
        .agg(
            count("*").alias("n_rows"),
            call_function(
                "approx_top_k_accumulate", "commodity_name", max_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global sketch merge would fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_rows").alias("n_rows"),
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
    )
    top_k = merged.select(
        "n_rows", inline(call_function("approx_top_k_estimate", "sketch", k))
    )
    return top_k.filter(col("count") >= threshold * col("n_rows")).select(
        col("item").alias("commodity_name"),
        col("count").alias("estimated_rows"),
        is_crop("item").alias("is_agricultural"),
    )
