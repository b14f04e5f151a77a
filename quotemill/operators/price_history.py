"""Time series operators over each source's price history."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    count_if,
    covar_pop,
    datediff,
    desc,
    equal_null,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    pmod,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from quotemill.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    RUN_PERIOD,
    interval,
    time_bucket_index,
)
from quotemill.operators.cleaning import RUN_KEY, run_date
from quotemill.operators.group_sizes import (
    route_by_group_size,
    find_large_groups,
    estimate_partition_count,
)
from quotemill.operators.joins import materialize_lookup_or_none
from quotemill.operators.ticks import SERIES_KEYS
from quotemill.operators.timelines import Lag, Timeline
from quotemill.workspace import materialize

MIN_TREND_TICKS = 3

_BLOCKS_PER_WINDOW = 144
_BLOCK_KEYS = [*SERIES_KEYS, "block"]
_AGG_FUNCTIONS = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}
_RUN_COUNT_RELATIVE_ERROR = 0.2
_SOURCE_DAY_KEYS = ("source_id", "run_date")


def diff_consecutive_runs(ticks: DataFrame) -> DataFrame:
    """Return the commodities each run added, removed or repriced since its source's previous run.

    Runs of the same source and day are compared in one task. Only the day's first and last runs
    are shuffled again, for comparison across days. A source with a day too large for one task skips
    the first step, and all its runs are treated as boundary runs.
    """
    ticks = materialize(ticks, "ticks")
    large_days = find_large_groups(
        ticks.select("source_id", run_date()), _SOURCE_DAY_KEYS
    )
    large_sources = None if large_days is None else large_days.select("source_id")

    def diff_within_days(small_df: DataFrame) -> DataFrame:
        dated = small_df.select("source_id", run_date(), "commodity", "run_at", "price")
        by_day = dated.repartition(estimate_partition_count(ticks), *_SOURCE_DAY_KEYS)
        return materialize(_diff_intraday_runs(by_day), "linked-ticks")

    def mark_as_boundary(large_df: DataFrame) -> DataFrame:
        null_cols = dict.fromkeys(
            ("previous_run_at", "old_price", "removed_at"), lit(None)
        )
        return large_df.withColumns({**null_cols, "is_edge": lit(True)})

    diffs = route_by_group_size(
        ticks.dropna(subset=RUN_KEY), large_sources, diff_within_days, mark_as_boundary
    )
    quoted = diffs.filter(isnotnull("previous_run_at")).select(
        *RUN_KEY,
        "commodity",
        "previous_run_at",
        "old_price",
        col("price").alias("new_price"),
    )
    removed = diffs.filter(isnotnull("removed_at")).select(
        *SERIES_KEYS,
        col("removed_at").alias("run_at"),
        col("run_at").alias("previous_run_at"),
        col("price").alias("old_price"),
        lit(None).alias("new_price"),
    )
    prices = quoted.unionByName(removed).unionByName(
        _join_boundary_prices(diffs.filter("is_edge"))
    )
    old, new = col("old_price"), col("new_price")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("repriced")
    )
    return prices.filter(~old.eqNullSafe(new)).select(
        *RUN_KEY,
        "commodity",
        "previous_run_at",
        change_kind.alias("change_kind"),
        old,
        new,
    )


def _diff_intraday_runs(ticks: DataFrame) -> DataFrame:
    """Return ticks that differ from an adjacent same-day run or are in the day's first or last run.

    ``previous_run_at`` and ``old_price`` describe the previous run, ``removed_at`` is the next run
    if it lacks the commodity, and ``is_edge`` flags the first and last runs.
    """
    day_window = Window.partitionBy(*_SOURCE_DAY_KEYS).orderBy("run_at")
    series_window = Window.partitionBy(*_SOURCE_DAY_KEYS, "commodity").orderBy(
        "run_at", "price"
    )
    # lag/lead reach another run only from a run's first and last rows. The range frame propagates
    # those values to all rows with the same run_at.
    with_adjacent_runs = ticks.withColumns(
        {
            "before": lag("run_at").over(day_window),
            "after": lead("run_at").over(day_window),
        }
    ).select(
        *ticks.columns,
        F.max(nullif("before", "run_at")).over(day_window).alias("previous_run_at"),
        last("after").over(day_window).alias("next_run_at"),
    )
    # Deduplicate ticks, keeping the highest price.
    deduplicated = with_adjacent_runs.withColumn(
        "next_tick_at", lead("run_at").over(series_window)
    ).filter(~equal_null("next_tick_at", "run_at"))
    previous_run = col("previous_run_at")
    next_run = col("next_run_at")
    in_previous_run = lag("run_at").over(series_window) == previous_run
    diffs = deduplicated.select(
        *RUN_KEY,
        "commodity",
        "price",
        previous_run,
        when(in_previous_run, lag("price").over(series_window)).alias("old_price"),
        when(~equal_null("next_tick_at", next_run), next_run).alias("removed_at"),
        (previous_run.isNull() | next_run.isNull()).alias("is_edge"),
    )
    is_changed = ~equal_null("old_price", "price")
    return diffs.filter(is_changed | isnotnull("removed_at") | col("is_edge"))


def _join_boundary_prices(boundary_ticks: DataFrame) -> DataFrame:
    """Return old and new prices for runs of any size that have no ``previous_run_at`` yet."""
    runs = boundary_ticks.select(
        *RUN_KEY, isnull("previous_run_at").alias("is_unlinked")
    ).distinct()
    run_pairs = Timeline(["source_id"], "run_at").with_lags(
        runs, previous_run_at=Lag("run_at")
    )
    exploded_pairs = run_pairs.filter(
        col("is_unlinked") & isnotnull("previous_run_at")
    ).select(
        *RUN_KEY,
        "previous_run_at",
        explode(array("previous_run_at", "run_at")).alias("tick_at"),
    )

    def price_at(run_col: str) -> Column:
        return F.max(when(col("tick_at") == col(run_col), col("price")))

    return (
        boundary_ticks.select(*SERIES_KEYS, col("run_at").alias("tick_at"), "price")
        .join(exploded_pairs.hint("merge"), ["source_id", "tick_at"])
        .groupBy(*RUN_KEY, "commodity", "previous_run_at")
        .agg(
            price_at("previous_run_at").alias("old_price"),
            price_at("run_at").alias("new_price"),
        )
    )


def validity_periods(ticks: DataFrame) -> DataFrame:
    """Return one row per interval in which a series' price did not change (SCD Type 2).

    For high-frequency sources, ticks are first merged into intervals within each time block. A
    second pass merges each block's first and last intervals across blocks. Low-frequency sources
    have little to merge within a block, so all their ticks go directly to the second pass.
    """
    timeline = Timeline(SERIES_KEYS, "valid_from")
    block_window = timeline.within_block()
    lane_window = timeline.within_lane()

    def merge_single_pass(low_freq_ticks: DataFrame) -> DataFrame:
        tick_intervals = timeline.in_blocks(_to_validity_intervals(low_freq_ticks))
        return _merge_validity_intervals(
            timeline.in_lanes(tick_intervals, lit(True)), lane_window, "_lane"
        )

    def merge_two_pass(high_freq_ticks: DataFrame) -> DataFrame:
        block_intervals = _merge_validity_intervals(
            timeline.in_blocks(_to_validity_intervals(high_freq_ticks)),
            block_window,
            "_block",
        )
        is_boundary = (col("stretch_no") == 1) | col("valid_to").isNull()
        return _merge_validity_intervals(
            timeline.in_lanes(block_intervals, is_boundary), lane_window, "_lane"
        )

    merged = _route_by_run_frequency(
        ticks, DAY, for_calm=merge_single_pass, for_busy=merge_two_pass
    )
    return merged.select(
        *SERIES_KEYS, "valid_from", "valid_to", "last_seen_at", "price", "n_ticks"
    )


def _to_validity_intervals(ticks: DataFrame) -> DataFrame:
    """Convert each tick to an open-ended validity interval."""
    return ticks.select(
        *SERIES_KEYS,
        col("run_at").alias("valid_from"),
        lit(None).cast("timestamp_ntz").alias("valid_to"),
        col("run_at").alias("last_seen_at"),
        "price",
        lit(1).alias("n_ticks"),
    )


def _merge_validity_intervals(
    intervals: DataFrame, window: WindowSpec, partition_col: str
) -> DataFrame:
    """Merge adjacent intervals of equal price. The aggregation reuses the window's partitioning.

    An interval that already has a ``valid_to`` was closed by a price change and is not extended.
    """
    open_interval_price = when(col("valid_to").isNull(), col("price"))
    flagged = intervals.withColumns(
        {
            "is_start": ~col("price").eqNullSafe(lag(open_interval_price).over(window)),
            "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
        }
    )
    numbered = flagged.withColumn("stretch_no", count_if("is_start").over(window))
    return numbered.groupBy(*SERIES_KEYS, partition_col, "stretch_no", "price").agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("n_ticks").alias("n_ticks"),
    )


def compute_daily_ohlc(ticks: DataFrame) -> DataFrame:
    """Compute daily OHLC bars per series. The window function processes only one row per day."""
    bars = ticks.groupBy(*SERIES_KEYS, run_date()).agg(
        min_by("price", "run_at").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", "run_at").alias("close_price"),
        F.count("*").alias("n_ticks"),
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("run_date")
    return bars.withColumn("previous_close", lag("close_price").over(series_window))


def rolling_statistics(ticks: DataFrame, span: timedelta = DAY) -> DataFrame:
    """Compute each series' rolling count, mean, min and max over the ``span`` ending at each tick.

    A sliding frame would put a high-frequency series in one task and recompute every window from
    scratch. Instead, time is split into blocks that evenly divide the span, so a window consists of
    the tail of one block, the full blocks after it, and the head of the tick's own block. Heads and
    tails are running aggregates, and each full block is pre-aggregated into one summary.
    """
    block_micros, remainder = divmod(span // MICROSECOND, _BLOCKS_PER_WINDOW)
    if remainder or block_micros <= 0:
        raise ValueError(
            f"the span must divide into {_BLOCKS_PER_WINDOW} equal blocks: {span}"
        )
    window_parts = _route_by_run_frequency(
        ticks,
        span,
        for_calm=lambda df: _compute_window_parts_by_series(
            _assign_time_blocks(df, block_micros)
        ),
        for_busy=lambda df: _compute_window_parts_by_block(
            _assign_time_blocks(df, block_micros)
        ),
    )

    def partial_aggs(name: str) -> list[Column]:
        return [col(f"{part}_{name}") for part in ("tail", "middle", "head")]

    count, total = (
        sum(map(zeroifnull, partial_aggs(name))) for name in ("count", "sum")
    )
    return window_parts.select(
        *SERIES_KEYS,
        "run_at",
        "price",
        count.alias("n_ticks"),
        (total / count).alias("average_price"),
        least(*partial_aggs("min")).alias("min_price"),
        greatest(*partial_aggs("max")).alias("max_price"),
    )


def _assign_time_blocks(ticks: DataFrame, block_micros: int) -> DataFrame:
    """Add each tick's time block and offset in it, dropping ticks with a null key or timestamp."""
    return ticks.dropna(subset=[*SERIES_KEYS, "run_at"]).withColumns(
        {
            "block": time_bucket_index(col("run_at"), block_micros * MICROSECOND),
            "offset": pmod(
                time_bucket_index(col("run_at"), MICROSECOND), lit(block_micros)
            ),
        }
    )


def _compute_window_parts_by_series(block_ticks: DataFrame) -> DataFrame:
    """Compute window parts without a join, using each block's last head aggregate as its summary."""
    is_last = (
        lead("offset").over(Window.partitionBy(*_BLOCK_KEYS).orderBy("offset")).isNull()
    )
    summaries = {
        name: when(col("is_last"), col(f"head_{name}")) for name in _AGG_FUNCTIONS
    }
    partials = _with_partial_block_aggregates(
        _add_shifted_copies(block_ticks)
    ).withColumn("is_last", is_last)
    return _with_full_block_aggregates(partials.withColumns(summaries).drop("is_last"))


def _compute_window_parts_by_block(block_ticks: DataFrame) -> DataFrame:
    """Compute window parts per block, so that only block summaries are partitioned by series."""
    summaries = block_ticks.groupBy(*_BLOCK_KEYS).agg(
        *(agg_fn("price").alias(name) for name, agg_fn in _AGG_FUNCTIONS.items())
    )
    return _with_partial_block_aggregates(
        _add_shifted_copies(block_ticks).join(
            _with_full_block_aggregates(summaries).hint("merge"), _BLOCK_KEYS
        )
    )


def _add_shifted_copies(block_ticks: DataFrame) -> DataFrame:
    """Add a copy of each tick one span later, in the block where it drops out of the window."""
    return block_ticks.withColumn("is_echo", explode(lit([False, True]))).withColumn(
        "block", col("block") + when(col("is_echo"), _BLOCKS_PER_WINDOW).otherwise(0)
    )


def _with_partial_block_aggregates(ticks_with_copies: DataFrame) -> DataFrame:
    """Add the tail and head aggregates of each tick's window, and drop the shifted copies."""
    is_copy, price = col("is_echo"), col("price")
    block_window = Window.partitionBy(*_BLOCK_KEYS).rowsBetween(
        Window.unboundedPreceding, 0
    )
    head_window = block_window.orderBy("offset")
    tail_window = block_window.orderBy(desc("offset"), "is_echo")
    head_aggs, tail_aggs = {}, {}
    for name, agg_fn in _AGG_FUNCTIONS.items():
        head_aggs[f"head_{name}"] = agg_fn(price).over(head_window)
        tail_aggs[f"tail_{name}"] = agg_fn(when(is_copy, price)).over(tail_window)
    return (
        ticks_with_copies.withColumns(tail_aggs).filter(~is_copy).withColumns(head_aggs)
    )


def _with_full_block_aggregates(summaries: DataFrame) -> DataFrame:
    """Replace each block's summary with aggregates over the full blocks in its ticks' windows."""
    middle_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("block")
        .rangeBetween(1 - _BLOCKS_PER_WINDOW, -1)
    )
    merge_fns = {**_AGG_FUNCTIONS, "count": F.sum}
    middle_aggs = {
        f"middle_{name}": merge_fn(name).over(middle_window)
        for name, merge_fn in merge_fns.items()
    }
    return summaries.withColumns(middle_aggs).drop(*_AGG_FUNCTIONS)


def _route_by_run_frequency(
    ticks: DataFrame,
    span: timedelta,
    for_calm: Callable[[DataFrame], DataFrame],
    for_busy: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``for_busy`` to high-frequency sources and ``for_calm`` to the rest.

    A source is high-frequency if it has more runs than blocks in any time bucket of length
    ``span``. The rest are repartitioned by series: such a series is no larger than one summary row
    per block, so shuffling by block and then again by series would gain nothing. Both functions
    must give the same result, so an approximate run count is enough to choose between them.
    """
    ticks = materialize(ticks, "ticks")
    run_counts = ticks.groupBy("source_id", time_bucket_index(col("run_at"), span)).agg(
        approx_count_distinct("run_at", _RUN_COUNT_RELATIVE_ERROR).alias("n_runs")
    )
    high_freq_sources = (
        run_counts.filter(col("n_runs") > _BLOCKS_PER_WINDOW)
        .select("source_id")
        .distinct()
    )

    def apply_by_series(low_freq_ticks: DataFrame) -> DataFrame:
        return for_calm(
            low_freq_ticks.repartition(estimate_partition_count(ticks), *SERIES_KEYS)
        )

    return route_by_group_size(
        ticks, materialize_lookup_or_none(high_freq_sources), apply_by_series, for_busy
    )


def fit_linear_trends(ticks: DataFrame) -> DataFrame:
    """Fit a least-squares line to each series and forecast its price at the next scheduled run.

    Moments are computed per day, with hours measured from the start of that day, and then pooled.
    This preserves numerical precision without a second pass to find the start of each series.
    """
    micros_in_day = pmod(
        time_bucket_index(col("run_at"), MICROSECOND), lit(DAY // MICROSECOND)
    )
    daily_moments = (
        ticks.withColumn("hour", micros_in_day / (HOUR // MICROSECOND))
        .groupBy(*SERIES_KEYS, run_date())
        .agg(
            F.count("*").alias("n"),
            avg("hour").alias("mean_hour"),
            avg("price").alias("mean_price"),
            var_pop("hour").alias("variance"),
            covar_pop("hour", "price").alias("covariance"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.max("hour").alias("last_hour"),
            F.max("run_at").alias("last_at"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    n = col("n")

    def series_mean(name: str) -> Column:
        return F.sum(n * col(name)).over(series_window) / F.sum(n).over(series_window)

    day_start = datediff("run_date", F.min("run_date").over(series_window)) * (
        DAY // HOUR
    )
    with_means = daily_moments.withColumns(
        {name: day_start + col(name) for name in ("mean_hour", "last_hour")}
    ).withColumns(
        {"mid_hour": series_mean("mean_hour"), "mid_price": series_mean("mean_price")}
    )
    hour_deviation = col("mean_hour") - col("mid_hour")
    price_deviation = col("mean_price") - col("mid_price")
    fitted_slope = try_divide(
        F.sum(n * (col("covariance") + hour_deviation * price_deviation)),
        F.sum(n * (col("variance") + hour_deviation * hour_deviation)),
    )
    is_flat = F.min("low") == F.max("high")
    hours_ahead = F.max("last_hour") + RUN_PERIOD / HOUR - F.max("mid_hour")
    forecast = F.max("mid_price") + fitted_slope * hours_ahead
    trends = with_means.groupBy(*SERIES_KEYS).agg(
        F.sum(n).alias("n_ticks"),
        when(is_flat, 0.0).otherwise(fitted_slope).alias("slope_per_hour"),
        (F.max("last_at") + interval(RUN_PERIOD)).alias("forecast_at"),
        when(is_flat, F.min("low")).otherwise(forecast).alias("forecast_price"),
    )
    return trends.filter(col("n_ticks") >= MIN_TREND_TICKS)
