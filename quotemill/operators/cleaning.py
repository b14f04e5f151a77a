"""Parse and clean raw scraped text rows into typed quotes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from quotemill.functions.numbers import percent_to_fraction
from quotemill.functions.times import read_stamp
from quotemill.operators.group_sizes import (
    route_by_group_size,
    find_large_groups,
    estimate_partition_count,
)
from quotemill.operators.joins import left_join_lookup, skew_join
from quotemill.profiles import (
    BY_SETTINGS,
    NULL_KEEP,
    PROFILES,
    ZERO_FILL,
    CleaningRules,
)

RUN_KEY = ("source_id", "run_at")
ROW_KEY = (*RUN_KEY, "row_idx")
TEXT_COLUMNS = (
    "day_text",
    "weekly_text",
    "monthly_text",
    "ytd_text",
    "yoy_text",
    "date_text",
)
QUOTE_VALUE_COLUMNS = ("commodity", "price", "change_frac", "quoted_at", *TEXT_COLUMNS)


def has_commodity() -> Column:
    return col("commodity").isNotNull()


def run_date() -> Column:
    return col("run_at").cast("date").alias("run_date")


def with_rule_profile(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``rule_profile``: ``ZERO_FILL`` if configured for the row's source, else ``NULL_KEEP``."""
    zero_fill_sources = sources.filter(col("rule_profile") == ZERO_FILL.name)
    flags = zero_fill_sources.select("source_id", lit(True).alias("rule_profile"))
    flagged = left_join_lookup(df, flags, "source_id")
    profile = when(col("rule_profile"), ZERO_FILL.name).otherwise(NULL_KEEP.name)
    return flagged.withColumn("rule_profile", profile)


def parse_quotes(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Parse the raw text columns using the given rules. No rows are dropped."""
    text_cols = ("commodity", "price_text", "change_text", *TEXT_COLUMNS)
    fill_value = rules.apply(lambda profile: profile.fill(lit(None)))
    percent = rules.apply(lambda profile: profile.read_percent(col("change_text")))
    parsed = raw.withColumns(
        {name: coalesce(name, fill_value) for name in text_cols}
    ).withColumns(
        {
            "price": rules.apply(lambda profile: profile.read_price(col("price_text"))),
            "change_frac": percent_to_fraction(percent),
            "quoted_at": read_stamp(col("stamp_text")),
        }
    )
    price, change, quoted_at, run_at = map(
        col, ("price", "change_frac", "quoted_at", "run_at")
    )
    cleaned = parsed.withColumns(
        {
            "rule_profile": rules.apply(lambda profile: lit(profile.name)),
            "price": rules.apply(lambda profile: profile.settle_price(price)),
            "change_frac": rules.apply(lambda profile: profile.settle_change(change)),
            "quoted_at": rules.apply(
                lambda profile: profile.settle_time(quoted_at, run_at)
            ),
        }
    )
    return cleaned.select("rule_profile", *ROW_KEY, *QUOTE_VALUE_COLUMNS)


def deduplicate_rows(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate rows that differ only in ``row_idx``, keeping the lowest index.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle.
    """
    group_cols = [name for name in quotes.columns if name != "row_idx"]
    deduplicated = quotes.groupBy(*group_cols).agg(
        F.min("row_idx").alias("row_idx"), *extra_aggs
    )
    return deduplicated.select(
        *quotes.columns, *deduplicated.columns[len(quotes.columns) :]
    )


def clean_quotes(
    raw: DataFrame, rules: CleaningRules = NULL_KEEP, with_profile: bool = False
) -> DataFrame:
    """Return typed quotes with a non-null commodity, deduplicated within each run.

    ``with_profile`` adds the name of the applied profile as ``rule_profile``.
    """
    quotes = parse_quotes(raw, rules).filter(has_commodity())
    return deduplicate_rows(quotes if with_profile else quotes.drop("rule_profile"))


def clean_both_ways(raw: DataFrame) -> DataFrame:
    """Clean the quotes under each ``rule_profile`` in a single scan of the input."""
    exploded = raw.withColumn("rule_profile", explode(lit(list(PROFILES))))
    return clean_quotes(exploded, BY_SETTINGS, with_profile=True)


def apply_per_run(
    raw: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    large_run_operator: Callable[[DataFrame], DataFrame] | None = None,
    in_time_order: bool = False,
) -> DataFrame:
    """Apply an operator that processes each run independently, with one shuffle for all its steps.

    Runs known to be small are repartitioned by run key, and later steps on that key reuse the
    partitioning. All other runs are passed without repartitioning to ``large_run_operator``
    (default: ``operator``), whose steps pre-aggregate and shuffle on their own finer-grained keys.

    The partition count scales with the row count, so the data per task stays bounded.
    ``in_time_order`` range-partitions consecutive runs together, at the cost of a sampling pass.
    """

    def process_small_runs(df: DataFrame) -> DataFrame:
        if in_time_order:
            return operator(
                df.repartitionByRange(
                    estimate_partition_count(raw), "run_at", "source_id"
                )
            )
        return operator(df.repartition(estimate_partition_count(raw), *RUN_KEY))

    return route_by_group_size(
        raw,
        find_large_groups(raw, RUN_KEY),
        process_small_runs,
        large_run_operator or operator,
    )


def newest_runs(df: DataFrame) -> DataFrame:
    """Return the ``source_id`` and ``run_at`` of each source's latest run."""
    return df.groupBy("source_id").agg(F.max("run_at").alias("run_at"))


def filter_by_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep only the rows that belong to one of the given runs."""
    return skew_join(df, runs, RUN_KEY, "left_semi")
