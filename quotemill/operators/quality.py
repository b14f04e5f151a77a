"""Data quality reports on scraped rows: duplicates, invalid values, row counts and missed runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    first,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from quotemill.functions.arrays import named_struct
from quotemill.functions.commodities import is_crop
from quotemill.functions.times import (
    RUN_PERIOD,
    SECOND,
    interval,
    read_stamp,
    count_whole_units,
)
from quotemill.operators.cleaning import (
    ROW_KEY,
    RUN_KEY,
    clean_both_ways,
    deduplicate_rows,
    has_commodity,
    apply_per_run,
    parse_quotes,
)
from quotemill.operators.timelines import Timeline, running_min
from quotemill.profiles import NULL_KEEP, PROFILES, ZERO_FILL

PREVIEW_ROWS = 2


def find_repeats(raw: DataFrame) -> DataFrame:
    """Return the strictly cleaned quotes that were deduplicated from multiple scraped rows.

    ``n_copies`` counts those rows and ``n_positions`` their distinct ``row_idx`` values, so a
    single position means that the row was only redelivered.
    """
    parsed = parse_quotes(raw, NULL_KEEP).filter(has_commodity()).drop("rule_profile")
    deduplicated = deduplicate_rows(
        parsed,
        count("*").alias("n_copies"),
        count_distinct("row_idx").alias("n_positions"),
    )
    return deduplicated.filter(col("n_copies") > 1).select(
        *ROW_KEY, "commodity", "n_copies", "n_positions"
    )


def find_invalid_cells(raw: DataFrame) -> DataFrame:
    """Return every cell that strict cleaning would drop, null, default or clip, with the reason."""
    price, percent, timestamp = map(col, ("price", "percent", "stamp"))
    parsed = raw.withColumns(
        {
            "price": NULL_KEEP.read_price(col("price_text")),
            "percent": NULL_KEEP.read_percent(col("change_text")),
            "stamp": read_stamp(col("stamp_text")),
        }
    )

    def check_field(field_name: str, text_col: str, failure_reason: Column) -> Column:
        reason = when(col(text_col).isNull(), "missing").otherwise(failure_reason)
        return named_struct(
            field_name=lit(field_name), reason=reason, raw_text=col(text_col)
        )

    def flag_unparseable(value: Column) -> Column:
        return when(value.isNull(), "unreadable")

    checks = array(
        check_field("commodity", "commodity", lit(None)),
        check_field(
            "price",
            "price_text",
            flag_unparseable(price).when(price <= 0, "not_positive"),
        ),
        check_field(
            "change",
            "change_text",
            flag_unparseable(percent).when(F.abs(percent) > 100, "clipped"),
        ),
        check_field("timestamp", "stamp_text", flag_unparseable(timestamp)),
    )
    return (
        parsed.select(*ROW_KEY, inline(checks))
        .filter(col("reason").isNotNull())
        .distinct()
    )


def count_run_rows(raw: DataFrame) -> DataFrame:
    """Count each run's input, dropped, duplicate and output rows under strict cleaning."""
    parsed = parse_quotes(raw, NULL_KEEP).drop("rule_profile")
    quotes = deduplicate_rows(parsed, count("*").alias("copies"))
    copies = col("copies")
    is_valid = has_commodity()

    def sum_where(condition: Column, amount: Column) -> Column:
        return F.sum(when(condition, amount).otherwise(0))

    counters = quotes.groupBy(*RUN_KEY).agg(
        F.sum(copies).alias("rows_in"),
        sum_where(~is_valid, copies).alias("null_commodities"),
        sum_where(is_valid & col("price").isNull(), copies).alias("invalid_prices"),
        sum_where(is_valid, copies - 1).alias("repeats_removed"),
        count_if(is_valid).alias("rows_out"),
        count_if(is_crop("commodity")).alias("agricultural_rows"),
    )
    status = (
        when(col("rows_out") == 0, "empty")
        .when(col("agricultural_rows") == 0, "no_agricultural")
        .otherwise("ok")
    )
    return counters.withColumn("status", status)


def diff_cleaning_profiles(raw: DataFrame) -> DataFrame:
    """Summarize, per source, the differences between strict and lenient cleaning."""
    diff_counters = {
        "price": "price_differs",
        "change_frac": "change_differs",
        "quoted_at": "time_differs",
    }
    values = struct(*diff_counters)
    profile = col("rule_profile")

    def pivot_by_profile(df: DataFrame) -> DataFrame:
        profile_cols = [
            first(when(profile == name, values), True).alias(name) for name in PROFILES
        ]
        return clean_both_ways(df).groupBy(*ROW_KEY).agg(*profile_cols)

    strict = col(NULL_KEEP.name)
    lenient = col(ZERO_FILL.name)
    both_present = strict.isNotNull() & lenient.isNotNull()
    return (
        apply_per_run(raw, pivot_by_profile)
        .groupBy("source_id")
        .agg(
            count(strict).alias("null_keep_rows"),
            count(lenient).alias("zero_fill_rows"),
            avg(strict["price"]).alias("null_keep_average"),
            avg(lenient["price"]).alias("zero_fill_average"),
            *(
                count_if(
                    both_present & ~strict[field].eqNullSafe(lenient[field])
                ).alias(counter)
                for field, counter in diff_counters.items()
            ),
        )
    )


def get_first_quotes_per_run(quotes: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` quotes of each run. Spark applies the limit before the shuffle."""
    sample_no = row_number().over(Window.partitionBy(*RUN_KEY).orderBy("row_idx"))
    numbered = quotes.select(
        *RUN_KEY,
        sample_no.alias("sample_no"),
        "row_idx",
        "commodity",
        "price",
        "change_frac",
    )
    return numbered.filter(col("sample_no") <= limit)


def audit_schedule(raw: DataFrame) -> DataFrame:
    """Report each source's missed runs, longest gap and runs that landed after a later run."""
    runs = raw.groupBy(*RUN_KEY).agg(F.min("landed_at").alias("landed_at"))
    runs = Timeline(["source_id"], "run_at", backwards=True).with_running(
        runs,
        next_run_at=running_min(col("run_at")),
        first_later_landing=running_min(col("landed_at")),
    )
    gap = col("next_run_at") - col("run_at")
    periods = count_whole_units(gap + interval(RUN_PERIOD / 2), RUN_PERIOD)
    return runs.groupBy("source_id").agg(
        count("*").alias("n_runs"),
        F.sum(greatest(periods - 1, lit(0))).alias("missed_runs"),
        F.max(count_whole_units(gap, SECOND)).alias("longest_gap_seconds"),
        count_if(col("landed_at") > col("first_later_landing")).alias("overtaken_runs"),
    )
