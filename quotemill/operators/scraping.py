"""Extract cleaned quotes from landed pages by selecting, validating and cleaning a table."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    col,
    count,
    count_if,
    get,
    inline,
    inline_outer,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from quotemill.functions.arrays import count_where, let, once, named_struct
from quotemill.functions.commodities import is_crop
from quotemill.functions.times import SECOND, time_bucket_start
from quotemill.operators.grids import MIN_CROP_ROWS, clean_grid, commodity_column
from quotemill.operators.page_tables import (
    PageTextExtractor,
    body_row_spans,
    bind_page_text,
    span_size,
    with_parsed_page,
)
from quotemill.operators.statistics import summarize
from quotemill.operators.table_choice import best_matching, first_fitting
from quotemill.operators.timelines import Timeline, running_count
from quotemill.profiles import NULL_KEEP, ZERO_FILL, CleaningRules

PAGE_COLUMNS = ("page_id", "source_id", "fetched_at")
PAGE_QUOTE_VALUE_COLUMNS = (
    "commodity",
    "price",
    "change_frac",
    "other_cells",
    "quoted_at",
)
RUNS_SCHEMA = """
    page_id bigint, source_id bigint, fetched_at timestamp_ntz, rule_profile string,
    outcome string, n_tables bigint, invalid_prices bigint, column_roles array<string>,
    other_names array<string>,
    quotes array<struct<
        commodity string, price double, change_frac double, other_cells array<string>, row_idx int
    >>"""


def is_accepted() -> Column:
    return col("outcome") == "accepted"


def _body_width(table: Column) -> Column:
    return zeroifnull(array_max(transform(body_row_spans(table), span_size)))


def _build_validation_result(
    text: PageTextExtractor, table: Column, outcome: Column, crop_row_count: Column
) -> Column:
    """Build the result struct. Validation uses offsets, so only accepted tables are extracted."""

    def with_grid(outcome: Column) -> Column:
        grid = when(outcome == "accepted", text.grid(table))
        return named_struct(
            outcome=outcome, agricultural_rows=crop_row_count, grid=grid
        )

    return let(outcome, with_grid)


def _validate_page_strict(text: PageTextExtractor) -> Column:
    def count_crop_rows(table: Column) -> Column:
        blank_row = array_repeat(lit(""), _body_width(table))
        stub_grid = named_struct(
            headers=text.headers(table), body_rows=array(blank_row)
        )
        return let(
            let(stub_grid, commodity_column),
            lambda col_idx: count_where(
                body_row_spans(table), lambda row: is_crop(text.cell(row, col_idx))
            ),
        )

    def build_result(table: Column, crop_row_count: Column) -> Column:
        outcome = (
            when(table.isNull(), "few_matches")
            .when(crop_row_count >= MIN_CROP_ROWS, "accepted")
            .when(_body_width(table) == 0, "empty_table")
            .otherwise("few_agricultural")
        )
        return _build_validation_result(text, table, outcome, crop_row_count)

    def validate_table(table: Column) -> Column:
        return let(
            when(table.isNotNull(), count_crop_rows(table)),
            lambda n: build_result(table, n),
        )

    return let(get("page.tables", best_matching(text)["table_idx"]), validate_table)


def _validate_page_lenient(text: PageTextExtractor) -> Column:
    def validate_table(table: Column) -> Column:
        has_valid_width = _body_width(table).isin(
            lit(0), span_size(table["header_cells"])
        )
        outcome = (
            when(table.isNull(), "no_fitting_table")
            .when(has_valid_width, "accepted")
            .otherwise("header_mismatch")
        )
        return _build_validation_result(text, table, outcome, lit(None).cast("long"))

    return let(get("page.tables", first_fitting(text)["table_idx"]), validate_table)


_PAGE_VALIDATORS = {NULL_KEEP: _validate_page_strict, ZERO_FILL: _validate_page_lenient}


@cache
def _build_scrape_expressions(rules: CleaningRules) -> tuple[Column, Column]:
    """Build the page validation and grid cleaning expressions.

    They take about a second to build, so they are cached across batches.
    """
    validation = rules.apply(lambda profile: bind_page_text(_PAGE_VALIDATORS[profile]))
    return validation, rules.apply(lambda profile: clean_grid(col("grid"), profile))


def validate_pages(pages_df: DataFrame, rules: CleaningRules = NULL_KEEP) -> DataFrame:
    """Return each page's ``outcome`` ('accepted' or a rejection reason) and accepted ``grid``."""
    tables = col("page.tables")
    validation = col("verdict")
    validated_df = with_parsed_page(pages_df).withColumn(
        "verdict", once(_build_scrape_expressions(rules)[0])
    )
    outcome = (
        when(~col("fetched"), "fetch_failed")
        .when(size(tables) == 0, "no_table")
        .otherwise(validation["outcome"])
    )
    return validated_df.select(
        *PAGE_COLUMNS,
        rules.apply(lambda profile: lit(profile.name)).alias("rule_profile"),
        outcome.alias("outcome"),
        size(tables).cast("long").alias("n_tables"),
        "verdict.agricultural_rows",
        "verdict.grid",
    )


def scrape_pages(pages_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return one run per page with its outcome and, if accepted, the :func:`clean_grid` fields."""
    _, cleaned_grid = _build_scrape_expressions(rules)
    runs = validate_pages(pages_df, rules).withColumn(
        "cleaned", when(is_accepted(), cleaned_grid)
    )
    return runs.select(
        *PAGE_COLUMNS, "rule_profile", "outcome", "n_tables", "cleaned.*"
    )


def explode_run_quotes(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per quote, keeping the run-level columns."""
    quoted_at = time_bucket_start(col("fetched_at"), SECOND)
    return (
        runs.withColumn("quoted_at", quoted_at)
        .select("*", inline("quotes"))
        .drop("quotes")
    )


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Compute the six summary statistics for each run, including runs without quotes."""
    keys = ["page_id", "source_id", "rule_profile"]
    return summarize(runs.select(*keys, inline_outer("quotes")), keys)


def compute_source_health(outcomes_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Compute page counts, the last accepted fetch time and failure streaks for each source.

    Consecutive failures share the same count of preceding accepted pages, which is the streak ID.
    """
    accepted = is_accepted()
    pages_df = Timeline(["source_id"], "fetched_at", ["page_id"]).with_running(
        outcomes_df.select(*PAGE_COLUMNS, "outcome"), streak_no=running_count(accepted)
    )
    streaks_df = pages_df.groupBy("source_id", "streak_no").agg(
        count_if(~accepted).alias("failures"),
        count_if(col("outcome") == "fetch_failed").alias("failed_fetches"),
        F.max(when(accepted, col("fetched_at"))).alias("ended_at"),
    )
    failures = col("failures")
    health_df = streaks_df.groupBy("source_id").agg(
        (F.sum(failures) + count("ended_at")).alias("n_pages"),
        count("ended_at").alias("n_accepted"),
        F.sum("failed_fetches").alias("n_fetch_failed"),
        F.max("ended_at").alias("last_accepted_at"),
        F.max(failures).alias("longest_streak"),
        F.max(when(col("ended_at").isNull(), failures)).alias("current_streak"),
    )
    return sources_df.select("source_id").join(health_df, "source_id", "full").fillna(0)
