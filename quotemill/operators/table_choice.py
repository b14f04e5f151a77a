"""Select the table that contains a page's quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    get,
    lit,
    size,
    transform,
    when,
)

from quotemill.functions.arrays import let, once, named_struct
from quotemill.operators.page_tables import (
    PageTextExtractor,
    is_agricultural,
    bind_page_text,
    with_parsed_page,
)

# The strict rule rejects tables with fewer term matches than this.
MIN_TERM_MATCHES = 2


def first_fitting(text: PageTextExtractor) -> Column:
    """Return the lenient selection as a struct of ``table_idx`` and ``chosen_by``, or null.

    Selects the first table with a crop term anywhere in a data cell, falling back to the first
    table with a price header.
    """
    predicates = {
        "term": lambda table: table["terms_in_cells"] > 0,
        "price_header": lambda table: text.has_header(table, "price"),
    }

    def find_first_match(reason: str) -> Column:
        def to_candidate(table: Column, table_idx: Column) -> Column:
            selection = named_struct(table_idx=table_idx, chosen_by=lit(reason))
            return when(predicates[reason](table), selection)

        return array_min(transform("page.tables", to_candidate))

    return coalesce(*map(find_first_match, predicates))


def best_matching(text: PageTextExtractor) -> Column:
    """Return the strict selection as a struct, or null if no table qualifies.

    The struct includes ``table_idx``, ``n_matches`` and ``agricultural_heading``. A table with an
    agricultural heading and at least one match excludes all preceding tables. Of the remaining
    tables, the one with the most matches is selected, with ties broken by earliest position.
    """

    def score_table(table: Column, table_idx: Column) -> Column:
        return named_struct(
            n_matches=table["terms_in_markup"],
            earliness=-table_idx,
            table_idx=table_idx,
            agricultural_heading=let(text.heading(table), is_agricultural),
        )

    def select_best(scores: Column) -> Column:
        heading_matches = F.filter(
            scores, lambda s: s["agricultural_heading"] & (s["n_matches"] > 0)
        )
        start_idx = coalesce(array_max(heading_matches["table_idx"]), lit(0))
        candidates = F.slice(scores, start_idx + 1, size(scores))
        return array_max(
            F.filter(candidates, lambda s: s["n_matches"] >= MIN_TERM_MATCHES)
        )

    return let(transform("page.tables", score_table), select_best)


def select_first_tables(pages_df: DataFrame) -> DataFrame:
    """Return the lenient table selection for each page that has one."""
    return _select_tables(
        with_parsed_page(pages_df),
        bind_page_text(first_fitting),
        "table_idx",
        "chosen_by",
    )


def select_best_tables(pages_df: DataFrame) -> DataFrame:
    """Return the strict table selection for each page that has one."""
    fields = ("table_idx", "n_matches", "agricultural_heading")
    return _select_tables(
        with_parsed_page(pages_df), bind_page_text(best_matching), *fields
    )


def _select_tables(parsed_df: DataFrame, selection: Column, *fields: str) -> DataFrame:
    selections_df = parsed_df.withColumn("pick", once(selection)).filter(
        col("pick").isNotNull()
    )
    return selections_df.select("page_id", *(f"pick.{field}" for field in fields))


def find_selection_mismatches(pages_df: DataFrame) -> DataFrame:
    """Return the pages where the lenient and strict table selections differ."""
    tables, first_idx, best_idx = map(col, ("page.tables", "first_idx", "best_idx"))
    selections_df = (
        with_parsed_page(pages_df)
        .withColumn("first_idx", once(bind_page_text(first_fitting)["table_idx"]))
        .withColumn("best_idx", once(bind_page_text(best_matching)["table_idx"]))
    )
    mismatch_type = (
        when(best_idx.isNull(), "only_first")
        .when(first_idx.isNull(), "only_best")
        .otherwise("other_table")
    )
    return selections_df.filter(~first_idx.eqNullSafe(best_idx)).select(
        "page_id",
        "source_id",
        first_idx,
        best_idx,
        mismatch_type.alias("difference"),
        bind_page_text(lambda text: text.heading(get(tables, first_idx))).alias(
            "first_heading"
        ),
        bind_page_text(lambda text: text.heading(get(tables, best_idx))).alias(
            "best_heading"
        ),
    )
