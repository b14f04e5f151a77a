"""Filter quotes to the commodities of interest, falling back to all rows if none match."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    shiftright,
    substring,
    when,
)

from quotemill.functions.commodities import commodity_name, is_crop
from quotemill.functions.text import fold
from quotemill.operators.cleaning import (
    ROW_KEY,
    RUN_KEY,
    clean_quotes,
    has_commodity,
    apply_per_run,
)
from quotemill.operators.joins import materialize_lookup, left_join_lookup, skew_join

_ROWS_PER_BLOCK_BITS = 10
_PREFIX_LENGTH = 4


def filter_with_fallback(
    df: DataFrame, group_key: Sequence[str], predicate: Column
) -> DataFrame:
    """Keep each group's matching rows, or all its rows flagged ``is_fallback`` if none match."""
    fallback_flags = df.groupBy(*group_key).agg(
        (~bool_or(predicate)).alias("is_fallback")
    )
    return skew_join(df, fallback_flags, group_key).filter(
        predicate | col("is_fallback")
    )


def filter_and_number_with_fallback(
    df: DataFrame, group_key: Sequence[str], predicate: Column
) -> DataFrame:
    """Like :func:`filter_with_fallback`, but add a zero-based ``position`` in ``row_idx`` order.

    Groups are split into blocks of 1,024 row indices, so only the block counts go to a single task.
    """
    block_key = [*group_key, "_block"]
    with_blocks = df.withColumns(
        {"_block": shiftright("row_idx", _ROWS_PER_BLOCK_BITS), "_matches": predicate}
    )
    group_window = Window.partitionBy(*group_key)
    is_fallback = col("is_fallback")
    n_output_rows = when(is_fallback, col("n_rows")).otherwise(col("n_matches"))
    block_offsets = (
        with_blocks.groupBy(*block_key)
        .agg(count("row_idx").alias("n_rows"), count_if("_matches").alias("n_matches"))
        .withColumn("is_fallback", F.sum("n_matches").over(group_window) == 0)
        .withColumn(
            "_before",
            F.sum(n_output_rows).over(group_window.orderBy("_block")) - n_output_rows,
        )
        .select(*block_key, "is_fallback", "_before")
    )
    filtered = with_blocks.join(block_offsets.hint("merge"), block_key).filter(
        col("_matches") | is_fallback
    )
    rank = row_number().over(Window.partitionBy(*block_key).orderBy("row_idx"))
    return filtered.select(
        *df.columns, is_fallback, (col("_before") + rank - 1).alias("position")
    )


def filter_runs_with_fallback(
    raw: DataFrame, predicate: Column, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Clean each run with the strict rules, filter and number its rows, and apply ``transform``."""

    def filter_with_window(quotes: DataFrame) -> DataFrame:
        run_window = Window.partitionBy(*RUN_KEY).orderBy("row_idx")
        unbounded_window = run_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        filtered = (
            quotes.withColumn("_matches", predicate)
            .withColumn("is_fallback", ~bool_or("_matches").over(unbounded_window))
            .filter("_matches OR is_fallback")
        )
        return filtered.withColumn("position", row_number().over(run_window) - 1).drop(
            "_matches"
        )

    return apply_per_run(
        raw,
        lambda df: transform(filter_with_window(clean_quotes(df))),
        lambda df: transform(
            filter_and_number_with_fallback(clean_quotes(df), RUN_KEY, predicate)
        ),
    )


def filter_crops_by_cell(stored: DataFrame) -> DataFrame:
    """Return each source's dashboard rows: crops matched on the full cell, or all rows if none."""
    return filter_and_number_with_fallback(stored, ["source_id"], is_crop("commodity"))


def filter_crops_by_name(raw: DataFrame) -> DataFrame:
    """Return each run's crop rows, matched on the name without its unit, or all rows if none."""
    name = commodity_name("commodity")
    columns = [
        *ROW_KEY,
        name.alias("commodity_name"),
        "price",
        "change_frac",
        "is_fallback",
    ]
    return filter_runs_with_fallback(raw, is_crop(name), lambda df: df.select(*columns))


def normalize_watch_terms(watch_terms: DataFrame) -> DataFrame:
    """Trim, lower-case and deduplicate the manually maintained watchlist terms, dropping blanks."""
    terms = watch_terms.select("list_id", fold("term").alias("term"))
    return terms.filter(col("term") != "").distinct()


def apply_watchlist_filter(
    stored: DataFrame, sources: DataFrame, watch_terms: DataFrame
) -> DataFrame:
    """Filter each snapshot to its source's watchlist, or to crops if it has no watchlist."""
    term_lookup = materialize_lookup(
        normalize_watch_terms(watch_terms).withColumn("is_watched", lit(True))
    )
    with_list_id = left_join_lookup(
        stored, sources.select("source_id", "list_id").dropna(), "source_id"
    )
    with_term = with_list_id.withColumn("term", commodity_name("commodity"))
    joined = skew_join(with_term, term_lookup, ["list_id", "term"], "left")
    predicate = when(col("list_id").isNull(), is_crop("term")).otherwise(
        col("is_watched").isNotNull()
    )
    filtered = filter_with_fallback(joined, ["source_id"], predicate)
    return filtered.select(
        "source_id", "row_idx", "commodity", "price", "change_frac", "is_fallback"
    )


def count_term_hits(raw: DataFrame, watch_terms: DataFrame) -> DataFrame:
    """Count the scraped rows that match each watchlist term, as a substring and exactly."""
    terms = normalize_watch_terms(watch_terms)
    text = lower("commodity").alias("text")
    rows = raw.filter(has_commodity()).select(*ROW_KEY, text)
    source_counts = (
        rows.distinct().groupBy("text", "source_id").agg(count("*").alias("n"))
    )
    matches = substring_join(
        rows.select("text").distinct(), terms.select("term").distinct()
    )
    hits = (
        skew_join(source_counts, matches, ["text"])
        .groupBy("term")
        .agg(
            F.sum("n").alias("substring_rows"),
            F.sum(when(col("text") == col("term"), col("n"))).alias("exact_rows"),
            count_distinct("source_id").alias("n_sources"),
        )
    )
    return terms.join(hits, "term", "left").select("list_id", *hits.columns).fillna(0)


def substring_join(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the (``text``, ``term``) pairs where the text contains the non-empty term.

    A text that contains a term also contains its prefix. Texts are therefore exploded into short
    n-grams and equi-joined on the term prefix to find candidates before the full substring check.
    """
    ngrams = [
        regexp_extract_all("text", lit(f"(?s)(?=(.{{{width}}}))."), 1)
        for width in range(1, _PREFIX_LENGTH + 1)
    ]
    text_ngrams = texts.withColumn("anchor", explode(array_distinct(concat(*ngrams))))
    term_prefixes = terms.withColumn("anchor", substring("term", 1, _PREFIX_LENGTH))
    candidates = text_ngrams.join(term_prefixes, "anchor")
    return candidates.filter(col("text").contains(col("term"))).select("text", "term")
