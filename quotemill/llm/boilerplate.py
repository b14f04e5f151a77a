"""Boilerplate removal: drop lines that appear on a large fraction of a site's pages.

Only line hashes are counted. Each site's boilerplate is then joined to its pages as one sorted
array, which stays small regardless of site size: every entry appears on more than ``max_ratio`` of
the pages, so the array has fewer lines than ``1 / max_ratio`` average pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    bit_or,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from quotemill.functions.arrays import let, named_struct
from quotemill.llm.dataflow import (
    expand_struct,
    salt,
    salted_join,
    salt_bitmask,
    stage,
    with_group_aggregates,
)
from quotemill.llm.lookups import sorted_contains

_LINE_PADDING = " \t\r\v\f"


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    max_broadcast_lines: int = 1_000_000,
) -> DataFrame:
    """Remove from each ``text`` the lines found on more than ``max_ratio`` of its host's pages.

    Lines are split on line feeds and compared after trimming whitespace. A line counts once per
    page and must appear on at least ``min_pages`` pages, so that small sites keep their content.
    No text is shuffled unless the total across all sites exceeds ``max_broadcast_lines`` such lines.

    All rows and columns are preserved, and ``n_dropped_lines`` is added or overwritten. Every row
    counts as a page, including duplicate and empty ones. Blank lines, null texts and pages without
    a host are left unchanged. ``doc_id`` is only used for salting and may be null.
    """
    if max_ratio <= 0:
        raise ValueError("the ratio must be positive")
    site_key = when(host.isNotNull(), xxhash64(host)).alias("site")
    # Nest the input columns in a struct so their names cannot collide with intermediate columns.
    keyed_pages = pages.select(
        struct("*").alias("row"), site_key, salt("doc_id", "text")
    )

    frequent_lines = stage(
        _find_frequent_lines(keyed_pages, max_ratio, min_pages), "frequent-lines"
    )
    sorted_hashes = sort_array(collect_list("line")).alias("boilerplate")
    site_boilerplate = frequent_lines.groupBy("site").agg(
        sorted_hashes, bit_or("salts").alias("salts")
    )
    if frequent_lines.count() <= max_broadcast_lines:
        joined = keyed_pages.join(broadcast(site_boilerplate), "site", "left")
    else:
        joined = salted_join(keyed_pages, site_boilerplate, ["site"], "left")

    stripped = joined.select(
        "row", expand_struct(let(_split_lines(), _strip_boilerplate))
    )
    row = col("row").withField("text", coalesce("text", "row.text"))
    row = row.withField("n_dropped_lines", col("n_dropped"))
    return stripped.select(row.alias("row")).select("row.*")


def _split_lines() -> Column:
    return split(coalesce("row.text", lit("")), "\n")


def _hash_line(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = btrim(line, lit(_LINE_PADDING))
    return when(trimmed != "", xxhash64(trimmed))


def _strip_boilerplate(lines: Column) -> Column:
    """Return a struct of ``n_dropped`` and the remaining ``text`` (null if nothing was dropped)."""

    def is_content(line: Column) -> Column:
        return ~sorted_contains(col("boilerplate"), _hash_line(line))

    def build_result(content_lines: Column) -> Column:
        n_dropped = size(lines) - size(content_lines)
        return named_struct(
            n_dropped=n_dropped,
            text=when(n_dropped > 0, array_join(content_lines, "\n")),
        )

    return let(F.filter(lines, is_content), build_result)


def _find_frequent_lines(
    keyed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return ``site``, ``line`` (a hash) and ``salts`` for each boilerplate line.

    A null sentinel line is added to every page, so a site's maximum count equals its page count.
    """
    distinct_hashes = array_union(
        transform(_split_lines(), _hash_line), array(lit(None).cast("bigint"))
    )
    pages_with_host = keyed_pages.filter("site IS NOT NULL")
    page_lines = pages_with_host.select(
        "site", "salt", explode(distinct_hashes).alias("line")
    )
    line_counts = page_lines.groupBy("site", "line").agg(
        count("*").alias("n_pages"), salt_bitmask()
    )
    line_counts = stage(line_counts.filter(col("n_pages") >= min_pages), "line-counts")
    with_site_totals = with_group_aggregates(
        line_counts, "site", [F.max("n_pages").alias("site_pages")], ["line"]
    )
    is_frequent = col("n_pages") / col("site_pages") > max_ratio
    return with_site_totals.filter(is_frequent & col("line").isNotNull()).select(
        "site", "line", "salts"
    )
