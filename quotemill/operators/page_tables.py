"""Extraction of table cells, grids, headings and crop terms from landed HTML pages.

Each page is one row and is processed independently, so nothing here triggers a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from quotemill.functions.arrays import let, once, named_struct, total
from quotemill.functions.commodities import CROPS
from quotemill.functions.encodings import decode_body_column
from quotemill.functions.html import count_tables, scan_page
from quotemill.functions.text import WHITE_SPACE
from quotemill.operators.grids import max_row_width
from quotemill.session import limit_python_batches

# A table is considered agricultural if its heading contains one of these substrings.
AGRICULTURAL_HEADING_WORDS = ("agricult", "soft")

_MIN_HTTP_ERROR_STATUS = 400
_CELL_BYTES_AT_ONCE = 2**23


def fetch_succeeded() -> Column:
    """Return whether a page has a body and a non-error HTTP status. Never null."""
    status = coalesce(col("http_status"), lit(_MIN_HTTP_ERROR_STATUS))
    return col("html").isNotNull() & (status < _MIN_HTTP_ERROR_STATUS)


def decode_pages(responses: DataFrame) -> DataFrame:
    """Replace the binary ``body`` with ``n_bytes``, encoding detection details and decoded text."""
    with_size = responses.withColumn("n_bytes", length("body").cast("long"))
    decoded = with_size.withColumn("body", decode_body_column(col("body")))
    return decoded.select("*", "body.*").drop("body")


def with_parsed_page(pages: DataFrame, terms: Sequence[str] = CROPS) -> DataFrame:
    """Replace ``html`` with ``fetched`` and the parsed ``page``. A failed fetch has no tables."""
    limit_python_batches(pages.sparkSession)
    html = when(fetch_succeeded(), col("html"))
    parsed_cols = {"fetched": fetch_succeeded(), "page": scan_page(html, terms)}
    return pages.withColumns(parsed_cols).drop("html")


def span_size(span: Column) -> Column:
    return span["end"] - span["start"]


def _slice_page_list(
    field: str, span: Column, map_fn: Callable[[Column], Column] | None = None
) -> Column:
    """Return the elements of a ``page`` array in ``span``. ``slice`` would copy the whole array."""
    elements = col("page")[field]
    starts = array_repeat(span["start"], span_size(span))
    sliced = transform(starts, lambda start, offset: get(elements, start + offset))
    return transform(sliced, map_fn) if map_fn else sliced


def body_row_spans(table: Column) -> Column:
    """Return the data cell span of each table row, skipping the first row and empty spans."""
    row_spans = _slice_page_list("rows", table["rows"])["data_cells"]
    return F.filter(
        row_spans, lambda cells, row_idx: (row_idx > 0) & (span_size(cells) > 0)
    )


@dataclass(frozen=True)
class PageTextExtractor:
    """Extracts text from the parsed ``page``. Obtain an instance via :func:`bind_page_text`."""

    encoded: Column

    def of(self, span: Column) -> Column:
        span_bytes = self.encoded.substr(span["start"] + 1, span_size(span))
        return btrim(span_bytes.cast("string"), lit(WHITE_SPACE))

    def cell(self, row_span: Column, col_idx: Column) -> Column:
        """Return a cell's text for a row from :func:`body_row_spans`, or null past its end."""
        cell = get("page.data_cells", row_span["start"] + col_idx)
        return when(col_idx < span_size(row_span), let(cell, self.of))

    def headers(self, table: Column) -> Column:
        return _slice_page_list("header_cells", table["header_cells"], self.of)

    def has_header(self, table: Column, lowercase_header: str) -> Column:
        def matches_header(cell: Column) -> Column:
            return lower(self.of(cell)) == lowercase_header

        return array_contains(
            _slice_page_list("header_cells", table["header_cells"], matches_header),
            True,
        )

    def grid(self, table: Column) -> Column:
        """Return a table as a struct of ``headers`` and ``body_rows``."""
        body_rows = transform(
            body_row_spans(table),
            lambda row: _slice_page_list("data_cells", row, self.of),
        )
        return named_struct(headers=self.headers(table), body_rows=body_rows)

    def heading(self, table: Column) -> Column:
        return lower(self.of(table["heading"]))


def bind_page_text(build_expr: Callable[[PageTextExtractor], Column]) -> Column:
    """Build an expression over the page text with ``build_expr``, evaluating the text only once."""
    return let(col("page.text"), lambda encoded: build_expr(PageTextExtractor(encoded)))


def is_agricultural(heading: Column) -> Column:
    return reduce(or_, (heading.contains(word) for word in AGRICULTURAL_HEADING_WORDS))


def _map_tables(
    parsed_pages: DataFrame,
    output_col: str,
    map_fn: Callable[[PageTextExtractor, Column], Column],
) -> DataFrame:
    """Apply ``map_fn`` to each table and return ``page_id``, ``table_idx`` and ``output_col``."""
    mapped = bind_page_text(
        lambda extractor: transform("page.tables", lambda t: map_fn(extractor, t))
    )
    return parsed_pages.select(
        "page_id", posexplode(mapped).alias("table_idx", output_col)
    )


def extract_cells(pages: DataFrame) -> DataFrame:
    """Return one row per td or th element, with its position and plain text.

    Unclosed cells can add up to far more text than fits in a single value. Such a page is
    replicated, and each replica extracts the cells for one shard of its table rows.
    """

    def extract_row_cells(extractor: PageTextExtractor, row: Column) -> Column:
        def extract_tagged_cells(field: str, tag: str) -> Column:
            def to_cell_struct(cell: Column) -> Column:
                return named_struct(
                    tag_no=cell["tag_no"], tag=lit(tag), cell_text=extractor.of(cell)
                )

            return _slice_page_list(field, row[field], to_cell_struct)

        ths = extract_tagged_cells("header_cells", "th")
        tds = extract_tagged_cells("data_cells", "td")
        return when(span_size(row["header_cells"]) == 0, tds).otherwise(
            sort_array(concat(ths, tds))
        )

    def extract_table_rows(extractor: PageTextExtractor, table: Column) -> Column:
        def extract_if_in_shard(row: Column, row_idx: Column) -> Column:
            return when(
                row_idx % col("n_shares") == col("share"),
                extract_row_cells(extractor, row),
            )

        return transform(_slice_page_list("rows", table["rows"]), extract_if_in_shard)

    def estimate_bytes(field: str) -> Column:
        mean_size = total(col("page")[field], span_size) / (
            size(col("page")[field]) + 1
        )
        return total(col("page.rows")[field], span_size) * mean_size

    n_shards = (
        floor(
            (estimate_bytes("data_cells") + estimate_bytes("header_cells"))
            / _CELL_BYTES_AT_ONCE
        )
        + 1
    )
    parsed = with_parsed_page(pages, terms=()).withColumn("n_shares", once(n_shards))
    shards = parsed.withColumn("share", explode(sequence(lit(0), col("n_shares") - 1)))
    table_keys = ["page_id", "table_idx"]
    tables = _map_tables(shards, "rows", extract_table_rows)
    rows = tables.select(*table_keys, posexplode("rows").alias("row_idx", "cells"))
    cells = rows.select(
        *table_keys, "row_idx", posexplode("cells").alias("col_idx", "cell")
    )
    return cells.select(*table_keys, "row_idx", "col_idx", "cell.tag", "cell.cell_text")


def extract_grids(pages: DataFrame) -> DataFrame:
    """Return one row per table, with its headers and ragged body rows."""
    tables = _map_tables(
        with_parsed_page(pages, terms=()), "grid", PageTextExtractor.grid
    )
    grids = tables.select("page_id", "table_idx", "grid.*")
    return grids.withColumn("max_cells", max_row_width(col("body_rows")))


def extract_headings(pages: DataFrame) -> DataFrame:
    """Return one row per table, with the nearest preceding heading."""
    headings = _map_tables(
        with_parsed_page(pages, terms=()), "heading", PageTextExtractor.heading
    )
    return headings.withColumn("agricultural_heading", is_agricultural(col("heading")))


def count_table_term_matches(pages: DataFrame) -> DataFrame:
    """Count each table's crop term matches, both in its markup and as whole words in its cells."""
    tables = with_parsed_page(pages).select(
        "page_id", posexplode("page.tables").alias("table_idx", "t")
    )
    return tables.select(
        "page_id",
        "table_idx",
        span_size(col("t.rows")).cast("long").alias("n_rows"),
        col("t.terms_in_markup").alias("n_matches"),
        col("t.terms_as_words").alias("word_matches"),
    )


def screen_pages(pages: DataFrame, origin: str) -> DataFrame:
    """Cheaply pre-screen arbitrary web pages by counting tables and listing the crops mentioned."""
    lowercase_html = col("lowered")
    matched_crops = [
        when(lowercase_html.contains(crop), crop) for crop in sorted(CROPS)
    ]
    return pages.withColumn("lowered", lower("html")).select(
        lit(origin).alias("origin"),
        "page_id",
        count_tables(col("html")).alias("n_tables"),
        concat_ws(",", *matched_crops).alias("terms_found"),
    )
