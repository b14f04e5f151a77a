"""HTML table parsing.

Elements nest exactly as written. An end tag closes the nearest open element with the same name and
everything opened inside it. Unmatched end tags are ignored, and unclosed elements are closed at
the end of the page. The contents of comments, scripts and styles are ignored.

Matching end tags requires a stack, which SQL expressions lack, so this step runs in a Python Arrow
UDF. When end tags are omitted, each cell contains all subsequent cells. To avoid duplicating that
text, the scanner returns the page text once, along with offsets. Spark expressions use the offsets
to score and select tables, and extract only the cells that are needed.
"""

import re
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, lower, regexp_count, when
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These patterns are valid in both Python and Java. Markup means a comment, script, style or tag,
# or anything else that starts like one: a declaration, or a tag truncated at the end of the page.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_RAW_TEXT_PATTERN = "|".join(
    rf"{name}(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</{name}(?=[\s/>])[^>]*+>|$)"
    for name in ("script", "style")
)
_TAG_PATTERN = rf"/?[a-z][^\s/>]*+(?:>|{_ATTRIBUTES_PATTERN}>)"
_MARKUP_PATTERN = (
    rf"<(?:!--.*?(?:-->|$)|{_RAW_TEXT_PATTERN}|{_TAG_PATTERN}|[!?/a-z][^>]*+>?)"
)
_TABLE_TAG_PATTERN = rf"<table(?=[\s/>]){_ATTRIBUTES_PATTERN}>"
_NEXT_TABLE_PATTERN = rf"(?is)\G(?:[^<]++|(?!{_TABLE_TAG_PATTERN})(?:{_MARKUP_PATTERN}|<))*+{_TABLE_TAG_PATTERN}"

_split_at_markup = re.compile(f"(?ais)({_MARKUP_PATTERN})").split
_match_tag = re.compile(rf"(?ais)<(/?)([a-z][^\s/>]*+){_ATTRIBUTES_PATTERN}>").fullmatch

# HTML elements that have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Python objects use far more memory than the raw page, so convert to Arrow in small batches.
_PAGE_BATCH_SIZE = 32

_INT_TYPE = pa.int32()
_SPAN_TYPE = pa.struct({"start": _INT_TYPE, "end": _INT_TYPE})
_ROW_TYPE = pa.struct({"data_cells": _SPAN_TYPE, "header_cells": _SPAN_TYPE})
_TERM_COUNT_FIELDS = dict.fromkeys(
    ("terms_in_markup", "terms_in_cells", "terms_as_words"), pa.int64()
)
_TABLE_TYPE = pa.struct(
    {
        "heading": _SPAN_TYPE,
        "header_cells": _SPAN_TYPE,
        "rows": _SPAN_TYPE,
        **_TERM_COUNT_FIELDS,
    }
)
_CELLS_TYPE = pa.list_(
    pa.struct({"tag_no": _INT_TYPE, "start": _INT_TYPE, "end": _INT_TYPE})
)
_PAGE_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "data_cells": _CELLS_TYPE,
        "header_cells": _CELLS_TYPE,
        "rows": pa.list_(_ROW_TYPE),
        "tables": pa.list_(_TABLE_TYPE),
    }
)


def _parse_tag(markup: str) -> tuple[str, int]:
    """Return the tag name and depth change: 1 if it opens an element, -1 if it closes one, else 0."""
    tag = _match_tag(markup)
    if tag is None:
        return "", 0
    name = tag[2].lower()
    return name, (
        -1 if tag[1] else int(name not in _VOID_ELEMENTS and not markup.endswith("/>"))
    )


def _find_element_ends(tags: list[tuple[str, int]]) -> list[int]:
    """Return, for each tag, the index of the tag that ends its element."""
    ends = list(range(len(tags)))
    stack = []
    open_count = defaultdict(int)
    for i, (name, depth_change) in enumerate(tags):
        if depth_change > 0:
            stack.append((name, i))
            open_count[name] += 1
        elif depth_change and open_count[name]:
            closed_name = None
            while closed_name != name:
                closed_name, start = stack.pop()
                ends[start] = i
                open_count[closed_name] -= 1
    for _, start in stack:
        ends[start] = len(tags)
    return ends


def _find_occurrences(term: bytes, lower_text: bytes) -> Iterator[int]:
    offset = lower_text.find(term)
    while offset >= 0:
        yield offset
        offset = lower_text.find(term, offset + 1)


def _find_cells_with_term(
    term: bytes, lower_text: bytes, cells: list[tuple]
) -> tuple[list[int], list[int]]:
    """Return the tag indices of the innermost cells with substring and with whole-word matches."""
    substring_hits = []
    word_hits = []
    open_cells = []
    n_opened = 0
    for start in _find_occurrences(term, lower_text):
        end, prev_n_opened = start + len(term), n_opened
        n_opened = bisect_left(cells, start + 1, key=lambda cell: cell[1])
        open_cells += cells[prev_n_opened:n_opened]
        while open_cells and open_cells[-1][2] < end:
            open_cells.pop()
        if open_cells:
            tag_no, cell_start, cell_end = open_cells[-1]
            prev_char = lower_text[max(cell_start, start - 4) : start].decode(
                errors="ignore"
            )[-1:]
            next_char = lower_text[end : min(cell_end, end + 4)].decode(
                errors="ignore"
            )[:1]
            substring_hits.append(tag_no)
            if not (prev_char.isalpha() or next_char.isalpha()):
                word_hits.append(tag_no)
    return sorted(substring_hits), sorted(word_hits)


def _cumulative_term_counts(
    spans: list[tuple[int, int]], positions_by_term: list[list[int]]
) -> list[int]:
    """Return prefix sums of the number of terms that occur at least once in each span."""
    counts = [0] * len(spans)
    for positions in filter(None, positions_by_term):
        for i, (start, end) in enumerate(spans):
            counts[i] += bisect_left(positions, start) < bisect_left(positions, end)
    return [0, *accumulate(counts)]


def _scan_html(html: str | None, terms: Sequence[bytes], read_tag: Callable) -> tuple:
    """Parse one page into a tuple matching the schema described in :func:`scan_page`."""
    # Text and markup alternate, so tag n is part 2n + 1, and part 2n is the text before it.
    raw_parts = _split_at_markup(html or "")
    tags = list(map(read_tag, raw_parts[1::2]))
    ends = _find_element_ends(tags)
    parts = [(unescape(part) if "&" in part else part).encode() for part in raw_parts]
    text = b"".join(parts[::2])
    text_offsets = list(accumulate(map(len, parts[::2])))

    tds = []
    ths = []
    trs = []
    tables = []
    headings = []
    starts = {
        "td": tds,
        "th": ths,
        "tr": trs,
        "table": tables,
        "h2": headings,
        "h3": headings,
    }
    for i, (name, depth_change) in enumerate(tags):
        if depth_change >= 0 and name in starts:
            starts[name].append(i)
    data_cells, header_cells, heading_spans = (
        [(i, text_offsets[i], text_offsets[ends[i]]) for i in indices]
        for indices in (tds, ths, headings)
    )

    markup = b"".join(parts).lower()
    markup_offsets = list(accumulate(map(len, parts)))[::2]
    markup_hits = [list(_find_occurrences(term, markup)) for term in terms]
    cell_hits = [
        _find_cells_with_term(term, text.lower(), data_cells) for term in terms
    ]
    row_spans = [(i, ends[i]) for i in trs]
    prefix_sums = (
        _cumulative_term_counts(
            [(markup_offsets[start], markup_offsets[end]) for start, end in row_spans],
            markup_hits,
        ),
        _cumulative_term_counts(
            row_spans, [substring_hits for substring_hits, _ in cell_hits]
        ),
        _cumulative_term_counts(row_spans, [word_hits for _, word_hits in cell_hits]),
    )

    def find_descendants(tag_no: int, elements: list[int]) -> tuple[int, int]:
        return bisect_left(elements, tag_no), bisect_left(elements, ends[tag_no])

    def build_table(tag_no: int) -> tuple:
        n_prior_headings, (start, end) = bisect_left(
            headings, tag_no
        ), find_descendants(tag_no, trs)
        heading = (
            heading_spans[n_prior_headings - 1][1:] if n_prior_headings else (0, 0)
        )
        return (
            heading,
            find_descendants(tag_no, ths),
            (start, end),
            *(sums[end] - sums[start] for sums in prefix_sums),
        )

    rows = [(find_descendants(i, tds), find_descendants(i, ths)) for i in trs]
    return text, data_cells, header_cells, rows, list(map(build_table, tables))


def scan_page(html: Column, terms: Sequence[str] = ()) -> Column:
    """Parse a page into a struct whose size is linear in the page size, regardless of nesting.

    * ``text``: the full page text as UTF-8, with entities decoded.
    * ``data_cells``, ``header_cells``: for each td and th, its ``tag_no`` and its span in ``text``.
    * ``rows``: for each tr, the spans of the ``data_cells`` and ``header_cells`` it contains.
    * ``tables``: for each table, the span in ``text`` of the nearest preceding h2 or h3, the spans
      of the ``header_cells`` and ``rows`` it contains, and three counts of matching (row, term)
      pairs: in the row's markup, in a td's text, and as a whole word in a td's text. ``terms``
      must be lowercase ASCII.

    Spans have a ``start`` and an exclusive ``end``, and all lists are in start-tag order. The rows
    and cells of a nested table also count towards the enclosing table and row.
    """
    encoded_terms = [term.encode() for term in terms]

    @arrow_udf(from_arrow_type(_PAGE_TYPE))
    def scan_pages(pages: pa.Array) -> pa.Array:
        scan = partial(_scan_html, terms=encoded_terms, read_tag=cache(_parse_tag))
        batches = (
            pages.slice(i, _PAGE_BATCH_SIZE)
            for i in range(0, len(pages), _PAGE_BATCH_SIZE)
        )
        chunks = [
            pa.array(map(scan, batch.to_pylist()), _PAGE_TYPE) for batch in batches
        ]
        return pa.chunked_array(chunks, _PAGE_TYPE).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer cannot inline it into filters and run it twice.
    return scan_pages.asNondeterministic()(html)


def count_tables(html: Column) -> Column:
    """Count the tables on a page. Counting start tags needs no stack, so this avoids a UDF."""
    n_tables = regexp_count(html, lit(_NEXT_TABLE_PATTERN))
    return when(lower(html).contains("<table"), n_tables).otherwise(0).cast("long")
