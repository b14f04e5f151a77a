"""Column expressions to parse whole CSV files stored in a string column and to format CSV lines.

Spark's CSV reader requires the same header in all files and cannot detect a file truncated inside
a quoted field, so files with varying schemas are parsed with regular expressions instead.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    exists,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from quotemill.functions.arrays import let, named_struct
from quotemill.functions.text import fold

# A quote opens a quoted section only at the start of a field. Anywhere else it is a literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_PATTERN = rf"(?:\A\ufeff)?+(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    unquoted = concat(unescaped, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _fields(line: Column) -> Column:
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _build_file_struct(lines: Column, rows: Column) -> Column:
    n_columns = size(get(rows, 0))
    has_unclosed_quote = try_element_at(lines, lit(-1)).endswith("\n")
    status = (
        when(lines.isNull(), "missing")
        .when(size(lines) == 0, "empty")
        .when(
            has_unclosed_quote | exists(rows, lambda row: size(row) > n_columns),
            "malformed",
        )
        .when(size(lines) == 1, "header_only")
        .otherwise("ok")
    )
    return let(
        status,
        lambda status: named_struct(
            status=status,
            header=when(
                status.isin("ok", "header_only"), transform(get(rows, 0), fold)
            ),
            records=when(status == "ok", F.slice(rows, 2, size(rows))).otherwise(
                array()
            ),
        ),
    )


def parse_csv(text: Column) -> Column:
    """Parse a CSV file's contents into a struct of ``status``, ``header`` and ``records``.

    The status is 'missing', 'empty', 'malformed' (an unclosed quote, or a record with more fields
    than the header), 'header_only' or 'ok'. The header is trimmed and lowercased, and is null for
    the first three statuses. Only 'ok' files have records. A byte-order mark and empty lines are
    ignored.
    """
    # The appended newline is captured in the last line only if there is an unclosed quote.
    lines = regexp_extract_all(concat(text, lit("\n")), lit(_LINE_PATTERN), 1)
    return let(
        lines,
        lambda lines: let(
            transform(lines, _fields), partial(_build_file_struct, lines)
        ),
    )


def csv_line(fields: Column) -> Column:
    """Format a string array as a CSV line, quoting where needed. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        escaped = replace(field, lit('"'), lit('""'))
        quoted = concat(lit('"'), escaped, lit('"'))
        return when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)

    return concat(array_join(transform(fields, quote_if_needed), ",", ""), lit("\n"))
