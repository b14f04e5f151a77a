"""Column expressions to extract commodity names and units and to identify crops."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    substring_index,
    when,
)

from quotemill.functions.text import trim

# Commodities classified as agricultural.
CROPS = ("corn", "wheat", "soybeans", "sugar", "coffee", "cocoa", "rice")

# Matches the first non-blank line, excluding leading and trailing whitespace.
_FIRST_LINE_PATTERN = r"(?Ud)\S(?:.*\S)?"


def is_crop(text: Column | str) -> Column:
    """Return whether the full text matches a crop name, ignoring case. Never null."""
    return coalesce(lower(text).isin(*CROPS), lit(False))


def commodity_name(cell: Column | str) -> Column:
    """Return a cell's first line, trimmed and lowercased. Boards put the unit on a later line."""
    return lower(regexp_extract(cell, _FIRST_LINE_PATTERN, 0))


def extract_commodity_unit(cell: Column | str) -> Column:
    """Return a cell's last line, trimmed, or '' if the cell has a single line."""
    trimmed = trim(cell)
    return when(
        trimmed.contains("\n"), trim(substring_index(trimmed, "\n", -1))
    ).otherwise("")
