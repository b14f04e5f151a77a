"""Column expressions to parse numbers from scraped text and format them for display.

Strings are validated with a regex before casting. A plain cast is too permissive (``2.0d``,
``nan``) and incurs the cost of a JVM exception for every invalid value.
"""

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    format_string,
    lit,
    nanvl,
    regexp_replace,
    when,
)

from quotemill.functions.text import regexp_extract_or_null

_PLAIN_DECIMAL_PATTERN = r"\A[+-]?+[0-9]++\.?+[0-9]*+\z"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_INFINITY_PATTERN = r"[+-]?(?i:inf(?:inity)?)"
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def _parse_double(text: Column, pattern: str, cleaned_text: Column) -> Column:
    """Cast plain decimals (the common case) directly; otherwise match ``cleaned_text`` first."""
    fast_path = when(text.rlike(_PLAIN_DECIMAL_PATTERN), text)
    number = fast_path.otherwise(
        regexp_extract_or_null(
            cleaned_text, rf"\A{_PADDING_PATTERN}({pattern}){_PADDING_PATTERN}\z"
        )
    )
    return number.cast("double")


def normalise_negative_zero(number: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other values unchanged."""
    return number + 0.0


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    # x % inf is x when x is finite and NaN otherwise, so the input is evaluated only once.
    return nanvl(number % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal or infinity literal, ignoring outer whitespace. Null if invalid."""
    return normalise_negative_zero(
        _parse_double(text, f"{_DECIMAL_PATTERN}|{_INFINITY_PATTERN}", text)
    )


def read_finite_number(text: Column) -> Column:
    """Parse an ASCII decimal, ignoring outer whitespace. Null if invalid or on double overflow."""
    return finite_or_null(_parse_double(text, _DECIMAL_PATTERN, text))


def parse_number_lenient(text: Column) -> Column:
    """Parse a value such as ``KRN 1,204.50`` by stripping everything except digits, '.' and '-'."""
    return _parse_double(text, _DECIMAL_PATTERN, regexp_replace(text, "[^0-9.-]", ""))


def percent_to_fraction(percent: Column) -> Column:
    return normalise_negative_zero(percent / 100)


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a two-decimal percentage (``0.42%``), rounding half away from zero."""
    percent = normalise_negative_zero(F.round(fraction, 4) * 100)
    return when(fraction.isNotNull(), format_string("%.2f%%", percent))


def format_doubles(numbers: Column) -> Column:
    """Format an array of doubles as shortest round-trip strings: ``12.0``, ``2e-05``, ``-inf``.

    Uses a Python UDF because Java before version 19 formats some doubles with an extra digit.
    """

    @arrow_udf("array<string>")
    def format_numbers(batch: pa.Array) -> pa.Array:
        formatted = [
            [x if x is None else repr(x) for x in row or ()]
            for row in batch.to_pylist()
        ]
        return pa.array(formatted, pa.list_(pa.string()))

    return format_numbers(numbers)
