"""Dashboard labels, colours and display formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    initcap,
    lit,
    map_from_arrays,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from quotemill.functions.arrays import deduplicate_names, let
from quotemill.functions.times import stamp_text
from quotemill.profiles import Profile

# Dashboard messages and placeholders.
NO_DATA = "No data"
NO_DATA_TITLE = "No data available"
NO_RECORDS_MESSAGE = "No commodity data found in CSV."
PROCESSING_FAILED_MESSAGE = "Failed to process commodity data. Check logs for details."
NO_CROPS_MESSAGE = "No agricultural commodities found, showing all available data."
MISSING_VALUE = "-"

# Maps the stored table's field names to column headers, in display order.
DISPLAY_LABELS = {
    "commodity": "Commodity",
    "price": "Price",
    "day_text": "Day",
    "change_frac": "Change",
    "weekly_text": "Weekly",
    "monthly_text": "Monthly",
    "ytd_text": "Ytd",
    "yoy_text": "Yoy",
    "date_text": "Date",
    "quoted_at": "Timestamp",
}

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def last_update(timestamp: Column) -> Column:
    """Format the "Last Updated" label, showing "Unknown" for a null timestamp."""
    return concat(
        lit("Last Updated: "), coalesce(stamp_text(timestamp), lit("Unknown"))
    )


def title_prefix(is_fallback: Column) -> Column:
    return when(is_fallback, "All").otherwise("Agricultural")


def price_title(is_fallback: Column) -> Column:
    return concat(title_prefix(is_fallback), lit(" Commodity Prices"))


def change_title(is_fallback: Column) -> Column:
    return concat(title_prefix(is_fallback), lit(" Price Changes"))


def bar_colour(change: Column, profile: Profile) -> Column:
    """Return the bar colour for a price change. Zero and null changes use ``fall_colour``."""
    return when(change > 0, profile.rise_colour).otherwise(profile.fall_colour)


def format_display_record(quote: Column) -> Column:
    """Format a quote as a struct of strings named by column header, with a dash for nulls."""

    def format_field(name: str) -> Column:
        text = (
            stamp_text(quote[name])
            if name == "quoted_at"
            else quote[name].cast("string")
        )
        return coalesce(text, lit(MISSING_VALUE))

    return struct(
        *(format_field(name).alias(label) for name, label in DISPLAY_LABELS.items())
    )


def format_column_labels(names: Column) -> Column:
    """Title-case each run of cased letters in the column names, e.g. ``Prev_Price``."""

    def to_title_case(name: Column) -> Column:
        segments = regexp_extract_all(
            name, lit(f"[{_CASED_CHARS}]++|[^{_CASED_CHARS}]++"), 0
        )
        return array_join(transform(segments, lambda segment: initcap(segment)), "")

    return transform(names, to_title_case)


def format_display_cells(fields: Column, labels: Column) -> Column:
    """Return one string per label, with a dash for null, empty or missing fields."""
    padded = zip_with(fields, labels, lambda field, _: field)
    return transform(
        padded, lambda field: when(field != "", field).otherwise(MISSING_VALUE)
    )


def display_table(records: Column, labels: Column) -> Column:
    """Serialize records of string fields as a JSON array of objects keyed by label."""

    def to_maps(keys: Column) -> Column:
        return transform(
            records, lambda row: map_from_arrays(keys, format_display_cells(row, keys))
        )

    return to_json(let(deduplicate_names(labels), to_maps))
