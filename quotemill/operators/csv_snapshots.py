"""Read and render the CSV snapshots that runs produce for their dashboards, one file per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from quotemill.functions.arrays import (
    count_where,
    deduplicate_names,
    index_of,
    length,
    let,
    once,
    named_struct,
)
from quotemill.functions.csv_text import csv_line, parse_csv
from quotemill.functions.numbers import read_finite_number, format_doubles
from quotemill.functions.times import read_stamp, stamp_text
from quotemill.operators.cleaning import TEXT_COLUMNS
from quotemill.profiles import NULL_KEEP, Profile

# Maps each quote field to its header in a snapshot file.
CSV_HEADERS = {
    "commodity": "commodity",
    "price": "price",
    "change_frac": "change",
    "quoted_at": "timestamp",
    **{name: name.removesuffix("_text") for name in TEXT_COLUMNS},
}
REQUIRED_HEADERS = ("commodity", "price", "change", "timestamp")

_COLUMN_PARSERS: dict[str, Callable[[Column], Column]] = {
    "price": read_finite_number,
    "change_frac": read_finite_number,
    "quoted_at": read_stamp,
}


def with_parsed_csv(files: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``file``, the struct returned by :func:`parse_csv`."""
    return files.withColumn("file", once(parse_csv(F.col("csv_text")))).drop("csv_text")


def parse_records(file: Column, profile: Profile = NULL_KEEP) -> Column:
    """Parse a file's records into quote structs, filling empty and missing fields per the profile.

    Saved changes are already fractions, so they are not converted from percentages.
    """
    indices = {
        name: index_of(file["header"], header) for name, header in CSV_HEADERS.items()
    }
    indices["commodity"] = zeroifnull(indices["commodity"])

    def parse_quote(fields: Column, indices: Column) -> Column:
        values = {}
        for name in CSV_HEADERS:
            field = get(fields, indices[name])
            text = profile.fill(when(field != "", field))
            values[name] = (
                _COLUMN_PARSERS[name](text) if name in _COLUMN_PARSERS else text
            )
        return named_struct(**values)

    return let(
        named_struct(**indices),
        lambda indices: transform(
            file["records"], lambda fields: parse_quote(fields, indices)
        ),
    )


def read_records(files: DataFrame) -> DataFrame:
    """Return one typed row per record of every valid file."""
    records = posexplode(parse_records(F.col("file"))).alias("record_idx", "quote")
    rows = with_parsed_csv(files).select("file_id", records)
    return rows.select("file_id", "record_idx", "quote.*")


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's parse status, record counts and missing required columns."""
    header = F.col("file.header")
    records = F.col("file.records")
    missing_headers = array_except(lit(list(REQUIRED_HEADERS)), header)
    return with_parsed_csv(files).select(
        "file_id",
        "source_id",
        "file.status",
        length(records).cast("long").alias("n_records"),
        count_where(records, lambda fields: size(fields) < size(header)).alias(
            "short_records"
        ),
        array_join(missing_headers, ",").alias("absent_columns"),
    )


def with_board(runs: DataFrame) -> DataFrame:
    """Add ``board``, a struct of each run's CSV ``header`` and string ``records``, one per quote.

    Source columns come first, in their original order, named after their role if they have one.
    The timestamp and any missing role columns are appended.
    """
    required = lit(list(REQUIRED_HEADERS))
    missing = array_except(
        lit(["timestamp", "commodity", "price", "change"]), "column_roles"
    )
    roles = concat("column_roles", missing)

    def get_field_indices(roles: Column) -> Column:
        """Map each column to its index in the array of required fields followed by other cells."""
        role_cols = transform(required, lambda role: array_position(roles, role) - 1)

        def get_index(role: Column, col: Column, role_cols: Column) -> Column:
            n_later_roles = size(F.filter(role_cols, lambda role_col: role_col > col))
            return coalesce(index_of(required, role), col + n_later_roles)

        return let(
            role_cols,
            lambda cols: transform(roles, lambda r, col: get_index(r, col, cols)),
        )

    def build_board(order: Column, numbers: Column) -> Column:
        def reorder(fields: Column) -> Column:
            return let(
                fields, lambda fields: transform(order, lambda idx: get(fields, idx))
            )

        def collides_with_required(name: Column, col: Column) -> Column:
            return (get(order, col) >= len(REQUIRED_HEADERS)) & name.isin(
                *REQUIRED_HEADERS
            )

        def build_record(quote: Column, idx: Column) -> Column:
            price = get(numbers, idx)
            change = get(numbers, idx + size("quotes"))
            required_fields = array(
                quote["commodity"], price, change, stamp_text(F.col("fetched_at"))
            )
            return reorder(concat(required_fields, quote["other_cells"]))

        header = deduplicate_names(
            reorder(concat(required, "other_names")), collides_with_required
        )
        return named_struct(header=header, records=transform("quotes", build_record))

    numbers = concat("quotes.price", "quotes.change_frac")
    formatted = runs.withColumn("printed", format_doubles(numbers))
    board = let(
        let(roles, get_field_indices),
        lambda order: build_board(order, F.col("printed")),
    )
    return formatted.withColumn("board", once(board)).drop("printed")


def render_csv_files(runs: DataFrame) -> DataFrame:
    """Render each scraped run as a ``csv_files`` row, using the layout from :func:`with_board`."""
    lines = transform("board.records", csv_line)
    return with_board(runs).select(
        F.col("page_id").alias("file_id"),
        "source_id",
        F.col("fetched_at").alias("written_at"),
        concat_ws("", csv_line(F.col("board.header")), lines).alias("csv_text"),
    )
