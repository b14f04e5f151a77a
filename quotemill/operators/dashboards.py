"""Build complete dashboards, one per row: status, labels, chart series and display table.

Each dashboard depends on a single file or page, so it is built within that row without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    arrays_zip,
    coalesce,
    concat,
    floor,
    get,
    inline,
    lit,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from quotemill.functions import labels
from quotemill.functions.arrays import (
    distinct_with_positions,
    index_of,
    length,
    let,
    named_struct,
)
from quotemill.functions.commodities import is_crop
from quotemill.functions.numbers import format_percent
from quotemill.functions.times import stamp_text
from quotemill.operators.cleaning import TEXT_COLUMNS
from quotemill.operators.csv_snapshots import (
    REQUIRED_HEADERS,
    parse_records,
    with_board,
    with_parsed_csv,
)
from quotemill.operators.feeds import PAGE_SIZE
from quotemill.profiles import BY_SETTINGS, NULL_KEEP, Profile, CleaningRules

FILE_KEY = ("file_id", "source_id", "written_at")


def build_file_dashboards(files: DataFrame, profile: Profile) -> DataFrame:
    """Build a dashboard per CSV file. Missing or malformed files yield a status, not an error."""
    file = F.col("file")

    def clean_quote(quote: Column) -> Column:
        cleaned = named_struct(
            commodity=quote["commodity"],
            price=profile.settle_price(quote["price"]),
            change_frac=profile.settle_change(quote["change_frac"]),
            quoted_at=profile.settle_time(quote["quoted_at"], F.col("written_at")),
            **{name: quote[name] for name in TEXT_COLUMNS},
        )
        return when(quote["commodity"].isNotNull(), cleaned)

    quotes = distinct_with_positions(
        transform(parse_records(file, profile), clean_quote), "record_idx"
    )
    last_quoted_at = array_max(F.col("shown.quoted_at"))
    dashboards = _render_dashboards(
        with_parsed_csv(files).withColumn("quotes", quotes),
        profile,
        has_records=length(file["records"]) > 0,
        updated_at=when(array_contains(file["header"], "timestamp"), last_quoted_at),
    )
    return dashboards.withColumn("display_table", _build_cleaned_display(file)).drop(
        "file"
    )


def _build_cleaned_display(file: Column) -> Column:
    """Build a display table of all file columns, with required ones cleaned or added if missing."""
    header = file["header"]
    required = lit(list(REQUIRED_HEADERS))
    fallback_header = concat(lit(["commodity"]), F.slice(header, 2, size(header)))
    resolved_header = when(array_contains(header, "commodity"), header).otherwise(
        fallback_header
    )

    def build_record(quote: Column, indices: Column) -> Column:
        numbers = (quote[name].cast("string") for name in ("price", "change_frac"))
        cleaned = array(quote["commodity"], *numbers, stamp_text(quote["quoted_at"]))
        fields = concat(cleaned, get(file["records"], quote["record_idx"]))
        return let(
            fields, lambda fields: transform(indices, lambda idx: get(fields, idx))
        )

    def build_table(names: Column) -> Column:
        def get_field_index(name: Column, col: Column) -> Column:
            required_idx = when(index_of(names, name) == col, index_of(required, name))
            return coalesce(required_idx, col + len(REQUIRED_HEADERS))

        records = let(
            transform(names, get_field_index),
            lambda indices: transform(
                "shown", lambda quote: build_record(quote, indices)
            ),
        )
        return labels.display_table(records, labels.format_column_labels(names))

    return let(
        concat(resolved_header, array_except(required, resolved_header)), build_table
    )


def build_saved_dashboards(files: DataFrame) -> DataFrame:
    """Build a dashboard per file saved by the scrape job, whose records are already clean.

    ``labels`` has a label for every file column, and each shown quote carries its saved ``cells``.
    """
    file = F.col("file")

    def with_cells(quote: Column, record_idx: Column) -> Column:
        cells = labels.format_display_cells(
            get(file["records"], record_idx), file["header"]
        )
        return quote.withField("record_idx", record_idx).withField("cells", cells)

    boards = with_parsed_csv(files).withColumns(
        {
            "labels": labels.format_column_labels(file["header"]),
            "quotes": transform(parse_records(file), with_cells),
        }
    )
    dashboards = _render_dashboards(
        boards, NULL_KEEP, length("quotes") > 0, array_max("shown.quoted_at")
    )
    table = labels.display_table(F.col("shown.cells"), F.col("labels"))
    return dashboards.withColumn("display_table", table).drop("file")


def snapshot_dashboards(snapshots: DataFrame) -> DataFrame:
    """Build a dashboard per scraped snapshot, whose quotes are already clean."""
    quotes = zip_with(
        "quotes", "board.records", lambda quote, row: quote.withField("cells", row)
    )
    boards = with_board(snapshots).select(
        "source_id",
        "page_id",
        "rule_profile",
        "fetched_at",
        "board.header",
        quotes.alias("quotes"),
    )
    dashboards = _render_dashboards(
        boards, BY_SETTINGS, length("quotes") > 0, F.col("fetched_at")
    )
    table = labels.display_table(
        F.col("shown.cells"), labels.format_column_labels(F.col("header"))
    )
    return dashboards.withColumn("display_table", table).drop("header")


def _render_dashboards(
    boards: DataFrame, rules: CleaningRules, has_records: Column, updated_at: Column
) -> DataFrame:
    """Replace ``quotes`` with the ``shown`` subset and derive status, labels and chart series."""
    quotes, crops, shown, status = map(F.col, ("quotes", "crops", "shown", "status"))
    is_fallback = length(crops) == 0
    is_empty = length(quotes) == 0
    filtered = boards.withColumn(
        "crops", F.filter(quotes, lambda q: is_crop(q["commodity"]))
    )
    with_status = filtered.withColumns(
        {
            "shown": when(is_fallback, quotes).otherwise(crops),
            "status": when(~has_records, "no_data")
            .when(is_empty, "failed")
            .when(is_fallback, "all")
            .otherwise("agricultural"),
        }
    )

    def default_if_empty(text: Column, placeholder: str) -> Column:
        return when(is_empty, placeholder).otherwise(text)

    def build_price_bar(quote: Column) -> Column:
        return named_struct(commodity=quote["commodity"], price=quote["price"])

    def build_change_bar(quote: Column) -> Column:
        change = quote["change_frac"]
        return named_struct(
            commodity=quote["commodity"],
            change_frac=change,
            colour=rules.apply(lambda profile: labels.bar_colour(change, profile)),
            label=format_percent(change),
        )

    dashboards = with_status.withColumns(
        {
            "snapshot_rows": length(quotes).cast("long"),
            "shown_rows": length(shown).cast("long"),
            "message": when(status == "no_data", labels.NO_RECORDS_MESSAGE)
            .when(status == "failed", labels.PROCESSING_FAILED_MESSAGE)
            .when(status == "all", labels.NO_CROPS_MESSAGE)
            .otherwise(""),
            "show_alert": status != "agricultural",
            "title_prefix": when(~is_empty, labels.title_prefix(is_fallback)),
            "price_title": default_if_empty(
                labels.price_title(is_fallback), labels.NO_DATA_TITLE
            ),
            "change_title": default_if_empty(
                labels.change_title(is_fallback), labels.NO_DATA_TITLE
            ),
            "last_update": default_if_empty(
                labels.last_update(updated_at), labels.NO_DATA
            ),
            "price_series": transform(shown, build_price_bar),
            "change_series": transform(shown, build_change_bar),
        }
    )
    return dashboards.drop("quotes", "crops")


def explode_shown_records(dashboards: DataFrame, *file_columns: str) -> DataFrame:
    """Explode file dashboards to one row per shown record, keeping the given file-level columns."""
    bars = arrays_zip("shown", "change_series")
    return dashboards.select("file_id", *file_columns, inline(bars)).select(
        "file_id",
        "shown.record_idx",
        "shown.commodity",
        "shown.price",
        "shown.change_frac",
        "change_series.colour",
        *file_columns,
    )


def explode_display_records(dashboards: DataFrame) -> DataFrame:
    """Explode :func:`build_saved_dashboards` to one row per shown record, with its page number."""
    records = dashboards.select("*", posexplode("shown").alias("position", "quote"))
    return records.select(
        "source_id",
        "quote.record_idx",
        floor(F.col("position") / PAGE_SIZE).cast("int").alias("page_no"),
        "quote.commodity",
        "quote.price",
        "quote.change_frac",
        "labels",
        "quote.cells",
        "last_update",
    )
