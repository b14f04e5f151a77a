"""Process tables of any layout, stored as an array of headers and ragged body rows.

Headers vary between tables, so they are treated as data rather than schema. Each table is one
row, so column naming, role assignment and cleaning all run within that row without a shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    array_min,
    coalesce,
    concat,
    exists,
    get,
    inline,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from quotemill.functions.arrays import (
    count_where,
    distinct_with_positions,
    length,
    let,
    index_range,
    named_struct,
)
from quotemill.functions.commodities import commodity_name, is_crop
from quotemill.functions.numbers import percent_to_fraction
from quotemill.functions.text import trim
from quotemill.functions.times import stamp_text
from quotemill.operators.timelines import Lag, Timeline
from quotemill.profiles import NULL_KEEP, Profile

ROLES = ("commodity", "price", "change")

# Minimum number of crop rows for a table to be accepted as a crop table.
MIN_CROP_ROWS = 2


def grid_struct() -> Column:
    """Pack ``headers`` and ``body_rows`` into the struct that this module's functions expect."""
    return struct("headers", "body_rows")


def max_row_width(body_rows: Column) -> Column:
    """Return the number of cells in the longest row, or 0 if there are no rows."""
    return coalesce(array_max(transform(body_rows, length)), lit(0))


def aligned_headers(grid: Column) -> Column:
    """Return trimmed headers, truncated or padded with ``col_N`` to match the body width."""
    headers = coalesce(grid["headers"], array())

    def align(body_width: Column) -> Column:
        width = when(body_width > 0, body_width).otherwise(size(headers))
        return zip_with(
            F.slice(headers, 1, width),
            index_range(width),
            lambda header, col: coalesce(trim(header), concat(lit("col_"), col)),
        )

    return let(max_row_width(grid["body_rows"]), align)


def normalized_column_names(grid: Column, profile: Profile) -> Column:
    """Return the normalised name of every column."""

    def normalise(header: Column) -> Column:
        name = trim(coalesce(header, lit("")))
        for old, new in profile.name_replacements.items():
            name = replace(name, lit(old), lit(new))
        return lower(name)

    headers = aligned_headers(grid) if profile.repairs_headers else grid["headers"]
    return transform(coalesce(headers, array().cast("array<string>")), normalise)


def resolve_role_indices(names: Column, profile: Profile) -> Column:
    """Return a struct of ``commodity``, ``price`` and ``change`` column indices, null if missing.

    Each name maps to the first role whose keywords it matches. If no name maps to the commodity
    role, the first column is used as the commodity and loses any other role.
    """

    def match_role(name: Column) -> Column:
        candidates = []
        for role, keywords in profile.role_words.items():
            conditions = [name.contains(keyword) for keyword in keywords.contains]
            conditions += [name == keyword for keyword in keywords.equals]
            candidates.append(when(reduce(or_, conditions), role))
        return coalesce(*candidates)

    def select_indices(matched_roles: Column) -> Column:
        tie_breaker = array_max if profile.rightmost_wins else array_min

        def select_index(role: str) -> Column:
            return tie_breaker(
                transform(
                    matched_roles, lambda matched, col: when(matched == role, col)
                )
            )

        return named_struct(**{role: select_index(role) for role in ROLES})

    def ensure_commodity(matched_roles: Column) -> Column:
        fallback_roles = concat(
            lit(["commodity"]), F.slice(matched_roles, 2, size(matched_roles))
        )
        return when(
            array_contains(matched_roles, "commodity"), matched_roles
        ).otherwise(fallback_roles)

    return let(let(transform(names, match_role), ensure_commodity), select_indices)


def get_column_role(col_idx: Column, roles: Column) -> Column:
    """Return the role of the column at ``col_idx``, or 'other' if it has none."""
    return coalesce(
        *(when(roles[role] == col_idx, role) for role in ROLES), lit("other")
    )


def commodity_column(grid: Column) -> Column:
    """Return the index of the commodity column under the strict rules."""
    return resolve_role_indices(normalized_column_names(grid, NULL_KEEP), NULL_KEEP)[
        "commodity"
    ]


def commodity_cells(grid: Column) -> Column:
    """Return each body row's cell in the :func:`commodity_column`."""
    return let(
        commodity_column(grid),
        lambda col: transform(grid["body_rows"], lambda cells: get(cells, col)),
    )


def matches_header_width(grid: Column) -> Column:
    """Check whether the longest body row has one cell per header, or the body is empty."""
    return max_row_width(grid["body_rows"]).isin(lit(0), length(grid["headers"]))


def clean_grid(grid: Column, profile: Profile) -> Column:
    """Return a struct of typed ``quotes`` and the ``other_names`` of columns without a role.

    A quote has ``commodity``, ``price``, ``change_frac``, ``other_cells`` and ``row_idx``. Quotes
    are deduplicated. Profiles that don't repair headers reject tables whose body and header widths
    differ. ``column_roles`` holds each column's role, and ``invalid_prices`` includes duplicates.
    """

    def parse_quote(cells: Column, roles: Column, other_cols: Column) -> Column:
        def get_cell(col: Column) -> Column:
            return profile.fill(get(cells, col))

        commodity = get_cell(roles["commodity"])
        change = percent_to_fraction(profile.read_percent(get_cell(roles["change"])))
        quote = named_struct(
            commodity=commodity,
            price=let(
                profile.read_price(get_cell(roles["price"])), profile.settle_price
            ),
            change_frac=profile.settle_change(change),
            other_cells=transform(other_cols, get_cell),
        )
        return when((length(cells) > 0) & commodity.isNotNull(), quote)

    def clean_rows(names: Column, roles: Column, other_cols: Column) -> Column:
        rows = grid["body_rows"]
        if not profile.repairs_headers:
            rows = when(matches_header_width(grid), rows)
        quotes = transform(rows, lambda cells: parse_quote(cells, roles, other_cols))
        return let(
            quotes,
            lambda quotes: named_struct(
                invalid_prices=count_where(
                    quotes, lambda q: q.isNotNull() & q["price"].isNull()
                ),
                column_roles=transform(
                    names, lambda _, col: get_column_role(col, roles)
                ),
                other_names=transform(other_cols, lambda col: get(names, col)),
                quotes=distinct_with_positions(quotes, "row_idx"),
            ),
        )

    def clean_with_roles(names: Column, roles: Column) -> Column:
        other_cols = F.filter(
            index_range(size(names)), lambda col: get_column_role(col, roles) == "other"
        )
        return let(other_cols, lambda other_cols: clean_rows(names, roles, other_cols))

    return let(
        normalized_column_names(grid, profile),
        lambda names: let(
            resolve_role_indices(names, profile),
            lambda roles: clean_with_roles(names, roles),
        ),
    )


def repair_headers(grids: DataFrame) -> DataFrame:
    """Return each table's aligned headers and the type of repair applied."""
    aligned = grids.withColumn("aligned_headers", aligned_headers(grid_struct()))
    n_headers = length("headers")
    width = size("aligned_headers")
    repair_type = (
        when(n_headers == 0, "generic")
        .when(n_headers < width, "padded")
        .when(n_headers > width, "truncated")
        .otherwise("none")
    )
    annotated = aligned.withColumns({"width": width, "repair": repair_type})
    return annotated.select("grid_id", "width", "aligned_headers", "repair")


def explode_named_cells(grids: DataFrame) -> DataFrame:
    """Return one row per cell, with its column name and run timestamp. Short rows are padded."""
    with_headers = grids.select(
        "grid_id",
        "body_rows",
        aligned_headers(grid_struct()).alias("names"),
        stamp_text(F.col("fetched_at")).alias("stamp_text"),
    )
    rows = with_headers.select("*", posexplode("body_rows").alias("row_idx", "cells"))
    cells = rows.filter(length("cells") > 0).select(
        "*", posexplode_outer("names").alias("col_idx", "col_name")
    )
    cell_text = get("cells", "col_idx").alias("cell_text")
    return cells.select(
        "grid_id", "row_idx", "col_idx", "col_name", cell_text, "stamp_text"
    )


def with_layout(grids: DataFrame, profile: Profile) -> DataFrame:
    """Add each table's column ``names`` and ``roles``."""
    with_names = grids.withColumn(
        "names", normalized_column_names(grid_struct(), profile)
    )
    return with_names.withColumn("roles", resolve_role_indices(F.col("names"), profile))


def column_roles(grids: DataFrame, profile: Profile) -> DataFrame:
    """Return one row per table column, with its normalised name and role."""
    columns = with_layout(grids, profile).select(
        "grid_id", "roles", posexplode_outer("names").alias("col_idx", "col_name")
    )
    col_role = get_column_role(F.col("col_idx"), F.col("roles")).alias("col_role")
    return columns.dropna(subset="col_idx").select(
        "grid_id", "col_idx", "col_name", col_role
    )


def extract_grid_quotes(grids: DataFrame, profile: Profile) -> DataFrame:
    """Extract typed quotes from all tables into a common schema, regardless of their headers."""
    quotes = grids.select(
        "grid_id", inline(clean_grid(grid_struct(), profile)["quotes"])
    )
    return quotes.select(
        "grid_id", "row_idx", "commodity", "price", "change_frac", "other_cells"
    )


def count_crop_rows(grids: DataFrame) -> DataFrame:
    """Count each table's crop rows in two ways: by full cell and by name without the unit."""
    cells = F.col("commodity_cells")
    counts = grids.withColumn("commodity_cells", commodity_cells(grid_struct())).select(
        "grid_id",
        count_where(F.col("body_rows"), lambda row: length(row) > 0).alias("n_rows"),
        count_where(cells, is_crop).alias("exact_rows"),
        count_where(cells, lambda cell: is_crop(commodity_name(cell))).alias(
            "name_rows"
        ),
    )
    return counts.withColumns(
        {
            "accepted": F.col("exact_rows") >= MIN_CROP_ROWS,
            "accepted_by_name": F.col("name_rows") >= MIN_CROP_ROWS,
        }
    )


def detect_header_drift(grids: DataFrame) -> DataFrame:
    """Return the tables whose column names differ from the same source's previous table."""
    has_columns = (length("headers") > 0) | exists(
        "body_rows", lambda row: length(row) > 0
    )
    names, roles = F.col("names"), F.col("roles")
    role_names = array(*(get(names, roles[role]) for role in ROLES))
    layouts = with_layout(grids.filter(has_columns), NULL_KEEP).select(
        "grid_id",
        "source_id",
        "fetched_at",
        "names",
        struct(roles, role_names).alias("roles"),
    )
    with_previous = Timeline(["source_id"], "fetched_at", ["grid_id"]).with_lags(
        layouts,
        previous_grid_id=Lag("grid_id"),
        old_names=Lag("names"),
        old_roles=Lag("roles"),
    )
    return with_previous.filter(names != F.col("old_names")).select(
        "grid_id",
        "source_id",
        "previous_grid_id",
        sort_array(array_except(names, "old_names")).alias("added_names"),
        sort_array(array_except("old_names", names)).alias("removed_names"),
        (roles != F.col("old_roles")).alias("roles_changed"),
    )
