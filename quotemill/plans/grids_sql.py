"""DuckDB SQL reference queries for the grid (extracted table) plans."""

from quotemill.plans import shared_sql as sql

_GRIDS_CTE = f"""
grids AS (
    SELECT *, coalesce(len(headers), 0) AS given,
        coalesce(list_max(list_transform(body_rows, lambda cells: len(cells))), 0) AS widest,
        CAST(if(widest > 0, widest, given) AS INTEGER) AS width
    FROM raw_grids
), aligned AS (
    SELECT *, list_transform(
        range(width), lambda i: coalesce({sql.trim("headers[i + 1]")}, 'col_' || i)
    ) AS aligned_headers
    FROM grids
), body AS (
    SELECT * FROM (
        SELECT grid_id, CAST(generate_subscripts(body_rows, 1) - 1 AS INTEGER) AS row_idx,
            unnest(body_rows) AS cells
        FROM raw_grids
    ) WHERE len(cells) > 0
)"""


def _build_role_ctes(
    headers_col: str, name_expr: str, commodity: str, change: str, winner: str
) -> str:
    """Build the ``roles`` (one row per column) and ``layouts`` (one row per table with columns) CTEs."""
    return f"""{_GRIDS_CTE}, headed AS (
    SELECT grid_id, CAST(generate_subscripts({headers_col}, 1) - 1 AS INTEGER) AS col_idx,
        unnest({headers_col}) AS header
    FROM aligned
), suited AS (
    SELECT grid_id, col_idx, {name_expr} AS col_name,
        CASE WHEN regexp_matches(col_name, '{commodity}') THEN 'commodity'
            WHEN contains(col_name, 'price') THEN 'price'
            WHEN regexp_matches(col_name, '{change}') THEN 'change' ELSE 'other' END AS own_kind
    FROM headed
), kinds AS (
    SELECT *, if(col_idx > 0 OR bool_or(own_kind = 'commodity') OVER (PARTITION BY grid_id),
        own_kind, 'commodity') AS kind
    FROM suited
), roles AS (
    SELECT grid_id, col_idx, col_name,
        if(col_idx = {winner}(col_idx) OVER (PARTITION BY grid_id, kind), kind, 'other') AS col_role
    FROM kinds
), layouts AS (
    SELECT grid_id, list(col_name ORDER BY col_idx) AS col_names,
        max(col_idx + 1) FILTER (col_role = 'commodity') AS commodity_at,
        max(col_idx + 1) FILTER (col_role = 'price') AS price_at,
        max(col_idx + 1) FILTER (col_role = 'change') AS change_at,
        coalesce(list(col_idx + 1 ORDER BY col_idx) FILTER (col_role = 'other'), []) AS others_at
    FROM roles GROUP BY grid_id
)"""


_STRICT_ROLE_CTES = _build_role_ctes(
    "aligned_headers",
    "lower(replace(replace(header, ' ', '_'), '%', 'percent'))",
    commodity="commodity|name|item",
    change="change|chg|percent",
    winner="min",
)
_LENIENT_ROLE_CTES = _build_role_ctes(
    "headers",
    f"lower(replace(coalesce({sql.trim('header')}, ''), ' ', '_'))",
    commodity="commodity|name|energy|^item$|^product$",
    change="change|chg|^%$",
    winner="max",
)

ALIGN_HEADERS = f"""
WITH {_GRIDS_CTE}
SELECT grid_id, width, aligned_headers,
    CASE WHEN given = 0 THEN 'generic' WHEN given < width THEN 'padded'
        WHEN given > width THEN 'truncated' ELSE 'none' END AS repair
FROM aligned"""

NAME_GRID_CELLS = f"""
WITH {_GRIDS_CTE}, placed AS (
    SELECT *, CAST(unnest(range(width)) AS INTEGER) AS col_idx
    FROM aligned JOIN body USING (grid_id)
)
SELECT grid_id, row_idx, col_idx, aligned_headers[col_idx + 1] AS col_name,
    cells[col_idx + 1] AS cell_text, {sql.stamp_text("fetched_at")} AS stamp_text
FROM placed"""

MAP_ROLES_NULL_KEEP = f"WITH {_STRICT_ROLE_CTES} SELECT * FROM roles"

MAP_ROLES_ZERO_FILL = f"WITH {_LENIENT_ROLE_CTES} SELECT * FROM roles"

GRID_QUOTES_NULL_KEEP = f"""
WITH {_STRICT_ROLE_CTES}, typed AS (
    SELECT grid_id, row_idx, cells[commodity_at] AS commodity,
        {sql.parse_strict_price("cells[price_at]")} AS price,
        {sql.parse_strict_change("cells[change_at]")} AS change_frac,
        list_transform(others_at, lambda i: cells[i]) AS other_cells
    FROM body JOIN layouts USING (grid_id)
)
SELECT grid_id, min(row_idx) AS row_idx, commodity, price, change_frac, other_cells
FROM typed WHERE commodity IS NOT NULL GROUP BY ALL"""

GRID_QUOTES_ZERO_FILL = f"""
WITH {_LENIENT_ROLE_CTES}, typed AS (
    SELECT grid_id, row_idx, coalesce(cells[commodity_at], '0') AS commodity,
        {sql.parse_lenient_price("cells[price_at]")} AS price,
        {sql.parse_lenient_change("cells[change_at]")} AS change_frac,
        list_transform(others_at, lambda i: coalesce(cells[i], '0')) AS other_cells
    FROM body JOIN layouts USING (grid_id) JOIN grids USING (grid_id) WHERE widest = given
)
SELECT grid_id, min(row_idx) AS row_idx, commodity, price, change_frac, other_cells
FROM typed GROUP BY ALL"""

VALIDATE_GRIDS = f"""
WITH {_STRICT_ROLE_CTES}
SELECT grid_id, count(cells) AS n_rows,
    count(*) FILTER ({sql.is_crop("cells[commodity_at]")}) AS exact_rows,
    count(*) FILTER ({sql.is_crop(sql.name("cells[commodity_at]"))}) AS name_rows,
    exact_rows >= 2 AS accepted, name_rows >= 2 AS accepted_by_name
FROM raw_grids LEFT JOIN body USING (grid_id) LEFT JOIN layouts USING (grid_id) GROUP BY grid_id"""

HEADER_DRIFT = f"""
WITH {_STRICT_ROLE_CTES}, signed AS (
    SELECT *, [commodity_at || ':' || col_names[commodity_at],
        price_at || ':' || col_names[price_at], change_at || ':' || col_names[change_at]] AS signs
    FROM layouts JOIN raw_grids USING (grid_id)
), compared AS (
    SELECT *, lag(grid_id) OVER in_order AS previous_grid_id,
        lag(col_names) OVER in_order AS old_names, lag(signs) OVER in_order AS old_signs
    FROM signed WINDOW in_order AS (PARTITION BY source_id ORDER BY fetched_at, grid_id)
)
SELECT grid_id, source_id, previous_grid_id,
    list_sort(list_distinct([n FOR n IN col_names IF NOT list_contains(old_names, n)]))
        AS added_names,
    list_sort(list_distinct([n FOR n IN old_names IF NOT list_contains(col_names, n)]))
        AS removed_names,
    signs IS DISTINCT FROM old_signs AS roles_changed
FROM compared WHERE col_names <> old_names"""
