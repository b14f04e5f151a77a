"""Classify commodity, price and change columns by cell content, for tables without headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    greatest,
    lit,
    rint,
    size,
    transform,
    when,
)

from quotemill.functions.arrays import count_where, length, let, index_range
from quotemill.functions.commodities import CROPS
from quotemill.models.holdout import Evaluation, fit_and_evaluate, is_holdout
from quotemill.operators.grids import ROLES, get_column_role, with_layout
from quotemill.profiles import NULL_KEEP

# Each pattern yields one feature: the fraction of a column's non-empty cells that match it.
_CELL_PATTERNS = {
    "word": r"\A\s*\p{L}{2}[^/]*(\n|\z)",
    "crop": f"(?i){'|'.join(CROPS)}",
    "decimal": r"[0-9][.,][0-9]",
    "percent": "%",
    "signed": r"\A\s*[-+(\N{MINUS SIGN}]",
    "slash": "/",
}


def _pattern_match_ratios(body_rows: Column, col_idx: Column) -> Column:
    def compute_ratios(cells: Column) -> Column:
        def match_ratio(pattern: str) -> Column:
            n_matches = count_where(cells, lambda cell: cell.rlike(pattern))
            return rint(10 * n_matches / greatest(size(cells), lit(1)))

        return array(*map(match_ratio, _CELL_PATTERNS.values()))

    column_cells = transform(body_rows, lambda cells: get(cells, col_idx))
    return let(F.filter(column_cells, lambda cell: cell != ""), compute_ratios)


def build_column_examples(grids: DataFrame) -> DataFrame:
    """Build one example per column of each non-empty table. Headers are used only for the label.

    The features are the pattern match ratios of the column and its adjacent columns, in tenths,
    and its distance from the left and right edges of the table.
    """
    body_rows = col("body_rows")
    ratios = col("shapes")
    col_idx = col("col_idx")
    non_empty_grids = with_layout(
        grids.filter(exists(body_rows, lambda row: length(row) > 0)), NULL_KEEP
    )
    tables = non_empty_grids.select(
        "grid_id",
        is_holdout(grids, "fetched_at").alias("held_out"),
        when(length("headers") > 0, col("roles")).alias("roles"),
        transform(
            index_range(size("names")),
            lambda idx: _pattern_match_ratios(body_rows, idx),
        ).alias("shapes"),
    )
    edge_padding = lit([-1.0] * len(_CELL_PATTERNS))
    features = concat(
        *(
            coalesce(get(ratios, col_idx + offset), edge_padding)
            for offset in (0, -1, 1)
        ),
        array(col_idx, size(ratios) - col_idx).cast("array<double>"),
    )
    label = when(col("roles").isNotNull(), get_column_role(col_idx, col("roles")))
    exploded = tables.withColumn("col_idx", explode(index_range(size(ratios))))
    examples = exploded.withColumns({"label": label, "features": features})
    return examples.select("grid_id", col_idx, "held_out", "label", "features")


def train_role_classifier(grids: DataFrame) -> Evaluation:
    """Train on earlier tables that have headers and predict the role of every column."""
    return fit_and_evaluate(
        build_column_examples(grids),
        ("other", *ROLES),
        max_depth=7,
        min_leaf_share=0.001,
    )
