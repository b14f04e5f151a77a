"""Test cell parsing and flat table cleaning under each profile against hand-written results."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from quotemill.functions.numbers import format_percent
from quotemill.operators import grids
from quotemill.operators.cleaning import parse_quotes
from quotemill.operators.flat_tables import clean_table, normalize_column_names
from quotemill.profiles import NULL_KEEP, ZERO_FILL
from tests.support import create_df, table_rows

NOON = datetime(2026, 1, 2, 12)

# Raw cell text -> expected values under the strict (NULL_KEEP) and lenient (ZERO_FILL) profiles.
PRICE_CASES = {
    "1,204.50": (1204.5, 1204.5),
    "$12": (12.0, None),
    "1.204,50": (1.2045, 1.2045),
    "\N{NO-BREAK SPACE}.75\n": (0.75, 0.75),
    "2e4": (24.0, 20000.0),
    "3.0d": (3.0, None),
    "-7.25": (None, -7.25),
    "-0": (None, 0.0),
    "inf": (None, math.inf),
    "NaN": (None, None),
    "1-5": (None, None),
    "": (None, None),
    None: (None, 0.0),
}
CHANGE_CASES = {
    "+25 %": (0.25, 0.25),
    "2e1%": (0.2, 0.2),
    "0,5%": (0.05, None),
    "500%": (1.0, 5.0),
    "-Infinity": (-1.0, -math.inf),
    "-0.00%": (0.0, 0.0),
    "nan": (0.0, None),
    "2.0d": (0.0, None),
    None: (0.0, 0.0),
}
TIMESTAMP_CASES = {
    "2026-03-29 02:30:00": (datetime(2026, 3, 29, 2, 30),) * 2,
    "2026-02-29 10:00:00": (NOON, None),
    "2026-01-05 23:59:60": (NOON, None),
    "0000-01-01 00:00:00": (NOON, None),
    "2026-01-05": (NOON, None),
    None: (NOON, None),
}


@pytest.mark.parametrize(("side", "profile"), [(0, NULL_KEEP), (1, ZERO_FILL)])
@pytest.mark.parametrize(
    ("text_column", "column", "cases"),
    [
        ("price_text", "price", PRICE_CASES),
        ("change_text", "change_frac", CHANGE_CASES),
        ("stamp_text", "quoted_at", TIMESTAMP_CASES),
    ],
)
def test_parses_cells_by_profile(spark, side, profile, text_column, column, cases):
    rows = [
        {"run_at": NOON, "row_idx": i, text_column: text}
        for i, text in enumerate(cases)
    ]
    parsed_rows = (
        parse_quotes(create_df(spark, "raw_quotes", rows), profile)
        .orderBy("row_idx")
        .collect()
    )
    assert [repr(row[column]) for row in parsed_rows] == [
        repr(values[side]) for values in cases.values()
    ]


def test_formats_fractions_as_percentages(spark):
    expected = {
        0.0042: "0.42%",
        -1.805: "-180.50%",
        0.00125: "0.13%",
        -0.01005: "-1.01%",
        -0.00004: "0.00%",
        1e7: "1000000000.00%",
        None: None,
    }
    changes_df = spark.createDataFrame(
        [(change,) for change in expected], "change double"
    )
    assert (
        dict(changes_df.select("change", format_percent(col("change"))).collect())
        == expected
    )


def test_normalized_column_names_are_unique():
    headers = [" Unit name", "Item", "Price", "PRICE", "Chg %", "Day", "day"]
    expected_strict = [
        "commodity",
        "item",
        "price",
        "price 3",
        "change",
        "day",
        "day 6",
    ]
    expected_lenient = [
        "unit_name",
        "commodity",
        "price 2",
        "price",
        "change",
        "day",
        "day 6",
    ]
    assert normalize_column_names(headers, NULL_KEEP) == expected_strict
    assert normalize_column_names(headers, ZERO_FILL) == expected_lenient


@pytest.mark.parametrize("profile", [NULL_KEEP, ZERO_FILL])
def test_column_roles_match_between_flat_tables_and_grids(spark, awkward_dir, profile):
    header_lists = [grid["headers"] for grid in table_rows(awkward_dir, "raw_grids")]
    header_lists = [
        headers for headers in header_lists if headers and None not in headers
    ]
    rows = [
        {"grid_id": i, "headers": headers} for i, headers in enumerate(header_lists)
    ]
    for column in grids.column_roles(
        create_df(spark, "raw_grids", rows), profile
    ).collect():
        name = normalize_column_names(header_lists[column.grid_id], profile)[
            column.col_idx
        ]
        assert column.col_role == (name if name in grids.ROLES else "other")


def test_clean_table_parses_string_columns(spark):
    rows = [
        ("Corn", "$1,000", "5%", None),
        ("Corn", "1000", "5", "soon"),
        (None, "1", None, None),
    ]
    schema = "Energy string, `Last Price` string, `%` string, Timestamp string"
    df = spark.createDataFrame(rows, schema).withColumn("No.", lit(None).cast("int"))
    run_at = lit(str(NOON)).cast("timestamp_ntz")
    strict_df, lenient_df = (
        clean_table(df, profile, run_at) for profile in (NULL_KEEP, ZERO_FILL)
    )

    assert (
        strict_df.columns
        == lenient_df.columns
        == ["commodity", "price", "change", "timestamp", "no."]
    )
    assert strict_df.collect() == [("Corn", 1000.0, 0.05, NOON, None)]
    assert set(lenient_df.collect()) == {
        ("Corn", None, 0.05, None, 0),
        ("Corn", 1000.0, 0.05, None, 0),
        ("0", 1.0, 0.0, None, 0),
    }


def test_clean_table_skips_parsing_numeric_columns_and_adds_missing_columns(spark):
    rows = [("big", 1e7), ("tiny", 1e-5), ("gap", math.nan)]
    df = spark.createDataFrame(rows, "name string, price double")
    strict_df, lenient_df = (
        clean_table(df, profile, lit(None)) for profile in (NULL_KEEP, ZERO_FILL)
    )
    assert set(strict_df.collect()) == {
        ("big", 1e7, 0.0),
        ("tiny", 1e-5, 0.0),
        ("gap", None, 0.0),
    }
    assert set(lenient_df.collect()) == {
        ("big", 1e7, 0.0),
        ("tiny", 1e-5, 0.0),
        ("gap", 0.0, 0.0),
    }
