"""Tests for the paginated display table. Numbers are parsed so comparisons ignore formatting."""

import json

from quotemill.operators.feeds import build_display_pages
from quotemill.plans import shared_sql as sql
from quotemill.plans.feeds import display_table_pages
from tests.support import assert_same_rows, create_df, collect_rows, run_duckdb_query

DISPLAY_LINES_SQL = f"""
    SELECT source_id, (row_number() OVER board - 1) // 10 AS page_no,
        (row_number() OVER board - 1) % 10 AS line_no, commodity, price AS price_shown,
        change_frac AS change_shown, coalesce({sql.stamp_text("quoted_at")}, '-') AS time_shown,
        coalesce(COLUMNS('_text$'), '-')
    FROM {sql.filter_with_fallback("stored_quotes", "source_id", sql.is_crop("commodity"))}
    WINDOW board AS (PARTITION BY source_id ORDER BY row_idx)"""


def test_display_rows_match_reference_query(spark, data_dir):
    rows = collect_rows(display_table_pages(spark, data_dir))
    for row in rows:
        for column in ("price_shown", "change_shown"):
            row[column] = None if row[column] == "-" else float(row[column])
    assert_same_rows(rows, run_duckdb_query(data_dir, DISPLAY_LINES_SQL))


def test_pages_contain_labels_and_json_records(spark):
    rows = [{"source_id": 1, "row_idx": i, "commodity": f"Ore {i}"} for i in range(12)]
    first_page, second_page = (
        build_display_pages(create_df(spark, "stored_quotes", rows))
        .orderBy("page_no")
        .collect()
    )
    records = json.loads(second_page.records)
    assert len(json.loads(first_page.records)) == 10
    assert [record["Commodity"] for record in records] == ["Ore 10", "Ore 11"]
    assert (
        list(records[0])
        == second_page.labels
        == [label.title() for label in second_page.labels]
    )
