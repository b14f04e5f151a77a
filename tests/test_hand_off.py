"""End-to-end tests from the scrape job through each source's CSV file to its dashboard."""

import json
from collections import Counter
from datetime import datetime

from quotemill.cli import main
from quotemill.operators.csv_snapshots import render_csv_files
from quotemill.operators.dashboards import build_file_dashboards, snapshot_dashboards
from quotemill.operators.scraping import scrape_pages
from quotemill.outputs import OUTPUT_DIR_SETTING, Outputs
from quotemill.plans import csv_files
from quotemill.profiles import NULL_KEEP, ZERO_FILL
from tests.brute_force import (
    filter_crops,
    parse_csv_records,
    get_latest_per_source,
    extract_page_quotes,
    split_csv,
)
from tests.support import (
    assert_same_rows,
    create_df,
    pick,
    load_rule_profiles,
    table_rows,
    write_tables,
)

TIMESTAMP = "2026-01-02 10:00:00"


def page(page_id, source_id, headers, *rows):
    tagged_rows = [("th", headers), *(("td", row) for row in rows)]
    html = "".join(
        "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in line.split("|")) + "</tr>"
        for tag, line in tagged_rows
    )
    fetch_metadata = {
        "fetched_at": datetime(2026, 1, 2, 10, 0, 0, page_id),
        "http_status": 200,
    }
    return {
        **fetch_metadata,
        "page_id": page_id,
        "source_id": source_id,
        "html": f"<table>{html}</table>",
    }


def test_rendered_csv_column_order_names_and_number_format(spark):
    raw_page = page(
        1,
        1,
        "Price|Day|Name|Day|Day_2|Timestamp|Last Price",
        'a,b|5"|Corn|||x|2e23',
        "||Rice||||0.00002",
        "||Tin||||-inf",
    )
    (file,) = render_csv_files(
        scrape_pages(create_df(spark, "raw_pages", [raw_page]), ZERO_FILL)
    ).collect()
    assert file.csv_text == (
        "price_2,day,commodity,day_2,day_2_2,timestamp_2,price,timestamp,change\n"
        f'"a,b","5""",Corn,,,x,2e+23,{TIMESTAMP},0.0\n'
        f",,Rice,,,,2e-05,{TIMESTAMP},0.0\n"
        f",,Tin,,,,-inf,{TIMESTAMP},0.0\n"
    )


def test_builds_one_dashboard_per_source_from_latest_file(spark, settings, tmp_path):
    settings(OUTPUT_DIR_SETTING, str(tmp_path / "out"))
    sources = [{"source_id": source_id} for source_id in (1, 2, 3)]
    pages = [
        page(1, 1, "Name|Price", "Corn|1", "Rice|1"),
        page(
            2,
            2,
            "Weekly|Item|Last Price|Open  int.",
            "1%|Corn|3|",
            "2%|Tin|4|7",
            "|Rice|5|8",
        ),
    ]
    for new_pages in (
        [],
        [page(3, 1, "Name|Price|Day|Chg %", "Corn|2|0.5|2.38%", "Rice|n/a|0.1|")],
    ):
        data_dir = write_tables(
            tmp_path, raw_pages=pages + new_pages, quote_sources=sources
        )
        dashboard_rows = sorted(
            csv_files.scrape_to_dashboard_job(spark, data_dir).collect()
        )

    source_1_labels = ["Commodity", "Price", "Day", "Change", "Timestamp"]
    source_2_labels = [
        "Weekly",
        "Commodity",
        "Price",
        "Open__Int.",
        "Timestamp",
        "Change",
    ]
    assert [
        (row.source_id, row.record_idx, row.labels, row.cells) for row in dashboard_rows
    ] == [
        (
            1,
            0,
            source_1_labels,
            ["Corn", "2.0", "0.5", "0.023799999999999998", TIMESTAMP],
        ),
        (1, 1, source_1_labels, ["Rice", "-", "0.1", "0.0", TIMESTAMP]),
        (2, 0, source_2_labels, ["1%", "Corn", "3.0", "-", TIMESTAMP, "0.0"]),
        (2, 2, source_2_labels, ["-", "Rice", "5.0", "8", TIMESTAMP, "0.0"]),
    ]
    outputs = Outputs.for_job(spark, "scrape_to_dashboard_job")
    statuses_df = outputs.table("dashboards").read().select("source_id", "status")
    assert sorted(statuses_df.collect()) == [
        (1, "agricultural"),
        (2, "agricultural"),
        (3, "no_data"),
    ]

    main(
        [
            "dashboards",
            "--input",
            outputs.dashboard_files.path,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    dashboards_df = Outputs.for_job(spark, "dashboards").table("result").read()
    prices_df = dashboards_df.select("source_id", "price_series.price")
    assert sorted(prices_df.collect()) == [(1, [2, None]), (2, [3, 5])]


def test_file_and_snapshot_dashboards_include_all_columns(spark):
    csv_text = "Crop,VOLUME,price,volume\nCorn,12,-1\n"
    files = [
        {"file_id": 1, "written_at": datetime(2026, 1, 2, 10), "csv_text": csv_text}
    ]
    file_dashboard = build_file_dashboards(
        create_df(spark, "csv_files", files), NULL_KEEP
    ).first()
    assert [list(row.items()) for row in json.loads(file_dashboard.display_table)] == [
        [
            *[
                ("Commodity", "Corn"),
                ("Volume", "12"),
                ("Price", "-"),
                ("Volume_2", "-"),
            ],
            *[("Change", "0.0"), ("Timestamp", TIMESTAMP)],
        ]
    ]
    runs_df = scrape_pages(
        create_df(spark, "raw_pages", [page(1, 1, "Name|Volume", "Corn|12")]), ZERO_FILL
    )
    assert json.loads(snapshot_dashboards(runs_df).first().display_table) == [
        {
            "Commodity": "Corn",
            "Volume": "12",
            "Timestamp": TIMESTAMP,
            "Price": "0.0",
            "Change": "0.0",
        }
    ]


def test_published_files_and_dashboards_match_reference(spark, data_dir):
    rule_profiles = load_rule_profiles(data_dir)
    runs = [
        {
            **row,
            "quotes": extract_page_quotes(
                row, strict=rule_profiles.get(row["source_id"]) != "zero_fill"
            ),
        }
        for row in table_rows(data_dir, "raw_pages")
    ]
    files_by_page_id = {
        row.page_id: row
        for row in csv_files.publish_dashboard_files(spark, data_dir).collect()
    }
    expected = []
    for run in get_latest_per_source(
        [run for run in runs if run["quotes"] is not None], "fetched_at", "page_id"
    ):
        csv_text = files_by_page_id.pop(run["page_id"]).csv_text
        _, header, csv_rows = split_csv(csv_text)
        for quote, fields in zip(run["quotes"], csv_rows, strict=True):
            csv_values = [
                fields[header.index(name)] for name in ("commodity", "price", "change")
            ]
            quote_values = pick(quote, "commodity", "price", "change_frac").values()
            assert csv_values == [
                "" if value is None else str(value) for value in quote_values
            ]
        records = [
            {**record, "record_idx": idx}
            for idx, record in enumerate(parse_csv_records(csv_text))
        ]
        expected += [
            {
                **pick(run, "source_id"),
                **pick(record, "record_idx", "commodity", "price", "change_frac"),
                "page_no": position // 10,
                "labels": [name.title() for name in header],
                "cells": [field or "-" for field in csv_rows[record["record_idx"]]],
                "last_update": f"Last Updated: {run['fetched_at']:%Y-%m-%d %H:%M:%S}",
            }
            for position, record in enumerate(
                filter_crops(r for r in records if r["commodity"]) or records
            )
        ]
    assert not files_by_page_id
    assert_same_rows(csv_files.scrape_to_dashboard_job(spark, data_dir), expected)


def test_reconciles_files_with_database(spark, data_dir):
    latest_files = {
        f["source_id"]: f
        for f in get_latest_per_source(
            table_rows(data_dir, "csv_files"), "written_at", "file_id"
        )
    }
    stored_quotes = table_rows(data_dir, "stored_quotes")
    expected = []
    for source_id in latest_files.keys() | {row["source_id"] for row in stored_quotes}:
        file = latest_files.get(source_id, {})
        rows_by_side = {
            "file": parse_csv_records(file.get("csv_text")),
            "table": [row for row in stored_quotes if row["source_id"] == source_id],
        }
        file_counts, table_counts = (
            Counter(
                (r["commodity"] or None, r["price"], r["change_frac"])
                for r in side_rows
            )
            for side_rows in rows_by_side.values()
        )
        row = {
            "source_id": source_id,
            "file_id": file.get("file_id"),
            "matched_rows": (file_counts & table_counts).total(),
        }
        for side, rows in rows_by_side.items():
            row[f"{side}_rows"] = len(rows)
            row[f"{side}_time"] = max(
                filter(None, (r["quoted_at"] for r in rows)), default=None
            )
        expected.append(row)
    assert_same_rows(
        csv_files.reconcile_saved_snapshots(spark, data_dir).drop("status"), expected
    )


def test_reconciliation_assigns_expected_status(spark, tmp_path):
    # Expected status -> (CSV records, [(price, hour) for each stored row]).
    cases = {
        "no_data": ("", []),
        "file_only": (f",1,{TIMESTAMP}", []),
        "table_only": ('"cut off', [(1.0, 10)]),
        "in_step": (f",-0,{TIMESTAMP}\n,0,", [(0.0, 9), (0.0, 9)]),
        "file_ahead": (f",1,{TIMESTAMP}\n,1,\n,1,", [(1.0, 9), (1.0, 9)]),
        "table_ahead": (f",1,{TIMESTAMP}", [(2.0, 11)]),
        "differs": (f",1,{TIMESTAMP}", [(2.0, 10)]),
    }
    files, stored_quotes = [], []
    for source_id, (csv_body, stored_rows) in enumerate(cases.values()):
        files.append(
            {
                "source_id": source_id,
                "csv_text": f"commodity,price,timestamp\n{csv_body}",
            }
        )
        stored_quotes += [
            {
                "source_id": source_id,
                "commodity": "",
                "price": price,
                "quoted_at": datetime(2026, 1, 2, hour),
            }
            for price, hour in stored_rows
        ]
    result_df = csv_files.reconcile_saved_snapshots(
        spark, write_tables(tmp_path, csv_files=files, stored_quotes=stored_quotes)
    )
    assert [row.status for row in sorted(result_df.collect())] == list(cases)
