"""Test CSV snapshot parsing and dashboard building against the standard library's CSV reader."""

import json
from datetime import datetime

import pytest

from quotemill.operators.csv_snapshots import read_records
from quotemill.operators.dashboards import build_file_dashboards
from quotemill.plans import csv_files
from quotemill.profiles import NULL_KEEP
from quotemill.sources.csv_folder import read_csv_folder
from tests.brute_force import (
    parse_csv_records,
    build_file_dashboard,
    parse_finite_number,
    extract_page_quotes,
    split_csv,
)
from tests.support import (
    assert_same_rows,
    create_df,
    pick,
    collect_rows,
    load_rule_profiles,
    table_rows,
)

REQUIRED_COLUMNS = ("commodity", "price", "change", "timestamp")


def test_read_csv_snapshots_matches_reference(spark, data_dir):
    expected = [
        {"file_id": file["file_id"], "record_idx": record_idx, **record}
        for file in table_rows(data_dir, "csv_files")
        for record_idx, record in enumerate(parse_csv_records(file["csv_text"]))
    ]
    assert_same_rows(csv_files.read_csv_snapshots(spark, data_dir), expected)


def test_validate_csv_files_matches_reference(spark, data_dir):
    expected = []
    for file in table_rows(data_dir, "csv_files"):
        status, header, records = split_csv(file["csv_text"])
        expected.append(
            {
                **pick(file, "file_id", "source_id"),
                "status": status,
                "n_records": len(records),
                "short_records": sum(len(record) < len(header) for record in records),
                "absent_columns": header
                and ",".join(name for name in REQUIRED_COLUMNS if name not in header),
            }
        )
    assert_same_rows(csv_files.validate_csv_files(spark, data_dir), expected)


@pytest.mark.parametrize("strict", [True, False], ids=["strict", "lenient"])
def test_dashboard_rows_match_reference(spark, data_dir, strict):
    colours = ("red", "green") if strict else ("#ef4444", "#48bb78")
    messages = ("No agricultural commodities found, showing all available data.", "")
    expected = []
    for file in table_rows(data_dir, "csv_files"):
        displayed_records, has_crops, last_update = build_file_dashboard(file, strict)
        prefix = "Agricultural" if has_crops else "All"
        expected += [
            {
                "file_id": file["file_id"],
                **pick(record, "record_idx", "commodity", "price", "change_frac"),
                "colour": colours[(record["change_frac"] or 0) > 0],
                **(
                    {"message": messages[has_crops]}
                    if strict
                    else {"title_prefix": prefix}
                ),
                "last_update": last_update,
            }
            for record in displayed_records
        ]
    job = (
        csv_files.dashboard_job_null_keep
        if strict
        else csv_files.dashboard_job_zero_fill
    )
    assert_same_rows(job(spark, data_dir), expected)


def test_dashboard_contains_status_series_and_table(spark):
    csv_texts = [
        None,
        "commodity,price\n,5",
        "commodity,price,change\nCorn,-1,0.5\nTin,2,0\nRice,3,",
    ]
    files = [
        {
            "file_id": file_id,
            "source_id": 1,
            "written_at": datetime(2026, 1, 2),
            "csv_text": csv_text,
        }
        for file_id, csv_text in enumerate(csv_texts)
    ]
    dashboards_df = build_file_dashboards(
        create_df(spark, "csv_files", files), NULL_KEEP
    )
    no_data, no_commodity, valid = collect_rows(dashboards_df.orderBy("file_id"))

    assert [d["status"] for d in (no_data, no_commodity, valid)] == [
        "no_data",
        "failed",
        "agricultural",
    ]
    assert no_data["price_series"] == no_commodity["change_series"] == []
    assert valid["change_title"] == "Agricultural Price Changes"
    assert [tuple(bar.values()) for bar in valid["price_series"]] == [
        ("Corn", None),
        ("Rice", 3.0),
    ]
    assert [tuple(bar.values()) for bar in valid["change_series"]] == [
        ("Corn", 0.5, "green", "50.00%"),
        ("Rice", 0.0, "red", "0.00%"),
    ]
    first_row = json.loads(valid["display_table"])[0]
    assert pick(first_row, "Commodity", "Price", "Timestamp") == {
        "Commodity": "Corn",
        "Price": "-",
        "Timestamp": "2026-01-02 00:00:00",
    }


def test_folder_source_matches_table_source(spark, awkward_dir, tmp_path):
    files = [
        file for file in table_rows(awkward_dir, "csv_files")[:30] if file["csv_text"]
    ]
    for file in files:
        partition_dir = tmp_path / f"source_id={file['file_id']}"
        partition_dir.mkdir()
        (partition_dir / "quotes.csv").write_bytes(file["csv_text"].encode())
    files_df = read_csv_folder(spark, str(tmp_path))
    records_df = read_records(files_df).join(
        files_df.select("file_id", "source_id"), "file_id"
    )
    expected = [
        {"source_id": file["file_id"], "record_idx": record_idx, **record}
        for file in files
        for record_idx, record in enumerate(parse_csv_records(file["csv_text"]))
    ]
    assert_same_rows(records_df.drop("file_id"), expected)


@pytest.mark.parametrize("name", ["", "absent", "absent.csv"])
def test_empty_or_missing_folder_returns_no_rows(spark, tmp_path, name):
    assert read_records(read_csv_folder(spark, str(tmp_path / name))).collect() == []


def test_rendered_csv_round_trips_page_quotes(spark, data_dir):
    rule_profiles = load_rule_profiles(data_dir)
    files_by_id = {
        row.file_id: row
        for row in csv_files.render_csv_snapshots(spark, data_dir).collect()
    }
    for page in table_rows(data_dir, "raw_pages"):
        quotes = extract_page_quotes(
            page, strict=rule_profiles.get(page["source_id"]) != "zero_fill"
        )
        if quotes is None:
            continue
        csv_text = files_by_id.pop(page["page_id"])["csv_text"]
        _, header, csv_rows = split_csv(csv_text)
        for quote, record, fields in zip(
            quotes, parse_csv_records(csv_text), csv_rows, strict=True
        ):
            assert pick(record, "price", "change_frac") == {
                name: parse_finite_number(str(quote[name]))
                for name in ("price", "change_frac")
            }
            assert record["quoted_at"] == page["fetched_at"].replace(microsecond=0)
            assert fields[header.index("commodity")] == quote["commodity"]
            extra_fields = [
                field
                for name, field in zip(header, fields)
                if name not in REQUIRED_COLUMNS
            ]
            assert extra_fields == [cell or "" for cell in quote["other_cells"]]
    assert not files_by_id
