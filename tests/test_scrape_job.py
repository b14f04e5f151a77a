"""End-to-end tests for the scrape job's return values and persisted outputs."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from quotemill.jobs.scrape import ScrapeReport, scrape_and_save
from quotemill.plans import scraping
from quotemill.profiles import NULL_KEEP, ZERO_FILL
from quotemill.sinks.database import JdbcTable
from tests.brute_force import (
    get_accepted_pages,
    parse_csv_records,
    get_latest_per_source,
    extract_page_quotes,
    compute_summary_statistics,
)
from tests.support import (
    assert_same_rows,
    create_df,
    pick,
    load_rule_profiles,
    table_rows,
)

HEADER_HTML = "<tr><th>Name</th><th>Price</th><th>Weekly</th><th>Weekly</th></tr>"


def page(page_id, source_id, hour, *prices, status=200):
    rows_html = "".join(
        f"<tr><td>{commodity}</td><td>{price}</td><td>1%</td><td>2%</td></tr>"
        for commodity, price in zip(["Corn", "Wheat", "Rice"], prices)
    )
    return {
        "page_id": page_id,
        "source_id": source_id,
        "fetched_at": datetime(2026, 1, 2, hour),
        "http_status": status,
        "html": f"<table>{HEADER_HTML}{rows_html}</table>",
    }


def run_scrape_job(outputs, profile, *pages):
    return scrape_and_save(
        create_df(outputs.spark, "raw_pages", list(pages)), profile, outputs
    )


def read_saved_prices(outputs):
    db_rows = outputs.database.read().collect()
    csv_values = [
        (
            file.source_id,
            *pick(record, "commodity", "price", "change_frac", "quoted_at").values(),
        )
        for file in outputs.dashboard_files.read().collect()
        for record in parse_csv_records(file.csv_text)
    ]
    db_values = [
        (r.source_id, r.commodity, r.price, r.change, r.timestamp) for r in db_rows
    ]
    assert sorted(csv_values) == sorted(db_values)
    return {(row.source_id, row.commodity): row.price for row in db_rows}


@pytest.mark.parametrize("strict", [True, False], ids=["strict", "lenient"])
def test_returns_quotes_from_accepted_pages(spark, data_dir, strict):
    runs = get_accepted_pages(table_rows(data_dir, "raw_pages"), strict)
    latest_ids = {
        run["page_id"] for run in get_latest_per_source(runs, "fetched_at", "page_id")
    }
    expected = [
        {
            **pick(run, "page_id", "source_id"),
            **quote,
            "quoted_at": run["fetched_at"].replace(microsecond=0),
            "is_current": run["page_id"] in latest_ids,
        }
        for run in runs
        for quote in run["quotes"]
    ]
    job = scraping.scrape_job_null_keep if strict else scraping.scrape_job_zero_fill
    assert_same_rows(job(spark, data_dir), expected)


def test_applies_per_source_rule_profiles(spark, data_dir):
    rule_profiles = load_rule_profiles(data_dir)
    expected = []
    for row in table_rows(data_dir, "raw_pages"):
        strict = rule_profiles.get(row["source_id"]) != "zero_fill"
        quotes = extract_page_quotes(row, strict)
        if quotes is not None:
            profile = {"rule_profile": "null_keep" if strict else "zero_fill"}
            expected.append(
                pick(row, "page_id", "source_id")
                | profile
                | compute_summary_statistics(quotes)
            )
    assert_same_rows(scraping.scrape_job_by_settings(spark, data_dir), expected)


def test_saves_snapshot_with_column_names_statistics_and_report(outputs):
    failed = page(3, 1, 11, "5", "6", status=503)
    newer = page(1, 1, 10, "2", "n/a", "4")
    older = page(2, 1, 9, "7", "8")
    result = run_scrape_job(outputs, NULL_KEEP, newer, older, failed)

    assert result.report == ScrapeReport(
        pages_accepted=2,
        pages_skipped=1,
        tables_seen=2,
        invalid_prices=1,
        snapshots_replaced=1,
        rows_written=3,
        infinite_values=0,
    )
    assert read_saved_prices(outputs) == {
        (1, "Corn"): 2.0,
        (1, "Wheat"): None,
        (1, "Rice"): 4.0,
    }
    other_columns = outputs.database.read().first().other_columns
    assert json.loads(other_columns) == {"weekly": "1%", "weekly 1": "2%"}
    (statistics,) = outputs.table("statistics").read().collect()
    assert tuple(statistics) == (1, 1, "null_keep", 3, 3.0, 4.0, 2.0, 0, 0)


def test_incremental_runs_replace_only_sources_with_newer_accepted_page(outputs):
    run_scrape_job(
        outputs,
        NULL_KEEP,
        *(page(source, source, 10, "1", "2") for source in (1, 2, 3)),
    )
    next_batch = [
        page(4, 1, 11, "3", "4"),
        page(5, 2, 9, "5", "6"),
        page(6, 3, 11, "7"),
    ]
    for _ in range(2):
        run_scrape_job(outputs, NULL_KEEP, *next_batch)
        assert sorted(read_saved_prices(outputs).items()) == [
            ((1, "Corn"), 3.0),
            ((1, "Wheat"), 4.0),
            ((2, "Corn"), 1.0),
            ((2, "Wheat"), 2.0),
            ((3, "Corn"), 1.0),
            ((3, "Wheat"), 2.0),
        ]


def test_reprocessing_page_with_different_profile_replaces_snapshot(outputs):
    for profile, price in ((NULL_KEEP, 2.0), (ZERO_FILL, None), (NULL_KEEP, 2.0)):
        run_scrape_job(outputs, profile, page(1, 1, 10, "$2", "3"))
        assert read_saved_prices(outputs) == {(1, "Corn"): price, (1, "Wheat"): 3.0}


def test_writes_nothing_without_accepted_pages(outputs):
    assert run_scrape_job(outputs, NULL_KEEP, page(1, 1, 10)).report.rows_written == 0
    assert (
        outputs.dashboard_files.current_folder() is None
        and not outputs.database.exists()
    )


def test_lenient_profile_overwrites_snapshot_with_empty_page(outputs):
    run_scrape_job(outputs, ZERO_FILL, page(1, 1, 10, "2"))
    assert read_saved_prices(outputs) == {(1, "Corn"): 2.0}
    run_scrape_job(outputs, ZERO_FILL, page(2, 1, 11))
    assert read_saved_prices(outputs) == {}


def test_falls_back_to_older_page_when_new_profile_rejects_saved_page(outputs):
    pages = page(1, 1, 10, "2", "3"), page(2, 1, 11, "inf")
    assert run_scrape_job(outputs, ZERO_FILL, *pages).report.infinite_values == 1
    assert read_saved_prices(outputs) == {(1, "Corn"): None}
    assert "Corn,inf," in outputs.dashboard_files.read().first().csv_text
    run_scrape_job(outputs, NULL_KEEP, *pages)
    assert read_saved_prices(outputs) == {(1, "Corn"): 2.0, (1, "Wheat"): 3.0}


def test_counts_invalid_prices_before_deduplication(outputs):
    page_with_duplicates = {
        **page(1, 1, 10),
        "html": f"<table>{HEADER_HTML}{'<tr><td>Corn</td><td>n/a</td></tr>' * 3}",
    }
    report = run_scrape_job(outputs, NULL_KEEP, page_with_duplicates).report
    assert (report.invalid_prices, report.rows_written) == (3, 1)


def test_writes_only_changed_sources_and_recovers_on_retry(outputs, monkeypatch):
    run_scrape_job(
        outputs,
        NULL_KEEP,
        *(page(source, source, 10, "1", "2") for source in range(10, 17)),
    )
    first_version = outputs.source_table("snapshots").current_folder()
    assert (
        run_scrape_job(
            outputs, NULL_KEEP, page(4, 10, 9, "5", "6")
        ).report.snapshots_replaced
        == 0
    )
    assert outputs.source_table("snapshots").current_folder() == first_version

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(JdbcTable, "replace_sources", None)
        run_scrape_job(outputs, NULL_KEEP, page(5, 10, 11, "7", "8"))
    assert (
        run_scrape_job(
            outputs, NULL_KEEP, page(5, 10, 11, "7", "8")
        ).report.rows_written
        == 2
    )
    partition_dirs = Path(outputs.dashboard_files.current_folder()).glob("source_id=*")
    assert [path.name for path in partition_dirs] == ["source_id=10"]
    assert [price for _, price in sorted(read_saved_prices(outputs).items())] == [
        7,
        8,
    ] + [1, 2] * 6
