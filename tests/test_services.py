"""Streaming services must reach the same state regardless of input order, batching or replay."""

import logging
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quotemill.outputs import Outputs
from quotemill.plans import streams
from quotemill.profiles import BY_SETTINGS, ZERO_FILL
from quotemill.streaming.csv_files import DashboardStatusService
from quotemill.streaming.pages import SnapshotService, UptimeService
from quotemill.streaming.quotes import (
    QuoteHistoryService,
    SnapshotStatisticsService,
    WindowPriceService,
)
from tests.brute_force import (
    get_accepted_pages,
    filter_crops,
    parse_csv_records,
    build_file_dashboard,
    get_latest_per_source,
    compute_summary_statistics,
)
from tests.support import (
    assert_same_rows,
    append_rows,
    pick,
    collect_rows,
    load_rule_profiles,
    table_rows,
    write_tables,
)

SERVICES = [
    SnapshotService,
    UptimeService,
    DashboardStatusService,
    QuoteHistoryService,
    SnapshotStatisticsService,
    WindowPriceService,
]
NOON = datetime(2026, 1, 2, 12)


def get_latest_runs(data_dir, strict):
    runs = get_accepted_pages(table_rows(data_dir, "raw_pages"), strict)
    return get_latest_per_source(runs, "fetched_at", "page_id")


def test_strict_snapshots(spark, data_dir):
    expected = [
        {
            **pick(run, "source_id", "page_id"),
            **quote,
            "quoted_at": run["fetched_at"].replace(microsecond=0),
            "on_dashboard": bool(filter_crops([quote])),
        }
        for run in get_latest_runs(data_dir, strict=True)
        for quote in run["quotes"]
    ]
    assert_same_rows(streams.recurring_service_null_keep(spark, data_dir), expected)


def test_lenient_dashboards(spark, data_dir):
    expected = []
    for run in get_latest_runs(data_dir, strict=False):
        quotes, crops = run["quotes"], filter_crops(run["quotes"])
        prices = [
            quote["price"] for quote in crops or quotes if quote["price"] is not None
        ]
        title = f"{'Agricultural' if crops else 'All'} Commodity Prices"
        label = f"Last Updated: {run['fetched_at']:%Y-%m-%d %H:%M:%S}"
        expected.append(
            {
                **pick(run, "source_id", "page_id"),
                "snapshot_rows": len(quotes),
                "shown_rows": len(crops or quotes),
                "max_shown_price": max(prices, default=None),
                "chart_title": title if quotes else "No data available",
                "last_update": label if quotes else "No data",
            }
        )
    assert_same_rows(streams.recurring_service_zero_fill(spark, data_dir), expected)


def test_snapshots_use_per_source_rule_profiles(spark, data_dir):
    rule_profiles = load_rule_profiles(data_dir)
    expected = [
        {
            **pick(run, "page_id", "source_id"),
            "rule_profile": name,
            **compute_summary_statistics(run["quotes"]),
        }
        for name, strict in (("null_keep", True), ("zero_fill", False))
        for run in get_latest_runs(data_dir, strict)
        if strict == (rule_profiles.get(run["source_id"]) != "zero_fill")
    ]
    assert_same_rows(streams.recurring_service_by_settings(spark, data_dir), expected)


def test_dashboard_statuses(spark, data_dir):
    expected = []
    for file in get_latest_per_source(
        table_rows(data_dir, "csv_files"), "written_at", "file_id"
    ):
        shown_rows, has_crops, label = build_file_dashboard(file, strict=True)
        if not parse_csv_records(file["csv_text"]):
            message = "No commodity data found in CSV."
        elif not shown_rows:
            message = "Failed to process commodity data. Check logs for details."
        elif not has_crops:
            message = "No agricultural commodities found, showing all available data."
        else:
            message = ""
        status = {"message": message, "last_update": label, "show_alert": message != ""}
        expected.append(
            {
                **pick(file, "source_id", "file_id"),
                "shown_rows": len(shown_rows),
                **status,
            }
        )
    assert_same_rows(streams.recurring_dashboard_refresh(spark, data_dir), expected)


@pytest.mark.parametrize("service_type", SERVICES)
def test_out_of_order_batches_and_replay_match_single_run(
    spark, awkward_dir, tmp_path, service_type
):
    class CrashAfterWriteService(service_type):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up crash before the batch is marked as done")

    rows = table_rows(awkward_dir, service_type.input_table)
    random.Random(0).shuffle(rows)
    landing_dir = str(tmp_path / "landing")
    outputs = Outputs(spark, "pieces", str(tmp_path / "pieces"))
    for chunk in (rows[0::3], rows[1::3]):
        append_rows(landing_dir, service_type.input_table, chunk)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashAfterWriteService(outputs).catch_up(landing_dir, max_files_per_batch=1)
    for chunk in (rows[2::3], []):
        append_rows(landing_dir, service_type.input_table, chunk)
    incremental = service_type(outputs).catch_up(landing_dir, max_files_per_batch=1)

    full_load = service_type(Outputs(spark, "whole", str(tmp_path / "whole"))).catch_up(
        awkward_dir
    )
    assert_same_rows(incremental.current(), collect_rows(full_load.current()))


@pytest.mark.parametrize(
    ("rules", "first_price"),
    [(ZERO_FILL, None), (BY_SETTINGS, 2.0)],
    ids=["lenient", "settings"],
)
def test_rules_persist_across_crash_and_new_settings_apply_to_next_batch(
    outputs, tmp_path, rules, first_price
):
    class CrashAfterWriteService(SnapshotService):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            raise RuntimeError("made-up crash before the batch is marked as done")

    def ingest_page(service_type, source_id, profile):
        html = "<table><tr><th>Name</th><th>Price</th></tr>"
        html += "<tr><td>Corn</td><td>$2</td></tr>" * 2
        page = {
            "page_id": source_id,
            "fetched_at": NOON,
            "http_status": 200,
            "html": html,
        }
        append_rows(
            tmp_path / "landing", "raw_pages", [{**page, "source_id": source_id}]
        )
        sources = [
            {"source_id": source, "rule_profile": profile} for source in (1, 2, 3)
        ]
        service = service_type(
            outputs, rules, write_tables(tmp_path, quote_sources=sources)
        )
        return service.catch_up(str(tmp_path / "landing"))

    ingest_page(SnapshotService, 1, "null_keep")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest_page(CrashAfterWriteService, 2, "zero_fill")
    service = ingest_page(SnapshotService, 3, "zero_fill")
    expected = [(1, first_price), (2, None), (3, None)]
    assert (
        sorted(outputs.database.read().select("source_id", "price").collect())
        == expected
    )
    assert (
        sorted(service.statistics().select("source_id", "max_price").collect())
        == expected
    )
    dashboard_prices = service.dashboards().selectExpr(
        "source_id", "price_series[0].price"
    )
    assert sorted(dashboard_prices.collect()) == expected


def test_late_arriving_page_merges_two_sessions(outputs, tmp_path):
    def ingest_and_get_session_sizes(*minutes):
        pages = [
            {"source_id": 1, "fetched_at": NOON + timedelta(minutes=m)} for m in minutes
        ]
        append_rows(tmp_path, "raw_pages", pages)
        sessions = UptimeService(outputs).catch_up(str(tmp_path)).current()
        return [session.n_pages for session in sessions.collect()]

    assert ingest_and_get_session_sizes(0, 90) == [1, 1]
    assert ingest_and_get_session_sizes(45) == [3]


def test_service_processes_existing_files_on_start(outputs, tmp_path):
    append_rows(tmp_path, "raw_pages", [{"source_id": 1, "fetched_at": NOON}])
    service = UptimeService(outputs)
    query = service.start(str(tmp_path))
    try:
        for _ in range(120):
            if query.lastProgress or query.awaitTermination(1):
                break
        assert query.isActive and service.current().count() == 1
    finally:
        query.stop()


def test_logs_row_and_invalid_price_counts_per_batch(outputs, tmp_path, caplog):
    base_row = {"source_id": 1, "run_at": NOON, "commodity": "Corn"}
    prices = ["5", "n/a", "0"]
    rows = [
        {**base_row, "row_idx": i, "price_text": price}
        for i, price in enumerate(prices)
    ]
    append_rows(tmp_path, "raw_quotes", rows)
    with caplog.at_level(logging.INFO, "quotemill"):
        QuoteHistoryService(outputs).catch_up(str(tmp_path))
    assert "batch 0: 3 rows read, 2 invalid prices" in caplog.text
