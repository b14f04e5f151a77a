"""Test scrape job defaults on a cluster (separate executor processes, no database configured)."""

import pytest

from quotemill import filesystem
from quotemill.outputs import DATABASE_SETTING
from quotemill.plans import csv_files, scraping, streams
from quotemill.sinks.database import JdbcTable
from tests.support import write_tables
from tests.test_scrape_job import page


@pytest.fixture(autouse=True)
def cluster(monkeypatch):
    monkeypatch.setattr(filesystem, "is_single_process", lambda spark: False)


@pytest.mark.parametrize(
    "job",
    [
        scraping.fetch_to_statistics_job,
        csv_files.publish_dashboard_files,
        streams.recurring_service_by_settings,
        streams.recurring_service_null_keep,
        streams.recurring_service_zero_fill,
        scraping.scrape_job_by_settings,
        scraping.scrape_job_null_keep,
        scraping.scrape_job_zero_fill,
        csv_files.scrape_to_dashboard_job,
    ],
)
def test_writes_snapshots_to_catalog(spark, tmp_path, job):
    # Dummy URL for this test.
    source = {"source_id": 1, "url": "https://board.test/"}
    raw_pages = [page(1, 1, 9, "1", "2") | source, page(2, 1, 10, "3", "4") | source]
    assert job(
        spark, write_tables(tmp_path, quote_sources=[source], raw_pages=raw_pages)
    ).collect()
    snapshot_df = spark.table(f"quotemill.{job.__name__}").select(
        "source_id", "commodity", "price"
    )
    assert sorted(snapshot_df.collect()) == [(1, "Corn", 3.0), (1, "Wheat", 4.0)]


def test_uses_configured_jdbc_url_for_snapshots(outputs, settings):
    # Dummy URL for this test; no connection is opened.
    settings("spark.quotemill.jdbc.url", "jdbc:mysql://db.test/prices")
    assert isinstance(outputs.snapshot_database, JdbcTable)


def test_explicit_embedded_database_raises_instead_of_falling_back(outputs, settings):
    settings(DATABASE_SETTING, "embedded")
    with pytest.raises(ValueError, match=DATABASE_SETTING):
        outputs.snapshot_database.exists()
