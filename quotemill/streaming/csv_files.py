"""Streaming service that ingests new versions of the dashboard CSV files."""

from pyspark.sql import DataFrame

from quotemill.operators.dashboards import FILE_KEY, build_file_dashboards
from quotemill.operators.latest import get_latest_per_source
from quotemill.profiles import NULL_KEEP
from quotemill.streaming.service import Service
from quotemill.workspace import materialize

_STATUS_SCHEMA = """
    file_id bigint, source_id bigint, written_at timestamp_ntz, shown_rows bigint, message string,
    last_update string, show_alert boolean"""
_RECENCY_COLUMNS = ("written_at", "file_id")


class DashboardStatusService(Service):
    """Upserts the status of each source's latest file. Older files in a batch are not parsed."""

    input_table = "csv_files"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dashboards = build_file_dashboards(
            get_latest_per_source(batch, *_RECENCY_COLUMNS), NULL_KEEP
        )
        statuses = dashboards.select(
            *FILE_KEY, "shown_rows", "message", "last_update", "show_alert"
        )
        existing = self.current().join(
            batch.select("source_id").distinct(), "source_id", "semi"
        )
        merged = materialize(
            get_latest_per_source(statuses.unionByName(existing), *_RECENCY_COLUMNS),
            "statuses",
        )
        if n_sources := merged.count():
            self.outputs.source_table("statuses").replace_sources(merged, n_sources)

    def current(self) -> DataFrame:
        return self.outputs.source_table("statuses").read(_STATUS_SCHEMA)
