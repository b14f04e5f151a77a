"""Streaming services that consume fetched pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.jobs.scrape import scrape_and_save
from quotemill.operators.cleaning import with_rule_profile
from quotemill.operators.dashboards import snapshot_dashboards
from quotemill.operators.scraping import RUNS_SCHEMA, summarize_runs
from quotemill.operators.uptime import (
    MAX_SESSION_GAP,
    merge_pages_into_sessions,
    pages_to_sessions,
)
from quotemill.profiles import BY_SETTINGS, NULL_KEEP, CleaningRules
from quotemill.sources.tables import read_table, ensure_min_parallelism
from quotemill.streaming.service import Service


@dataclass
class SnapshotService(Service):
    """Runs the scrape job on each batch of pages and refreshes the affected ``dashboards``.

    With ``BY_SETTINGS``, the ``quote_sources`` table in ``settings_dir`` is reloaded for each
    batch, so a source's cleaning rules can change without restarting the service.
    """

    input_table = "raw_pages"
    rules: CleaningRules = NULL_KEEP
    settings_dir: str | None = None

    def __post_init__(self) -> None:
        if self.rules is BY_SETTINGS and self.settings_dir is None:
            raise ValueError("BY_SETTINGS needs a settings_dir")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pages = ensure_min_parallelism(batch)
        if self.rules is BY_SETTINGS:
            sources = read_table(batch.sparkSession, self.settings_dir, "quote_sources")
            pages = with_rule_profile(pages, sources)
        scrape_and_save(
            pages, self.rules, self.outputs, {"dashboards": snapshot_dashboards}
        )

    def current(self) -> DataFrame:
        """Return the run for each source's latest accepted page."""
        return self.outputs.source_table("snapshots").read(RUNS_SCHEMA)

    def statistics(self) -> DataFrame:
        return self.outputs.source_table("statistics").read(
            summarize_runs(self.current()).schema
        )

    def dashboards(self) -> DataFrame:
        schema = snapshot_dashboards(self.current()).schema
        return self.outputs.source_table("dashboards").read(schema)


class UptimeService(Service):
    """Tracks uptime sessions for each source's scraper.

    Sessions are partitioned by end date, so partitions too old to merge with a batch's earliest
    page are neither read nor rewritten.
    """

    input_table = "raw_pages"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Page counts are additive, so a batch replayed after a restart must not be merged twice.
        sessions = self.outputs.daily_table("sessions")
        version = f"batch{batch_id}"
        min_fetched_at = batch.agg(F.min("fetched_at")).first()[0]
        if min_fetched_at is not None and not sessions.has_version(version):
            days = [
                day
                for day in sessions.day_labels()
                if day >= (min_fetched_at - MAX_SESSION_GAP).date()
            ]
            recent = sessions.read(pages_to_sessions(batch).schema, days)
            sessions.replace_days(
                merge_pages_into_sessions(recent, batch), "ended_at", days, version
            )

    def current(self) -> DataFrame:
        return self.outputs.daily_table("sessions").read(
            pages_to_sessions(self.no_input()).schema
        )
