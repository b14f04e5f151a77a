"""Streaming services for scraped rows, handling late data, duplicates and runs split across batches."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, expr

from quotemill.functions.times import RUN_PERIOD, time_bucket_start
from quotemill.operators.cleaning import (
    QUOTE_VALUE_COLUMNS,
    ROW_KEY,
    RUN_KEY,
    has_commodity,
    newest_runs,
    filter_by_runs,
    run_date,
    parse_quotes,
)
from quotemill.operators.joins import materialize_lookup, skew_join
from quotemill.operators.statistics import summarize
from quotemill.operators.ticks import priced_rows, window_prices
from quotemill.profiles import NULL_KEEP
from quotemill.sinks.appended import AppendOnlyTable
from quotemill.streaming.service import Service
from quotemill.workspace import materialize

_log = logging.getLogger(__name__)


def _parse_quotes(raw: DataFrame) -> DataFrame:
    """Parse raw rows into strictly typed quotes, dropping the row position but keeping duplicates."""
    return (
        parse_quotes(raw, NULL_KEEP)
        .filter(has_commodity())
        .select(*RUN_KEY, *QUOTE_VALUE_COLUMNS)
    )


def _read_date_partitions(
    table: AppendOnlyTable, template_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    return table.read(template_df.schema).filter(col("run_date").isin(list(days)))


def _is_in_windows(time_col: str, window_starts: Sequence[datetime]) -> Column:
    """Match timestamps in the given 30-minute windows, using ranges for Parquet predicate pushdown."""
    window_ends = {start + RUN_PERIOD for start in window_starts}
    ranges = zip(
        sorted(set(window_starts) - window_ends),
        sorted(window_ends - set(window_starts)),
    )
    predicates = (
        f"{time_col} >= TIMESTAMP_NTZ '{lo}' AND {time_col} < TIMESTAMP_NTZ '{hi}'"
        for lo, hi in ranges
    )
    return expr(" OR ".join(predicates))


def _append_new_rows(
    df: DataFrame,
    key_columns: Sequence[str],
    table: AppendOnlyTable,
    days: Sequence[date],
) -> None:
    """Idempotently append the distinct rows that are not already in the table.

    Only the partitions for ``days`` are read, and only rows from the batch's runs are compared.
    """
    existing = filter_by_runs(
        _read_date_partitions(table, df, days), df.select(*RUN_KEY).distinct()
    ).alias("known")
    join_condition = [
        col(f"new.{name}").eqNullSafe(col(f"known.{name}")) for name in key_columns
    ]
    table.append(df.distinct().alias("new").join(existing, join_condition, "left_anti"))


class QuoteHistoryService(Service):
    """Appends cleaned quotes to a history table, deduplicated within each run."""

    input_table = "raw_quotes"

    @property
    def _history(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.outputs.spark, self.outputs.path("history"), ["run_date"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_invalid = has_commodity() & col("price").isNull()
        rows_read, invalid_prices, days = (
            parse_quotes(batch, NULL_KEEP)
            .agg(count("*"), count_if(is_invalid), collect_set(run_date()))
            .first()
        )
        _log.info(
            "batch %d: %d rows read, %d invalid prices",
            batch_id,
            rows_read,
            invalid_prices,
        )
        quotes = _parse_quotes(batch)
        _append_new_rows(
            quotes.select("*", run_date()), quotes.columns, self._history, days
        )

    def current(self) -> DataFrame:
        template_df = _parse_quotes(self.no_input()).select("*", run_date())
        return self._history.read(template_df.schema).drop("run_date")


class SnapshotStatisticsService(Service):
    """Maintains the six summary statistics for each source's latest run.

    The run's quotes are also stored, because late or duplicate rows may still arrive. Each batch
    reads and writes only the quotes of its own sources.
    """

    input_table = "raw_quotes"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        table = self.outputs.source_table("newest_runs")
        incoming = batch.filter(has_commodity())
        sources = incoming.select("source_id").distinct()
        existing = skew_join(
            table.read(_parse_quotes(batch).schema), sources, ["source_id"], "left_semi"
        )
        latest_runs = materialize_lookup(
            newest_runs(incoming.select(*RUN_KEY).union(existing.select(*RUN_KEY)))
        )
        quotes = _parse_quotes(filter_by_runs(incoming, latest_runs)).union(
            filter_by_runs(existing, latest_runs)
        )
        quotes = materialize(quotes.distinct(), "newest-runs")
        if n_sources := latest_runs.count():
            table.replace_sources(quotes, quotes.count())
            statistics = summarize(quotes, RUN_KEY)
            self.outputs.source_table("statistics").replace_sources(
                statistics, n_sources
            )

    def current(self) -> DataFrame:
        schema = summarize(_parse_quotes(self.no_input()), RUN_KEY).schema
        return self.outputs.source_table("statistics").read(schema)


class WindowPriceService(Service):
    """Maintains price statistics per commodity over 30-minute tumbling windows.

    Each priced row is stored once, and the windows affected by a batch are recomputed.
    """

    input_table = "raw_quotes"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prices_table = AppendOnlyTable(
            self.outputs.spark, self.outputs.path("priced_rows"), ["run_date"]
        )
        window_starts = batch.agg(
            collect_set(time_bucket_start(col("run_at"), RUN_PERIOD))
        ).first()[0]
        if not window_starts:
            return
        days = sorted({start.date() for start in window_starts})
        windows_table = self.outputs.daily_table("windows")
        prices = priced_rows(batch).select("*", run_date())
        _append_new_rows(prices, ROW_KEY, prices_table, days)
        updated = window_prices(
            _read_date_partitions(prices_table, prices, days).filter(
                _is_in_windows("run_at", window_starts)
            )
        )
        unchanged = windows_table.read(updated.schema, days).filter(
            ~_is_in_windows("window_start", window_starts)
        )
        windows_table.replace_days(updated.union(unchanged), "window_start", days)

    def current(self) -> DataFrame:
        schema = window_prices(priced_rows(self.no_input())).schema
        return self.outputs.daily_table("windows").read(schema)
