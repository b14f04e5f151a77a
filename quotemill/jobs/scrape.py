"""The scrape job: parse ingested pages and upsert each source's snapshot.

The job maintains these output tables:

``runs``
    One row per page of the most recent call, with its outcome and its cleaned quotes.
``snapshots``
    The run of each source's latest accepted page, across all calls so far.
``dashboard_files``
    Each snapshot as a CSV file with its board's own columns, read by the dashboards.
the database table
    The snapshots' quotes, one per row.
``statistics``
    The six statistics of each snapshot.

Snapshots are merged by fetch time and page id, so out-of-order and duplicate pages are safe.
Only sources whose snapshot changes are written. ``snapshots`` is written last, so a retry after a
partial failure detects the same changes.
"""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    map_from_arrays,
    md5,
    size,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from quotemill.functions.arrays import count_where
from quotemill.operators.csv_snapshots import render_csv_files
from quotemill.operators.latest import get_latest_per_source
from quotemill.operators.scraping import (
    is_accepted,
    explode_run_quotes,
    scrape_pages,
    summarize_runs,
)
from quotemill.outputs import Outputs
from quotemill.profiles import CleaningRules
from quotemill.sinks.database import DatabaseTable
from quotemill.workspace import materialize

_log = logging.getLogger(__name__)

# Maps a table name to the transformation that derives its rows from snapshots.
Views = Mapping[str, Callable[[DataFrame], DataFrame]]


@dataclass(frozen=True)
class ScrapeReport:
    """Input and write metrics for one call. Input counts include duplicate rows.

    ``infinite_values`` are kept in the CSV files but null in the database, which cannot store them.
    """

    pages_accepted: int
    pages_skipped: int
    tables_seen: int
    invalid_prices: int
    snapshots_replaced: int
    rows_written: int
    infinite_values: int


@dataclass(frozen=True)
class ScrapeResult:
    """The saved ``runs`` and ``snapshots`` tables, and the metrics report."""

    runs: DataFrame
    snapshots: DataFrame
    report: ScrapeReport


def scrape_and_save(
    pages: DataFrame,
    rules: CleaningRules,
    outputs: Outputs,
    extra_views: Views | None = None,
) -> ScrapeResult:
    """Scrape the pages and upsert the changed snapshots into every output."""
    database = outputs.snapshot_database
    scrape_metrics = Observation()
    write_metrics = Observation()
    observed_runs = scrape_pages(pages, rules).observe(
        scrape_metrics,
        count_if(is_accepted()).alias("pages_accepted"),
        count_if(~is_accepted()).alias("pages_skipped"),
        zeroifnull(F.sum("n_tables")).alias("tables_seen"),
        zeroifnull(F.sum("invalid_prices")).alias("invalid_prices"),
    )
    runs = outputs.table("runs").replace(observed_runs)

    snapshots_table = outputs.source_table("snapshots")
    incoming = _with_digest(
        get_latest_per_source(runs.filter(is_accepted()), "fetched_at", "page_id")
    )
    saved = snapshots_table.read(incoming.schema)
    changed = materialize(
        _observe_write_metrics(
            _select_snapshots_to_upsert(incoming, saved, runs), write_metrics
        ),
        "changed-snapshots",
    )
    report = ScrapeReport(**scrape_metrics.get, **write_metrics.get)

    if n_changed := report.snapshots_replaced:
        views = {"statistics": summarize_runs, **(extra_views or {})}
        derived_tables = [
            (outputs.source_table(name), view(changed)) for name, view in views.items()
        ]
        csv_files = render_csv_files(changed).select("source_id", "csv_text")
        derived_tables.append((outputs.dashboard_files, csv_files))
        writes = [
            partial(target.replace_sources, df, n_changed)
            for target, df in derived_tables
        ]
        _write_concurrently(
            outputs, partial(_update_database, database, changed, saved), *writes
        )
        snapshots_table.replace_sources(changed, n_changed)

    _log.info("%s; the outcome of each page is in %s", report, outputs.path("runs"))
    return ScrapeResult(runs, snapshots_table.read(runs.schema), report)


def _with_digest(runs: DataFrame) -> DataFrame:
    """Add a row hash, ``digest``, to detect changes without reading a saved snapshot's quotes."""
    return runs.withColumn("digest", md5(to_json(struct("*"))))


def _select_snapshots_to_upsert(
    incoming: DataFrame, saved: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the incoming snapshots that differ from the saved ones and supersede them.

    A saved snapshot's version is ignored if its page is in ``runs``: that page was reprocessed,
    possibly under different rules that reject it.
    """
    version = struct("fetched_at", "page_id")
    flagged = saved.join(
        runs.select("page_id", lit(True).alias("is_judged")), "page_id", "left"
    )
    saved_version = when(col("is_judged").isNull(), version).alias("saved_rank")
    saved_state = flagged.select(
        "source_id", saved_version, col("digest").alias("saved_digest")
    )
    supersedes = col("saved_rank").isNull() | (version > col("saved_rank"))
    has_changed = ~col("digest").eqNullSafe(col("saved_digest"))
    return (
        incoming.join(saved_state, "source_id", "left")
        .filter(supersedes & has_changed)
        .select(incoming.columns)
    )


def _observe_write_metrics(snapshots: DataFrame, observation: Observation) -> DataFrame:
    numeric_values = concat("quotes.price", "quotes.change_frac")
    n_infinite = count_where(numeric_values, lambda x: F.abs(x) == float("inf"))
    return snapshots.observe(
        observation,
        count("*").alias("snapshots_replaced"),
        zeroifnull(F.sum(size("quotes"))).alias("rows_written"),
        zeroifnull(F.sum(n_infinite)).alias("infinite_values"),
    )


def _write_concurrently(outputs: Outputs, *writes: Callable[[], None]) -> None:
    """Run writes to different tables concurrently, since each is mostly I/O-bound."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(outputs.spark)(write))
            for write in writes
        ]
    for future in futures:
        future.result()


def _update_database(
    database: DatabaseTable, changed: DataFrame, saved: DataFrame
) -> None:
    """Upsert the changed snapshots, or backfill all snapshots if the table does not exist yet."""
    if database.exists():
        database.replace_sources(flatten_snapshots(changed), changed)
    else:
        database.replace(
            flatten_snapshots(
                changed.unionByName(saved.join(changed, "source_id", "anti"))
            )
        )


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Flatten snapshots to one row per quote. Unmapped columns vary by board, so become JSON."""
    other_names = col("other_names")

    def disambiguate_name(name: Column, index: Column) -> Column:
        # Normalised names contain no plain space, so a suffixed name cannot collide with one.
        is_duplicate = array_position(other_names, name) <= index
        return when(is_duplicate, concat_ws(" ", name, index)).otherwise(name)

    quotes = explode_run_quotes(
        snapshots.withColumn("other_names", transform(other_names, disambiguate_name))
    )
    return quotes.select(
        "source_id",
        "page_id",
        "row_idx",
        "commodity",
        "price",
        col("change_frac").alias("change"),
        to_json(map_from_arrays(other_names, "other_cells")).alias("other_columns"),
        col("quoted_at").alias("timestamp"),
    )
