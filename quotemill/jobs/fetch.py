"""The fetch job: fetch every source once and ingest the pages, optionally scraping them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quotemill.jobs.scrape import scrape_and_save
from quotemill.operators.cleaning import with_rule_profile
from quotemill.operators.scraping import is_accepted, summarize_runs
from quotemill.outputs import Outputs
from quotemill.profiles import BY_SETTINGS
from quotemill.sinks.appended import AppendOnlyTable
from quotemill.sources.tables import ensure_min_parallelism
from quotemill.sources.web import (
    FETCHED_PAGES_SCHEMA,
    Fetcher,
    fetch_pages,
    recorded_answers,
    with_page_ids,
)
from quotemill.workspace import materialize


def ingest_pages(
    sources: DataFrame, data_dir: str, fetcher: Fetcher = Fetcher()
) -> DataFrame:
    """Append one page per source to ``raw_pages`` in ``data_dir`` and return the new pages."""
    raw_pages_table, max_page_id = _open_raw_pages_table(sources, data_dir)
    raw_pages_table.append(fetch_pages(sources, max_page_id + 1, fetcher))
    return raw_pages_table.read(FETCHED_PAGES_SCHEMA).filter(
        col("page_id") > max_page_id
    )


def ingest_recorded_pages(
    sources: DataFrame, data_dir: str, recording: DataFrame
) -> DataFrame:
    """Like :func:`ingest_pages`, but replay pages from ``recording`` instead of fetching them.

    A recorded page already ingested for a source is not appended again and keeps its id.
    """
    raw_pages_table, max_page_id = _open_raw_pages_table(sources, data_dir)
    responses = materialize(recorded_answers(sources, recording), "recorded-answers")
    existing_pages = raw_pages_table.read(FETCHED_PAGES_SCHEMA)
    join_keys = ["source_id", "recorded_id"]
    pages_to_append = with_page_ids(
        responses.join(existing_pages, join_keys, "anti"), max_page_id + 1
    )
    raw_pages_table.append(pages_to_append.select(existing_pages.columns))
    new_pages = raw_pages_table.read(FETCHED_PAGES_SCHEMA).filter(
        col("page_id") > max_page_id
    )
    return new_pages.unionByName(existing_pages.join(responses, join_keys, "semi"))


def scrape_and_report(
    pages: DataFrame, sources: DataFrame, outputs: Outputs
) -> DataFrame:
    """Run the scrape job on newly ingested pages; return each page's outcome and six statistics.

    The outcome is 'saved', 'rejected' or 'fetch_failed'. Only saved pages have statistics.
    """
    pages_with_profile = with_rule_profile(ensure_min_parallelism(pages), sources)
    runs = scrape_and_save(pages_with_profile, BY_SETTINGS, outputs).runs
    outcome = (
        when(is_accepted(), "saved")
        .when(col("outcome") == "fetch_failed", "fetch_failed")
        .otherwise("rejected")
    )
    fetched_at = when(col("fetch_error").isNull(), col("fetched_at")).alias(
        "fetched_at"
    )
    responses = pages.select("page_id", fetched_at, "http_status")
    outcomes = (
        runs.drop("fetched_at")
        .join(responses, "page_id")
        .withColumn("outcome", outcome)
    )
    statistics = summarize_runs(runs.filter(is_accepted())).drop(
        "source_id", "rule_profile"
    )
    columns = [
        "page_id",
        "source_id",
        "rule_profile",
        "fetched_at",
        "http_status",
        "outcome",
    ]
    return outcomes.select(columns).join(statistics, "page_id", "left").drop("page_id")


def _open_raw_pages_table(
    sources: DataFrame, data_dir: str
) -> tuple[AppendOnlyTable, int]:
    table = AppendOnlyTable(sources.sparkSession, f"{data_dir}/raw_pages.parquet")
    return table, table.read(FETCHED_PAGES_SCHEMA).agg(F.max("page_id")).first()[0] or 0
