"""End-to-end jobs that fetch pages, scrape them and save snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quotemill.jobs.fetch import ingest_pages, ingest_recorded_pages, scrape_and_report
from quotemill.jobs.scrape import scrape_and_save
from quotemill.operators.cleaning import with_rule_profile
from quotemill.operators.scraping import (
    PAGE_QUOTE_VALUE_COLUMNS,
    is_accepted,
    explode_run_quotes,
    summarize_runs,
)
from quotemill.outputs import Outputs
from quotemill.profiles import BY_SETTINGS, NULL_KEEP, ZERO_FILL, Profile
from quotemill.sources.tables import read_documents, read_table
from quotemill.sources.web import Fetcher

FETCH_RESPONSES_SETTING = "spark.quotemill.fetch.answers"
USER_AGENT_SETTING = "spark.quotemill.fetch.userAgent"


def fetch_source_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store each source's page. Sources that don't respond get a null status."""
    outputs = Outputs.for_job(spark, "fetch_source_pages")
    return ingest_pages(
        read_table(spark, data_dir, "quote_sources"),
        outputs.folder,
        _build_fetcher(spark),
    )


def fetch_to_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch one live or recorded page per source, scrape it and return the run statistics."""
    outputs = Outputs.for_job(spark, "fetch_to_statistics_job")
    sources = read_table(spark, data_dir, "quote_sources")
    match spark.conf.get(FETCH_RESPONSES_SETTING, "recorded"):
        case "live":
            pages = ingest_pages(sources, outputs.folder, _build_fetcher(spark))
        case "recorded":
            recorded_pages = read_table(spark, data_dir, "raw_pages")
            pages = ingest_recorded_pages(sources, outputs.folder, recorded_pages)
        case other:
            raise ValueError(
                f"{FETCH_RESPONSES_SETTING} must be 'live' or 'recorded', not {other!r}"
            )
    return scrape_and_report(pages, sources, outputs)


def scrape_job_null_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scrape job with the strict profile and return quotes from all accepted pages."""
    return _run_scrape_job(spark, data_dir, NULL_KEEP)


def scrape_job_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scrape job with the lenient profile and return quotes from all accepted pages."""
    return _run_scrape_job(spark, data_dir, ZERO_FILL)


def scrape_job_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scrape job with each source's profile and return statistics per accepted run."""
    sources = read_table(spark, data_dir, "quote_sources")
    pages = with_rule_profile(read_documents(spark, data_dir, "raw_pages"), sources)
    result = scrape_and_save(
        pages, BY_SETTINGS, Outputs.for_job(spark, "scrape_job_by_settings")
    )
    return summarize_runs(result.runs.filter(is_accepted()))


def _build_fetcher(spark: SparkSession) -> Fetcher:
    return Fetcher(user_agent=spark.conf.get(USER_AGENT_SETTING, Fetcher.user_agent))


def _run_scrape_job(spark: SparkSession, data_dir: str, profile: Profile) -> DataFrame:
    """Run the scrape job and return its quotes, flagging those in a saved snapshot as ``is_current``."""
    outputs = Outputs.for_job(spark, f"scrape_job_{profile.name}")
    result = scrape_and_save(
        read_documents(spark, data_dir, "raw_pages"), profile, outputs
    )
    current_pages = result.snapshots.select("page_id", lit(True).alias("is_current"))
    runs = result.runs.filter(is_accepted()).join(current_pages, "page_id", "left")
    quotes = explode_run_quotes(runs.fillna({"is_current": False}))
    return quotes.select(
        "page_id", "row_idx", "source_id", *PAGE_QUOTE_VALUE_COLUMNS, "is_current"
    )
