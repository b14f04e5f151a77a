"""Queries on ingested pages: table extraction, table selection and scraper health."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import page_tables, scraping, table_choice
from quotemill.sources.tables import read_documents, read_table


def extract_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the position and plain text of every table cell in the fetched pages."""
    return page_tables.extract_cells(read_documents(spark, data_dir, "raw_pages"))


def extract_table_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each table as a list of headers and variable-length body rows."""
    return page_tables.extract_grids(read_documents(spark, data_dir, "raw_pages"))


def table_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the heading above each table and flag those that indicate agricultural prices."""
    return page_tables.extract_headings(read_documents(spark, data_dir, "raw_pages"))


def table_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each table on crop terms and report how many are whole-word matches in cells."""
    return page_tables.count_table_term_matches(
        read_documents(spark, data_dir, "raw_pages")
    )


def choose_table_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each page's quote table using the lenient (first match) rule."""
    return table_choice.select_first_tables(
        read_documents(spark, data_dir, "raw_pages")
    )


def choose_table_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each page's quote table using the strict (best match) rule."""
    return table_choice.select_best_tables(read_documents(spark, data_dir, "raw_pages"))


def compare_table_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages where the strict and lenient rules select different tables."""
    return table_choice.find_selection_mismatches(
        read_documents(spark, data_dir, "raw_pages")
    )


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's strict validation outcome: accepted, or the first failed check."""
    validated_pages = scraping.validate_pages(
        read_documents(spark, data_dir, "raw_pages")
    )
    return validated_pages.select(
        "page_id", "source_id", "outcome", "n_tables", "agricultural_rows"
    )


def source_scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted pages and consecutive failures per source to detect broken scrapers."""
    validated_pages = scraping.validate_pages(
        read_documents(spark, data_dir, "raw_pages")
    )
    return scraping.compute_source_health(
        validated_pages, read_table(spark, data_dir, "quote_sources")
    )


def screen_crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan pages from a web crawl and from the known sources for tables and crop terms."""
    crawl_pages = page_tables.screen_pages(
        read_table(spark, data_dir, "pages"), "crawl"
    )
    return crawl_pages.union(
        page_tables.screen_pages(read_table(spark, data_dir, "raw_pages"), "board")
    )
