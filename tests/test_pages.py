"""Tests for table extraction and selection, checked against the standard library's HTML parser."""

import random
import re
from datetime import datetime
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col

from quotemill.functions.html import count_tables, scan_page
from quotemill.plans import pages, scraping, streams
from quotemill.sources.tables import read_table
from tests.brute_force import CROPS, Page, scrape_page_strict
from tests.support import assert_same_rows, pick, collect_rows, table_rows, write_tables

HTML_FRAGMENTS = [
    *(
        f"<{slash}{name}>"
        for name in ("table", "tr", "td", "TH", "h2", "b")
        for slash in ("", "/")
    ),
    *(
        "<td/>",
        "<td a='>'>",
        "<br>",
        "<!--<tr>-->",
        "<script><td></script>",
        "x",
        " ",
        "&amp;",
    ),
    *(
        "Corn",
        "co",
        "rn",
        "é",
        "Price",
        "<i title=wheat>",
        "ri&#99;e",
        "soft",
        "&nbsp;",
    ),
]


def make_raw_pages(*bodies):
    defaults = {"fetched_at": datetime(2026, 1, 2), "http_status": 200}
    return [
        {**defaults, "page_id": n, "source_id": n, "html": html}
        for n, html in enumerate(bodies)
    ]


@pytest.fixture(scope="module")
def soup_dir(tmp_path_factory):
    rng = random.Random(0)
    fuzzed_bodies = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randint(15, 60))) for _ in range(1000)
    ]
    raw_pages = make_raw_pages(*(f"<table><tr>{body}" for body in fuzzed_bodies))
    return write_tables(tmp_path_factory.mktemp("soup"), raw_pages=raw_pages)


@pytest.fixture(params=["sample", "awkward", "empty", "soup"])
def data_dir(request):
    """Parametrize over the standard datasets plus pages of randomly generated malformed HTML."""
    return request.getfixturevalue(f"{request.param}_dir")


def iter_page_tables(data_dir):
    for row in table_rows(data_dir, "raw_pages"):
        for table_idx, table in enumerate(Page.of(row).tables):
            yield {"page_id": row["page_id"], "table_idx": table_idx}, table


@pytest.mark.parametrize("bytes_at_once", [2**23, 100])
def test_extract_table_cells(spark, data_dir, monkeypatch, bytes_at_once):
    monkeypatch.setattr(
        "quotemill.operators.page_tables._CELL_BYTES_AT_ONCE", bytes_at_once
    )
    expected = [
        {
            **key,
            "row_idx": row_idx,
            "col_idx": col_idx,
            "tag": cell.tag,
            "cell_text": cell.text,
        }
        for key, table in iter_page_tables(data_dir)
        for row_idx, row in enumerate(table.rows)
        for col_idx, cell in enumerate(row.find("td", "th"))
    ]
    assert_same_rows(pages.extract_table_cells(spark, data_dir), expected)


def test_extract_table_grids(spark, data_dir):
    expected = [
        {
            **key,
            "headers": table.headers,
            "body_rows": table.body,
            "max_cells": max(map(len, table.body), default=0),
        }
        for key, table in iter_page_tables(data_dir)
    ]
    assert_same_rows(pages.extract_table_grids(spark, data_dir), expected)


def test_table_headings(spark, data_dir):
    expected = [
        {**key, "heading": table.heading, "agricultural_heading": table.agricultural}
        for key, table in iter_page_tables(data_dir)
    ]
    assert_same_rows(pages.table_headings(spark, data_dir), expected)


def test_table_term_matches(spark, data_dir):
    def extract_words(row):
        return {
            word
            for td in row.find("td")
            for word in re.findall(r"[^\W\d_]+", td.text.lower())
        }

    expected = [
        {
            **key,
            "n_rows": len(table.rows),
            "n_matches": table.matches,
            "word_matches": sum(len(extract_words(row) & CROPS) for row in table.rows),
        }
        for key, table in iter_page_tables(data_dir)
    ]
    assert_same_rows(pages.table_term_matches(spark, data_dir), expected)


def test_table_selection_strategies(spark, data_dir):
    expected_first = []
    expected_best = []
    expected_diffs = []
    for row in table_rows(data_dir, "raw_pages"):
        page, key = Page.of(row), pick(row, "page_id")
        (first_idx, chosen_by), best_idx = page.first_choice(), page.best_choice()
        headings = {index: table.heading for index, table in enumerate(page.tables)}
        if first_idx is not None:
            expected_first.append(
                {**key, "table_idx": first_idx, "chosen_by": chosen_by}
            )
        if best_idx is not None:
            table = page.tables[best_idx]
            scores = {
                "n_matches": table.matches,
                "agricultural_heading": table.agricultural,
            }
            expected_best.append({**key, "table_idx": best_idx, **scores})
        if first_idx != best_idx:
            diff_type = (
                "only_first"
                if best_idx is None
                else "only_best" if first_idx is None else "other_table"
            )
            expected_diffs.append(
                {
                    **pick(row, "page_id", "source_id"),
                    "first_idx": first_idx,
                    "best_idx": best_idx,
                    "difference": diff_type,
                    "first_heading": headings.get(first_idx),
                    "best_heading": headings.get(best_idx),
                }
            )
    assert_same_rows(pages.choose_table_first(spark, data_dir), expected_first)
    assert_same_rows(pages.choose_table_best(spark, data_dir), expected_best)
    assert_same_rows(pages.compare_table_choices(spark, data_dir), expected_diffs)


def test_page_outcomes(spark, data_dir):
    expected = [
        {
            **pick(row, "page_id", "source_id"),
            **dict(zip(("outcome", "agricultural_rows"), scrape_page_strict(row))),
            "n_tables": len(Page.of(row).tables),
        }
        for row in table_rows(data_dir, "raw_pages")
    ]
    assert_same_rows(pages.page_outcomes(spark, data_dir), expected)


def test_source_scrape_health(spark, data_dir):
    histories = {row["source_id"]: [] for row in table_rows(data_dir, "quote_sources")}
    raw_pages = table_rows(data_dir, "raw_pages")
    for row in sorted(raw_pages, key=lambda row: (row["fetched_at"], row["page_id"])):
        histories.setdefault(row["source_id"], []).append(
            (scrape_page_strict(row)[0], row["fetched_at"])
        )
    expected = []
    for source_id, history in histories.items():
        accepted_times = [time for outcome, time in history if outcome == "accepted"]
        outcome_groups = groupby(history, key=lambda entry: entry[0] != "accepted")
        failure_streaks = [0] + [
            failed * len(list(entries)) for failed, entries in outcome_groups
        ]
        expected.append(
            {
                "source_id": source_id,
                "n_pages": len(history),
                "n_accepted": len(accepted_times),
                "n_fetch_failed": sum(
                    outcome == "fetch_failed" for outcome, _ in history
                ),
                "last_accepted_at": max(accepted_times, default=None),
                "longest_streak": max(failure_streaks),
                "current_streak": failure_streaks[-1],
            }
        )
    assert_same_rows(pages.source_scrape_health(spark, data_dir), expected)


def test_screen_crawl_pages(spark, data_dir):
    expected = [
        {
            "origin": origin,
            "page_id": row["page_id"],
            "n_tables": len(Page(row["html"] or "").tables),
            "terms_found": ",".join(
                c for c in sorted(CROPS) if c in (row["html"] or "").lower()
            ),
        }
        for origin, table_name in (("crawl", "pages"), ("board", "raw_pages"))
        for row in table_rows(data_dir, table_name)
    ]
    assert_same_rows(pages.screen_crawl_pages(spark, data_dir), expected)


# Deliberately malformed HTML -> expected cell text, nested by table and then by row.
MALFORMED_HTML_CASES = {
    "<table><tr><td>a<td>b</tr>": [[["ab", "b"]]],
    "<table><tr><td>a<tr><td>b": [[["ab", "b"], ["b"]]],
    "<div><table><tr><td>a</div>b<tr><td>c": [[["a"]]],
    "<br><table><tr><td>a</br>b</p>c": [[["abc"]]],
    "<table><tr><td>a<td class='x": [[["a"]]],
    "<table><tr><td>a<!-- <table>\n": [[["a"]]],
    "<table><tr><td>a<SCRIPT>'</scripts><table>'</script >b": [[["ab"]]],
    "<script/><table><tr><td it's>1 <2 &amp;lt;</td>": [[["1 <2 &lt;"]]],
    "<table/><tr><td>a": [[]],
    "<p title='<table>'><table-like><table": [],
}


def test_scan_page_handles_malformed_html(spark):
    def get_cell_texts(page, row):
        cells = page.data_cells[slice(*row.data_cells)]
        return [page.text[cell.start : cell.end].decode().strip() for cell in cells]

    html_df = spark.createDataFrame(
        [(html,) for html in MALFORMED_HTML_CASES], "html string"
    )
    for html, page in html_df.select("html", scan_page(col("html"))).collect():
        actual = [
            [get_cell_texts(page, row) for row in page.rows[slice(*t.rows)]]
            for t in page.tables
        ]
        assert actual == MALFORMED_HTML_CASES[html]


def test_large_page_with_unclosed_tags_does_not_fail_jobs(spark, tmp_path):
    header = "<tr><th>Name</th><th>Price</th>" + "<th>More</th>" * 6 + "</tr>"
    unclosed_html = (
        "<h2>Softs</h2><table>" + header + ("<tr><td>Corn" + "<td>1,204.50" * 7) * 2000
    )
    rows = (f"<tr><td>{crop}</td>{'<td>2</td>' * 7}</tr>" for crop in ("Corn", "Rice"))
    data_dir = write_tables(
        tmp_path,
        raw_pages=make_raw_pages(unclosed_html, f"<table>{header}{''.join(rows)}"),
    )

    def query_unclosed_page(query):
        return tuple(query(spark, data_dir).filter("page_id = 0").first())[1:]

    assert query_unclosed_page(pages.table_headings) == (0, "softs", True)
    assert query_unclosed_page(pages.table_term_matches) == (0, 2001, 2001, 2000)
    assert query_unclosed_page(pages.choose_table_first) == (0, "term")
    assert query_unclosed_page(pages.choose_table_best) == (0, 2001, True)
    # Each row's first cell contains all later text, so none equals a crop name,
    # and no row matches the header's column count.
    assert query_unclosed_page(pages.page_outcomes) == (0, "few_agricultural", 1, 0)
    for job in (scraping.scrape_job_zero_fill, streams.recurring_service_null_keep):
        assert [quote["page_id"] for quote in collect_rows(job(spark, data_dir))] == [
            1,
            1,
        ]


@pytest.mark.parametrize(
    "query",
    [
        pages.choose_table_first,
        pages.extract_table_cells,
        pages.table_headings,
    ],
)
def test_arrow_udf_batch_size_is_bounded(spark, tmp_path, monkeypatch, query):
    @arrow_udf("string")
    def check_batch_size(html_batch: pa.Array) -> pa.Array:
        if html_batch.nbytes > 5 * 2**20:
            raise MemoryError(f"a batch of {html_batch.nbytes} bytes")
        return html_batch

    monkeypatch.setattr(
        pages, "read_documents", lambda *args: read_table(*args).coalesce(1)
    )
    monkeypatch.setattr(
        "quotemill.operators.page_tables.scan_page",
        lambda html, terms: scan_page(check_batch_size(html), terms),
    )
    padded_html = "<table><tr><td>Corn</td></tr></table>" + " " * 100_000
    data_dir = write_tables(tmp_path, raw_pages=make_raw_pages(*[padded_html] * 120))
    assert len(query(spark.newSession(), data_dir).collect()) == 120


def test_count_tables_matches_scan_page(spark):
    long_tag = "<p " + "a='>' " * 50_000 + "><table>"
    cases = [
        *((html, len(tables)) for html, tables in MALFORMED_HTML_CASES.items()),
        (long_tag, 1),
    ]
    cases_df = spark.createDataFrame(cases, "html string, expected long")
    assert cases_df.filter(count_tables(col("html")) != col("expected")).collect() == []
