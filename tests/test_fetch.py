"""Tests for page fetching, using a fake URL opener instead of the network."""

import io
import sys
import time
from email.message import Message
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle

from quotemill.functions.encodings import decode_body
from quotemill.jobs.fetch import ingest_pages, scrape_and_report
from quotemill.operators.page_tables import decode_pages
from quotemill.outputs import OUTPUT_DIR_SETTING, Outputs
from quotemill.plans.scraping import fetch_to_statistics_job
from quotemill.sources.tables import read_table
from quotemill.sources.web import Fetcher
from tests.brute_force import (
    extract_page_quotes,
    compute_summary_statistics,
    fetch_succeeded,
)
from tests.support import assert_same_rows, create_df, pick, table_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOARD_HTML = """<meta charset="windows-1252"><table><tr><th>Name</th><th>Price</th></tr>
<tr><td>Corn\xa0</td><td>2</td></tr><tr><td>Rice\xa0</td><td>€4</td></tr></table>"""


class SlowResponse(io.BytesIO):
    def read1(self, size):
        time.sleep(0.02)
        return b"x"


def made_up_web(request, timeout):
    headers, url = Message(), request.full_url
    if url.endswith("/slow"):
        raise TimeoutError
    if url.endswith("/busy"):
        raise HTTPError(
            url, 503, "Service Unavailable", headers, io.BytesIO(b"Try later")
        )
    if url.endswith("/board"):
        return addinfourl(
            io.BytesIO(BOARD_HTML.encode("windows-1252")), headers, url, 200
        )
    if url.endswith("/trickle"):
        return addinfourl(SlowResponse(), headers, url, 200)
    if url.endswith("/timed"):
        start_time = time.time()
        time.sleep(0.05)
        return addinfourl(
            io.BytesIO(f"{start_time} {time.time()}".encode()), headers, url, 200
        )
    if url.endswith("/cut"):
        headers["Content-Length"] = "1000"
    headers["Content-Type"] = "text/html; charset=" + url.rpartition("/")[2]
    body = f"Café for {request.get_header('User-agent')} within {timeout}".encode(
        "latin-1"
    )
    return addinfourl(io.BytesIO(body), headers, url, 200)


def test_ingests_status_and_body_for_any_fetch_outcome(spark, tmp_path):
    expected = {
        "https://board.test/latin-1": (200, "Café for tester within 10"),
        "https://board.test/nonesuch": (200, "Café for tester within 10"),
        "https://board.test/busy": (503, "Try later"),
        "https://board.test/slow": (None, None),
        "https://board.test/cut": (None, None),
        "file:///board/latin-1": (None, None),
        "https://[broken": (None, None),
    }
    sources = [
        {"source_id": source_id, "url": url} for source_id, url in enumerate(expected)
    ]
    fetcher = Fetcher(user_agent="tester", open_url=made_up_web)
    pages = ingest_pages(
        create_df(spark, "quote_sources", sources), str(tmp_path), fetcher
    ).collect()
    assert {page.url: (page.http_status, page.html) for page in pages} == expected
    assert all(page.fetched_at is not None for page in pages)
    assert all(
        (page.fetch_error is None) != (page.http_status is None) for page in pages
    )


def test_each_ingest_appends_pages_with_unique_ids(spark, tmp_path):
    rows = [
        {"source_id": source_id, "url": "http://board.test/latin-1"}
        for source_id in range(500)
    ]
    sources_df = create_df(spark, "quote_sources", rows)
    for _ in range(2):
        pages_df = ingest_pages(
            sources_df, str(tmp_path), Fetcher(open_url=made_up_web)
        )
        assert pages_df.count() == 500
    raw_pages_df = read_table(spark, str(tmp_path), "raw_pages")
    assert raw_pages_df.select("page_id").distinct().count() == 1000


def test_slow_response_body_times_out():
    start_time = time.monotonic()
    result = Fetcher(timeout_seconds=0.3, open_url=made_up_web).visit(
        "http://board.test/trickle"
    )
    assert (
        result["fetch_error"].startswith("TimeoutError")
        and time.monotonic() - start_time < 5
    )


def test_limits_concurrent_requests_per_host(spark, tmp_path):
    rows = [{"source_id": n, "url": f"http://Board.test/{n}/timed"} for n in range(40)]
    fetcher = Fetcher(requests_per_host=3, open_url=made_up_web)
    pages = ingest_pages(
        create_df(spark, "quote_sources", rows), str(tmp_path), fetcher
    ).collect()
    intervals = [tuple(map(float, page.html.split())) for page in pages]
    assert (
        1
        < max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 3
    )


@pytest.mark.parametrize(
    ("body", "header", "expected"),
    [
        (b"", None, ("default", "utf-8", "")),
        (b"\xc3\xa9", None, ("default", "utf-8", "é")),
        (b"\xe9\x81", None, ("default", "windows-1252", "é\ufffd")),
        (b"\xef\xbb\xbf\xff", "koi8-r", ("bom", "utf-8", "\ufffd")),
        (
            "\ufeff<meta charset=utf-8>é".encode("utf-16le"),
            None,
            ("bom", "utf-16le", "é"),
        ),
        (b"<meta charset=utf-8>\x80", "ISO-8859-1", ("header", "windows-1252", "€")),
        (
            b"<meta charset=hex><META CHARSET=Windows-1251>\xe0",
            None,
            ("meta", "windows-1251", "а"),
        ),
        (
            b"<meta content='a; charset=koi8-r' http-equiv=Content-Type>\xc1",
            None,
            ("meta", "koi8-r", "а"),
        ),
        (b"<meta charset='utf-16'/>\xe9", None, ("meta", "utf-8", "\ufffd")),
        (
            b"<!-- <meta charset=koi8-r> --><meta content='charset=koi8-r'>a",
            None,
            ("default", "utf-8", "a"),
        ),
    ],
)
def test_decode_body_detects_encoding(body, header, expected):
    encoding_source, encoding, text = decode_body(body, header)
    assert (encoding_source, encoding, text.rpartition(">")[2]) == expected


def test_decode_pages(spark):
    bodies_df = spark.createDataFrame(
        [(1, b"\xe9"), (2, None)], "page_id long, body binary"
    )
    expected = [(1, 1, "default", "windows-1252", "é"), (2, None, None, None, None)]
    assert sorted(decode_pages(bodies_df).collect()) == expected


def test_live_fetch_to_statistics_end_to_end(spark, outputs):
    source_configs = [
        ("board", None),
        ("board", "zero_fill"),
        ("utf-8", None),
        ("busy", None),
        ("slow", None),
    ]
    rows = [
        {
            "source_id": source_id,
            "url": f"http://board.test/{path}",
            "rule_profile": profile,
        }
        for source_id, (path, profile) in enumerate(source_configs)
    ]
    sources_df = create_df(spark, "quote_sources", rows)
    pages_df = ingest_pages(sources_df, outputs.folder, Fetcher(open_url=made_up_web))
    report_df = scrape_and_report(pages_df, sources_df, outputs).orderBy("source_id")
    columns = ["outcome", "http_status", "max_price", "isnull(fetched_at)"]
    assert report_df.selectExpr(*columns).collect() == [
        ("saved", 200, 4.0, False),
        ("saved", 200, 2.0, False),
        ("rejected", 200, None, False),
        ("fetch_failed", 503, None, False),
        ("fetch_failed", None, None, True),
    ]
    assert outputs.database.read().count() == 4


def test_replaying_recorded_run_is_idempotent(spark, data_dir, settings, tmp_path):
    recorded_pages = table_rows(data_dir, "raw_pages")
    latest_page_by_url = {
        p["url"]: p
        for p in sorted(recorded_pages, key=lambda p: (p["fetched_at"], p["page_id"]))
    }
    expected = []
    for source in table_rows(data_dir, "quote_sources"):
        page = latest_page_by_url.get(
            source["url"], dict.fromkeys(("fetched_at", "http_status", "html"))
        )
        strict = source["rule_profile"] != "zero_fill"
        quotes = extract_page_quotes(page, strict)
        failure_outcome = "rejected" if fetch_succeeded(page) else "fetch_failed"
        expected.append(
            {
                **pick(source, "source_id"),
                "rule_profile": "null_keep" if strict else "zero_fill",
                **pick(page, "fetched_at", "http_status"),
                "outcome": failure_outcome if quotes is None else "saved",
                **(
                    dict.fromkeys(compute_summary_statistics([]))
                    if quotes is None
                    else compute_summary_statistics(quotes)
                ),
            }
        )
    settings(OUTPUT_DIR_SETTING, str(tmp_path))
    snapshots = Outputs.for_job(spark, "fetch_to_statistics_job").source_table(
        "snapshots"
    )
    versions = set()
    for _ in range(2):
        assert_same_rows(fetch_to_statistics_job(spark, data_dir), expected)
        versions.add(snapshots.current_folder())
    assert len(versions) == 1
