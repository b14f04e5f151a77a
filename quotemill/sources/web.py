"""Fetch source pages over HTTP or replay them from recorded responses."""

import sys
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException, IncompleteRead
from threading import Thread
from urllib.error import HTTPError
from urllib.request import Request, urlopen
from urllib.response import addinfourl

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    lower,
    pmod,
    regexp_extract,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.functions.encodings import decode_body
from quotemill.operators.joins import skew_join
from quotemill.sources.tables import SCHEMAS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``fetch_error`` is the reason a request failed; ``recorded_id`` is the ID of the replayed page.
FETCHED_PAGES_SCHEMA = f"{SCHEMAS['raw_pages']}, fetch_error string, recorded_id bigint"

_READ_CHUNK_BYTES = 2**16
_CHARACTERS_PER_BATCH = 2**22
_PAGES_PER_BATCH = 256


@dataclass(frozen=True)
class Fetcher:
    """HTTP client for source pages. ``open_url`` has the signature of ``urllib.request.urlopen``.

    ``timeout_seconds`` applies to the entire request. ``requests_per_host`` limits concurrent
    requests to a host across all tasks.
    """

    user_agent: str = "Mozilla/5.0 (compatible; quotemill)"
    timeout_seconds: float = 10
    requests_per_task: int = 16
    requests_per_host: int = 4
    open_url: Callable = urlopen

    def visit(self, url: str) -> dict:
        """Fetch a URL and return the request time with either the status and body or an error."""
        metadata = {"fetched_at": datetime.now(UTC).replace(tzinfo=None)}
        responses = []
        # Socket timeouts reset on every byte received, so use a thread to enforce a total timeout.
        thread = Thread(target=lambda: responses.append(self._answer(url)), daemon=True)
        thread.start()
        thread.join(self.timeout_seconds)
        return metadata | next(
            iter(responses), {"fetch_error": "TimeoutError: no whole answer"}
        )

    def _answer(self, url: str) -> dict:
        deadline = time.monotonic() + self.timeout_seconds
        body = bytearray()
        try:
            with self._open(url) as response:
                while chunk := response.read1(_READ_CHUNK_BYTES):
                    if time.monotonic() > deadline:
                        raise TimeoutError("no whole answer")
                    body += chunk
                if len(body) < int(response.headers.get("Content-Length", 0)):
                    raise IncompleteRead(bytes(body))
                html = decode_body(
                    bytes(body), response.headers.get_content_charset()
                ).page_text
                return {"http_status": response.status, "html": html}
        except (OSError, HTTPException, ValueError) as error:
            return {"fetch_error": f"{type(error).__name__}: {error}"}

    def _open(self, url: str) -> addinfourl:
        if not url.lower().startswith(("http://", "https://")):
            raise ValueError("not an http or https address")
        request = Request(url, headers={"User-Agent": self.user_agent})
        try:
            return self.open_url(request, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            return error_response


def _fetch_concurrently(pages: Iterable[dict], fetcher: Fetcher) -> Iterator[dict]:
    """Fetch pages concurrently, but sequentially within a ``lane``, with bounded buffering."""

    def fetch_page(page: dict, predecessors: list[Future]) -> dict:
        wait(predecessors)
        return page | fetcher.visit(page["url"])

    in_flight: deque[tuple[int, Future]] = deque()
    with ThreadPoolExecutor(fetcher.requests_per_task) as pool:
        for page in pages:
            if len(in_flight) == 2 * fetcher.requests_per_task:
                yield in_flight.popleft()[1].result()
            predecessors = [
                future for lane, future in in_flight if lane == page["lane"]
            ]
            in_flight.append(
                (page["lane"], pool.submit(fetch_page, page, predecessors))
            )
        yield from (future.result() for _, future in in_flight)


def with_page_ids(requests: DataFrame, first_page_id: int) -> DataFrame:
    """Add a unique ``page_id`` to a DataFrame with one row per source.

    Hash bucket n assigns the offsets n, n + n_buckets, ... from ``first_page_id``.
    """
    n_buckets = 16 * requests.sparkSession.sparkContext.defaultParallelism
    bucket = pmod(xxhash64("source_id"), lit(n_buckets))
    row_idx = (
        row_number().over(Window.partitionBy(bucket).orderBy("source_id")).cast("long")
        - 1
    )
    return requests.withColumn("page_id", row_idx * n_buckets + bucket + first_page_id)


def fetch_pages(sources: DataFrame, first_page_id: int, fetcher: Fetcher) -> DataFrame:
    """Fetch one ``FETCHED_PAGES_SCHEMA`` row per source, with unique IDs >= ``first_page_id``.

    Each host's sources are hashed into ``requests_per_host`` buckets (the ``lane`` column), and
    each bucket is fetched sequentially by a single task. Every action on the result repeats the
    requests, so write it once and read it back.
    """
    schema = StructType.fromDDL(FETCHED_PAGES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_chars = [], 0
        for page in _fetch_concurrently(
            (p for batch in batches for p in batch.to_pylist()), fetcher
        ):
            buffer.append(page)
            n_chars += len(page.get("html", ""))
            if n_chars >= _CHARACTERS_PER_BATCH or len(buffer) == _PAGES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    host = lower(regexp_extract("url", r"//(?:[^/?#]*@)?([^/?#]*)", 1))
    lane = xxhash64(host, pmod(xxhash64("source_id"), lit(fetcher.requests_per_host)))
    requests = with_page_ids(
        sources.select("source_id", "url", lane.alias("lane")), first_page_id
    )
    partitioned = requests.repartition(
        sources.sparkSession.sparkContext.defaultParallelism, "lane"
    )
    return partitioned.sortWithinPartitions("page_id").mapInArrow(
        fetch_partition, schema
    )


def recorded_answers(sources: DataFrame, recording: DataFrame) -> DataFrame:
    """Return the latest response in ``recording`` for each source's URL.

    The result has the columns of ``FETCHED_PAGES_SCHEMA`` except ``page_id``.
    """
    recency_window = Window.partitionBy("url").orderBy(
        desc("fetched_at"), desc("page_id")
    )
    latest = recording.withColumn("age", row_number().over(recency_window)).where(
        "age = 1"
    )
    responses = latest.drop("source_id", "age").withColumnRenamed(
        "page_id", "recorded_id"
    )
    now = lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    return skew_join(
        sources.select("source_id", "url"), responses, ["url"], "left"
    ).withColumns(
        {
            "fetched_at": coalesce("fetched_at", now),
            "fetch_error": when(col("recorded_id").isNull(), "no recorded answer"),
        }
    )
