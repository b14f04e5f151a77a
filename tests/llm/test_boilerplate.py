"""Tests for boilerplate removal based on per-site line frequencies."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from quotemill.llm.boilerplate import drop_boilerplate_lines, extract_host
from quotemill.llm.lookups import sorted_contains
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df


@pytest.mark.parametrize("limit", [100, 0], ids=["broadcast", "salted"])
def test_drops_line_only_on_sites_where_frequency_exceeds_max_ratio(spark, limit):
    # On the small site "Menu" is on three of four pages, and "Half" on exactly half of them.
    cases = [
        ("https://www.Small.test/1", "Menu\nHalf\n\n Menu\r\nHalf", "Half\n\nHalf"),
        ("http://small.test/2", "Half\n\nMenu", "Half\n"),
        ("http://small.test:80/3", "Menu", ""),
        ("http://small.test/4", None, None),
        *[("http://large.test/", "Menu\n", "Menu\n")] * 3,
        *[("http://large.test/", "", "")] * 3,
        ("http://single.test/", "Only\nOnly", "Only\nOnly"),
        *[(url, "Menu", "Menu") for url in (None, None, "no address", "no address")],
    ]
    pages = spark.createDataFrame(
        [(None, *case) for case in cases],
        "doc_id long, url string, text string, page string",
    )
    result = drop_boilerplate_lines(
        pages,
        extract_host(col("url")),
        max_ratio=0.5,
        min_pages=2,
        max_broadcast_lines=limit,
    ).collect()
    assert len(result) == len(cases) and all(row.text == row.page for row in result)
    assert sum(row.n_dropped_lines for row in result) == 4


def test_handles_edge_case_and_long_texts_and_preserves_columns(spark):
    lines = [f"line {number}" for number in range(100_000)]
    docs = make_docs_df(
        spark, [*EDGE_CASE_TEXTS, "\nFooter\n".join(lines), *["Footer"] * 4]
    )
    result = drop_boilerplate_lines(docs, col("key"))
    assert result.columns == [*docs.columns, "n_dropped_lines"]
    expected = [*EDGE_CASE_TEXTS, "\n".join(lines), *[""] * 4]
    assert [row.text for row in sorted(result.collect())] == expected


def test_drops_many_boilerplate_lines_without_shuffling_texts(spark):
    boilerplate_sql = (
        "concat_ws('\\n', transform(sequence(1, 50000), n -> concat('line ', n)))"
    )
    docs = spark.range(5, numPartitions=5).selectExpr(
        "id AS doc_id", f"concat({boilerplate_sql}, '\\nown ', id) AS text"
    )
    result = drop_boilerplate_lines(docs, lit("site")).select("*", spark_partition_id())
    assert result.collect() == [(n, f"own {n}", 50_000, n) for n in range(5)]


def test_binary_search_matches_linear_search(spark):
    arrays = [None, *(list(range(0, 2 * size, 2)) for size in range(35))]
    cases = [(items, value) for items in arrays for value in (None, *range(-1, 70))]
    df = spark.createDataFrame(cases, "items array<long>, value long")
    actual = df.select(sorted_contains(col("items"), col("value"))).collect()
    assert [row[0] for row in actual] == [
        value in (items or ()) for items, value in cases
    ]
