"""Test the named queries and pipeline: SQL parity, empty inputs and per-stage output."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from quotemill.llm import queries, queries_sql
from quotemill.llm.dataflow import stage
from quotemill.llm.tables import DOCUMENT_COLUMNS, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_random_text,
    make_vocabulary,
    write_corpus,
)
from tests.support import assert_same_rows, run_duckdb_query, table_rows


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_window_removal, queries_sql.REPEATED_WINDOW_REMOVAL),
        (queries.boilerplate_removal, queries_sql.BOILERPLATE_REMOVAL),
    ],
    ids=["windows", "boilerplate"],
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, query, sql):
    edge_case_docs = [
        {"doc_id": -i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS, 1)
    ]
    data_dir = write_corpus(
        tmp_path, table_rows(sample_dir, "documents") + edge_case_docs
    )
    assert_same_rows(query(spark, data_dir), run_duckdb_query(data_dir, sql))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    vocab_by_lang = {
        "en": make_vocabulary("abcdef", 300),
        "de": make_vocabulary("uvwxyz", 300),
    }
    docs = []
    for doc_id in range(400):
        lang = "de" if doc_id % 5 == 1 else "en"
        # Made-up words stand in for toxic terms.
        toxic_terms = " grob1 snarf2" * (doc_id % 10 == 0)
        text = f"{make_random_text(rng, 80, vocab_by_lang[lang])}{toxic_terms}\nAll rights reserved"
        docs.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": lang,
                "source": "site",
                "n_chars": len(text),
            }
        )
    docs += [
        {**docs[1], "doc_id": 400},
        {**docs[2], "doc_id": 401, "text": apply_random_edits(rng, docs[2]["text"], 1)},
    ]
    docs += [
        docs[3],
        {"doc_id": None, "text": "no id"},
        {"doc_id": 402},
        {"doc_id": 403, "text": ""},
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 10 == 0)} for doc_id in range(300)
    ]
    data_dir = write_corpus(tmp_path, docs, labels)

    df = read_table(spark, data_dir, "documents")
    rows_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        assert df.columns == DOCUMENT_COLUMNS
        conflicting_columns_df = df.selectExpr(
            "*", "1 AS toxicity", "2 AS rate", "3 AS token_ids"
        )
        df = stage(transform(spark, conflicting_columns_df, data_dir), name)
        rows_by_stage[name] = df.collect()

    non_toxic_ids = {doc["doc_id"] for doc in docs} - set(range(0, 400, 10))
    assert {row.doc_id for row in rows_by_stage["toxicity"]} == non_toxic_ids
    assert len(rows_by_stage["line_dedup"]) == len(rows_by_stage["toxicity"])
    assert all(
        row.n_chars == len(row.text) and "\n" not in row.text
        for row in rows_by_stage["line_dedup"]
        if row.doc_id in range(400)
    )
    assert sorted(row.doc_id for row in rows_by_stage["near_dedup"]) == sorted(
        non_toxic_ids - {None, 400, 401, 403}
    )
    lang_counts = Counter(row.lang for row in rows_by_stage["mixing"])
    assert lang_counts["de"] / lang_counts.total() == pytest.approx(1 / 3, abs=0.04)
    mixed_ids = sorted(row.doc_id for row in rows_by_stage["mixing"])
    assert sorted(row.doc_id for row in rows_by_stage["sentencepiece"]) == mixed_ids
    assert all(row.round_trips for row in rows_by_stage["sentencepiece"])
