"""Test chunked encoding and decoding against SentencePiece run on unchunked texts."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col

from quotemill.llm import piece_model, queries, tokenization
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    make_random_text,
)
from tests.support import table_rows


@pytest.fixture(scope="module")
def model():
    return tokenization.read_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize("length", range(1, 8))
def test_viterbi_path_matches_brute_force(length):
    rng = np.random.default_rng(length)
    sizes = [1, *rng.integers(1, 4, length - 1), 1]
    matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, itertools.pairwise(states))
        )

    assert tuple(tokenization.viterbi_path(matrices)) == max(
        itertools.product(*map(range, sizes)), key=score_path
    )


def test_chunked_encoding_matches_full_text_encoding(spark, model, library):
    rng = random.Random(1)
    alphabets = ["ab", "a ", "e  \n", "=-", "the ", "日本語😀𝔘 a", "▁ x", "intrsaoe"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(alphabet, k=rng.randrange(20, 200)))
            for alphabet in alphabets * 6
        ),
        # Repeated patterns where the first character determines where the last token starts.
        *(
            prefix + pattern * 101
            for prefix in ("", "x")
            for pattern in ("a", " ", "=", "ab")
        ),
        *(make_random_text(rng, 300)[:size] for size in (31, 32, 33, 63, 64, 1000)),
    ]
    actual = collect_by_doc_id(
        tokenization.encode(make_docs_df(spark, texts), model, chunk_chars=32)
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["token_ids"] == library.encode(text or ""), repr(text)


def test_encode_preserves_rows_and_columns_and_flags_round_trips(spark, model, library):
    long_text = make_random_text(random.Random(2), 40_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (1, long_text + "!"),
        (2, None),
        (3, " a  b "),
        (4, "a▁b"),
    ]
    result_df = tokenization.encode(make_docs_df(spark, rows), model)
    assert set(CONFLICTING_COLUMN_NAMES) < set(result_df.columns)
    expected = [
        (doc_id, library.encode(text or ""), doc_id != 4) for doc_id, text in rows
    ]
    actual = map(
        tuple, result_df.select("doc_id", "token_ids", "round_trips").collect()
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(3)
    id_pools = [range(32_000), range(300), [0, 1, 2, 35, 259, 28705, 264]]
    for id_pool in id_pools * 100:
        ids = rng.choices(id_pool, k=rng.randrange(6))
        decoded = piece_model.load(model).decode(pa.array([ids], pa.list_(pa.int32())))
        assert decoded.to_pylist() == [library.decode(ids)], ids


def test_decode_handles_null_ids(spark, model):
    ids_df = spark.createDataFrame([(None,), ([],), ([264, None],)], "ids array<int>")
    decoded_df = ids_df.select(tokenization.decode(col("ids"), model))
    assert [text for (text,) in decoded_df.collect()] == [None, "", "a"]


def test_encoding_sample_data_matches_sentencepiece(spark, sample_dir, library):
    actual = collect_by_doc_id(queries.token_round_trip(spark, sample_dir))
    docs = table_rows(sample_dir, "documents")
    assert {doc_id: row["token_ids"] for doc_id, row in actual.items()} == {
        doc["doc_id"]: library.encode(doc["text"]) for doc in docs
    }
    assert all(row["round_trips"] for row in actual.values())
