"""Test quality filtering against a pure Python reference and held-out labels."""

import math
import random
from collections import Counter

import pytest

from quotemill.llm import queries
from quotemill.llm.quality import PSEUDO_COUNT, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    make_random_text,
    split_words,
    write_corpus,
)
from tests.support import pick, table_rows


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_falls_back_to_base_rules_without_labels(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "\r\n", "#", "😀\xa0|\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)),
    ]
    texts += [
        make_random_text(rng, 9),
        make_random_text(rng, 10),
        (make_random_text(rng, 30_000) + "\n") * 2,
    ]
    texts += [
        f"1 2 3 4 5 {make_random_text(rng, n_words)} 1 2 3 4 5" for n_words in (39, 40)
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, None)]
    result = score_quality(
        make_docs_df(spark, rows), make_labels_df(spark, [(1, None)])
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        expected = compute_base_counts(dict(rows)[row.doc_id])
        assert pick(row, *expected) == expected
        assert (row.kept, row.log_ratio) == (not row.base_failed, 0)


def test_scores_are_mean_log_ratios_of_smoothed_multinomials(spark):
    rng = random.Random(2)
    texts = [
        make_random_text(rng, 12, list("aab" if doc_id % 2 else "abccd"))
        for doc_id in range(600)
    ]
    docs_df = make_docs_df(spark, texts)
    n_buckets = 4099
    target_ids = [
        row.doc_id
        for row in docs_df.filter("doc_id % 2 = 1 AND xxhash64(doc_id) < 0").collect()
    ]

    def extract_ngrams(text):
        words = text.split()
        return [*words, *zip(words, words[1:])]

    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    target_counts = Counter(
        ngram for doc_id in target_ids for ngram in extract_ngrams(texts[doc_id])
    )

    def compute_log_ratio(ngram):
        smoothing = PSEUDO_COUNT / target_counts.total()
        p_target, p_raw = (
            smoothing + counts[ngram] / counts.total()
            for counts in (target_counts, raw_counts)
        )
        return math.log(p_target / p_raw)

    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(600)])
    for doc_id, row in collect_by_doc_id(
        score_quality(docs_df, labels_df, n_buckets, threshold=0.0)
    ).items():
        assert row["log_ratio"] == pytest.approx(
            sum(map(compute_log_ratio, extract_ngrams(texts[doc_id]))) / 23, abs=1e-3
        )
        assert row["kept"] == (row["log_ratio"] >= 0 and not row["base_failed"])


def test_error_rate_is_low_on_held_out_labels(spark, sample_dir, tmp_path):
    docs = table_rows(sample_dir, "documents")
    labels = table_rows(sample_dir, "labels")
    actual = collect_by_doc_id(
        queries.quality_verdicts(spark, write_corpus(tmp_path, docs, labels[::2]))
    )
    assert all(
        compute_base_counts(doc["text"]).items() <= actual[doc["doc_id"]].items()
        for doc in docs
    )
    baseline_errors, model_errors = (
        sum(
            predict(actual[label["doc_id"]]) != label["quality"]
            for label in labels[1::2]
        )
        for predict in (lambda row: not row["base_failed"], lambda row: row["kept"])
    )
    assert model_errors <= min(baseline_errors / 2, 0.03 * len(labels[1::2]))
