"""Tests for data mixing with soft domain assignments."""

import logging
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_random_text,
    make_vocabulary,
    split_words,
)


def fitted(spark, token_counts, posteriors, weights, **bounds):
    memberships = pa.table(
        {
            "doc_id": range(len(token_counts)),
            "n_tokens": token_counts,
            "posterior": list(posteriors),
        }
    )
    rates = mixing.fit_sampling_rates(
        spark.createDataFrame(memberships), weights, **bounds
    )
    return np.array([row.rate for row in sorted(rates.collect())])


def test_rates_meet_targets_with_active_bounds(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([1.0, 0.5, 0.2], 400)
    rates = fitted(spark, token_counts, posteriors, [1, 1, 1])
    assert (rates.min(), rates.max()) == (0, 4)
    assert rates * token_counts @ posteriors / token_counts.sum() == pytest.approx(
        [1 / 3] * 3, abs=1.1e-4
    )


def test_infeasible_target_is_approximated_with_warning(spark, caplog):
    with caplog.at_level(logging.WARNING, "quotemill"):
        rates = fitted(spark, [90, 10], np.eye(2), [1, 1], max_rate=2)
    assert rates == pytest.approx([50 / 90, 2]) and "instead of" in caplog.text


def test_resamples_unlabelled_mixed_domain_and_edge_case_documents(spark):
    rng = random.Random(2)
    vocabularies = {
        "x": make_vocabulary("abcdef", 200),
        "y": make_vocabulary("uvwxyz", 200),
    }
    domains = ["x", "x", "x", "y"] * 100
    rows = [
        (doc_id, make_random_text(rng, 60, vocabularies[domain]))
        for doc_id, domain in enumerate(domains)
    ]
    rows += [
        (
            500,
            make_random_text(rng, 4, vocabularies["x"])
            + " "
            + make_random_text(rng, 4, vocabularies["y"]),
        ),
        rows[-1],
        (None, None),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 600)
    labelled = spark.createDataFrame(
        [*enumerate(domains[:200]), (0, None), (600, "x")], "doc_id long, domain string"
    )
    docs = make_docs_df(spark, rows)
    resampled = mixing.resample_to_targets(
        docs, labelled, {"x": 1, "y": 1, "unseen": 5}, token_budget=1.6
    )
    copies = resampled.collect()
    by_doc = {row.doc_id: row for row in copies}
    n_copies = Counter(row.doc_id for row in copies)

    assert resampled.columns == [*docs.columns, "n_tokens", "posterior", "copy_no"]
    assert all(
        by_doc[doc_id].posterior[domains[doc_id]] > 0.9 for doc_id in range(200, 400)
    )
    assert 0.2 < by_doc[500].posterior["x"] < 0.9
    assert by_doc[None].rate == by_doc[601].rate == 1.6
    assert all(abs(n_copies[doc_id] - by_doc[doc_id].rate) < 1 for doc_id in range(399))
    assert by_doc[399].n_tokens == 120 and n_copies[399] % 2 == 0


def test_language_mix_matches_target_weights_on_ground_truth_labels(spark, sample_dir):
    token_counts = Counter()
    for row in queries.language_mix(spark, sample_dir).collect():
        token_counts[row.lang] += len(split_words(row.text))
    shares = {
        lang: count / token_counts.total() for lang, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.TARGET_WEIGHTS, abs=0.03)
