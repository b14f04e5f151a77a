"""Tests for near-duplicate clustering, checked against brute-force pairwise edit distance."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.alignment import banded_edit_distance
from quotemill.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from quotemill.llm.order_minhash import shingle, sketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    apply_random_edits,
    make_random_text,
    split_words,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def brute_force_classes(texts):
    tokenized = [split_words((text or "").lower()) for text in texts]
    shingles = [
        [hash(tuple(w[pos : pos + 5])) for pos in range(max(1, len(w) - 4))]
        for w in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        if cluster_ids[i] == cluster_ids[j] or set(a).isdisjoint(b):
            continue
        if 5 * edit_distance(a, b) <= max(len(a), len(b)):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [low if c == high else c for c in cluster_ids]
    return cluster_ids


def sketches(*texts):
    return sketch(shingle(pa.array(texts), 5), 400, 3)


sequences = st.lists(st.integers(0, 2), max_size=25)


@given(sequences, sequences, st.integers(0, 30))
@settings(max_examples=1000, deadline=None)
def test_banded_edit_distance_matches_exact_distance_within_limit(a, b, limit):
    distance = edit_distance(a, b)
    actual = banded_edit_distance(np.array(a, int), np.array(b, int), limit)
    assert actual == (distance if distance <= limit else None)


def test_sketches_depend_on_order_and_repetition_but_not_on_other_rows():
    rng = random.Random(1)
    a = make_random_text(rng, 500)
    b = make_random_text(rng, 500)
    original, swapped, doubled = sketches(f"{a} {b}", f"{b} {a}", f"{a} {b} {a} {b}")
    assert (sketches("", b, f"{a}\n{b}".upper())[2] == original).all()
    # A match needs all three sampled shingles in the same half (swapped) or the first copy (doubled).
    assert (original == swapped).mean() == pytest.approx(1 / 4, abs=0.08)
    assert (original == doubled).mean() == pytest.approx(1 / 8, abs=0.06)


@pytest.mark.parametrize("tile_shingles", [200_000, 400])
def test_clusters_match_brute_force(spark, tile_shingles):
    rng = random.Random(2)
    base_text = make_random_text(rng, 80)
    held_out_text = make_random_text(rng, 80)
    prefix = make_random_text(rng, 60)
    shared_prefix_texts = [f"{prefix} {make_random_text(rng, 22)}" for _ in range(14)]
    edit_chain = [make_random_text(rng, 80)]
    for _ in range(8):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *["ONE", "one two", "one  two"],
        *[base_text] * 20,
        *(apply_random_edits(rng, base_text, rng.randint(1, 7)) for _ in range(20)),
        *(apply_random_edits(rng, held_out_text, rng.randint(2, 4)) for _ in range(20)),
        *shared_prefix_texts,
        *(apply_random_edits(rng, text, 2) for text in shared_prefix_texts[:3]),
        *edit_chain,
    ]
    rng.shuffle(texts)
    actual = collect_by_doc_id(
        cluster_near_duplicates(
            make_docs_df(spark, texts), NearDedupConfig(tile_shingles=tile_shingles)
        )
    )
    assert [
        actual[doc_id]["class_id"] for doc_id in range(len(texts))
    ] == brute_force_classes(texts)


def test_keeps_one_row_per_cluster_and_compares_long_texts_in_full(spark):
    rng = random.Random(3)
    prefix, suffix, other_suffix = (make_random_text(rng, 40_000) for _ in range(3))
    rows = [
        (4, f"{prefix} {suffix}"),
        (2, apply_random_edits(rng, f"{prefix} {suffix}", 300)),
        (3, f"{prefix} {other_suffix}"),
    ]
    docs = make_docs_df(spark, [*rows, (5, "again"), (5, "again"), (None, "no id")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(collect_by_doc_id(deduplicated)) == [2, 3, 5]
