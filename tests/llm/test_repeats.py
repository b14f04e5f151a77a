"""Test suffix-array and super-k-mer substring deduplication against a brute-force reference."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.substring_dedup import remove_repeated_windows
from quotemill.llm.suffix_dedup import longest_previous_factors, remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    apply_random_edits,
    make_random_text,
    split_words,
)
from tests.support import table_rows


def get_duplicate_window_masks(sequences, width, keep_first):
    """Return a mask per sequence, in corpus order, marking items covered by a duplicate window."""
    windows = [
        [s[start : start + width] for start in range(len(s) - width + 1)]
        for s in sequences
    ]
    counts = Counter(w for seq_windows in windows for w in seq_windows)
    seen = set()
    masks = []
    for sequence, seq_windows in zip(sequences, windows):
        masks.append(np.zeros(len(sequence), bool))
        for start, window in enumerate(seq_windows):
            if window in seen or (not keep_first and counts[window] > 1):
                masks[-1][start : start + width] = True
            seen.add(window)
    return masks


def mask_to_spans(mask):
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False])).tolist()
    return [{"start": start, "end": end} for start, end in zip(edges[::2], edges[1::2])]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    passage = make_random_text(rng, 70)
    original = make_random_text(rng, 300)
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{make_random_text(rng, rng.randrange(60))} {passage}\n{make_random_text(rng, 40)}"
            for _ in range(40)
        ),
        *[original] * 30,
        *(apply_random_edits(rng, original, 5) for _ in range(5)),
        original.replace(" ", " \t\n"),
        "ab " * 900,
        (make_random_text(rng, 45) + " ") * 3,
        # Windows must not span document boundaries.
        passage[:150],
        passage[150:300],
        make_random_text(rng, 60_000) + " " + passage,
    ]


@given(st.binary(min_size=1, max_size=90), st.integers(1, 40))
@settings(max_examples=300, deadline=None)
def test_longest_previous_factors_match_brute_force(raw, depth):
    data, depth = bytes(byte % 2 for byte in raw), min(depth, len(raw))
    starts = np.arange(len(data) - depth + 1)
    lengths, sources = longest_previous_factors(
        np.frombuffer(data, np.uint8), starts, depth
    )
    for start, length, source in zip(starts, lengths, sources):
        lcp_lengths = [
            len(commonprefix([data[start : start + depth], data[prev_start:]]))
            for prev_start in range(start)
        ]
        assert length == max(lcp_lengths, default=0)
        assert length == 0 or lcp_lengths[source] == length


@pytest.mark.parametrize("keep_first, max_bucket_pieces", [(True, 4096), (False, 12)])
def test_byte_dedup_matches_brute_force(spark, texts, keep_first, max_bucket_pieces):
    actual = collect_by_doc_id(
        remove_repeated_bytes(
            make_docs_df(spark, texts), 200, keep_first, max_bucket_pieces
        )
    )
    encoded = [(text or "").encode() for text in texts]
    for doc_id, (data, mask) in enumerate(
        zip(encoded, get_duplicate_window_masks(encoded, 200, keep_first))
    ):
        expected_bytes = np.frombuffer(data, np.uint8)[~mask].tobytes()
        assert actual[doc_id] == dict(
            doc_id=doc_id,
            n_bytes=len(data),
            removed=mask_to_spans(mask),
            kept=expected_bytes,
        )


@pytest.mark.parametrize("max_bucket_pieces", [4096, 12])
def test_word_dedup_matches_brute_force(spark, texts, max_bucket_pieces):
    actual = collect_by_doc_id(
        remove_repeated_windows(make_docs_df(spark, texts), 20, 6, max_bucket_pieces)
    )
    tokenized = [tuple(split_words(text)) for text in texts]
    for doc_id, (words, mask) in enumerate(
        zip(tokenized, get_duplicate_window_masks(tokenized, 20, keep_first=True))
    ):
        expected_text = " ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        )
        row = actual[doc_id]
        assert (row["n_words"], row["n_removed"], row["text"]) == (
            len(words),
            mask.sum(),
            expected_text,
        )


def test_byte_dedup_ignores_short_matches_and_duplicate_rows(spark):
    rng = random.Random(4)
    full_window, too_short, unique_text = (
        rng.randbytes(150).hex()[:size] for size in (200, 199, 300)
    )
    rows = [
        (9, f"<{full_window}>"),
        (2, f"[{full_window}]"),
        (3, f"<{too_short}>"),
        (4, f"[{too_short}]"),
    ]
    rows += [(5, unique_text), (5, unique_text), (5, None), (None, unique_text)]
    actual = collect_by_doc_id(remove_repeated_bytes(make_docs_df(spark, rows)))
    deduped_texts = {doc_id: row["kept"].decode() for doc_id, row in actual.items()}
    assert deduped_texts == {**dict(rows[:5]), 9: "<>"}


def test_word_dedup_does_not_count_duplicate_rows_as_repeats(spark):
    text = make_random_text(random.Random(5), 20)
    actual = collect_by_doc_id(
        remove_repeated_windows(
            make_docs_df(spark, [(7, text), (1, text), (1, text), (None, text)])
        )
    )
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == {1: text, 7: ""}


def test_byte_dedup_report_on_sample_data(spark, sample_dir):
    docs = sorted(table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"])
    encoded = [doc["text"].encode() for doc in docs]
    actual = collect_by_doc_id(queries.repeated_byte_removal(spark, sample_dir))
    for doc, data, mask in zip(
        docs, encoded, get_duplicate_window_masks(encoded, 200, keep_first=False)
    ):
        digest = hashlib.sha256(np.frombuffer(data, np.uint8)[~mask]).hexdigest()
        expected = [
            doc["doc_id"],
            len(data),
            mask.sum(),
            len(mask_to_spans(mask)),
            digest,
        ]
        assert list(actual[doc["doc_id"]].values()) == expected
