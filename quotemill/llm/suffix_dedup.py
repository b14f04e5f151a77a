"""Exact substring deduplication using suffix arrays and longest-previous-factor arrays.

The longest previous factor (LPF) of a position is the longest substring starting there that also
starts earlier. In suffix order, its source is the previous or the next suffix with a smaller
position (Crochemore and Ilie, 2008). Suffixes with a common prefix of ``min_length`` bytes share a
minimiser, so the corpus suffix array is built in independent parts, a few buckets at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm import buffers, minimisers
from quotemill.llm.minimisers import (
    FIRST_COPY,
    LATER_COPY,
    MAX_BUCKET_PIECES,
    UNIQUE,
    ByteSequences,
)
from quotemill.llm.tables import select_texts_by_id

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. If ``keep_first`` is false, the
    first occurrence is also removed. Occurrences may overlap but never cross document boundaries.

    Returns one row per document: ``doc_id``, ``n_bytes`` of its UTF-8 ``text``, the maximal
    ``removed`` byte spans and the ``kept`` bytes, which may begin or end inside a character.
    Null text is treated as empty. Rows with a null id are dropped, duplicate ids are resolved by
    keeping the maximum text, and other columns are ignored.
    """
    texts = select_texts_by_id(docs, col("text").cast("binary"))
    stride = max(1, (min_length - ByteSequences.min_seed + 1) // 2)
    config = minimisers.WindowSearchConfig(
        ByteSequences, min_length, stride, _classify_suffixes, max_bucket_pieces
    )
    spans = minimisers.find_repeated_spans(texts, config)
    if keep_first:
        spans = spans.where(col("verdict") == LATER_COPY)
    return minimisers.with_spans(texts, spans).mapInArrow(
        _remove_duplicate_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the LPF array, capped at ``max_length``, for the suffixes of ``data`` at ``starts``.

    Also returns each factor's source as an index into ``starts``, which is undefined where the
    length is 0. ``starts`` must be ascending, and every suffix at least ``max_length`` bytes long.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words64 = np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()
    keys = buffers.build_window_keys(
        words64.byteswap() >> 8 * max(0, 8 - max_length), 8, max_length
    )[starts]
    suffix_array = np.argsort(keys)
    lcp = _compute_lcp_array(
        words64, starts[suffix_array], keys[suffix_array], max_length
    )

    prev_smaller, prev_lcp = _find_previous_smaller(suffix_array, lcp)
    next_smaller, next_lcp = (
        x[::-1] for x in _find_previous_smaller(suffix_array[::-1], lcp[::-1])
    )
    lengths, sources = np.empty((2, len(starts)), np.int64)
    lengths[suffix_array] = np.maximum(prev_lcp, next_lcp)
    sources[suffix_array] = np.where(prev_lcp >= next_lcp, prev_smaller, next_smaller)
    return lengths, sources


def _compute_lcp_array(
    words64: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, max_length: int
) -> np.ndarray:
    """Compute the longest common prefix (LCP) of adjacent sorted suffixes, eight bytes at a time."""
    lengths = np.where(keys[1:] == keys[:-1], max_length, 0)
    pending, offset = np.flatnonzero(lengths == 0), 0
    while len(pending):
        diff_bits = (
            words64[suffixes[pending] + offset]
            ^ words64[suffixes[pending + 1] + offset]
        )
        lengths[pending] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        pending = pending[diff_bits == 0]
        offset = offset + 8
    return lengths


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's previous smaller position and its LCP with the suffix at that position.

    Uses pointer jumping to skip larger positions while tracking the minimum LCP.
    """
    pointers = np.arange(-1, len(positions) - 1)
    lengths = np.concatenate([[0], lcp])
    active = np.flatnonzero((lengths > 0) & (positions[pointers] > positions))
    while len(active):
        skipped = pointers[active]
        lengths[active] = min_lcp = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = targets = pointers[skipped]
        active = active[(min_lcp > 0) & (positions[targets] > positions[active])]
    return positions[pointers], lengths


def _classify_suffixes(
    pieces: ByteSequences, starts: np.ndarray, min_length: int
) -> np.ndarray:
    """Label each suffix as unique, a first copy or a later copy.

    A suffix whose LPF reaches ``min_length`` is a later copy. Every first copy is the source of
    at least one such factor.
    """
    lengths, sources = longest_previous_factors(pieces.data, starts, min_length)
    is_later_copy = lengths >= min_length
    labels = np.full(len(starts), UNIQUE, np.int8)
    labels[sources[is_later_copy]] = FIRST_COPY
    labels[is_later_copy] = LATER_COPY
    return labels


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in buffers.iter_block_slices(batch["text"], 16 * buffers.BLOCK_BYTES):
            rows = batch[block]
            texts, kept_bytes, removed_spans = zip(
                *minimisers.remove_spans(rows["text"], rows["spans"])
            )
            yield pa.record_batch(
                [rows["doc_id"], list(map(len, texts)), removed_spans, kept_bytes],
                _RESULT_SCHEMA,
            )
