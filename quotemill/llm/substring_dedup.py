"""Deduplication of repeated word windows using super-k-mer partitioning.

As in k-mer counters (Li et al., 2013; Deorowicz et al., 2015), consecutive windows that share a
minimiser are shuffled to its bucket as one packed string, then sorted and counted per bucket.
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
    WordSequences,
)
from quotemill.llm.tables import select_texts_by_id

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.binary(),
    }
)


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 20,
    minimiser_words: int = 6,
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
) -> DataFrame:
    """Remove every word covered by a ``window_words``-word window that duplicates an earlier one.

    Words are split on ASCII whitespace and compared without normalisation. Windows are ordered by
    ``doc_id``, then by start position. The other parameters affect only performance.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` byte
    spans, and ``text`` with the remaining words joined by single spaces. Null text is treated as
    empty. Rows with a null id are dropped, duplicate ids are resolved by keeping the greatest
    text, and other columns are ignored.
    """
    texts_df = select_texts_by_id(docs, col("text").cast("binary"))
    stride = max(1, window_words - minimiser_words + 1)
    config = minimisers.WindowSearchConfig(
        WordSequences, window_words, stride, _count_windows, max_bucket_pieces
    )
    spans_df = minimisers.find_repeated_spans(texts_df, config).where(
        col("verdict") == LATER_COPY
    )
    result_df = minimisers.with_spans(texts_df, spans_df).mapInArrow(
        _remove_duplicate_spans, from_arrow_schema(_RESULT_SCHEMA)
    )
    return result_df.withColumn("text", col("text").cast("string"))


def _count_windows(pieces: WordSequences, starts: np.ndarray, width: int) -> np.ndarray:
    """Label each window as ``UNIQUE``, ``FIRST_COPY`` or ``LATER_COPY``.

    Dictionary-encodes the words, sorts the windows by those codes and counts each run of equal keys.
    """
    word_bytes = pieces.data[pieces.in_word]
    word_lengths = pieces.ends - pieces.starts
    words = buffers.to_binary_array(word_bytes, buffers.sizes_to_offsets(word_lengths))
    keys = buffers.build_window_keys(
        words.dictionary_encode().indices.to_numpy(), 1, width
    )[starts]
    order = np.argsort(keys)
    run_starts = buffers.find_change_points(keys[order])
    counts = np.diff(run_starts, append=len(order))
    labels = np.full(len(starts), LATER_COPY, np.int8)
    labels[np.minimum.reduceat(order, run_starts)] = np.where(
        counts > 1, FIRST_COPY, UNIQUE
    )
    return labels


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in buffers.iter_block_slices(batch["text"], 8 * buffers.BLOCK_BYTES):
            rows = batch[block]
            _, remaining_texts, removed_spans = zip(
                *minimisers.remove_spans(rows["text"], rows["spans"])
            )
            texts = [b" ".join(text.split()) for text in remaining_texts]
            n_words = np.diff(WordSequences(rows["text"]).first)
            n_remaining = [text.count(b" ") + bool(text) for text in texts]
            columns = [
                rows["doc_id"],
                n_words,
                n_words - n_remaining,
                removed_spans,
                texts,
            ]
            yield pa.record_batch(columns, _RESULT_SCHEMA)
