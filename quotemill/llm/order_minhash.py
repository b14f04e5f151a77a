"""Order MinHash sketches of word shingles (Marçais et al., 2019).

Each shingle is labelled with its occurrence index within the text. A sketch selects the few
labelled shingles with the smallest hashes and lists them in text order. Two sketches collide only
if both texts contain those shingles with the same occurrence indices and in the same order, so the
collision probability reflects edit similarity rather than just the overlap of the shingle sets.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm import buffers


class Shingles(NamedTuple):
    """Shingle hashes in text order. The hashes of text ``i`` are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def shingle(texts: pa.Array, width: int) -> Shingles:
    """Hash each run of ``width`` lower-cased words. A shorter or empty text yields one shingle."""
    data, offsets = buffers.flatten_bytes(pc.utf8_lower(texts))
    words = buffers.find_runs(buffers.is_word_byte(data), offsets)
    counts = np.maximum(np.diff(words.first) - width + 1, 1)
    starts = buffers.concat_ranges(words.first[:-1], counts)
    ends = np.minimum(starts + width, np.repeat(words.first[1:], counts))
    word_hashes = buffers.hash_spans(data, words.starts, words.ends)
    return Shingles(
        buffers.hash_spans(word_hashes, starts, ends), buffers.sizes_to_offsets(counts)
    )


def sketch(shingles: Shingles, n_sketches: int, sketch_size: int) -> np.ndarray:
    """Return ``n_sketches`` hashes per text, each of ``sketch_size`` min-hash shingles in text order."""
    starts = shingles.first[:-1]
    counts = np.diff(shingles.first)
    text_indices = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    occurrences = buffers.cumulative_count(shingles.hashes + text_indices).view(
        np.uint64
    )
    labelled_hashes = buffers.mix(shingles.hashes + occurrences)
    positions = np.arange(len(labelled_hashes), dtype=np.uint64)

    multipliers = buffers.mix(
        np.arange(1, n_sketches + 1, dtype=np.uint64)
    ) | np.uint64(1)
    selected_positions = np.empty((sketch_size, n_sketches, len(counts)), np.int64)
    for sketch_idx, multiplier in enumerate(multipliers):
        sort_keys = (
            labelled_hashes * multiplier
        ) >> 1 & ~buffers.LOW_32_BITS_MASK | positions
        for min_positions in selected_positions[:, sketch_idx]:
            min_positions[:] = (
                np.minimum.reduceat(sort_keys, starts) & buffers.LOW_32_BITS_MASK
            )
            # Set the top bit so selected shingles sort last; only very short texts reselect them.
            sort_keys[min_positions] |= np.uint64(1 << 63)

    sketches = multipliers[:, None]
    for min_positions in np.sort(selected_positions, axis=0):
        sketches = buffers.mix(sketches + shingles.hashes[min_positions])
    return sketches.view(np.int64).T
