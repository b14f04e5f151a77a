"""Helpers for processing Arrow strings as flat NumPy arrays, in bounded blocks within a task."""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**17
LOW_32_BITS_MASK = np.uint64(2**32 - 1)

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_BASE, _FIRST_MIXER, _SECOND_MIXER = map(np.uint64, _HASH_MULTIPLIERS)
_SPANS_PER_BLOCK = 2**16


class Runs(NamedTuple):
    """Contiguous spans of a flat array. Text ``i`` has the spans ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_change_points(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each covering at most ``size`` bytes plus one more text."""
    block_starts = find_change_points(
        sizes_to_offsets(byte_lengths(texts) + 1)[:-1] // size
    )
    return (
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(texts)])
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key_col`` to about ``BLOCK_BYTES`` each, never splitting a group."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = find_change_points(rows[key_col].to_numpy())
        offsets = sizes_to_offsets(byte_lengths(rows[payload_col]) + 1)
        block_starts = group_starts[
            find_change_points(offsets[group_starts] // BLOCK_BYTES)
        ].tolist()
        yield from (rows[start:end] for start, end in pairwise(block_starts))
        pending = rows[block_starts[-1] :]
    if pending is not None:
        yield pending


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every byte except ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Runs:
    """Find the maximal runs of true values in ``mask``, splitting them at text boundaries."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_start[boundaries], is_end[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return Runs(starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects each output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


@lru_cache(maxsize=4)
def _compute_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the base raised to the powers 1, 2, 3, ... and 0, -1, -2, ..., modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return (
        np.cumprod(np.full(count, _BASE)),
        np.cumprod(np.full(count, inverse)) * _BASE,
    )


class RollingHash:
    """Polynomial rolling hash of unsigned ``symbols``. Prefix sums hash any span in O(1) time."""

    def __init__(self, symbols: np.ndarray):
        powers, self._inverses = _compute_base_powers(
            max(4 * BLOCK_BYTES, len(symbols) + 1)
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw_hashes = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix(raw_hashes + (ends - starts).astype(np.uint64))

    def sliding(self, width: int) -> np.ndarray:
        """Hash every window of ``width`` symbols. Cheaper, but only the high bits are well mixed."""
        window_sums = self._sums[width:] - self._sums[:-width]
        return window_sums * self._inverses[: len(window_sums)]


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans of ``symbols`` sorted by start. ``ends`` may have several rows of alternatives."""
    hashes = np.empty(ends.shape, np.uint64)
    for block_start in range(0, len(starts), _SPANS_PER_BLOCK):
        block = np.s_[..., block_start : block_start + _SPANS_PER_BLOCK]
        hasher = RollingHash(symbols[starts[block_start] : ends[block].max()])
        hashes[block] = hasher.of(
            starts[block] - starts[block_start], ends[block] - starts[block_start]
        )
    return hashes


def cumulative_count(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of earlier elements equal to it."""
    order = np.argsort(values, kind="stable")
    group_starts = find_change_points(values[order])
    counts = np.empty(len(values), np.int64)
    counts[order] = concat_ranges(
        np.zeros_like(group_starts), np.diff(group_starts, append=len(values))
    )
    return counts


def build_window_keys(
    keys: np.ndarray, key_width: int, target_width: int
) -> np.ndarray:
    """Extend each position's sort key from ``key_width`` symbols to ``target_width`` symbols.

    Uses prefix doubling, packing as many ranks as fit into each 64-bit key. Keys compare exactly
    as their windows do. Positions too close to the end for a full window are dropped.
    """
    while key_width < target_width:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        ranks = np.zeros(len(keys), np.uint64)
        ranks[order[1:]] = np.cumsum(
            sorted_keys[1:] != sorted_keys[:-1], dtype=np.uint64
        )
        rank_bits = max(1, int(ranks[order[-1]]).bit_length())
        extra_width = min(target_width, key_width * (64 // rank_bits)) - key_width
        keys = ranks[: len(ranks) - extra_width].copy()
        for offset in [*range(key_width, extra_width, key_width), extra_width]:
            keys <<= rank_bits
            keys |= ranks[offset : offset + len(keys)]
        key_width += extra_width
    return keys
