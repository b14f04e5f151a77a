"""Find all repeated windows in a corpus by shuffling equal windows into size-bounded buckets.

Each window is keyed by an *anchor*, a substring selected only by the window's content, so equal
windows have equal anchors. Consecutive windows with the same anchor form a *piece* (a super-k-mer).
The anchor is the minimiser, or for long anchors the mod-minimiser of Groot Koerkamp and Pibiri
(2024).

1. Count anchors without shuffling their text. A piece whose anchor occurs once has no duplicates.
2. Shuffle each remaining piece as one string to its anchor's bucket and compare the windows
   exactly. Hashes are only used for partitioning, so collisions affect runtime but not results.
3. Salt skewed anchors across several buckets. Windows with an earlier copy in their bucket are
   resolved. The rest are reprocessed with longer anchors, up to the full window.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quotemill.llm import buffers
from quotemill.llm.dataflow import stage, with_group_aggregates

UNIQUE, FIRST_COPY, LATER_COPY = range(3)
MAX_BUCKET_PIECES = 4096

_MAX_PIECE_WINDOWS = 512
_PIECES_SCHEMA = (
    "doc_id bigint, base bigint, offset int, length int, anchor bigint, n_places int"
)
_PACKED_SCHEMA = (
    "doc_id bigint, start bigint, anchor bigint, n_buckets bigint, text binary"
)
_VERDICTS_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, verdict tinyint, text binary"
)


class ByteSequences:
    """Texts as byte sequences. The units of text ``i`` have indices ``first[i]:first[i + 1]``."""

    min_seed = 8

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = buffers.flatten_bytes(texts)
        self.first = self.bounds

    def symbols(self) -> np.ndarray:
        """Return one value per unit, such that equal units have equal values."""
        return self.data

    def byte_range(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets in ``data`` of the units ``low:high``."""
        return low, high


class WordSequences(ByteSequences):
    """Texts as word sequences, split on ASCII whitespace."""

    min_seed = 2

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.in_word = buffers.is_word_byte(self.data)
        self.starts, self.ends, self.first = buffers.find_runs(
            self.in_word, self.bounds
        )

    def symbols(self) -> np.ndarray:
        return buffers.hash_spans(self.data, self.starts, self.ends)

    def byte_range(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[low], self.ends[high - 1]


@dataclass(frozen=True)
class WindowSearchConfig:
    """Configuration for finding repeated windows of ``width`` ``units``.

    ``stride`` is the number of possible anchor positions in a window. ``judge`` takes the pieces in
    corpus order, their windows' start indices and the width, and returns a verdict per window.
    """

    units: type[ByteSequences]
    width: int
    stride: int
    judge: Callable[[ByteSequences, np.ndarray, int], np.ndarray]
    max_bucket_pieces: int = MAX_BUCKET_PIECES

    def __post_init__(self):
        if not 1 <= self.stride <= self.width or self.max_bucket_pieces < 2:
            raise ValueError(
                "need 1 <= stride <= width and buckets of at least two pieces"
            )


def find_repeated_spans(texts: DataFrame, search: WindowSearchConfig) -> DataFrame:
    """Return the byte spans of repeated windows as ``doc_id``, ``start``, ``end`` and ``verdict``.

    ``texts`` must have a unique ``doc_id`` and a binary ``text``. Corpus order is by id, then
    position. The verdict is ``FIRST_COPY`` or ``LATER_COPY``. Spans may overlap, and a window with a
    skewed anchor may be reported with both verdicts, in which case ``LATER_COPY`` takes precedence.
    """
    unresolved = texts.select("doc_id", lit(0).cast("bigint").alias("base"), "text")
    span_dfs = []
    while True:
        verdicts = stage(
            _classify_buckets(_find_candidate_pieces(unresolved, search), search),
            "verdicts",
        )
        span_dfs.append(verdicts.filter(col("verdict") != UNIQUE).drop("text"))
        unresolved = verdicts.filter("text IS NOT NULL").selectExpr(
            "doc_id", "start AS base", "text"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, span_dfs)
        search = replace(search, stride=max(1, search.stride // 4))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``spans`` column of each document's sorted (start, end) pairs, or null if it has none."""
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    return texts.join(spans.groupBy("doc_id").agg(sorted_spans), "doc_id", "left")


def remove_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[tuple[bytes, bytes, list[tuple]]]:
    """Yield (original text, text with spans removed, merged spans) per :func:`with_spans` row."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    offsets = buffers.sizes_to_offsets(
        spans.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    for text, low, high in zip(texts, offsets, offsets[1:]):
        text = text.as_py() or b""
        if low == high:
            yield text, text, []
            continue
        cut_starts, max_ends = starts[low:high], np.maximum.accumulate(ends[low:high])
        is_gap = cut_starts[1:] > max_ends[:-1]
        cut_starts, cut_ends = (
            cut_starts[np.r_[True, is_gap]].tolist(),
            max_ends[np.r_[is_gap, True]].tolist(),
        )
        cleaned_text = b"".join(
            text[a:b] for a, b in zip([0, *cut_ends], [*cut_starts, len(text)])
        )
        yield text, cleaned_text, list(zip(cut_starts, cut_ends))


def _find_candidate_pieces(texts: DataFrame, search: WindowSearchConfig) -> DataFrame:
    """Return the pieces whose anchor occurs more than once, along with their text."""
    pieces = stage(
        texts.mapInArrow(partial(_split_into_pieces, search=search), _PIECES_SCHEMA),
        "pieces",
    )
    anchor_count = F.sum("n_places").alias("n_sharing")
    candidates = with_group_aggregates(
        pieces,
        "anchor",
        [anchor_count],
        ["doc_id", "base", "offset"],
        having="n_sharing > 1",
    )
    n_buckets = ceil(col("n_sharing") / search.max_bucket_pieces)
    piece_list = collect_list(struct("offset", "length", "anchor", n_buckets)).alias(
        "wanted"
    )
    pieces_by_text = stage(
        candidates.groupBy("doc_id", "base").agg(piece_list), "wanted-pieces"
    )
    return texts.join(pieces_by_text, ["doc_id", "base"]).mapInArrow(
        _pack_pieces, _PACKED_SCHEMA
    )


def _classify_buckets(pieces: DataFrame, search: WindowSearchConfig) -> DataFrame:
    """Return runs of windows with the same verdict. Only unresolved runs include their text."""
    bucket = xxhash64("anchor", pmod(xxhash64("doc_id", "start"), col("n_buckets")))
    is_skewed = (col("n_buckets") > 1).alias("is_crowded")
    bucketed = pieces.select(
        bucket.alias("bucket"), "doc_id", "start", is_skewed, "text"
    )
    partitioned = bucketed.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        partial(_classify_pieces, search=search), _VERDICTS_SCHEMA
    )


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], search: WindowSearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in buffers.iter_block_slices(batch["text"]):
            rows = batch[block]
            units = search.units(rows["text"])
            for row_indices, low, high, anchors, n_positions in _find_anchor_runs(
                units, search
            ):
                starts, ends = units.byte_range(low, high + search.width - 1)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(row_indices),
                        "base": rows["base"].take(row_indices),
                        "offset": (starts - units.bounds[row_indices]).astype(np.int32),
                        "length": (ends - starts).astype(np.int32),
                        "anchor": anchors.view(np.int64),
                        "n_places": n_positions.astype(np.int32),
                    }
                )


def _find_anchor_runs(
    units: ByteSequences, search: WindowSearchConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs ``low:high`` of windows that share an anchor.

    Each item holds arrays of text index, low, high, anchor hash and the number of anchor positions
    in the run. An anchor has several positions in a run when the text is periodic.
    """
    symbols = units.symbols()
    width = search.width
    stride = search.stride
    n_seeds = stride * max(1, (width - units.min_seed + 1) // stride)
    chunk_size = 2 * buffers.BLOCK_BYTES
    for base in range(0, len(symbols) - width + 1, chunk_size):
        hashes = buffers.RollingHash(symbols[base : base + chunk_size + width - 1])
        positions = _sliding_argmin(hashes.sliding(width - n_seeds + 1), n_seeds)
        positions -= (positions - np.arange(len(positions))) // stride * stride

        text_bounds = np.concatenate([units.first, units.first - width + 1]) - base
        bounds = (
            np.union1d(
                buffers.find_change_points(positions),
                text_bounds.clip(0, len(positions)),
            )
            + base
        )
        row_indices = np.searchsorted(units.first, bounds[:-1], "right") - 1
        in_bounds = bounds[:-1] + width <= units.first[row_indices + 1]
        low = bounds[:-1][in_bounds]
        high = bounds[1:][in_bounds]
        row_indices = row_indices[in_bounds]

        anchors = hashes.of(
            positions[low - base], positions[low - base] + width - stride + 1
        )
        run_starts = buffers.find_change_points(
            anchors, row_indices, low // _MAX_PIECE_WINDOWS
        )
        n_positions = np.diff(run_starts, append=len(low))
        yield row_indices[run_starts], low[run_starts], high[
            run_starts + n_positions - 1
        ], anchors[run_starts], n_positions


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``window_size`` hashes."""
    minima = (hashes & ~buffers.LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        shift = min(covered, window_size - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered += shift
    return (minima & buffers.LOW_32_BITS_MASK).view(np.int64)


def _pack_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in buffers.iter_block_slices(batch["text"], 8 * buffers.BLOCK_BYTES):
            rows = batch[block]
            row_indices = np.repeat(
                np.arange(len(rows)), rows["wanted"].value_lengths()
            )
            offsets, lengths, anchors, n_buckets = rows["wanted"].flatten().flatten()
            data, bounds = buffers.flatten_bytes(rows["text"])
            data, starts = data.tobytes(), bounds[row_indices] + offsets.to_numpy()
            spans = zip(starts.tolist(), (starts + lengths.to_numpy()).tolist())
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_indices),
                    "start": rows["base"].to_numpy()[row_indices] + offsets.to_numpy(),
                    "anchor": anchors,
                    "n_buckets": n_buckets,
                    "text": pa.array(
                        [data[start:end] for start, end in spans], pa.binary()
                    ),
                }
            )


def _classify_pieces(
    batches: Iterable[pa.RecordBatch], search: WindowSearchConfig
) -> Iterator[pa.RecordBatch]:
    for block in buffers.rebatch_by_group(batches, "bucket", "text"):
        pieces = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        text_codes = pieces["text"].dictionary_encode().indices.to_numpy()
        # Copies of a piece after the second get the same verdict as the second and affect no others.
        is_redundant = buffers.cumulative_count(text_codes) >= 2
        classified = _classify_windows(pieces.filter(~is_redundant), search)
        yield pa.concat_batches(
            [classified, _mark_as_duplicates(pieces.filter(is_redundant))]
        )


def _classify_windows(
    pieces: pa.RecordBatch, search: WindowSearchConfig
) -> pa.RecordBatch:
    units = search.units(pieces["text"])
    n_windows = np.diff(units.first) - search.width + 1
    windows = buffers.concat_ranges(units.first[:-1], n_windows)
    verdicts = search.judge(units, windows, search.width)

    row_indices = np.repeat(np.arange(len(pieces)), n_windows)
    run_starts = buffers.find_change_points(row_indices, verdicts)
    run_ends = np.append(run_starts[1:], len(windows)) - 1
    starts, ends = units.byte_range(
        windows[run_starts], windows[run_ends] + search.width
    )
    row_indices = row_indices[run_starts]
    verdicts = verdicts[run_starts]
    shifts = (pieces["start"].to_numpy() - units.bounds[:-1])[row_indices]
    is_unresolved = np.asarray(pieces["is_crowded"])[row_indices] & (
        verdicts != LATER_COPY
    )
    texts = [None] * len(run_starts)
    for run in np.flatnonzero(is_unresolved).tolist():
        texts[run] = units.data[starts[run] : ends[run]].tobytes()
    doc_ids = pieces["doc_id"].take(row_indices)
    runs = _build_verdict_batch(
        doc_ids, starts + shifts, ends + shifts, verdicts, texts
    )
    return runs.filter(is_unresolved | (verdicts != UNIQUE))


def _mark_as_duplicates(pieces: pa.RecordBatch) -> pa.RecordBatch:
    starts = pieces["start"].to_numpy()
    count = len(pieces)
    ends = starts + buffers.byte_lengths(pieces["text"])
    return _build_verdict_batch(
        pieces["doc_id"], starts, ends, np.full(count, LATER_COPY), [None] * count
    )


def _build_verdict_batch(
    doc_ids: pa.Array,
    starts: np.ndarray,
    ends: np.ndarray,
    verdicts: np.ndarray,
    texts: list,
) -> pa.RecordBatch:
    columns = [
        doc_ids,
        starts,
        ends,
        verdicts.astype(np.int8),
        pa.array(texts, pa.binary()),
    ]
    return pa.record_batch(columns, names=["doc_id", "start", "end", "verdict", "text"])
