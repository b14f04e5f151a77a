"""Executor-side SentencePiece wrapper: batch encoding, decoding and chunk-boundary lattices."""

from array import array
from contextlib import suppress
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from quotemill.llm import buffers

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# A boundary state identifies the piece that covers a chunk's first character, as
# (characters before the boundary, characters after it).
State = tuple[int, int]

_MAX_CACHED_WORDS = 2**18
_MAX_CACHED_WORD_BYTES = 32
_BLOCK_BYTES = 2**21
# Protocol buffers merge on concatenation. This one sets normalizer_spec.add_dummy_prefix to false.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
_ROUND_TRIP_TEST_TEXT = "  Ａ ﬁ\t\n\U0010ffff a "


class PieceModel:
    """A lossless SentencePiece model with byte fallback that only normalises by adding a leading space.

    Except for ``encode`` and ``decode``, methods expect text preprocessed by :func:`normalise`.
    """

    def __init__(self, serialised: bytes):
        self._decoder = sentencepiece.SentencePieceProcessor(model_proto=serialised)
        self._encoder = sentencepiece.SentencePieceProcessor(
            model_proto=serialised + _NO_DUMMY_PREFIX_PROTO
        )
        model = self._decoder
        ids = list(range(len(self._decoder)))
        pieces = [piece.replace(SPACE_MARKER, " ") for piece in model.id_to_piece(ids)]
        self._is_byte = np.array(model.is_byte(ids))
        self._is_special = np.array(model.is_control(ids)) | np.array(
            model.is_unknown(ids)
        )
        self._scores = np.array(model.get_score(ids))
        regular_ids = np.flatnonzero(~self._is_byte & ~self._is_special).tolist()
        self._ids = {pieces[i]: i for i in regular_ids}
        piece_bytes = (
            bytes.fromhex(piece[3:5]) if is_byte else piece.encode()
            for piece, is_byte in zip(pieces, self._is_byte)
        )
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._cache: dict[bytes, bytes] = {}
        self.max_piece_length = max(map(len, self._ids))

        round_trip_ids = model.encode(_ROUND_TRIP_TEST_TEXT)
        if (
            model.decode(round_trip_ids) != _ROUND_TRIP_TEST_TEXT
            or round_trip_ids != self._encoder.encode(" " + _ROUND_TRIP_TEST_TEXT)
            or any(" " in piece.lstrip(" ") for piece in self._ids)
        ):
            raise ValueError(
                "the model must be lossless, and its pieces must not span words"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids, matching SentencePiece. A null text yields an empty list."""
        return self.encode_normalised(normalise(texts))

    def encode_normalised(self, texts: pa.Array) -> pa.Array:
        """Encode normalised texts. Pieces never span words, so each distinct word is encoded once."""
        parts = [
            self._encode_block(texts[block])
            for block in buffers.iter_block_slices(texts, _BLOCK_BYTES)
        ]
        return pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, matching SentencePiece. Nulls are preserved."""
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        block_starts = buffers.find_change_points(
            buffers.sizes_to_offsets(lengths)[:-1] // buffers.BLOCK_BYTES
        )
        parts = [
            self._decode_block(id_lists[a:b])
            for a, b in pairwise([*block_starts, len(id_lists)])
        ]
        return pa.chunked_array(parts, pa.string()).combine_chunks()

    def states(self, text: str, boundary: int) -> list[State]:
        """Return a state for each piece that could cover ``text[boundary]``.

        The start and end of the text each have a single empty state.
        """
        if boundary in (0, len(text)):
            return [(0, 0)]
        return [
            (before, after)
            for before in range(min(self.max_piece_length - 1, boundary) + 1)
            for after in range(
                1, min(self.max_piece_length - before, len(text) - boundary) + 1
            )
            if before + after == 1
            or text[boundary - before : boundary + after] in self._ids
        ]

    def transfer_matrix(self, text: str, start: int, end: int) -> np.ndarray:
        """Return path scores from each state at ``start`` to each at ``end``, or -inf if unreachable.

        Any contiguous slice of an encoding is itself the encoding of its text. Two states are
        therefore connected if and only if encoding from the entry piece's first character to the
        exit piece's last reproduces both pieces. The score excludes the exit piece, which belongs
        to the next chunk.

        All paths converge at word boundaries. If the chunk contains any, only the text before the
        first and after the last is encoded per state, and the middle is encoded once.
        """
        entry_spans = [
            (start - before, start + after)
            for before, after in self.states(text, start)
        ]
        exit_spans = [
            (end - before, end + after) for before, after in self.states(text, end)
        ]
        inner_start = max(b for _, b in entry_spans)
        inner_end = min(a for a, _ in exit_spans)
        cached_path = lru_cache(maxsize=None)(lambda a, b: self._path(text[a:b]))

        def score_path(entry: tuple[int, int], exit_: tuple[int, int]) -> float:
            head_ids, tail_ids, total_score = cached_path(entry[0], exit_[1])
            entry_ids, exit_ids = (
                self._piece_ids(text[a:b]) for a, b in (entry, exit_)
            )
            boundary_ids = (
                head_ids[: len(entry_ids)],
                tail_ids[len(tail_ids) - len(exit_ids) :],
            )
            is_connected = boundary_ids == (entry_ids, exit_ids)
            return (
                total_score - self._scores[exit_ids].sum() if is_connected else -np.inf
            )

        inner_text = text[inner_start:inner_end]
        first_split = inner_text.find(
            " ", len(inner_text) - len(inner_text.lstrip(" "))
        )
        if first_split < 0:
            return np.array(
                [
                    [score_path(entry, exit_) for exit_ in exit_spans]
                    for entry in entry_spans
                ]
            )
        a = inner_start + first_split
        b = inner_start + len(inner_text[: inner_text.rfind(" ")].rstrip(" "))
        middle_score = self._scores[
            self.encode_normalised(pa.array([text[a:b]])).values
        ].sum()
        prefix_scores = [score_path(entry, (a, a)) for entry in entry_spans]
        return (
            np.add.outer(
                prefix_scores, [score_path((b, b), exit_) for exit_ in exit_spans]
            )
            + middle_score
        )

    def _path(self, text: str) -> tuple[list[int], list[int], float]:
        """Return the encoding's first and last four ids (enough for one character) and its score."""
        ids = self._encoder.encode(text)
        return ids[:4], ids[-4:], self._scores[ids].sum()

    def _piece_ids(self, piece: str) -> list[int]:
        """Return the piece's id, or the byte-fallback ids of an out-of-vocabulary character."""
        return [self._ids[piece]] if piece in self._ids else self._encoder.encode(piece)

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = buffers.flatten_bytes(texts)
        is_word_boundary = np.zeros(len(data) + 1, bool)
        is_word_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_word_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_boundary)
        words = buffers.to_binary_array(data, word_offsets).dictionary_encode()
        encoded = pa.array(
            self._encode_words(words.dictionary.to_pylist()), pa.large_binary()
        )
        ids, id_byte_offsets = buffers.flatten_bytes(encoded.take(words.indices))
        list_offsets = id_byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(list_offsets, ids.view(np.int32))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each word as packed 32-bit ids. Short words are cached, without eviction."""
        packed_ids = list(map(self._cache.get, words))
        cache_misses = [idx for idx, ids in enumerate(packed_ids) if ids is None]
        encoded = self._encoder.encode(
            [words[idx].decode() for idx in cache_misses], num_threads=1
        )
        for idx, ids in zip(cache_misses, encoded):
            packed_ids[idx] = array("i", ids).tobytes()
            if (
                len(self._cache) < _MAX_CACHED_WORDS
                and len(words[idx]) <= _MAX_CACHED_WORD_BYTES
            ):
                self._cache[words[idx]] = packed_ids[idx]
        return packed_ids

    def _decode_block(self, id_lists: pa.Array) -> pa.Array:
        """Concatenate piece bytes, falling back to SentencePiece for ids the encoder cannot produce."""
        ids = id_lists.flatten()
        list_offsets = buffers.sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        first_ids = ids.take(list_offsets[:-1][np.diff(list_offsets) > 0])
        has_nulls = id_lists.null_count or ids.null_count
        if not (
            has_nulls or self._is_special[ids].any() or self._is_byte[first_ids].any()
        ):
            data, piece_offsets = buffers.flatten_bytes(self._spellings.take(ids))
            with suppress(pa.ArrowInvalid):
                texts = buffers.to_binary_array(data, piece_offsets[list_offsets]).cast(
                    pa.string()
                )
                without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
                return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)
        return pa.array(map(self._decode_one, id_lists.to_pylist()), pa.string())

    def _decode_one(self, ids: list[int | None] | None) -> str | None:
        return (
            None
            if ids is None
            else self._decoder.decode([i for i in ids if i is not None])
        )


def normalise(texts: pa.Array) -> pa.Array:
    """Replace space markers with spaces and prepend a space to non-empty texts. Nulls become empty."""
    cleaned = pc.replace_substring(
        texts.cast(pa.string()).fill_null(""), SPACE_MARKER, " "
    )
    return pc.if_else(
        pc.equal(cleaned, ""), cleaned, pc.binary_join_element_wise(" ", cleaned, "")
    )


@lru_cache(maxsize=2)
def load(serialised: bytes) -> PieceModel:
    """Load a model from its serialised bytes, caching it per process."""
    return PieceModel(serialised)
