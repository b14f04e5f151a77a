"""SentencePiece encoding and decoding, with very large documents distributed across tasks.

An encoding is the best path through a lattice of pieces; in a byte-pair model, it is the only path
whose adjacent pieces would not merge. Long documents are split into chunks at arbitrary offsets.

1. Each chunk yields a transfer matrix: for every piece that could cover its first character and
   every piece that could cover the next chunk's, the score of the path between them.
2. Max-plus products are associative, so a document's matrices are combined by tree reduction, and
   a down-sweep resolves the state at every chunk boundary.
3. Each chunk is encoded independently between its two boundary states.

The token ids match those of encoding the whole document at once. A short document is a single
chunk between two known states, so it is encoded within its partition, without a shuffle.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    length,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm import piece_model
from quotemill.llm.dataflow import stage
from quotemill.llm.tables import sanitised_text
from quotemill.llm.workers import prepare_workers

DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_KEY_FIELDS = {"key": pa.binary(), "chunk_no": pa.int32()}
_CHUNKS_SCHEMA = pa.schema(
    {**_CHUNK_KEY_FIELDS, "text": pa.string(), "start": pa.int32(), "end": pa.int32()}
)
_TRANSFERS_SCHEMA = pa.schema(
    {
        **_CHUNK_KEY_FIELDS,
        "matrix": pa.list_(pa.list_(pa.float64())),
        "overhangs": pa.list_(pa.int32()),
    }
)
_BOUNDARIES_SCHEMA = pa.schema(
    {**_CHUNK_KEY_FIELDS, "lead": pa.int32(), "trail": pa.int32()}
)


def read_model(path: str | None = None) -> bytes:
    """Read the model file at ``path``, defaulting to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.

    The bytes are serialised with the tasks, so executors do not need a copy of the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode(docs: DataFrame, model: bytes, chunk_chars: int = 16_384) -> DataFrame:
    """Tokenize ``text``, replacing it with ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if the ids decode back to the text. All rows and other columns are
    preserved, except that existing columns with the output names are replaced. Null and empty texts
    yield no ids. Texts longer than ``chunk_chars`` characters are encoded in chunks of that size.
    ``doc_id`` is only used to distribute the work and may be null or duplicated.
    """
    if chunk_chars < 2 * piece_model.load(model).max_piece_length:
        raise ValueError("a chunk must be at least twice as long as the longest piece")
    prepare_workers(docs.sparkSession)

    # Encode and decode in one UDF, since a second UDF would need a second Python worker per task.
    @arrow_udf("token_ids array<int>, round_trips boolean")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        tokenizer = piece_model.load(model)
        ids = tokenizer.encode(texts)
        fields = {
            "token_ids": ids,
            "round_trips": pc.equal(tokenizer.decode(ids), texts),
        }
        return pa.record_batch(fields).to_struct_array()

    # Pack the pass-through columns into a struct to avoid name collisions with internal columns.
    passthrough = struct("*").dropFields("text", "token_ids", "n_tokens", "round_trips")
    packed = docs.select(passthrough.alias("row"), "text")
    # Check the byte length first, because it is cheap and rules out most texts.
    exceeds_byte_limit = zeroifnull(octet_length("text")) > chunk_chars
    is_long = exceeds_byte_limit & (length("text") > chunk_chars)
    short_docs = packed.where(~is_long).select(
        "row", encode_and_decode(sanitised_text()).alias("encoded")
    )

    def hash_key(text: Column) -> Column:
        return unhex(sha2(concat_ws(" ", xxhash64("row.doc_id"), text), 256))

    long_docs = packed.where(is_long).withColumns(
        {"text": sanitised_text(), "key": hash_key(sanitised_text())}
    )
    chunks = encode_chunks(long_docs.select("key", "text"), model, chunk_chars)
    sorted_chunks = sort_array(collect_list(struct("chunk_no", "token_ids")))
    doc_tokens = chunks.groupBy("key").agg(
        flatten(sorted_chunks["token_ids"]).alias("token_ids")
    )
    round_trips = hash_key(decode(col("token_ids"), model)) == col("key")
    long_docs = (
        long_docs.select("key", "row")
        .join(doc_tokens, "key")
        .select("row", "token_ids", round_trips)
    )
    all_docs = short_docs.select("row", "encoded.*").union(long_docs)
    return all_docs.select(
        "row.*", "token_ids", F.size("token_ids").alias("n_tokens"), "round_trips"
    )


def decode(token_ids: Column, model: bytes) -> Column:
    """Decode an array of token ids to text. A null array yields null, and null ids are skipped.

    This is the inverse of :func:`encode`, except that the whitespace marker U+2581 becomes a space.
    """
    prepare_workers(SparkSession.active())

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return piece_model.load(model).decode(id_lists)

    return decode_ids(token_ids)


def encode_chunks(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """Encode the ``text`` of each distinct binary ``key`` as ``key``, ``chunk_no``, ``token_ids``."""
    margin = piece_model.load(model).max_piece_length
    chunks = _map_in_arrow(
        texts,
        partial(_split_into_chunks, size=chunk_chars, margin=margin),
        _CHUNKS_SCHEMA,
    )
    chunks = stage(chunks.distinct(), "chunks")
    transfers = _map_in_arrow(
        chunks, partial(_compute_transfer_matrices, model=model), _TRANSFERS_SCHEMA
    )
    chain = collect_list(struct("chunk_no", "matrix", "overhangs")).alias("chain")
    boundaries = _map_in_arrow(
        transfers.groupBy("key").agg(chain), _resolve_boundaries, _BOUNDARIES_SCHEMA
    )

    @arrow_udf("array<int>")
    def encode_chunk(chunk_texts: pa.Array) -> pa.Array:
        return piece_model.load(model).encode_normalised(chunk_texts)

    aligned_text = expr("substring(text, start - lead + 1, end - trail - start + lead)")
    bounded_chunks = chunks.join(boundaries, ["key", "chunk_no"])
    return bounded_chunks.select(
        "key", "chunk_no", encode_chunk(aligned_text).alias("token_ids")
    )


def max_plus_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def viterbi_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best state sequence through a chain of matrices, from state 0 to state 0."""
    if len(matrices) == 1:
        if matrices[0][0, 0] == -np.inf:
            raise ValueError("no path leads through the transfer matrices")
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    coarse_path = viterbi_path(
        [*(max_plus_product(a, b) for a, b in pairs), *matrices[2 * len(pairs) :]]
    )
    states = []
    for (a, b), (start_state, end_state) in zip(pairs, pairwise(coarse_path)):
        states += [start_state, int(np.argmax(a[start_state] + b[:, end_state]))]
    return states + coarse_path[len(pairs) :]


def _map_in_arrow(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
    return df.mapInArrow(func, from_arrow_schema(schema))


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], size: int, margin: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks ``text[start:end]`` with enough context for any piece crossing a boundary."""
    for batch in batches:
        for row_idx, key in enumerate(batch["key"].to_pylist()):
            text = piece_model.normalise(batch["text"][row_idx : row_idx + 1])[
                0
            ].as_py()
            chunks = []
            for chunk_no, start in enumerate(range(0, len(text), size)):
                offset = max(0, start - margin)
                end = min(start + size, len(text))
                chunks.append(
                    (
                        key,
                        chunk_no,
                        text[offset : end + margin],
                        start - offset,
                        end - offset,
                    )
                )
            yield _rows(chunks, _CHUNKS_SCHEMA)


def _compute_transfer_matrices(
    batches: Iterable[pa.RecordBatch], model: bytes
) -> Iterator[pa.RecordBatch]:
    tokenizer = piece_model.load(model)
    for batch in batches:
        transfers = []
        for chunk in zip(*batch.columns):
            key, chunk_no, text, start, end = (value.as_py() for value in chunk)
            overhangs = [
                chars_before for chars_before, _ in tokenizer.states(text, end)
            ]
            matrix = tokenizer.transfer_matrix(text, start, end)
            transfers.append((key, chunk_no, matrix.tolist(), overhangs))
        yield _rows(transfers, _TRANSFERS_SCHEMA)


def _resolve_boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute how many characters each chunk's start and end move back to align with tokens."""
    for batch in batches:
        boundaries = []
        for key, chain in zip(batch["key"].to_pylist(), batch["chain"]):
            transfers = sorted(chain.as_py(), key=lambda transfer: transfer["chunk_no"])
            states = viterbi_path(
                [np.array(transfer["matrix"]) for transfer in transfers]
            )
            overhangs = [
                0,
                *(
                    transfer["overhangs"][state]
                    for transfer, state in zip(transfers, states[1:])
                ),
            ]
            boundaries += [
                (key, chunk_no, *offsets)
                for chunk_no, offsets in enumerate(pairwise(overhangs))
            ]
        yield _rows(boundaries, _BOUNDARIES_SCHEMA)
