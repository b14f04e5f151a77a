"""Cluster near-duplicates using Order MinHash LSH buckets, verified by banded alignment.

The result is the same as aligning all pairs in every bucket, but pairs that cannot change a cluster
are never generated:

1. Deduplicate exact copies, keeping one representative.
2. Align each bucket member with the bucket's pivot, the member with the largest total bucket size.
   This merges a large group of near-duplicates in linear time.
3. In buckets that still span several clusters, prune texts with too many shingles that occur in no
   other remaining text. This removes texts that only share a passage.
4. Compare the remaining texts outside each bucket's main cluster with all members of the bucket, in
   size-bounded tiles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.functions.arrays import named_struct
from quotemill.llm import buffers
from quotemill.llm.alignment import banded_edit_distance
from quotemill.llm.dataflow import stage, with_group_aggregates
from quotemill.llm.order_minhash import shingle, sketch
from quotemill.llm.tables import deduplicate_by_key, select_texts_by_id, sanitised_text
from quotemill.operators.components import connected_components
from quotemill.operators.joins import materialize_lookup


@dataclass(frozen=True)
class NearDedupConfig:
    """Configuration for near-duplicate detection.

    Two texts are near-duplicates if ``1 - distance / length`` is at least ``min_similarity``, where
    distance is the edit distance between their sequences of ``shingle_words``-word shingles and
    length is that of the longer sequence. With the default sketch settings, the false negative rate
    at the threshold is about 1 in 75,000. ``tile_shingles`` bounds the size of each side of a tile.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    n_sketches: int = 32
    sketch_size: int = 3
    tile_shingles: int = 200_000

    @property
    def edit_share(self) -> float:
        """Maximum edits per shingle, plus an epsilon so rounding drops no pairs at the threshold."""
        return 1 - self.min_similarity + 1e-12


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Map each ``doc_id`` to a ``class_id``, the minimum id in its transitive near-duplicate cluster.

    Matching ignores case and whitespace type. Texts shorter than one shingle only match equal texts,
    and all texts without words, including nulls, form one cluster. Rows with a null id are dropped,
    rows with the same id are treated as one document with their maximum text, and other columns
    are ignored.
    """
    texts = select_texts_by_id(docs, sanitised_text())
    schema = "doc_id bigint, digest binary, size bigint, buckets array<bigint>"
    sketches = texts.mapInArrow(partial(_sketch_texts, settings=settings), schema)
    sketches = stage(sketches, "sketches")
    representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    members = _build_lsh_buckets(
        sketches.join(representatives.select("doc_id"), "doc_id")
    )
    candidates = materialize_lookup(members.select("doc_id").distinct())
    texts = stage(texts.join(candidates, "doc_id"), "candidate-texts")

    roots = connected_components(
        _find_duplicate_edges(_build_pivot_tiles(members, settings), texts, settings)
    )
    clustered = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    unresolved = _filter_multi_cluster_buckets(
        clustered.withColumn("class_id", coalesce("root", "doc_id"))
    )
    if not unresolved.isEmpty():
        unmatchable = _find_unmatchable_texts(
            texts.join(unresolved.select("doc_id").distinct(), "doc_id"), settings
        )
        unresolved = _filter_multi_cluster_buckets(
            unresolved.join(unmatchable, "doc_id", "anti")
        )
        remaining_edges = _find_duplicate_edges(
            _build_remaining_tiles(unresolved, settings), texts, settings
        )
        roots = connected_components(roots.union(remaining_edges))

    # Propagate each representative's root to its exact duplicates, regardless of group size.
    with_roots = sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    class_id = F.min(coalesce("root", "doc_id")).alias("class_id")
    return with_group_aggregates(with_roots, "digest", [class_id], ["doc_id"]).select(
        "doc_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one full row, with the minimum id, per cluster from :func:`cluster_near_duplicates`."""
    duplicate_ids = (
        cluster_near_duplicates(docs, settings)
        .filter("doc_id <> class_id")
        .select("doc_id")
    )
    duplicate_ids = materialize_lookup(duplicate_ids)
    docs = deduplicate_by_key(docs, "doc_id", "text")
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def _sketch_texts(
    batches: Iterable[pa.RecordBatch], settings: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in buffers.iter_block_slices(batch["text"], 2 * buffers.BLOCK_BYTES):
            hashes, offsets = shingles = shingle(
                batch["text"][block], settings.shingle_words
            )
            bucket_keys = sketch(
                shingles, settings.n_sketches, settings.sketch_size
            ).ravel()
            bucket_offsets = np.arange(len(offsets)) * settings.n_sketches
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes[a:b])
                        for a, b in pairwise(offsets)
                    ],
                    "size": np.diff(offsets),
                    "buckets": pa.ListArray.from_arrays(bucket_offsets, bucket_keys),
                }
            )


def _build_lsh_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``size`` and ``centrality`` for buckets with multiple texts."""
    entries = sketches.select(explode("buckets").alias("bucket"), "doc_id", "size")
    n_members = count("*").alias("n_members")
    collisions = with_group_aggregates(
        entries, "bucket", [n_members], ["doc_id"], having="n_members > 1"
    )
    buckets_by_doc = collisions.groupBy("doc_id", "size").agg(
        F.sum("n_members").alias("centrality"), collect_list("bucket").alias("buckets")
    )
    return stage(
        buckets_by_doc.withColumn("bucket", explode("buckets")).drop("buckets"),
        "members",
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _build_pivot_tiles(members: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Build tiles that each pair one pivot with a block of the texts that share a bucket with it."""
    pivot = max_by("doc_id", struct("centrality", "doc_id")).alias("pivot")
    pairs = with_group_aggregates(members, "bucket", [pivot], ["doc_id"]).filter(
        "doc_id <> pivot"
    )
    pairs = stage(pairs.select("pivot", "doc_id", "size").distinct(), "pivot-pairs")
    n_blocks = ceil(F.sum("size") / settings.tile_shingles).alias("n_blocks")
    with_block_counts = with_group_aggregates(pairs, "pivot", [n_blocks], ["doc_id"])
    tile = xxhash64("pivot", _assign_block(col("n_blocks"))).alias("tile")
    entries = array(
        named_struct(doc_id=col("pivot"), is_probe=lit(True)),
        named_struct(doc_id=col("doc_id"), is_probe=lit(False)),
    )
    return with_block_counts.select(tile, inline(entries)).withColumn(
        "class_id", col("doc_id")
    )


def _filter_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span several clusters, adding the pivot's as ``main_class``."""
    agg_exprs = [
        (F.min("class_id") < F.max("class_id")).alias("is_mixed"),
        max_by("class_id", struct("centrality", "doc_id")).alias("main_class"),
    ]
    members = members.select("bucket", "doc_id", "size", "centrality", "class_id")
    return stage(
        with_group_aggregates(members, "bucket", agg_exprs, ["doc_id"], "is_mixed"),
        "mixed",
    )


def _find_unmatchable_texts(texts: DataFrame, settings: NearDedupConfig) -> DataFrame:
    """Find texts with more shingles that occur in no other text than the edit limit allows."""

    def extract_distinct_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in buffers.iter_block_slices(batch["text"]):
                hashes, offsets = shingle(batch["text"][block], settings.shingle_words)
                distinct_hashes = [
                    np.unique(hashes[a:b]).view(np.int64) for a, b in pairwise(offsets)
                ]
                columns = [batch["doc_id"][block], np.diff(offsets), distinct_hashes]
                yield pa.record_batch(columns, names=["doc_id", "size", "shingles"])

    schema = "doc_id bigint, size bigint, shingles array<bigint>"
    shingles_by_doc = texts.mapInArrow(extract_distinct_shingles, schema)
    shingles = shingles_by_doc.select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )
    doc_aggs = [F.min(name).alias(name) for name in ("doc_id", "size")]
    unique_shingles = (
        shingles.groupBy("shingle")
        .agg(*doc_aggs, count("*").alias("n"))
        .filter("n = 1")
    )
    unique_counts = unique_shingles.groupBy("doc_id", "size").count()
    return stage(
        unique_counts.filter(col("count") > settings.edit_share * col("size")), "loners"
    )


def _build_remaining_tiles(
    unresolved: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Build tiles that pair each block of a bucket's members with each block of its probes."""
    members = unresolved.withColumn("is_probe", col("class_id") != col("main_class"))
    probe_size = when(col("is_probe"), col("size"))
    agg_exprs = [
        ceil(F.sum(probe_size) / settings.tile_shingles).alias("n_rows"),
        ceil(F.sum("size") / settings.tile_shingles).alias("n_columns"),
    ]
    n_rows = col("n_rows")
    n_columns = col("n_columns")

    def build_entry(row: Column, column: Column, is_probe: bool) -> Column:
        return named_struct(
            tile=xxhash64("bucket", row, column), is_probe=lit(is_probe)
        )

    rows = sequence(lit(0), n_rows - 1)
    columns = sequence(lit(0), n_columns - 1)
    member_entries = transform(
        rows, lambda row: build_entry(row, _assign_block(n_columns), False)
    )
    probe_entries = transform(
        columns, lambda column: build_entry(_assign_block(n_rows), column, True)
    )
    entries = when(col("is_probe"), concat(member_entries, probe_entries)).otherwise(
        member_entries
    )
    with_block_counts = with_group_aggregates(members, "bucket", agg_exprs, ["doc_id"])
    return with_block_counts.select("doc_id", "class_id", inline(entries))


def _find_duplicate_edges(
    tiles: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Shuffle each text once to each of its tiles and return the edges between matching clusters."""
    assignments = tiles.groupBy("tile", "doc_id", "class_id").agg(
        F.max("is_probe").alias("is_probe")
    )
    tile_texts = assignments.join(texts, "doc_id")
    partitioned = tile_texts.repartition("tile").sortWithinPartitions("tile", "doc_id")
    edges = partitioned.mapInArrow(
        partial(_match_tiles, settings=settings), "a bigint, b bigint"
    )
    return stage(edges, "links")


def _match_tiles(
    batches: Iterable[pa.RecordBatch], settings: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for block in buffers.rebatch_by_group(batches, "tile", "text"):
        hashes, offsets = shingle(block["text"], settings.shingle_words)
        cluster_ids = block["class_id"].to_numpy().copy()
        is_probe = np.asarray(block["is_probe"])
        edges = []
        for a, b in pairwise(
            [*buffers.find_change_points(block["tile"].to_numpy()), len(block)]
        ):
            symbols = np.unique(hashes[offsets[a] : offsets[b]], return_inverse=True)[1]
            bounds = offsets[a : b + 1] - offsets[a]
            edges += _match_tile(
                symbols, bounds, cluster_ids[a:b], is_probe[a:b], settings.edit_share
            )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def _match_tile(
    symbols: np.ndarray,
    bounds: np.ndarray,
    cluster_ids: np.ndarray,
    is_probe: np.ndarray,
    max_edit_ratio: float,
) -> Iterator[tuple[int, int]]:
    """Align each probe with the texts in other clusters that share enough of its shingles."""
    sizes = np.diff(bounds)
    in_probe = np.zeros(symbols.max() + 1, bool)
    for probe in np.flatnonzero(is_probe):
        probe_symbols = symbols[bounds[probe] : bounds[probe + 1]]
        in_probe[probe_symbols] = True
        n_shared = np.add.reduceat(in_probe[symbols], bounds[:-1], dtype=np.int64)
        in_probe[probe_symbols] = False
        max_lengths = np.maximum(sizes, len(probe_symbols))
        max_edits = (max_edit_ratio * max_lengths).astype(np.int64)
        for candidate in np.flatnonzero(max_lengths - n_shared <= max_edits):
            if cluster_ids[candidate] == cluster_ids[probe]:
                continue
            candidate_symbols = symbols[bounds[candidate] : bounds[candidate + 1]]
            if (
                banded_edit_distance(
                    probe_symbols, candidate_symbols, int(max_edits[candidate])
                )
                is not None
            ):
                yield cluster_ids[probe], cluster_ids[candidate]
                cluster_ids[cluster_ids == cluster_ids[candidate]] = cluster_ids[probe]
