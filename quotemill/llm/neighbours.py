"""Approximate maximum inner product search using an inverted file (IVF) index with adaptive scans.

Each vector is assigned to the list of its nearest centroid, and large lists are split into shards.
The first pass probes a query's nearest few lists to get a lower bound on its k-th best score. The
second pass probes its remaining lists, where :mod:`dimension_scan` uses that bound to prune most
candidates early. The number of probes is calibrated against brute force on a bounded query sample.

The unit of work is a tile: one shard paired with a bounded group of the queries that probe its
list. This prevents task skew from large or hot lists, and unprobed lists are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    size,
    transform,
    xxhash64,
)

from quotemill.functions.arrays import index_range
from quotemill.llm import buffers, dimension_scan
from quotemill.llm.dataflow import bounded_sample, stage
from quotemill.llm.dimension_scan import SearchHits, normalise_vectors
from quotemill.llm.lookups import literal_array
from quotemill.llm.tables import deduplicate_by_key
from quotemill.llm.workers import prepare_workers
from quotemill.sources.tables import create_empty_df

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_INITIAL_PROBES = 8
_KMEANS_ITERATIONS = 8
_VALUES_PER_BLOCK = 2**14


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index.

    ``rows`` has ``vec_id``, ``embedding`` and ``list_no``; ``sizes`` is the row count per list.
    """

    rows: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    @property
    def n_shards(self) -> np.ndarray:
        """The number of shards in each list."""
        return -(-self.sizes // self.shard_rows)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping null, all-zero and non-finite vectors.

    Rows with a null id are dropped. Duplicate ids are resolved by keeping the greatest vector.
    """
    typed_df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = typed_df.filter(is_finite & exists("embedding", lambda x: x != 0))
    return deduplicate_by_key(valid_df, "vec_id", "embedding")


def build_index(
    vectors: DataFrame,
    max_training_rows: int = 20_000,
    min_rows_per_centroid: int = 16,
    shard_rows: int = 8192,
) -> IvfIndex:
    """Index the vectors that pass :func:`filter_valid_vectors`, zero-padding shorter ones.

    Centroids are trained on at most ``max_training_rows`` rows. Their number is the square root of
    the row count, capped so that the sample has ``min_rows_per_centroid`` rows for each. A task
    holds one shard of about ``shard_rows`` rows at a time, even when most vectors are identical.
    """
    prepare_workers(vectors.sparkSession)
    valid_df = filter_valid_vectors(vectors)
    n_rows, n_dimensions = valid_df.agg(F.count("*"), F.max(size("embedding"))).first()
    centroids = np.ones((1, 1), np.float32)
    if n_rows:
        sample = bounded_sample(valid_df, "vec_id", max_training_rows).toArrow()[
            "embedding"
        ]
        n_lists = max(1, min(math.isqrt(n_rows), len(sample) // min_rows_per_centroid))
        centroids = _spherical_kmeans(
            _to_padded_matrix(sample.combine_chunks(), n_dimensions), n_lists
        )

    @arrow_udf("int")
    def find_nearest_list(embeddings: pa.Array) -> pa.Array:
        nearest = [
            block.argmax(axis=1)
            for _, block in _iter_centroid_similarities(embeddings, centroids)
        ]
        return pa.array(np.concatenate(nearest), pa.int32())

    indexed_df = stage(
        valid_df.withColumn("list_no", find_nearest_list("embedding")), "vector-index"
    )
    return IvfIndex(
        indexed_df,
        centroids,
        _count_rows_per_list(indexed_df, len(centroids)),
        shard_rows,
    )


def search(
    index: IvfIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    max_calibration_queries: int = 256,
    significance: float = 0.002,
    tile_queries: int = 2**15,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query by inner product.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``score``. Each query that passes
    :func:`filter_valid_vectors` gets ``k`` rows, or all candidates if there are fewer, excluding
    its own id. Scores are exact, and ties go to the smaller id.

    The number of probes is calibrated to reach ``target_recall`` on a sample of at most
    ``max_calibration_queries`` queries. Each pruning test discards a true neighbour with
    probability at most ``significance``. A shard is replicated once per ``tile_queries`` queries
    that probe it; this affects only performance. A query with more dimensions than the index
    raises an error.
    """
    queries = stage(filter_valid_vectors(queries), "queries")
    sample = bounded_sample(queries, "vec_id", max_calibration_queries).toArrow()
    if not len(sample) or not index.sizes.any():
        return _select_top_k(create_empty_df(queries.sparkSession, _HITS_SCHEMA), k)
    n_probes = _calibrate_n_probes(index, sample, k, target_recall)
    n_dimensions = index.centroids.shape[1]
    scan = partial(
        _scan_tiles, n_dimensions=n_dimensions, k=k, significance=significance
    )

    def run_pass(queries_df: DataFrame, is_first_pass: bool) -> DataFrame:
        routed_df = _route_queries(index, queries_df, k, n_probes, is_first_pass)
        return _build_tiles(index, routed_df, tile_queries).mapInArrow(
            scan, _HITS_SCHEMA
        )

    initial_hits_df = run_pass(
        queries.withColumn("floor", lit(-math.inf)), is_first_pass=True
    )
    initial_hits_df = stage(_select_top_k(initial_hits_df, k), "scouted")
    thresholds_df = initial_hits_df.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    with_threshold_df = queries.join(thresholds_df, "vec_id", "left").fillna(
        -math.inf, "floor"
    )
    return _select_top_k(
        run_pass(with_threshold_df, is_first_pass=False).unionByName(
            initial_hits_df.drop("rank")
        ),
        k,
    )


def measure_recall(
    results: DataFrame,
    index: IvfIndex,
    queries: DataFrame,
    k: int = 20,
    max_queries: int = 1000,
) -> float:
    """Return recall@k of ``results`` against brute force, over at most ``max_queries`` queries."""
    sample = bounded_sample(
        filter_valid_vectors(queries), "vec_id", max_queries
    ).toArrow()
    retrieved_df = results.select("query_id", "vec_id", lit(1).alias("hit"))
    joined_df = _brute_force_search(index, sample, k).join(
        retrieved_df, ["query_id", "vec_id"], "left"
    )
    n_hits, n_true = joined_df.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_true if n_true else 1.0


def _count_rows_per_list(df: DataFrame, n_lists: int) -> np.ndarray:
    counts = np.zeros(n_lists, np.int64)
    for list_no, count in df.groupBy("list_no").count().collect():
        counts[list_no] = count
    return counts


def _to_padded_matrix(embeddings: pa.Array, n_dimensions: int) -> np.ndarray:
    """Convert the embeddings to a zero-padded matrix with one row per vector."""
    lengths = embeddings.value_lengths().to_numpy()
    if lengths.max(initial=0) > n_dimensions:
        raise ValueError(
            f"a query is longer than the {n_dimensions} dimensions of the index"
        )
    matrix = np.zeros((len(embeddings), n_dimensions))
    matrix[np.arange(n_dimensions) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return matrix


def _iter_row_blocks(n_rows: int, n_dimensions: int) -> Iterator[slice]:
    step = max(1, _VALUES_PER_BLOCK // max(n_dimensions, 64))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _iter_centroid_similarities(
    embeddings: pa.Array, centroids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each block's slice and the cosine similarities of its vectors to all centroids."""
    for block in _iter_row_blocks(len(embeddings), centroids.shape[1]):
        unit_vectors = normalise_vectors(
            _to_padded_matrix(embeddings[block], centroids.shape[1])
        )[1]
        yield block, unit_vectors @ centroids.T


def _spherical_kmeans(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit unit-length centroids, initialised from the first rows as the sample is in random order."""
    unit_vectors = normalise_vectors(sample)[1].astype(np.float32)
    centroids = np.unique(unit_vectors[:n_lists], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for block in _iter_row_blocks(*unit_vectors.shape):
            np.add.at(
                sums,
                (unit_vectors[block] @ centroids.T).argmax(axis=1),
                unit_vectors[block],
            )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query. Spark applies the limit per task before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = hits.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)


def _build_hits_batch(query_ids: np.ndarray, hits: SearchHits) -> pa.RecordBatch:
    columns = [query_ids[hits.queries], hits.ids, hits.scores]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _brute_force_search(index: IvfIndex, sample: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded query ``sample`` by scanning all rows in blocks."""
    n_dimensions = index.centroids.shape[1]
    query_ids = sample["vec_id"].to_numpy()
    queries = _to_padded_matrix(sample["embedding"].combine_chunks(), n_dimensions)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = dimension_scan.EMPTY_HITS
        thresholds = np.full(len(queries), -np.inf)
        for batch in batches:
            for block in _iter_row_blocks(len(batch), n_dimensions):
                ids = batch["vec_id"][block].to_numpy()
                vectors = _to_padded_matrix(batch["embedding"][block], n_dimensions)
                # Add a tolerance because a matrix product rounds differently from the exact score.
                upper_bounds = queries @ vectors.T + 1e-12 * (
                    np.abs(queries) @ np.abs(vectors).T
                )
                is_candidate = (upper_bounds >= thresholds[:, None]) & (
                    query_ids[:, None] != ids
                )
                query_idx, vector_idx = np.nonzero(is_candidate)
                scores = dimension_scan.inner_products(
                    queries[query_idx], vectors[vector_idx]
                )
                hits = dimension_scan.merge(
                    hits, SearchHits(query_idx, ids[vector_idx], scores), k, thresholds
                )
        yield _build_hits_batch(query_ids, hits)

    return _select_top_k(
        index.rows.select("vec_id", "embedding").mapInArrow(
            search_partition, _HITS_SCHEMA
        ),
        k,
    )


def _calibrate_n_probes(
    index: IvfIndex, sample: pa.Table, k: int, target_recall: float
) -> int:
    """Return the number of lists to probe to reach ``target_recall`` on the sampled queries."""
    ground_truth_df = broadcast(_brute_force_search(index, sample, k))
    neighbour_lists = (
        index.rows.join(ground_truth_df, "vec_id")
        .select("query_id", "list_no")
        .collect()
    )
    blocks = _iter_centroid_similarities(
        sample["embedding"].combine_chunks(), index.centroids
    )
    probe_order = np.argsort(
        -np.concatenate([block for _, block in blocks]), axis=1, kind="stable"
    )
    list_ranks = dict(
        zip(sample["vec_id"].to_pylist(), np.argsort(probe_order, axis=1))
    )
    required_probes = [
        list_ranks[query_id][list_no] + 1 for query_id, list_no in neighbour_lists
    ]
    return int(np.quantile(required_probes or [0], target_recall, method="higher"))


def _route_queries(
    index: IvfIndex, queries: DataFrame, k: int, n_probes: int, is_first_pass: bool
) -> DataFrame:
    """Explode each query into one row per ``list_no`` that it probes in this pass.

    The first pass probes the nearest lists, plus as many as are needed for ``k`` candidates other
    than the query itself. The second pass probes the rest of the ``n_probes`` nearest.
    """
    centroids, sizes = index.centroids, index.sizes

    @arrow_udf("array<bigint>")
    def select_probe_lists(embeddings: pa.Array) -> pa.Array:
        parts = []
        for _, similarities in _iter_centroid_similarities(embeddings, centroids):
            probe_order = np.argsort(-similarities.round(9), axis=1, kind="stable")
            ranks = np.arange(len(sizes))
            rows_before = sizes[probe_order].cumsum(axis=1) - sizes[probe_order]
            is_initial_probe = (ranks < _INITIAL_PROBES) | (rows_before <= k)
            should_probe = (
                is_initial_probe
                if is_first_pass
                else ~is_initial_probe & (ranks < n_probes)
            )
            offsets = buffers.sizes_to_offsets(should_probe.sum(axis=1))
            parts.append(pa.ListArray.from_arrays(offsets, probe_order[should_probe]))
        return pa.concat_arrays(parts)

    return queries.withColumn("list_no", explode(select_probe_lists("embedding")))


def _build_tiles(index: IvfIndex, routed_df: DataFrame, tile_queries: int) -> DataFrame:
    """Co-partition each shard of a list with each group of its queries, sorting index rows first."""

    def lookup_by_list(values: np.ndarray) -> Column:
        return literal_array(values)[col("list_no")]

    def hash_bucket(n_buckets: Column) -> Column:
        return pmod(xxhash64("vec_id"), n_buckets)

    def tile_id(shard: Column, group: Column) -> Column:
        return (
            group.cast("bigint") * int(shard_offsets[-1])
            + lookup_by_list(shard_offsets)
            + shard
        )

    shard_offsets = buffers.sizes_to_offsets(index.n_shards)
    n_shards = lookup_by_list(index.n_shards)
    n_groups = lookup_by_list(
        -(-_count_rows_per_list(routed_df, len(index.sizes)) // tile_queries)
    )
    index_tile_ids = transform(
        index_range(n_groups), lambda group: tile_id(hash_bucket(n_shards), group)
    )
    query_tile_ids = transform(
        index_range(n_shards), lambda shard: tile_id(shard, hash_bucket(n_groups))
    )
    null_threshold = lit(None).cast("double").alias("floor")
    index_df = index.rows.select(
        explode(index_tile_ids).alias("tile"), null_threshold, "vec_id", "embedding"
    )
    queries_df = routed_df.select(
        explode(query_tile_ids), "floor", "vec_id", "embedding"
    )
    tiles_df = index_df.union(queries_df).repartition("tile")
    return tiles_df.sortWithinPartitions("tile", "floor", "vec_id")


def _scan_tiles(
    batches: Iterable[pa.RecordBatch], n_dimensions: int, k: int, significance: float
) -> Iterator[pa.RecordBatch]:
    """Buffer each tile's index rows (null ``floor``, sorted first), then stream its queries."""

    def to_vector_batch(rows: pa.RecordBatch) -> dimension_scan.VectorBatch:
        matrix = _to_padded_matrix(rows["embedding"], n_dimensions)
        return dimension_scan.prepare_vectors(rows["vec_id"].to_numpy(), matrix)

    current_tile = None
    index_batches = []
    index_vectors = None
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        is_index_row = np.asarray(batch["floor"].is_null())
        for start, end in pairwise(
            [*buffers.find_change_points(tile_ids, is_index_row), len(batch)]
        ):
            if tile_ids[start] != current_tile:
                current_tile = tile_ids[start]
                index_batches = []
                index_vectors = None
            rows = batch[start:end]
            if is_index_row[start]:
                index_batches.append(rows)
            elif index_batches:
                index_vectors = index_vectors or to_vector_batch(
                    pa.concat_batches(index_batches)
                )
                for block in _iter_row_blocks(len(rows), n_dimensions):
                    queries = to_vector_batch(rows[block])
                    thresholds = rows["floor"][block].to_numpy()
                    hits = dimension_scan.scan(
                        queries, thresholds, index_vectors, k, significance
                    )
                    yield _build_hits_batch(queries.ids, hits)
