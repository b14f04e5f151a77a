"""Test approximate nearest neighbour search against a brute-force reference."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import dimension_scan, neighbours, queries
from tests.llm.corpus import write_corpus
from tests.support import table_rows


def exact_neighbours(vectors, query_id, k=20):
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id][:k]


def validate_and_compute_recall(result_df, vectors, query_ids):
    hits_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
        hits_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(hits_by_query[row.query_id])
    assert list(hits_by_query) == list(query_ids)
    assert all(
        len(hits) == 20 and hits == sorted(set(hits)) for hits in hits_by_query.values()
    )
    return np.mean(
        [
            np.isin(exact_neighbours(vectors, q), [i for _, i in hits_by_query[q]])
            for q in hits_by_query
        ]
    )


@pytest.mark.parametrize("n_seen", [16, 48, 63])
def test_critical_share_exceedance_rate_matches_significance_level(n_seen):
    squares = np.random.default_rng(0).standard_normal((50_000, 64)) ** 2
    shares = squares[:, :n_seen].sum(axis=1) / squares.sum(axis=1)
    critical_value = dimension_scan.critical_share(n_seen, 64, 0.02)
    assert (shares > critical_value).mean() == pytest.approx(0.02, abs=0.003)


def test_scan_is_exact_at_zero_significance_and_has_high_recall_with_pruning():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2000, 70)) * rng.uniform(0.5, 2, (2000, 1))
    candidates, query_vectors = (
        dimension_scan.prepare_vectors(np.arange(n), vectors[:n]) for n in (2000, 50)
    )
    expected = {
        (query_id, vec_id)
        for query_id in range(50)
        for vec_id in exact_neighbours(vectors, query_id)
    }
    exact, approximate = (
        set(
            zip(
                *dimension_scan.scan(
                    query_vectors, np.full(50, -np.inf), candidates, 20, significance
                )[:2]
            )
        )
        for significance in (0, 0.002)
    )
    assert exact == expected and len(approximate & expected) >= 0.99 * len(expected)


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    centroids = rng.standard_normal((30, 24))
    vectors = centroids[rng.integers(30, size=3000)] + rng.standard_normal((3000, 24))
    vectors *= rng.uniform(0.2, 3, (3000, 1))
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(
        pa.table(
            {"vec_id": range(3000), "embedding": list(vectors), "floor": [""] * 3000}
        )
    )
    index = neighbours.build_index(
        embeddings_df.union(embeddings_df.limit(5)), shard_rows=100
    )
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    result_df = neighbours.search(
        index, queries_df, max_calibration_queries=100
    ).checkpoint()
    recall = validate_and_compute_recall(result_df, vectors, range(0, 3000, 10))
    assert recall >= 0.9
    assert neighbours.measure_recall(result_df, index, queries_df) == pytest.approx(
        recall
    )


def test_tiling_queries_for_hot_lists_preserves_results(spark):
    vectors = np.random.default_rng(3).standard_normal((900, 24))
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(900), "embedding": list(vectors)})
    )
    index = neighbours.build_index(embeddings_df, shard_rows=100)
    untiled_df, tiled_df = (
        neighbours.search(index, embeddings_df, tile_queries=n) for n in (900, 50)
    )
    assert sorted(tiled_df.collect()) == sorted(untiled_df.collect())


def test_recall_on_sample_data(spark, sample_dir):
    rows = sorted(table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    result_df = queries.nearest_neighbours(spark, sample_dir)
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, len(rows), 20)) >= 0.9
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, tmp_path):
    vectors = {
        0: [1, 2],
        7: [1, 0],
        3: [1],
        5: [-1, -1],
        20: None,
        40: [0, 0],
        60: [],
        None: [9, 9],
    }
    vectors |= {80: [1, None], 100: [1, math.nan], 120: [-math.inf, 1]}
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors.items()
    ]
    result_df = queries.nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=rows)
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 5, -3.0),
    ]
