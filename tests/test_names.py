"""Tests for spelling variant clustering, checked against a brute-force pairwise comparison."""

import os
import random
from itertools import combinations

import pytest

from quotemill.operators.components import connected_components
from quotemill.operators.group_sizes import MAX_GROUP_ROWS_SETTING
from quotemill.operators.names import build_single_edit_edges, cluster_spelling_variants
from quotemill.plans import shared_sql
from quotemill.plans.cleaning import group_name_variants
from tests.support import assert_same_rows, create_df, run_duckdb_query


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) < 4 or len(longer) - len(shorter) > 1:
        return False
    prefix_len = len(os.path.commonprefix([shorter, longer]))
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def get_expected_name_groups(source_counts):
    groups = {name: {name} for name in source_counts}
    for a, b in combinations(source_counts, 2):
        if is_one_edit_apart(a, b):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        {
            "commodity_name": name,
            "n_sources": source_counts[name],
            "canonical_name": max(sorted(group), key=source_counts.get),
            "group_size": len(group),
        }
        for name, group in groups.items()
    ]


def test_group_name_variants(spark, data_dir):
    names_sql = f"""
        SELECT {shared_sql.name("commodity")} AS spelling, count(DISTINCT source_id) AS n
        FROM raw_quotes WHERE spelling <> '' GROUP BY ALL"""
    source_counts = {
        row["spelling"]: row["n"] for row in run_duckdb_query(data_dir, names_sql)
    }
    assert_same_rows(
        group_name_variants(spark, data_dir), get_expected_name_groups(source_counts)
    )


def test_detects_edits_at_any_position_in_long_names(spark):
    rng, names = random.Random(0), set()
    for length in (62, 63, 64, 65, 126, 127, 128, 129, 5000):
        for pos in {0, 62, 63, 64, 65, length - 1, length}:
            for n_deleted, inserted in ((0, "x"), (1, "x"), (1, ""), (2, "xx")):
                name = "".join(rng.choices("abcé", k=length))
                names |= {name, name[:pos] + inserted + name[pos + n_deleted :]}
    raw_df = create_df(
        spark, "raw_quotes", [{"source_id": 1, "commodity": name} for name in names]
    )
    assert_same_rows(
        cluster_spelling_variants(raw_df),
        get_expected_name_groups(dict.fromkeys(names, 1)),
    )


def test_edge_count_is_linear_for_mutually_similar_names(spark):
    names_df = spark.createDataFrame(
        [(f"lot {chr(0x4E00 + i)}",) for i in range(2000)], "name string"
    )
    assert build_single_edit_edges(names_df).filter("node <> partner").count() == 1999


@pytest.mark.parametrize("max_group_rows", ["1000", "10"])
def test_long_chains_form_one_component_each(spark, settings, max_group_rows):
    settings(MAX_GROUP_ROWS_SETTING, max_group_rows)
    nodes = random.Random(0).sample(range(1000), 300)
    chains = [nodes[:200], nodes[200:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [
        {"node": node, "root": min(chain)}
        for chain in chains
        for node in sorted(chain)[1:]
    ]
    assert_same_rows(components_df, expected)
