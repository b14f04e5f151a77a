"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the component size, even for long chains.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from quotemill.operators.group_sizes import max_group_rows
from quotemill.workspace import checkpoint

_NUM_SALTS = 1024

# Takes (``centre``, ``other``) edges and adds ``least``, the minimum ``other`` per ``centre``.
_MinNeighbourFn = Callable[[DataFrame], DataFrame]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to its component's ``root``.

    The root is the smallest node in the component. Roots have no row of their own.
    """
    src, dst = links.columns
    edges = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = edges.filter("node <> root")
    while True:
        edges = checkpoint(edges.distinct())
        needs_iteration, max_degree = _compute_convergence_stats(edges)
        if not needs_iteration:
            return edges
        is_skewed = max_degree > max_group_rows(links.sparkSession)
        min_neighbour_fn = (
            _with_min_neighbour_salted if is_skewed else _with_min_neighbour
        )
        edges = _small_star(_large_star(edges, min_neighbour_fn), min_neighbour_fn)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("centre", "other").union(edges.select("root", "node"))


def _compute_convergence_stats(edges: DataFrame) -> tuple[bool | None, int | None]:
    """Return whether any node of degree > 1 has a smaller neighbour, and the maximum degree."""
    by_node = _symmetrise_edges(edges).groupBy("centre")
    degrees = by_node.agg(count("*").alias("degree"), F.min("other").alias("least"))
    return degrees.agg(
        bool_or(expr("degree > 1 AND least < centre")), F.max("degree")
    ).first()


def _large_star(edges: DataFrame, min_neighbour_fn: _MinNeighbourFn) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger = min_neighbour_fn(_symmetrise_edges(edges)).filter("other > centre")
    return larger.select(
        col("other").alias("node"), least("least", "centre").alias("root")
    )


def _small_star(edges: DataFrame, min_neighbour_fn: _MinNeighbourFn) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("other") == col("least"), col("centre")).otherwise(col("other"))
    smaller = min_neighbour_fn(edges.toDF("centre", "other"))
    return smaller.select(node.alias("node"), col("least").alias("root"))


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    return links.withColumn("least", F.min("other").over(Window.partitionBy("centre")))


def _with_min_neighbour_salted(links: DataFrame) -> DataFrame:
    """Add ``least`` for skewed keys: combine per-salt minima, then join back on centre and salt."""
    salted = links.withColumn("salt", pmod(xxhash64("other"), lit(_NUM_SALTS)))
    minima = _with_min_neighbour(
        salted.groupBy("centre", "salt").agg(F.min("other").alias("other"))
    )
    return salted.join(minima.drop("other").hint("merge"), ["centre", "salt"]).drop(
        "salt"
    )
