"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lit,
    octet_length,
    to_json,
    zeroifnull,
)

from quotemill.workspace import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS = 1000


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A lookup that was just grouped by the keys breaks the
    first condition, and a downstream grouping that includes them breaks the second. Wrapping a key
    in an identity expression stops the planner from reusing the partitioning in either case.
    """
    key = keys[0]
    identity_expr = greatest(key, key)
    joined = df.join(lookup.withColumn(key, identity_expr), list(keys), how)
    return joined.withColumn(key, identity_expr)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for use as the lookup side of later joins.

    The result is broadcast if its measured size allows it, and sort-merge joined otherwise.
    """
    return materialize_lookup_or_none(df) or df.limit(0)


def materialize_lookup_or_none(df: DataFrame) -> DataFrame | None:
    """Like :func:`materialize_lookup`, but return None if ``df`` is empty."""
    materialized, size_bytes = _materialize_with_size(df)
    if not size_bytes:
        return None
    return (
        broadcast(materialized)
        if size_bytes <= MAX_BROADCAST_BYTES
        else materialized.hint("merge")
    )


def left_join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup that is unique on ``key``, without shuffling the rows of hot keys.

    A lookup that is too large to broadcast is split. Its rows for the ``MAX_HOT_KEYS`` most
    frequent keys are still broadcast, and only the remaining keys are shuffled.
    """
    materialized, size_bytes = _materialize_with_size(lookup)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(materialized), key, "left")
    hot_keys = (
        df.groupBy(key).count().dropna().orderBy(desc("count"), key).limit(MAX_HOT_KEYS)
    )
    is_hot = col(key).isin([row[key] for row in hot_keys.collect()]).eqNullSafe(True)
    hot_joined = df.filter(is_hot).join(
        broadcast(materialized.filter(is_hot)), key, "left"
    )
    return hot_joined.union(
        skew_join(df.filter(~is_hot), materialized.hint("merge"), [key], "left")
    )


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and estimate its size: 8 bytes per value plus variable-length data."""
    materialized = checkpoint(df)
    row_bytes = lit(8 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(name))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += zeroifnull(octet_length(to_json(name)))
    return materialized, materialized.agg(F.sum(row_bytes)).first()[0] or 0
