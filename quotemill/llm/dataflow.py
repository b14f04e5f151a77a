"""Helpers shared by several operators: staging tables, bounded samples and salted joins."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    explode,
    expr,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotemill.workspace import new_temp_path

NUM_SALTS = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a Parquet staging table in shared storage and read it back.

    The table survives executor loss, so Spark is told to clean up the upstream shuffle files.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, label)
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns in a ``select``, evaluating it once even if fields are reused."""
    return inline(array(struct))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the smallest hash of the unique ``key``.

    The result is independent of partitioning. A loose prefilter on the hash keeps every task from
    contributing ``max_rows`` rows of its own.
    """
    fraction = (2 * max_rows + 100) / max(1, df.count())
    key_hash = xxhash64(key, lit("sample"))
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def with_sampled_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``text`` and ``label_col`` for at most ``max_docs`` labelled documents.

    The limit allows the labels to be broadcast, so no text is shuffled. Null labels are ignored,
    and the maximum is used if a document has several labels.
    """
    labels_by_doc = labels.select("doc_id", label_col).dropna().groupBy("doc_id")
    sample = bounded_sample(
        labels_by_doc.agg(F.max(label_col).alias(label_col)), "doc_id", max_docs
    )
    lookup = broadcast(stage(sample, "label-sample"))
    return docs.select("doc_id", "text").join(lookup, "doc_id").drop("doc_id")


def salt(*salt_cols: str | Column) -> Column:
    """Return a ``salt`` column that distributes the rows of one key across ``NUM_SALTS`` tasks."""
    return pmod(xxhash64(*salt_cols), lit(NUM_SALTS)).cast("int").alias("salt")


def salt_bitmask() -> Column:
    """Return the aggregate ``salts``, a bitmask of the ``salt`` values present in the group."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def salted_join(
    salted_df: DataFrame,
    groups_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``salted_df`` (with ``salt``) to ``groups_df`` (one row per key, with ``salts``).

    A group is replicated only for the salts in use, so rare keys cost no more than in a plain join.
    Both sides come directly from a shuffle, so adaptive query execution can split them further.
    """
    used_salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda n: getbit("salts", n) == 1
    )
    replicated_df = groups_df.withColumn("salt", explode(used_salts)).drop("salts")
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    salt_cols: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, keeping only groups that satisfy ``having``.

    This is a skew-safe window over ``key`` that never moves a whole group to one task: aggregates
    are computed before the shuffle and joined back with a salted join. ``df`` is scanned twice.
    """
    salted_df = df.select("*", salt(*salt_cols))
    groups_df = salted_df.groupBy(key).agg(*aggregates, salt_bitmask()).filter(having)
    return salted_join(salted_df, groups_df, [key])
