"""Commodity name catalog and clustering of spelling variants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    overlay,
    sequence,
    sha2,
    struct,
    substr,
    substring,
    when,
)

from quotemill.functions.arrays import once, named_struct
from quotemill.functions.commodities import (
    commodity_name,
    extract_commodity_unit,
    is_crop,
)
from quotemill.operators.cleaning import RUN_KEY, has_commodity
from quotemill.operators.components import connected_components
from quotemill.operators.joins import skew_join
from quotemill.workspace import checkpoint

# Shorter names are too often one edit apart by chance to be treated as variants.
MIN_VARIANT_LENGTH = 4

_CHUNK_SIZE = 64
_NO_DELETION = -1


def extract_commodity_names(raw: DataFrame) -> DataFrame:
    """Add a ``commodity_name`` column and drop rows with a blank commodity."""
    name = once(commodity_name("commodity")).alias("commodity_name")
    return (
        raw.filter(has_commodity())
        .select("*", name)
        .filter(col("commodity_name") != "")
    )


def catalog(raw: DataFrame) -> DataFrame:
    """List each (name, unit) pair with its source and run counts and first and last seen times."""
    keys = ["commodity_name", "unit"]
    runs = (
        extract_commodity_names(raw)
        .withColumn("unit", extract_commodity_unit("commodity"))
        .select(*keys, *RUN_KEY)
    )
    per_source = (
        runs.distinct()
        .groupBy(*keys, "source_id")
        .agg(
            count("*").alias("n"),
            F.min("run_at").alias("first"),
            F.max("run_at").alias("last"),
        )
    )
    return per_source.groupBy(*keys).agg(
        count("*").alias("n_sources"),
        F.sum("n").alias("n_runs"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        is_crop("commodity_name").alias("is_agricultural"),
    )


def cluster_spelling_variants(raw: DataFrame) -> DataFrame:
    """Cluster names connected by single edits. The name with the most sources is canonical."""
    source_names = extract_commodity_names(
        raw.select("commodity", "source_id").distinct()
    )
    names = checkpoint(
        source_names.groupBy("commodity_name").agg(
            count_distinct("source_id").alias("n_sources")
        )
    )
    components = connected_components(
        build_single_edit_edges(names.select("commodity_name"))
    )
    members = (
        names.withColumn("node", _node_id(col("commodity_name")))
        .join(components, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    canonical_name = F.min(struct(-col("n_sources"), "commodity_name"))[
        "commodity_name"
    ]
    clusters = members.groupBy("root").agg(
        canonical_name.alias("canonical_name"), count("*").alias("group_size")
    )
    return skew_join(members, clusters, ["root"]).drop("root", "node")


def _node_id(name: Column) -> Column:
    """Return a short node ID: the name itself, or a space and its SHA-256 hash if it is long."""
    return when(length(name) <= _CHUNK_SIZE, name).otherwise(
        concat(lit(" "), sha2(name, 256))
    )


def build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build enough edges between node IDs to connect all names that are a single edit apart.

    ``names`` must have one column. Each name is keyed by itself and by each of its one-character
    deletions. It is linked to the name that equals the key, or else to the smallest node with the
    same key and deletion position, never to every match. A key has at most one name per position
    and character, so the alphabet size bounds the window partitions.
    """
    deletion_keys = _build_deletion_keys(
        names.toDF("name").filter(length("name") >= MIN_VARIANT_LENGTH)
    )
    exact_match = F.max(when(col("gap") == _NO_DELETION, col("node"))).over(
        Window.partitionBy("rest")
    )
    min_node = F.min("node").over(Window.partitionBy("rest", "gap"))
    return deletion_keys.select(
        "node", coalesce(exact_match, min_node).alias("partner")
    )


def _build_deletion_keys(names: DataFrame) -> DataFrame:
    """Return each name's ``node`` with every deletion position (``gap``) and its key (``rest``).

    Names are processed in chunks. The text outside the chunk containing the deletion is hashed, so
    a very long name yields many short keys rather than many copies of itself.
    """
    name, start = col("name"), col("start")

    def hash_outside_chunk(width: int) -> Column:
        prefix = substr(name, lit(1), start)
        suffix = substr(name, start + width + 1)
        digest = sha2(concat(start.cast("string"), lit(":"), prefix, suffix), 256)
        return when((start == 0) & (length(name) <= width), "").otherwise(digest)

    starts = sequence(lit(0), length(name), lit(_CHUNK_SIZE))
    chunks = names.withColumn("start", explode(starts)).select(
        _node_id(name).alias("node"),
        substr(name, start + 1, lit(_CHUNK_SIZE)).alias("chunk"),
        hash_outside_chunk(_CHUNK_SIZE).alias("outside_gapped"),
        hash_outside_chunk(_CHUNK_SIZE - 1).alias("outside_whole"),
    )
    chunk, position = col("chunk"), col("gap")
    exact_key = named_struct(
        outside=col("outside_whole"), inside=substring(chunk, 1, _CHUNK_SIZE - 1)
    )
    deletion_key = named_struct(
        outside=col("outside_gapped"), inside=overlay(chunk, lit(""), position + 1, 1)
    )
    exploded = chunks.withColumn(
        "gap", explode(sequence(lit(_NO_DELETION), length(chunk) - 1))
    )
    return exploded.select(
        "node",
        "gap",
        when(position == _NO_DELETION, exact_key).otherwise(deletion_key).alias("rest"),
    )
