"""Corpus table schemas and readers, plus id, text and word helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    regexp_extract_all,
    struct,
)

from quotemill.llm.workers import prepare_workers
from quotemill.sources.tables import ensure_min_parallelism

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, a single file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use all cores."""
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def sanitised_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by the empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Keep one row per non-null ``key_col``, choosing a row with the maximum ``order_col``.

    Full rows are shuffled only if a key-only scan finds duplicates.
    """
    df = df.filter(col(key_col).isNotNull())
    if df.select(key_col).groupBy(key_col).count().filter("count > 1").count() == 0:
        return df
    max_row = max_by(struct("*"), struct(order_col)).alias("row")
    return df.groupBy(key_col).agg(max_row).select("row.*")


def select_texts_by_id(docs: DataFrame, text: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, one row per id, for Python steps that need unique ids."""
    prepare_workers(docs.sparkSession)
    texts = deduplicate_by_key(
        docs.select(col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    return texts.withColumn("text", text)
