"""Corpus pipeline: toxicity filtering, boilerplate removal, deduplication, mixing and tokenization.

Each stage takes a session, the previous stage's output, and the input table directory. All stages
except the last return the ``documents`` schema; extra input columns are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from quotemill.llm import queries, tokenization
from quotemill.llm.boilerplate import drop_boilerplate_lines
from quotemill.llm.dataflow import stage
from quotemill.llm.mixing import resample_to_targets
from quotemill.llm.near_dedup import drop_near_duplicates
from quotemill.llm.tables import DOCUMENT_COLUMNS, read_table
from quotemill.llm.toxicity import with_toxicity
from quotemill.sources.tables import ensure_min_parallelism


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold. Null and empty texts score lowest."""
    scored_df = with_toxicity(docs, queries.train_toxicity_model(spark, docs, sf_dir))
    return scored_df.filter(col("toxicity.score") < queries.TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and update ``n_chars`` to match. No rows are dropped."""
    cleaned_df = drop_boilerplate_lines(
        docs.select(DOCUMENT_COLUMNS), host=col("source")
    )
    n_chars = when(col("n_dropped_lines") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the lowest id per cluster.

    Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target language weights. Upsampled rows share the same id."""
    labels_df = queries.load_language_labels(spark, docs, sf_dir)
    resampled_df = resample_to_targets(
        docs.select(DOCUMENT_COLUMNS), labels_df, queries.TARGET_WEIGHTS
    )
    return resampled_df.select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids and flag whether the encoding round-trips."""
    return tokenization.encode(docs.select(DOCUMENT_COLUMNS), tokenization.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_per_class),
    ("mixing", mix_languages),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, ensure_min_parallelism(docs), sf_dir), name)
    return docs
