"""Named queries. Each takes a Spark session and the input table directory and runs one operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from quotemill.functions.arrays import count_where, once, total
from quotemill.llm import neighbours, tokenization, toxicity
from quotemill.llm.boilerplate import drop_boilerplate_lines
from quotemill.llm.mixing import resample_to_targets
from quotemill.llm.near_dedup import cluster_near_duplicates
from quotemill.llm.quality import score_quality
from quotemill.llm.substring_dedup import remove_repeated_windows
from quotemill.llm.suffix_dedup import remove_repeated_bytes
from quotemill.llm.tables import read_corpus, read_table

TOXICITY_THRESHOLD = 0.7
# Target fraction of words per language in the resampled corpus.
TARGET_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def is_holdout() -> Column:
    """Return a predicate for the third of documents held out for toxicity evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled ``docs``, excluding the holdout set."""
    return toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout())
    )


def load_language_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return ``doc_id`` and the language, as ``domain``, for documents in the ``labels`` table."""
    labels_df = read_table(spark, data_dir, "labels")
    return docs.select("doc_id", col("lang").alias("domain")).join(
        labels_df, "doc_id", "semi"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its significant toxic passages."""
    docs = read_corpus(spark, data_dir)
    scored_df = toxicity.with_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    )
    toxicity_df = scored_df.select("doc_id", once(col("toxicity")).alias("toxicity"))
    predicted = (
        (col("toxicity.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    held_out = is_holdout().alias("held_out")
    return toxicity_df.select(
        "doc_id", held_out, "toxicity.score", predicted, "toxicity.passages"
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences (including the first) of repeated 200-byte strings and summarise."""
    deduplicated_df = remove_repeated_bytes(
        read_corpus(spark, data_dir), keep_first=False
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        total(col("removed"), lambda span: span.end - span.start).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, marking the first document of each cluster as kept."""
    clusters_df = cluster_near_duplicates(read_corpus(spark, data_dir))
    return clusters_df.withColumn("kept", col("doc_id") == col("class_id"))


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each repeated 20-word window and summarise."""
    deduplicated_df = remove_repeated_windows(read_corpus(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as kept if they pass the base rules and resemble those labelled as good."""
    return score_quality(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0")
    )


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents so that the detected languages match their target weights."""
    docs = read_corpus(spark, data_dir)
    return resample_to_targets(
        docs, load_language_labels(spark, docs, data_dir), TARGET_WEIGHTS
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that recur across a site's documents, using ``source`` as the site."""
    return drop_boilerplate_lines(read_corpus(spark, data_dir), host=col("source"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document and report whether its text round-trips."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return tokenization.encode(docs, tokenization.read_model())


QUERIES = (
    toxicity_scores,
    repeated_byte_removal,
    near_duplicates,
    repeated_window_removal,
    quality_verdicts,
    nearest_neighbours,
    language_mix,
    boilerplate_removal,
    token_round_trip,
)
