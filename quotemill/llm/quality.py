"""Document quality filtering by rules and a hashed n-gram likelihood ratio, without UDFs.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
estimated from trusted documents and another from the whole raw corpus, as in Xie et al. (2023). A
document's score is its mean log-likelihood ratio per n-gram, compared against a global threshold.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from quotemill.functions.arrays import let, once, index_range, named_struct
from quotemill.llm.dataflow import bounded_sample, stage
from quotemill.llm.lookups import literal_array
from quotemill.llm.tables import WORD_PATTERN, split_words

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOL_PATTERN = "[#*$%&|<>]"
PSEUDO_COUNT = 4

# Weights and thresholds are quantised to thousandths of a nat so that results are reproducible.
_LOG_RATIO_SCALE = 1000


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_buckets: int = 2**16,
    max_trusted_docs: int = 100_000,
    threshold: float | None = None,
) -> DataFrame:
    """Score each document's quality and flag whether to keep it.

    Returns ``doc_id``, the :func:`compute_text_statistics` fields, ``base_failed``, ``kept`` and
    ``log_ratio``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good; null is ignored). Half of the good
    documents, up to ``max_trusted_docs``, form the trusted target set. If no ``threshold`` is
    given, it is tuned to minimise misclassifications on the remaining labelled documents. If there
    are no good or no bad examples, only the base rules reject documents.

    Null text is treated as empty: it scores 0 and fails the base rules. A score equal to the
    threshold passes. Duplicate rows each get a result, and other columns are ignored.
    """
    labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    labels_by_doc = labels_by_doc.agg((F.max("quality") == 1).alias("is_good"))
    eligible_df = labels_by_doc.filter(
        col("is_good") & (xxhash64("doc_id") < 0)
    ).select("doc_id")
    trusted_df = broadcast(
        stage(bounded_sample(eligible_df, "doc_id", max_trusted_docs), "trusted")
    )
    weights = compute_log_ratios(docs, trusted_df, n_buckets)

    def compute_metrics(text: Column, tokens: Column) -> Column:
        return compute_text_statistics(text, tokens).withField(
            "log_ratio", _mean_weight(tokens, weights)
        )

    text = coalesce("text", lit(""))
    metrics_df = docs.select(
        "doc_id",
        once(let(split_words(text), partial(compute_metrics, text))).alias("facts"),
    )
    scored_df = stage(metrics_df.select("doc_id", "facts.*"), "quality-scores")
    fails_base_rules = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    if threshold is None:
        holdout_df = labels_by_doc.join(trusted_df, "doc_id", "anti")
        threshold = _find_best_threshold(
            scored_df.filter(~fails_base_rules).join(holdout_df, "doc_id")
        )
    is_kept = ~fails_base_rules & (col("log_ratio") >= threshold)
    base_columns = scored_df.columns[:-1]
    return scored_df.select(
        *base_columns,
        fails_base_rules.alias("base_failed"),
        is_kept.alias("kept"),
        "log_ratio",
    )


def compute_text_statistics(text: Column, tokens: Column) -> Column:
    """Return a struct of count statistics for a text and its tokens.

    ``word_chars`` counts code points in words, ``n_symbols`` counts matches of ``SYMBOL_PATTERN``,
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a ``REPEAT_WINDOW``-word window that occurs more than
    once in the text.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    return named_struct(
        **{name: count.cast("bigint") for name, count in counts.items()}
    )


def compute_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, n_buckets: int
) -> np.ndarray:
    """Return each bucket's log ratio of its frequency in trusted documents to that in all documents.

    Both are counted in one scan. Additive smoothing adds ``PSEUDO_COUNT`` to each target bucket and
    a proportional amount to the corpus. This shrinks the weights of rare n-grams, which avoids
    penalising less common languages.
    """
    trusted_flags_df = trusted_ids.select("doc_id", lit(True).alias("is_trusted"))
    texts_df = docs.select("doc_id", "text").join(trusted_flags_df, "doc_id", "left")
    buckets = let(
        split_words(col("text")), lambda tokens: _ngram_buckets(tokens, n_buckets)
    )
    ngrams_df = texts_df.select(explode(buckets).alias("bucket"), "is_trusted")
    counts = (
        ngrams_df.groupBy("bucket").agg(F.count("is_trusted"), F.count("*")).collect()
    )

    bucket_ids, target_counts, corpus_counts = (
        np.array(counts, np.int64).reshape(-1, 3).T
    )
    expected_counts = corpus_counts * (
        target_counts.sum() / max(1, corpus_counts.sum())
    )
    weights = np.zeros(n_buckets)
    weights[bucket_ids] = np.log(
        (target_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT)
    )
    return weights


def _ngram_buckets(tokens: Column, n_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram."""

    def hash_bucket(*ngram: Column) -> Column:
        return pmod(xxhash64(*ngram), lit(n_buckets)).cast("int")

    next_tokens = F.slice(tokens, 2, size(tokens))
    bigram_buckets = transform(
        next_tokens, lambda next_token, i: hash_bucket(get(tokens, i), next_token)
    )
    return concat(transform(tokens, lambda word: hash_bucket(word)), bigram_buckets)


def _mean_weight(tokens: Column, weights: np.ndarray) -> Column:
    """Return the mean n-gram weight. The weights are a fixed-size array literal to avoid a join."""
    weight_lookup = literal_array(np.rint(weights * _LOG_RATIO_SCALE).astype(int))
    buckets = _ngram_buckets(tokens, len(weights))
    total = aggregate(
        buckets, lit(0).cast("bigint"), lambda acc, bucket: acc + weight_lookup[bucket]
    )
    return total / greatest(2 * size(tokens) - 1, lit(1)) / _LOG_RATIO_SCALE


def _find_best_threshold(labelled_df: DataFrame) -> float:
    """Return the midpoint of the lowest gap between scores that minimises misclassifications."""
    score_bin = floor(col("log_ratio") * _LOG_RATIO_SCALE).alias("level")
    histogram = (
        labelled_df.groupBy(score_bin).agg(count_if("is_good"), F.count("*")).collect()
    )
    bins, n_good, n_docs = np.array(sorted(histogram), np.int64).reshape(-1, 3).T
    # Change in the error count from rejecting everything up to each bin, excluding the highest.
    error_deltas = np.cumsum(n_good - (n_docs - n_good))[:-1]
    if not n_good.any() or error_deltas.min(initial=0) == 0:
        return -math.inf
    last_rejected = error_deltas.argmin()
    return (
        float(bins[last_rejected] + 1 + bins[last_rejected + 1]) / 2 / _LOG_RATIO_SCALE
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated windows.

    A cheap hash check rules out most texts. For the rest, the windows are sorted and compared.
    """
    starts = index_range(size(tokens) - REPEAT_WINDOW + 1)

    def window_tokens(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(REPEAT_WINDOW)]

    def count_covered_words(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return window.text.isin(
                get(sorted_windows, i - 1).text, get(sorted_windows, i + 1).text
            )

        duplicate_starts = F.filter(sorted_windows, has_duplicate).start
        covered_positions = transform(
            duplicate_starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(covered_positions)))

    hashes = transform(starts, lambda start: xxhash64(*window_tokens(start)))
    windows = transform(
        starts,
        lambda start: named_struct(
            text=concat_ws(" ", *window_tokens(start)), start=start
        ),
    )
    return when(let(hashes, _count_duplicates) == 0, 0).otherwise(
        let(sort_array(windows), count_covered_words)
    )
