"""Resample a corpus to target domain weights by soft membership, using only built-in functions.

A naive Bayes classifier, trained on a labelled table, assigns each document a posterior ``p`` over
the domains. A document with ``t`` tokens and sampling rate ``r`` contributes ``r t p`` expected
tokens to the domain totals. Projected gradient descent finds bounded rates that minimise the
squared distance between those totals and the targets. Each step is one aggregation over all
documents.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quotemill.functions.arrays import let, once, index_range
from quotemill.llm.dataflow import stage, with_sampled_labels
from quotemill.llm.tables import split_words

MAX_DOMAINS = 64

_log = logging.getLogger(__name__)
_LOG_PROB_SCALE = 1000
_STEPS_PER_CHECKPOINT = 16


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted naive Bayes domain classifier.

    ``weights`` has one row per word ``bucket``, with a log-likelihood column ``w<i>`` for domain i.
    """

    domains: Sequence[str]
    log_priors: Sequence[float]
    weights: DataFrame
    n_buckets: int


def resample_to_targets(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    token_budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to the target domain mix, emitting each row ``rate`` times on average.

    ``labels`` has ``doc_id`` and ``domain`` for a subset of the documents. ``targets`` gives the
    relative domain weights, and ``token_budget`` the output size as a multiple of the corpus word
    count. Domains without training examples are dropped from the targets; if no domain has any, all
    rates are equal. If the targets are infeasible with rates from 0 to ``max_rate``, the closest
    mix is returned and a warning is logged.

    Adds ``n_tokens``, ``posterior``, ``rate`` and a zero-based ``copy_no``, overwriting any input
    columns with those names. Null or empty texts keep the initial rate. Rows with the same
    ``doc_id``, including null, are classified together and get the same rate. Sampling is
    deterministic for a given ``seed``.
    """
    if (
        min(targets.values(), default=0) < 0
        or not any(targets.values())
        or token_budget <= 0
    ):
        raise ValueError(
            "the budget and a weight must be positive, and no weight negative"
        )
    classifier = fit_classifier(docs, labels, list(targets))
    weights = [targets[domain] for domain in classifier.domains]
    rates = fit_sampling_rates(
        predict_posteriors(docs, classifier), weights, token_budget, max_rate
    )

    uniform_draw = pmod(xxhash64("doc_id", lit(seed), lit("mix")), lit(2**32)) / 2**32
    domain_names = lit(list(classifier.domains)).cast("array<string>")
    copy_counts = rates.withColumns(
        {
            "posterior": map_from_arrays(domain_names, "posterior"),
            "n_copies": floor(col("rate") + uniform_draw).cast("int"),
        }
    )
    # Pack the input columns into a struct to avoid column name collisions in the join.
    packed = docs.select(struct("*").alias("row"))
    sampled = packed.join(
        copy_counts.filter("n_copies > 0"), expr("row.doc_id <=> doc_id")
    )
    copies = sampled.withColumn("copy_no", explode(index_range(col("n_copies"))))
    row = col("row")
    for name in ("n_tokens", "posterior", "rate", "copy_no"):
        row = row.withField(name, col(name))
    return copies.select(row.alias("row")).select("row.*")


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_training_docs: int = 50_000,
    n_buckets: int = 2**16,
    smoothing: float = 0.1,
) -> DomainClassifier:
    """Fit a naive Bayes classifier for ``domains`` on hashed word counts.

    Trains on at most ``max_training_docs`` labelled documents. Each domain's multinomial is
    interpolated with the mean over all domains, which has weight ``smoothing``. Domains whose
    examples contain no words are dropped.
    """
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"at most {MAX_DOMAINS} domains can be mixed")
    domain_labels = labels.filter(col("domain").isin(*domains))
    examples = with_sampled_labels(docs, domain_labels, "domain", max_training_docs)
    tokens = examples.select("domain", explode(split_words(col("text"))).alias("word"))
    columns = {domain: f"n{i}" for i, domain in enumerate(domains)}
    count_exprs = [
        count_if(col("domain") == d).alias(column) for d, column in columns.items()
    ]
    counts = stage(
        tokens.groupBy(_word_bucket(n_buckets)).agg(*count_exprs), "domain-counts"
    )
    sums = counts.agg(*(F.sum(column) for column in columns.values())).first()
    totals = {domain: total for domain, total in zip(domains, sums) if total}

    word_probs = [col(columns[domain]) / total for domain, total in totals.items()]
    ratios = [
        (1 - smoothing) * len(word_probs) * prob / sum(word_probs) + smoothing
        for prob in word_probs
    ]
    log_ratios = [
        F.round(log(x) * _LOG_PROB_SCALE).cast("int").alias(f"w{i}")
        for i, x in enumerate(ratios)
    ]
    log_priors = [
        float(np.log(total / sum(totals.values()))) for total in totals.values()
    ]
    return DomainClassifier(
        list(totals), log_priors, counts.select("bucket", *log_ratios), n_buckets
    )


def predict_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return ``n_tokens`` and the ``posterior`` over the classifier's domains for each ``doc_id``.

    Words are far from independent, so the log-likelihood is divided by the square root of the token
    count. The weights are broadcast, as they have at most ``n_buckets`` rows of ``MAX_DOMAINS``
    integers.
    """
    tokens = docs.select(
        "doc_id", explode_outer(split_words(col("text"))).alias("word")
    )
    hashed = tokens.select("doc_id", _word_bucket(classifier.n_buckets))
    weighted = hashed.join(broadcast(classifier.weights), "bucket", "left")
    n_tokens = count("bucket")
    scale = _LOG_PROB_SCALE * sqrt(greatest(n_tokens, lit(1)))
    logits = [
        prior + coalesce(F.sum(f"w{i}"), lit(0)) / scale
        for i, prior in enumerate(classifier.log_priors)
    ]
    agg_exprs = n_tokens.alias("n_tokens"), array(*logits).cast("array<double>").alias(
        "logits"
    )
    doc_logits = weighted.groupBy("doc_id").agg(*agg_exprs)
    return doc_logits.select(
        "doc_id", "n_tokens", _softmax(col("logits")).alias("posterior")
    )


def fit_sampling_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    token_budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling ``rate``, from 0 to ``max_rate``, to the output of :func:`predict_posteriors`.

    Residuals are preconditioned by the inverse of the domain overlap matrix, the sum of ``t p p'``.
    This makes a step size of 1 safe and converges in one step unless a bound is hit. Iteration stops
    when every total is within ``tolerance`` times the budget of its target, or the totals plateau.
    """
    rates = stage(
        posteriors.withColumn("rate", lit(float(min(token_budget, max_rate)))), "rates"
    )
    overlap = _compute_overlap_matrix(rates, len(weights))
    if not overlap.any() or not any(weights):
        return rates
    budget = token_budget * overlap.sum()
    target_totals = budget * np.array(weights) / sum(weights)
    preconditioner = np.linalg.inv(
        overlap + 1e-9 * overlap.sum() * np.eye(len(weights))
    )

    steps: list[list[float]] = []
    totals = min(token_budget, max_rate) * overlap.sum(axis=1)
    for _ in range(max_steps):
        if np.abs(totals - target_totals).max() <= tolerance * budget:
            break
        if len(steps) == _STEPS_PER_CHECKPOINT:
            rates = stage(_apply_gradient_steps(rates, steps, max_rate), "rates")
            steps = []
        steps.append(np.round(preconditioner @ (totals - target_totals), 9).tolist())
        prev_totals = totals
        totals = _compute_domain_totals(
            _apply_gradient_steps(rates, steps, max_rate), len(weights)
        )
        if np.abs(totals - prev_totals).max() <= tolerance * budget / 100:
            break
    if np.abs(totals - target_totals).max() > tolerance * budget:
        _log.warning(
            "the mix reaches %s tokens instead of %s",
            totals.round(),
            target_totals.round(),
        )
    return _apply_gradient_steps(rates, steps, max_rate)


def _word_bucket(n_buckets: int) -> Column:
    hashed = pmod(xxhash64("word"), lit(n_buckets))
    return when(col("word").isNotNull(), hashed).alias("bucket")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _softmax(logits: Column) -> Column:
    def normalise(values: Column) -> Column:
        return let(
            _array_sum(values), lambda total: transform(values, lambda x: x / total)
        )

    exp_logits = let(
        array_max(logits),
        lambda max_logit: transform(logits, lambda x: exp(x - max_logit)),
    )
    return let(exp_logits, normalise)


def _compute_overlap_matrix(posteriors: DataFrame, n_domains: int) -> np.ndarray:
    """Return the sum of ``t p p'`` over all documents. Each row sums to its domain's token count."""
    matrix = np.zeros((n_domains, n_domains))
    if n_domains:
        exploded = posteriors.select(
            "n_tokens", "posterior", posexplode("posterior").alias("row", "p")
        )
        sums = [F.sum(expr(f"n_tokens * p * posterior[{i}]")) for i in range(n_domains)]
        for row, *values in exploded.groupBy("row").agg(*sums).collect():
            matrix[row] = values
    return matrix


def _compute_domain_totals(rates: DataFrame, n_domains: int) -> np.ndarray:
    sums = [F.sum(expr(f"rate * n_tokens * posterior[{i}]")) for i in range(n_domains)]
    return np.array(rates.agg(*sums).first())


def _apply_gradient_steps(
    rates: DataFrame, steps: list[list[float]], max_rate: float
) -> DataFrame:
    """Apply the gradient descent steps in order, clipping rates to ``[0, max_rate]`` after each."""

    def apply_step(rate: Column, step: Column) -> Column:
        gradient = _array_sum(
            zip_with("posterior", step, lambda p, residual: p * residual)
        )
        return least(greatest(rate - gradient, lit(0.0)), lit(float(max_rate)))

    steps_array = from_json(lit(json.dumps(steps)), "array<array<double>>")
    updated_rate = when(
        col("n_tokens") > 0, aggregate(steps_array, col("rate"), apply_step)
    )
    return rates.withColumn("rate", once(coalesce(updated_rate, "rate")))
