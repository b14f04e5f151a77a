"""Toxic passage detection using maximal-scoring segments of token log-odds.

Each token is scored by its log-odds between toxic and clean documents under Dirichlet priors. The
algorithm of Ruzzo and Tompa (1999) finds all maximal-scoring segments in linear time. In clean text
of ``n`` tokens, about ``K n exp(-lambda s)`` segments are expected to score at least ``s`` (Karlin
and Altschul, 1990). This extreme-value distribution gives each segment a p-value adjusted for
document length, and the significant segments are aggregated into the document's evidence score.
"""

import math
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    col,
    count_if,
    desc,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.functions.arrays import let
from quotemill.llm import buffers
from quotemill.llm.dataflow import stage, with_sampled_labels
from quotemill.llm.tables import sanitised_text
from quotemill.llm.workers import prepare_workers

# Out-of-vocabulary words fall back to their longest known stem with one of these character lengths.
STEM_LENGTHS = (6, 4)
MIN_LOG_ODDS = 2.0
SIGNIFICANCE = 0.05

# Scores are fixed-point integers (thousandths of a nat), so sums do not depend on batch boundaries.
_LOG_ODDS_SCALE = 1000
_MIN_DRIFT = 0.01
_PREFILTER_BITS = 20
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
_SCAN_TYPE = pa.struct({"n_tokens": pa.int64(), "segments": pa.list_(_SEGMENT_TYPE)})


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of discriminative words and stems, their scores, and a default token score."""

    features: np.ndarray
    scores: np.ndarray
    background: int


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, null distribution parameters (lambda, ln K) and logistic calibration weights."""

    lexicon: Lexicon
    decay: float
    log_density: float
    intercept: float = -4.0
    slope: float = 2.0


class Segment(NamedTuple):
    """Items ``first`` to ``last`` inclusive, with the cumulative score before and after them."""

    first: int
    last: int
    low: int
    high: int


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 100_000,
    max_lexicon_size: int = 100_000,
    prior_count: float = 1.0,
) -> ToxicityModel:
    """Fit a model on the ``text`` of at most ``max_training_docs`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is ignored). Each token gets
    ``prior_count`` pseudo-counts, split in proportion to the class sizes. If either class has no
    examples, the lexicon is empty and every document gets the same score.
    """
    prepare_workers(docs.sparkSession)
    toxic_labels = labels.select("doc_id", (col("toxic") == 1).alias("toxic"))
    examples = with_sampled_labels(docs, toxic_labels, "toxic", max_training_docs)
    examples = examples.withColumn("text", sanitised_text())
    lexicon = _fit_lexicon(examples, max_lexicon_size, prior_count)
    scans = stage(
        examples.select("toxic", _scan_text(col("text"), lexicon).alias("scan")),
        "segments",
    )
    return _fit_score_calibration(
        scans, ToxicityModel(lexicon, *_fit_null_distribution(scans))
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add or replace the struct column ``output_col``, without shuffling or dropping rows.

    Its ``score`` is the probability that the ``text`` is toxic. Its ``passages`` are the
    significant segments: ``start`` and ``end`` in code points, ``log_odds`` and ``p_value``.
    Null and empty texts get no passages and the minimum score.
    """

    def build_result(segments: Column) -> Column:
        logit = model.intercept + model.slope * _compute_evidence(segments)
        passages = F.filter(segments, lambda segment: segment.p_value <= SIGNIFICANCE)
        return struct(
            (1 / (1 + exp(-logit))).alias("score"), passages.alias("passages")
        )

    prepare_workers(docs.sparkSession)
    segments = let(
        _scan_text(sanitised_text(), model.lexicon),
        lambda scan: _with_p_values(scan, model),
    )
    return docs.withColumn(output_col, let(segments, build_result))


def find_maximal_segments(lows: Iterable[int], highs: Iterable[int]) -> list[Segment]:
    """Find maximal-scoring segments from cumulative scores before and after each positive item."""
    segments: list[Segment] = []
    nearest_lower: list[int] = []
    for item_idx, (low, high) in enumerate(zip(lows, highs)):
        first, prev_idx = item_idx, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].low >= low:
                prev_idx = nearest_lower[prev_idx]
            if prev_idx < 0 or segments[prev_idx].high >= high:
                break
            first = segments[prev_idx].first
            low = segments[prev_idx].low
            resume_idx = nearest_lower[prev_idx]
            del segments[prev_idx:], nearest_lower[prev_idx:]
            prev_idx = resume_idx
        segments.append(Segment(first, item_idx, low, high))
        nearest_lower.append(prev_idx)
    return segments


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask, indexed by code point, that is true for letters, marks and numbers."""
    categories = (
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    return np.fromiter((category in "LMN" for category in categories), bool)


def _tokenize(texts: pa.Array) -> tuple[buffers.Runs, np.ndarray]:
    """Return token spans in code points, and a row of hashes for words and for each stem length."""
    lowercased = pc.utf8_lower(texts)
    concatenated = buffers.flatten_bytes(lowercased)[0].tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    doc_offsets = buffers.sizes_to_offsets(pc.utf8_length(lowercased).to_numpy())
    tokens = buffers.find_runs(_word_character_mask().take(code_points), doc_offsets)
    ends = [
        tokens.ends,
        *(np.minimum(tokens.starts + n, tokens.ends) for n in STEM_LENGTHS),
    ]
    hashes = buffers.hash_spans(code_points, tokens.starts, np.stack(ends))
    return tokens, hashes + np.arange(len(ends), dtype=np.uint64)[:, None]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features by class within each block. Each word is counted once per document."""
    for batch in batches:
        for block in buffers.iter_block_slices(batch["text"], 16 * buffers.BLOCK_BYTES):
            rows = batch[block]
            tokens, hashes = _tokenize(rows["text"])
            doc_idx = np.repeat(
                np.arange(len(rows), dtype=np.uint64), np.diff(tokens.first)
            )
            _, unique_idx = np.unique(hashes[0] + doc_idx, return_index=True)
            is_toxic = np.asarray(rows["toxic"])[doc_idx[unique_idx]]
            for level, level_hashes in enumerate(hashes[:, unique_idx]):
                features, feature_idx = np.unique(level_hashes, return_inverse=True)
                yield pa.record_batch(
                    {
                        "feature": features.view(np.int64),
                        "is_word": np.full(len(features), level == 0),
                        "toxic": np.bincount(
                            feature_idx[is_toxic], minlength=len(features)
                        ),
                        "clean": np.bincount(
                            feature_idx[~is_toxic], minlength=len(features)
                        ),
                    }
                )


def _fit_lexicon(
    examples: DataFrame, max_lexicon_size: int, prior_count: float
) -> Lexicon:
    """Select features with large absolute log-odds that pass a Bonferroni-corrected G-test."""
    schema = "feature bigint, is_word boolean, toxic bigint, clean bigint"
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    partial_counts = examples.mapInArrow(_count_features, schema)
    counts = stage(
        partial_counts.groupBy("feature", "is_word").agg(*sums), "token-counts"
    )
    n_toxic, n_clean, n_words = counts.where("is_word").agg(*sums, F.count("*")).first()
    if not n_toxic or not n_clean:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0, np.int64), -1)

    toxic_ratio = n_toxic / (n_toxic + n_clean)
    toxic, clean = col("toxic"), col("clean")
    log_odds = log(
        (toxic / toxic_ratio + prior_count) / (clean / (1 - toxic_ratio) + prior_count)
    )
    gain = sum(
        when(
            count > 0, count * log(count / ((toxic + clean) * expected_ratio))
        ).otherwise(0.0)
        for count, expected_ratio in ((toxic, toxic_ratio), (clean, 1 - toxic_ratio))
    )
    scored = counts.withColumns({"log_odds": log_odds, "gain": gain})
    significant = scored.where(
        (F.abs("log_odds") >= MIN_LOG_ODDS) & (col("gain") > math.log(n_words))
    )
    selected = (
        significant.orderBy(desc("gain"), "feature").limit(max_lexicon_size).toArrow()
    )

    words = selected.filter(selected["is_word"])
    oov_toxic = (n_toxic - words["toxic"].to_numpy().sum()) / toxic_ratio + prior_count
    oov_clean = (n_clean - words["clean"].to_numpy().sum()) / (
        1 - toxic_ratio
    ) + prior_count
    background = min(math.log(oov_toxic / oov_clean), -_MIN_DRIFT)
    features = selected["feature"].to_numpy().view(np.uint64)
    scores = np.rint(selected["log_odds"].to_numpy() * _LOG_ODDS_SCALE).astype(np.int64)
    order = np.argsort(features)
    return Lexicon(features[order], scores[order], round(background * _LOG_ODDS_SCALE))


def _scan_text(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct with the text's token count and all its maximal-scoring segments."""

    @arrow_udf(from_arrow_type(_SCAN_TYPE))
    def scan_segments(texts: pa.Array) -> pa.Array:
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[lexicon.features >> (64 - _PREFILTER_BITS)] = True
        scans = (
            _scan_block(texts[block], lexicon, prefilter)
            for block in buffers.iter_block_slices(texts)
        )
        return pa.array([scan for block in scans for scan in block], _SCAN_TYPE)

    return scan_segments(text)


def _scan_block(
    texts: pa.Array, lexicon: Lexicon, prefilter: np.ndarray
) -> Iterator[tuple]:
    tokens, hashes = _tokenize(texts)
    scores = np.full(len(tokens.starts), lexicon.background)
    for level_hashes in hashes[::-1]:
        candidates = np.flatnonzero(
            prefilter[(level_hashes >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        lexicon_idx = np.searchsorted(lexicon.features[:-1], level_hashes[candidates])
        is_known = lexicon.features[lexicon_idx] == level_hashes[candidates]
        scores[candidates[is_known]] = lexicon.scores[lexicon_idx[is_known]]

    prefix_sums = buffers.sizes_to_offsets(scores)
    positive_idx = np.flatnonzero(scores > 0)
    lows = prefix_sums[positive_idx].tolist()
    highs = prefix_sums[positive_idx + 1].tolist()
    starts = tokens.starts[positive_idx].tolist()
    ends = tokens.ends[positive_idx].tolist()
    doc_bounds = np.searchsorted(positive_idx, tokens.first).tolist()
    doc_offsets = buffers.sizes_to_offsets(pc.utf8_length(texts).to_numpy()).tolist()
    for n_tokens, offset, i, j in zip(
        np.diff(tokens.first).tolist(), doc_offsets, doc_bounds, doc_bounds[1:]
    ):
        segments = [
            (
                starts[i + first] - offset,
                ends[i + last] - offset,
                (high - low) / _LOG_ODDS_SCALE,
            )
            for first, last, low, high in find_maximal_segments(lows[i:j], highs[i:j])
        ]
        yield n_tokens, segments


def _fit_null_distribution(scans: DataFrame) -> tuple[float, float]:
    """Estimate lambda and ln K from clean documents, using peaks over threshold ``MIN_LOG_ODDS``.

    A pseudo-observation with an excess of one nat keeps both defined when there are no segments.
    """
    segments = col("scan.segments")
    excess = aggregate(
        segments, lit(0.0), lambda acc, segment: acc + segment.log_odds - MIN_LOG_ODDS
    )
    totals = (F.sum(size(segments)), F.round(F.sum(excess), 3), F.sum("scan.n_tokens"))
    observed = scans.where("NOT toxic").agg(*totals).first()
    n_peaks, total_excess, n_tokens = (1 + (total or 0) for total in observed)
    decay = n_peaks / total_excess
    return decay, math.log(n_peaks / n_tokens) + decay * MIN_LOG_ODDS


def _with_p_values(scan: Column, model: ToxicityModel) -> Column:
    """Add each segment's Gumbel p-value: the probability that equally long clean text scores as high."""

    def compute_p_value(segment: Column) -> Column:
        log_expected = (
            model.log_density + log(scan.n_tokens) - model.decay * segment.log_odds
        )
        return greatest(-expm1(-exp(log_expected)), lit(sys.float_info.min))

    return transform(
        scan.segments,
        lambda segment: segment.withField("p_value", compute_p_value(segment)),
    )


def _compute_evidence(segments: Column) -> Column:
    """Return log1p of the total surprisal of significant segments, or of the best segment if none."""
    significant = F.filter(segments.p_value, lambda p: p <= SIGNIFICANCE)
    surprisal = aggregate(significant, lit(0.0), lambda acc, p: acc - log(p))
    return log1p(greatest(surprisal, -log(array_min(segments.p_value))))


def _fit_score_calibration(scans: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit a logistic regression on binned evidence, weakly regularised towards the model's weights."""
    evidence = F.round(
        let(_with_p_values(col("scan"), model), _compute_evidence), 2
    ).alias("evidence")
    bins = scans.groupBy(evidence).agg(count_if("toxic"), F.count("*")).collect()
    values, n_toxic, n_docs = np.array(sorted(bins), float).reshape(-1, 3).T
    design = np.column_stack([np.ones_like(values), values])
    weights = prior = np.array([model.intercept, model.slope])
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = design.T @ (n_docs * probs - n_toxic) + weights - prior
        hessian = (design.T * n_docs * probs * (1 - probs)) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, 4 * np.abs(step).max())
    return replace(
        model, intercept=float(weights[0]), slope=max(0.0, float(weights[1]))
    )
