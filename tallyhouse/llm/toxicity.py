"""Compression-based toxicity scoring: toxic text compresses better with a zstd dictionary trained on toxic text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    rolling_hashes,
    rows_as_lists,
    split_batches,
    text_slices,
)
from tallyhouse.llm.compression_windows import WindowScorer, encode_words
from tallyhouse.llm.documents import (
    DOC_ID,
    TEXT,
    deduplicate_labels,
    limit_arrow_batches,
    map_texts,
    select_texts,
)
from tallyhouse.llm.words import tokenize_alphanumeric
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.scratch import materialize_with_metrics

# A code is class-specific if it is still twice as frequent in that class after subtracting this many standard errors.
_MIN_Z_SCORE = 2.5

# A code is common if its count exceeds this in both classes.
_MIN_COMMON_COUNT = 10

# Candidate thresholds for calibration, in bytes saved per window.
_GAIN_THRESHOLDS = (3, 7, 11)

# Bin width used to quantize the features of labelled documents for aggregation during calibration.
_EVIDENCE_STEP = 0.1

_L2_PENALTY = 0.05

# Index of the maximum gain in the feature vector.
_MAX_GAIN = 1


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class compression dictionaries, a window gain threshold and logistic regression weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    least_gain: int
    weights: np.ndarray


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on the documents labelled 1 or 0 in ``labels`` (doc_id, label), then score all documents.

    Every window of every text is compressed. Null texts are treated as empty. If there are no labels, all scores are 0.

    Returns:
        One row per input row with doc_id and score (the probability of label 1).
    """
    model = fit_toxicity_model(docs, labels)
    return docs.select(
        F.expr(DOC_ID).alias("doc_id"), toxicity_score_column(model).alias("score")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns. Does not shuffle."""
    limit_arrow_batches(docs.sparkSession)
    return docs.filter(toxicity_score_column(model) < threshold)


def toxicity_score_column(model: ToxicityModel) -> Column:
    """Return a column expression for the probability that ``text`` is toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = WindowScorer(model.toxic_dictionary, model.ordinary_dictionary)
        for texts in batches:
            features = [
                scorer.evidence(texts[rows], [model.least_gain])[0]
                for rows in text_slices(texts)
            ]
            yield pa.array(
                _sigmoid(_add_intercept(np.concatenate(features)) @ model.weights)
            )

    return score(F.expr(TEXT))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 4000,
    max_codes: int = 2048,
) -> ToxicityModel:
    """Train a dictionary on each class, then calibrate the threshold and the weights on all labelled documents.

    Args:
        max_docs_per_class: Maximum number of labelled ids per class used to train the dictionaries, sampled by hash.
        max_codes: Maximum number of stem and word codes per dictionary, at eight bytes each.
    """
    texts = select_texts(docs)
    unique_labels = deduplicate_labels(labels)
    toxic, non_toxic = (
        unique_labels.filter(f"label = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_docs_per_class)
        for label in (1, 0)
    )
    dictionaries = _train_dictionaries(
        texts.join(F.broadcast(toxic.union(non_toxic)), "doc_id"), max_codes
    )
    return ToxicityModel(
        *dictionaries,
        *_calibrate(
            balanced_join(texts, unique_labels, ["doc_id"], "inner"), dictionaries
        ),
    )


def _train_dictionaries(sample: DataFrame, max_codes: int) -> tuple[bytes, bytes]:
    """Build the toxic and non-toxic dictionaries from class-specific codes followed by the most common shared codes.

    Toxic text consists mostly of ordinary words, so dictionaries based on frequency alone would differ mainly by noise.
    Each code is counted once per distinct context (previous and next word), so that duplicates and boilerplate do not
    make their words appear class-specific.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_alphanumeric(batch["text"])
            codes = encode_words(words)
            # Insert zero separators so that contexts do not cross document boundaries.
            contexts = rolling_hashes(np.insert(codes[:, 1], words.offsets, 0), 3)
            doc_idx = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
            columns = {
                "codes": rows_as_lists(codes),
                "context": contexts[np.arange(len(codes)) + doc_idx].view(np.int64),
                "label": batch["label"].take(doc_idx),
            }
            yield pa.record_batch(columns)

    occurrences = map_texts(
        sample, extract_occurrences, "codes array<long>, context long, label int"
    ).distinct()
    occurrences = occurrences.selectExpr("explode(codes) AS code", "label")
    counts = summarize(occurrences, ["code"], n1="sum(label)", n0="sum(1 - label)")
    counts, totals = materialize_with_metrics(
        counts, "code-counts", n1="sum(n1)", n0="sum(n0)"
    )

    def build_specificity_expr(target: str, other: str) -> str:
        log_ratio = f"ln(({target} + 0.5D) / {totals[target] or 1} / ({other} + 0.5D) * {totals[other] or 1})"
        return f"{log_ratio} - {_MIN_Z_SCORE} * sqrt(1 / ({target} + 0.5D) + 1 / ({other} + 0.5D)) - ln(2)"

    def collect_top_codes(score_expr: str) -> bytes:
        ranked = (
            counts.filter(f"{score_expr} > 0")
            .orderBy(F.expr(score_expr).desc(), "code")
            .limit(max_codes // 2)
        )
        return ranked.toArrow()["code"].to_numpy().astype("<i8").tobytes()

    toxic = build_specificity_expr("n1", "n0")
    non_toxic = build_specificity_expr("n0", "n1")
    # Add padding because zstandard does not match the last eight bytes of a dictionary.
    common = collect_top_codes(
        f"if(greatest({toxic}, {non_toxic}) > 0, 0, least(n0, n1) - {_MIN_COMMON_COUNT})"
    ) + bytes(8)
    return collect_top_codes(toxic) + common, collect_top_codes(non_toxic) + common


def _calibrate(
    labelled: DataFrame, dictionaries: tuple[bytes, bytes]
) -> tuple[int, np.ndarray]:
    """Return the window gain threshold and logistic regression weights that minimize the regularized log loss."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = WindowScorer(*dictionaries)
        for batch in split_batches(batches):
            for min_gain, features in zip(
                _GAIN_THRESHOLDS, scorer.evidence(batch["text"], _GAIN_THRESHOLDS)
            ):
                bins = rows_as_lists(
                    np.rint(features / _EVIDENCE_STEP).astype(np.int32)
                )
                yield pa.record_batch(
                    {
                        "gain": np.full(len(batch), min_gain),
                        "cell": bins,
                        "label": batch["label"],
                    }
                )

    binned_df = map_texts(
        labelled, extract_features, "gain long, cell array<int>, label int"
    )
    histogram = sorted(
        summarize(
            binned_df, ["gain", "cell"], n="count(*)", n_toxic="sum(label)"
        ).collect()
    )
    if not histogram:
        return _GAIN_THRESHOLDS[0], np.array([0, 0, 0, 0, -np.inf])
    gains, bins, n, n_toxic = map(np.array, zip(*histogram))
    features = _add_intercept(bins * _EVIDENCE_STEP)
    fits = []
    for gain in _GAIN_THRESHOLDS:
        counts = n[gains == gain], n_toxic[gains == gain]
        weights, loss = _fit_logistic(features[gains == gain], *counts)
        if weights[_MAX_GAIN] < 0:
            # Refit without max gain: a dense toxic passage must not score lower than the same words spread out.
            weights, loss = _fit_logistic(
                features[gains == gain] * (np.arange(len(weights)) != _MAX_GAIN),
                *counts,
            )
        fits.append((loss, gain, weights))
    return min(fits)[1:]


def _fit_logistic(
    features: np.ndarray, n: np.ndarray, n_positive: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression to counts using damped Newton steps, and return (weights, loss)."""

    def loss(weights: np.ndarray) -> float:
        return (
            n @ np.logaddexp(0, features @ weights)
            - n_positive @ features @ weights
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (n * probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (n * probs - n_positive) + _L2_PENALTY * weights
        )
        new_weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(new_weights) > loss(weights) * (1 - 1e-9):
            return weights, loss(weights)
        weights = new_weights


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
