"""A quality classifier: kernel ridge regression on random Fourier features, with isotonic calibration."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import rows_as_lists, split_batches
from tallyhouse.llm.documents import deduplicate_labels, map_texts, select_texts
from tallyhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.scratch import materialize, materialize_with_metrics

# Each task emits a full matrix of partial sums, so it needs enough rows to amortize that cost.
_ROWS_PER_SUM = 20_000

# Bin width of the ridge score histogram used for calibration. Scores are clipped to [-1, 2].
_SCORE_STEP = 0.001


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel (Rahimi and Recht, 2007), plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int = 0
    ) -> FourierFeatures:
        """Sample features for the kernel ``exp(-|(x - y) / length_scales|**2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: pa.ListArray) -> np.ndarray:
        angles = (
            points.flatten().to_numpy().reshape(-1, len(self.frequencies))
            @ self.frequencies
            + self.phases
        )
        return np.column_stack(
            [np.cos(angles) * math.sqrt(2 / len(self.phases)), np.ones(len(angles))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve that maps a ridge score to the probability of good quality."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights,
            self.ridge_scores,
            self.probabilities,
        )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the documents labelled 1 or 0 in ``labels`` (doc_id, label), then score all documents.

    The texts are scanned once. Null text is scored as an empty string. If there are no labels, every score is 0.5.

    Returns:
        One row per input row: doc_id and score (the probability of label 1).
    """
    statistics = materialize(compute_document_statistics(docs), "statistics")
    return apply_quality_model(statistics, fit_quality_model(statistics, labels))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return (doc_id, statistics), with each array ordered as in ``text_statistics.STATISTICS``."""

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            statistics = rows_as_lists(compute_text_statistics(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    return map_texts(
        select_texts(docs),
        compute_batch_statistics,
        "doc_id long, statistics array<double>",
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 1.0,
    l2_penalty: float = 0.05,
) -> QualityModel:
    """Fit the model on all labelled rows of ``compute_document_statistics``.

    Only fixed-size aggregates are collected to the driver.

    Args:
        bandwidth: Kernel bandwidth, as a multiple of a document's typical distance from the corpus mean.
        l2_penalty: Ridge regularization strength.
    """
    stddevs = statistics.selectExpr(
        *(f"stddev_pop(statistics[{i}])" for i in range(len(STATISTICS)))
    ).first()
    length_scales = (
        bandwidth
        * math.sqrt(len(STATISTICS))
        * np.array([max(stddev or 0, 1e-3) for stddev in stddevs])
    )
    features = FourierFeatures.draw(length_scales, n_features)

    examples = balanced_join(
        statistics, deduplicate_labels(labels), ["doc_id"], "inner"
    ).drop("doc_id")
    examples, metrics = materialize_with_metrics(examples, "examples", n="count(*)")
    examples = examples.coalesce(metrics["n"] // _ROWS_PER_SUM + 1)
    gram, moments = _compute_normal_equations(examples, features)
    gram_inverse = np.linalg.inv(gram + l2_penalty * np.eye(len(gram)))
    weights = gram_inverse @ moments
    return QualityModel(
        features,
        weights,
        *fit_isotonic_regression(
            *_compute_leave_one_out_scores(examples, features, weights, gram_inverse)
        ),
    )


def apply_quality_model(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, score) for each row of ``compute_document_statistics``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": model(batch["statistics"])}
            )

    return statistics.mapInArrow(score_batches, "doc_id long, score double")


def fit_isotonic_regression(
    scores: np.ndarray, n: np.ndarray, n_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending ``scores`` and their best-fit non-decreasing positive rates (pool adjacent violators)."""
    if not len(scores):
        return np.zeros(1), np.full(1, 0.5)
    pools = []
    for pool in np.column_stack([n_positive, n, np.ones(len(n))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, totals, pool_sizes = np.array(pools).T
    return scores, np.repeat(positives / totals, pool_sizes.astype(int))


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X.T @ X`` and ``X.T @ y`` by aggregating per-partition partial sums element-wise."""
    n_cols = len(features.phases) + 2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((n_cols, n_cols))
        for batch in batches:
            augmented = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy()]
            )
            products += augmented.T @ augmented
        i, j = np.triu_indices(n_cols)
        yield pa.record_batch({"i": i, "j": j, "product": products[i, j]})

    partial_sums = examples.mapInArrow(sum_partition, "i long, j long, product double")
    i, j, totals = map(
        np.asarray,
        summarize(partial_sums, ["i", "j"], total="sum(product)").toArrow().columns,
    )
    products = np.zeros((n_cols, n_cols))
    products[i, j] = products[j, i] = totals
    return products[:-1, :-1], products[:-1, -1]


def _compute_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a histogram (scores, n, n_positive) of the examples' leave-one-out ridge scores."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix = features(batch["statistics"])
            leverage = ((design_matrix @ gram_inverse) * design_matrix).sum(axis=1)
            loo_scores = (
                design_matrix @ weights - leverage * batch["label"].to_numpy()
            ) / (1 - leverage)
            bins = np.rint(loo_scores.clip(-1, 2) / _SCORE_STEP).astype(np.int64)
            yield pa.record_batch({"step": bins, "label": batch["label"]})

    scored = examples.mapInArrow(score_batches, "step long, label int")
    counts = (
        summarize(scored, ["step"], n="count(*)", n_positive="sum(label)")
        .toArrow()
        .sort_by("step")
    )
    bins, n, n_positive = map(np.asarray, counts.columns)
    return bins * _SCORE_STEP, n, n_positive
