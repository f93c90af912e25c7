"""Topic modelling of text files using latent Dirichlet allocation with batch variational EM (Blei et al., 2003)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import extract_normalized_words
from tallyhouse.operators.aggregates import count_by_key, summarize
from tallyhouse.operators.ordering import top_k
from tallyhouse.operators.text import with_word_counts
from tallyhouse.scratch import materialize_with_metrics

# A batch of documents, their topic mixtures, and the per-topic weights of each of their words.
InferredBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]
InferenceFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[InferredBatch]]

_DOC_TOPIC_PRIOR = 0.1

# Uniform smoothing over all hash slots, relative to each topic's weight. A fixed prior would swamp small topics.
_SMOOTHING = 0.3

_STEPS_PER_FILE = 8
_FILES_PER_BATCH = 128

# Weights are summed in fixed point (units of 2^-20), which makes the topics independent of partitioning.
_FIXED_POINT_SCALE = 2**20


@dataclass(frozen=True)
class Topics:
    """Fitted topics, numbered from 1.

    Attributes:
        words: (topic_no, word, share) for each topic's top words, with their share of the topic's weight.
        mixes: Topic mixtures as (topic_no, file_id, share) for every file and topic. A file's shares sum to 1.
    """

    words: DataFrame
    mixes: DataFrame

    def as_table(self) -> DataFrame:
        """Union both as (kind, topic_no, word, file_id, share), where ``kind`` is ``topic_word`` or ``file_mix``."""
        topic_words = self.words.selectExpr(
            "'topic_word' AS kind", "topic_no", "word", "NULL AS file_id", "share"
        )
        return topic_words.union(
            self.mixes.selectExpr("'file_mix'", "topic_no", "NULL", "file_id", "share")
        )


def fit_topics(
    text_files: DataFrame,
    n_topics: int = 12,
    n_top_words: int = 10,
    n_slots: int = 2**16,
    n_steps: int = 12,
) -> Topics:
    """Fit topics on the full corpus and infer each file's topic mixture. Files without words get a uniform mixture.

    Words are downweighted by document frequency, so stop words have little effect. Each EM step scans all files.

    Args:
        n_slots: Number of slots for feature hashing, which bounds the model size regardless of the vocabulary size.
    """
    word_counts = with_word_counts(
        text_files.selectExpr(
            "file_id", f"{extract_normalized_words('body')} AS words"
        ),
        "words",
    )
    slots_expr = f"transform(words.word, word -> int(pmod(xxhash64(word), {n_slots:d}))) AS slots"
    docs = word_counts.selectExpr(
        "file_id", "words.word AS words", "words.n AS counts", slots_expr
    )
    docs, metrics = materialize_with_metrics(docs, "file-word-counts", n="count(*)")
    salience = _compute_salience(docs, metrics["n"], n_slots)

    slot_weights = np.random.default_rng(1).exponential(size=(n_slots, n_topics))
    for _ in range(n_steps):
        slot_weights = _run_em_step(
            docs.select("counts", "slots"),
            _make_inference_function(slot_weights, salience),
            slot_weights.shape,
        )
    infer = _make_inference_function(slot_weights, salience)
    return Topics(
        _get_top_words(docs, infer, n_topics, n_top_words),
        _infer_topic_mixtures(docs.drop("words"), infer, n_topics),
    )


def _compute_salience(docs: DataFrame, n_docs: int, n_slots: int) -> np.ndarray:
    """Compute a positive IDF-style weight per slot. It is low for slots that are common or too rare to be useful."""
    slot_counts = count_by_key(
        docs.selectExpr("explode(array_distinct(slots)) AS slot"), "slot"
    ).toArrow()
    doc_freq = np.ones(n_slots)
    doc_freq[slot_counts["slot"].to_numpy()] = slot_counts["n"].to_numpy()
    return (1 - np.log(doc_freq) / np.log(n_docs + 2)) * doc_freq / (doc_freq + 3)


def _make_inference_function(
    slot_weights: np.ndarray, salience: np.ndarray
) -> InferenceFunction:
    """Build the E-step function. As a closure it is serialized by value, so executors do not need this package."""

    def approx_exp_digamma(weights: np.ndarray) -> np.ndarray:
        """Approximate exp(digamma(weights)), where digamma gives the expected log under a Dirichlet distribution."""
        return np.where(weights > 1, weights - 0.5, weights**2 / 2)

    slot_probs = slot_weights / np.maximum(
        slot_weights.sum(axis=0), 1 / _FIXED_POINT_SCALE
    )
    likelihoods = (slot_probs + _SMOOTHING / len(slot_probs)).astype(np.float32)

    def infer_batch(docs: pa.RecordBatch) -> InferredBatch:
        slots = docs["slots"].flatten().to_numpy()
        lengths = docs["slots"].value_lengths().to_numpy()
        word_weights = np.sqrt(docs["counts"].flatten().to_numpy()) * salience[slots]
        offsets = (np.cumsum(lengths) - lengths)[lengths > 0]
        word_likelihoods = likelihoods[slots]
        mixtures = np.ones((len(docs), likelihoods.shape[1]))
        for _ in range(_STEPS_PER_FILE):
            word_topic_weights = word_likelihoods * np.repeat(
                approx_exp_digamma(mixtures), lengths, axis=0
            )
            word_topic_weights *= (word_weights / word_topic_weights.sum(axis=1))[
                :, None
            ]
            mixtures[lengths > 0] = (
                np.add.reduceat(word_topic_weights, offsets) + _DOC_TOPIC_PRIOR
            )
        return (
            docs,
            mixtures / mixtures.sum(axis=1, keepdims=True),
            np.ceil(word_topic_weights * _FIXED_POINT_SCALE).astype(np.int64),
        )

    return lambda batches: (
        infer_batch(batch.slice(start, _FILES_PER_BATCH))
        for batch in batches
        for start in range(0, len(batch), _FILES_PER_BATCH)
    )


def _run_em_step(
    docs: DataFrame, infer: InferenceFunction, shape: tuple[int, int]
) -> np.ndarray:
    """Run one EM step and return the slot-by-topic weights. Each partition pre-aggregates to one row per used slot."""
    topic_cols = _topic_columns(shape[1])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch, _, word_topic_weights in infer(batches):
            np.add.at(sums, batch["slots"].flatten().to_numpy(), word_topic_weights)
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *sums[nonzero_slots].T], ["slot", *topic_cols]
        )

    partial_sums = docs.mapInArrow(
        sum_partition, ", ".join(f"{name} long" for name in ("slot", *topic_cols))
    )
    totals = summarize(
        partial_sums, ["slot"], **{name: f"sum({name})" for name in topic_cols}
    ).toArrow()
    slots, *sums = map(np.asarray, totals.columns)
    slot_weights = np.zeros(shape)
    slot_weights[slots] = np.column_stack(sums) / _FIXED_POINT_SCALE
    return slot_weights


def _get_top_words(
    docs: DataFrame, infer: InferenceFunction, n_topics: int, n_top_words: int
) -> DataFrame:
    """Aggregate the weights by word instead of by hash slot, and return each topic's highest-weighted words."""
    topic_cols = _topic_columns(n_topics)

    def emit_word_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _, word_topic_weights in infer(batches):
            yield pa.record_batch(
                [batch["words"].flatten(), *word_topic_weights.T], ["word", *topic_cols]
            )

    doc_word_weights = docs.mapInArrow(
        emit_word_weights,
        ", ".join(["word string", *(f"{name} long" for name in topic_cols)]),
    )
    word_weights = summarize(
        doc_word_weights, ["word"], **{name: f"sum({name})" for name in topic_cols}
    )
    totals = {
        name: f"double(sum(CAST({name} AS decimal(20,0))))" for name in topic_cols
    }
    word_weights, totals = materialize_with_metrics(
        word_weights, "topic-words", **totals
    )
    stack_args = ", ".join(
        f"{topic_no}, {name} / {totals[name] or 1.0!r}D"
        for topic_no, name in enumerate(topic_cols, 1)
    )
    unpivoted = word_weights.selectExpr(
        "word", f"stack({n_topics:d}, {stack_args}) AS (topic_no, share)"
    )
    return top_k(
        unpivoted, ["topic_no"], [F.desc("share"), "word"], n_top_words, "rank"
    ).select("topic_no", "word", "share")


def _infer_topic_mixtures(
    docs: DataFrame, infer: InferenceFunction, n_topics: int
) -> DataFrame:
    def emit_mixtures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, mixtures, _ in infer(batches):
            row_indices, topic_indices = np.divmod(
                np.arange(len(batch) * n_topics, dtype=np.int32), n_topics
            )
            file_ids = batch["file_id"].take(row_indices)
            yield pa.record_batch(
                {
                    "topic_no": topic_indices + 1,
                    "file_id": file_ids,
                    "share": mixtures.ravel(),
                }
            )

    return docs.mapInArrow(emit_mixtures, "topic_no int, file_id long, share double")


def _topic_columns(n_topics: int) -> list[str]:
    return [f"topic_{topic_no}" for topic_no in range(1, n_topics + 1)]
