"""Corpus pipeline: toxicity filtering, exact and near deduplication, benchmark decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory with the labels and the benchmark. Every
stage but the last only filters rows, preserving their values and schema. Null text is treated as empty, and empty
tables pass through. See the operators' docstrings for how null and duplicate ids are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.documents import read_corpus_table, read_documents
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.queries import (
    DECISION_THRESHOLD,
    SENTENCEPIECE_MODEL,
    TOXICITY_HELD_OUT,
    tokenizer_path,
    read_training_labels,
)
from tallyhouse.llm.sentencepiece_codec import encode_documents
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity_model
from tallyhouse.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep all rows if there are no labels."""
    labels = read_training_labels(spark, sf_dir, "toxic", TOXICITY_HELD_OUT)
    return drop_toxic(
        docs,
        fit_toxicity_model(read_documents(spark, sf_dir), labels),
        DECISION_THRESHOLD,
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as (doc_id, ids, n_tokens, has_parity, round_trips)."""
    return encode_documents(docs, tokenizer_path(SENTENCEPIECE_MODEL))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
