"""Queries that apply each operator to all documents in a data directory. Every query takes (spark, sf_dir)."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.documents import read_corpus_table, read_documents
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.jaccard_join import find_near_duplicates
from tallyhouse.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.pii import pseudonymize
from tallyhouse.llm.quality import score_quality
from tallyhouse.llm.sentencepiece_codec import encode_documents
from tallyhouse.llm.token_store import read_token_store, write_token_store
from tallyhouse.llm.toxicity import score_toxicity
from tallyhouse.scratch import new_scratch_path

PSEUDONYM_SECRET = "spark.tallyhouse.pseudonymSecret"

# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.3

# Predicates that select each classifier's holdout set, whose labels are excluded from training.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Phrases whose occurrences are counted in the license report.
BASE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which row of that group is retained."""
    return find_exact_duplicates(read_documents(spark, sf_dir)).drop("doc_key")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. A quarter of the ids are held out of training."""
    return _classify(spark, sf_dir, score_toxicity, "toxic", TOXICITY_HELD_OUT)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and return its best match."""
    return flag_contamination(
        read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )


def token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids, read each back via the index, and return its offset, length and checksum."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<u4")
        return pa.array(
            [
                zlib.crc32(values[start:stop])
                for start, stop in pairwise(ids.offsets.to_numpy())
            ],
            pa.int64(),
        )

    store_path = new_scratch_path(spark, "tokens")
    write_token_store(
        read_documents(spark, sf_dir),
        store_path,
        tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_token_store(spark, store_path).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        checksum("ids").alias("ids_crc32"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base phrase positions, detected licenses and highest span score."""
    scanned = scan_licenses(
        read_documents(spark, sf_dir), BASE_PHRASES + LICENSE_NAMES + LICENSE_NOTICES
    )
    base_spans_expr = f"filter(spans, span -> span.verbatim AND span.template_no < {len(BASE_PHRASES)})"
    return scanned.selectExpr("*", f"{base_spans_expr} AS base").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(spans.score), 0D) AS score",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_documents(spark, sf_dir))


def pii_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each text with pseudonyms.

    Set ``spark.tallyhouse.pseudonymSecret`` for real data. The default secret is public and provides no protection.
    """
    return pseudonymize(
        read_documents(spark, sf_dir),
        spark.conf.get(PSEUDONYM_SECRET, "for trial runs only"),
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return find_near_duplicates(
        read_documents(spark, sf_dir), shingle_words=4, similarity=0.85
    ).drop("doc_key")


def sentencepiece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, with the results of the parity and round-trip checks."""
    return encode_documents(
        read_documents(spark, sf_dir), tokenizer_path(SENTENCEPIECE_MODEL)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality. A fifth of the ids are held out of training."""
    return _classify(spark, sf_dir, score_quality, "quality", QUALITY_HELD_OUT)


def tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, holdout_expr: str
) -> DataFrame:
    """Read (doc_id, label) using ``label_col`` of the labels table, excluding rows that match ``holdout_expr``."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return labels.filter(f"NOT ({holdout_expr})").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _classify(
    spark: SparkSession,
    sf_dir: str,
    score_fn: Callable[[DataFrame, DataFrame], DataFrame],
    label_col: str,
    holdout_expr: str,
) -> DataFrame:
    scored = score_fn(
        read_documents(spark, sf_dir),
        read_training_labels(spark, sf_dir, label_col, holdout_expr),
    )
    prediction_expr = f"int(score >= {DECISION_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{holdout_expr} AS held_out", "score", prediction_expr
    )
