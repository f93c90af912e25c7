"""Helpers for reading documents and labels, and filtering documents by an operator's results."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import paths
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.scratch import materialize, materialize_with_metrics
from tallyhouse.sources.tables import table_path

DOC_ID = "CAST(doc_id AS bigint)"
TEXT = "coalesce(CAST(text AS string), '')"

# Join key that identifies a row across passes. It is never null and distinguishes different texts with the same ID.
DOC_KEY = f"named_struct('doc_id', {DOC_ID}, 'text_hash', xxhash64({TEXT}))"
DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Spark's minimum file split size. With less data than this per core, some cores sit idle.
_MIN_SPLIT_BYTES = 4 * 1024**2

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` (doc_id, quality, toxic) or ``benchmark`` (item_id, text) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small to use all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        paths.get_total_bytes(spark, table_path(data_dir, "documents"))
        < parallelism * _MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism) if is_small else docs


def select_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text), replacing null text with an empty string."""
    return docs.selectExpr(f"{DOC_ID} AS doc_id", f"{TEXT} AS text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_key, text), both non-null. ``doc_key.doc_id`` is the document ID."""
    return docs.selectExpr(f"{DOC_KEY} AS doc_key", f"{TEXT} AS text")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    The JVM and the worker each hold several copies of a batch, which at Spark's default adds up to hundreds of MB.
    """
    spark.conf.set(_ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, "4m"))


def release_memory() -> None:
    """Release unused memory to the OS. The Arrow and C allocators each retain memory that the other cannot reuse."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(texts: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Run ``mapInArrow`` over full-text rows in small batches, releasing worker memory after each task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    limit_arrow_batches(texts.sparkSession)
    return texts.mapInArrow(process_partition, schema)


def ascii_lower(expr: str) -> str:
    """Return a SQL expression that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Materialize one (doc_id, label) row per ID, dropping null IDs and labels. Conflicting labels resolve to 1."""
    valid_labels = labels.selectExpr(
        f"{DOC_ID} AS doc_id", "int(boolean(label)) AS label"
    ).dropna()
    return materialize(
        summarize(valid_labels, ["doc_id"], label="max(label)"), "labels"
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the documents listed in ``exclusions`` (doc_key, spare_one), preserving all columns.

    Rows with the same ID and text share a key. If ``spare_one`` is true for a key, one of its rows is retained.
    """
    exclusions, metrics = materialize_with_metrics(
        summarize(exclusions, ["doc_key"], spare_one="bool_or(spare_one)"),
        "unwanted",
        n_spared="count_if(spare_one)",
    )
    joined = balanced_join(
        docs.selectExpr(f"{DOC_KEY} AS doc_key", "struct(*) AS doc"),
        exclusions,
        ["doc_key"],
        "left",
    )
    retained = joined.filter("spare_one IS NULL")
    if metrics["n_spared"]:
        retained = retained.unionByName(
            joined.filter("spare_one").dropDuplicates(["doc_key"])
        )
    return retained.select("doc.*")
