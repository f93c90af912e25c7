"""Write documents as raw token ids with a perfect hash index, and read them by key.

See ``token_files`` for the file layout. Tasks access the files through PyArrow, so the store must be on a file system
that Spark and PyArrow resolve with the same URI, such as a shared mount or HDFS.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tallyhouse import paths
from tallyhouse.llm.arrays import (
    slice_by_weight,
    list_array,
    lengths_to_offsets,
    split_batches,
)
from tallyhouse.llm.documents import map_texts, select_texts
from tallyhouse.llm.piece_cache import BATCH_BYTES, PieceCache, set_tokenizer_threads
from tallyhouse.llm.token_files import (
    INDEX_RECORD_DTYPE,
    TokenReader,
    create_file,
    compute_key_fingerprints,
    shard_path,
    write_index,
    write_manifest,
)
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.ordering import compute_running_totals
from tallyhouse.scratch import materialize

_TOKENS_PER_BATCH = 1_000_000
_KEY = "doc_id long, copy_no long"


def write_token_store(
    docs: DataFrame,
    store: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = 128 * 1024**2,
    bucket_keys: int = 100_000,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new directory, sorted by ``doc_id``.

    No other special tokens are added, and special token strings in the input are encoded as plain text. A null or empty
    text is stored as just ``end_id``. Null ids sort first. Rows with duplicate ids are all stored, ordered by text hash
    and distinguished by a 1-based ``copy_no``. Token ids are stored as uint16 if the vocabulary fits, otherwise uint32.

    Args:
        store: Absolute output path or URI. Must not already exist.
        tokenizer_file: Path to a Hugging Face tokenizer file. Only needs to be accessible on the driver.
        shard_text_bytes: Target bytes of input text per shard. Shards are smaller if cores would otherwise be idle.
        bucket_keys: Target number of keys per index file, with a minimum of 100.
    """
    spark = docs.sparkSession
    paths.check_output_absent(spark, store)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else "<u4"
    )
    texts = select_texts(docs)
    n_documents, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    cores = spark.sparkContext.defaultParallelism
    n_shards = cores * (n_bytes // (cores * shard_text_bytes) + 1)
    n_buckets = n_documents // max(bucket_keys, 100) + 1

    # The text hash and input partition id reduce skew by spreading duplicate ids, even identical rows, across shards.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_df = texts.selectExpr(
        "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
    )
    sorted_df = (
        keyed_df.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    locations = materialize(
        _write_shards(sorted_df, store, tokenizer_json, end_id, id_type), "token-places"
    )
    numbered_df = compute_running_totals(
        locations.selectExpr("*", "1L AS copy_no"),
        ["doc_id"],
        ["shard", "offset"],
        ["copy_no"],
    )
    entries = materialize(_with_fingerprints(numbered_df, n_buckets), "token-entries")
    _write_indexes(entries, store, n_shards)
    entries.select("doc_id", "copy_no").write.parquet(f"{store}/keys")
    write_manifest(store, id_type, n_buckets, n_documents)


def read_token_store(
    spark: SparkSession, store: str, keys: DataFrame | None = None
) -> DataFrame:
    """Look up documents by ``keys`` (doc_id, copy_no), or read all documents by default. Missing keys are skipped.

    Returns:
        A DataFrame with doc_id, copy_no, start (the document's token offset within the whole store) and ids.
    """
    reader = TokenReader(store)
    keys = spark.read.schema(_KEY).parquet(f"{store}/keys") if keys is None else keys
    location_fields = INDEX_RECORD_DTYPE.names[1:]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, records = reader.locate(batch["fingerprint"].to_numpy())
            matched_keys = {
                name: batch[name].filter(found) for name in ("doc_id", "copy_no")
            }
            yield pa.record_batch(
                matched_keys | {name: records[name].copy() for name in location_fields}
            )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, offsets, lengths = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            for rows in slice_by_weight(lengths, _TOKENS_PER_BATCH):
                ids = np.concatenate(
                    reader.read(shards[rows], offsets[rows], lengths[rows])
                ).astype(np.int32)
                documents = batch[rows].select(["doc_id", "copy_no", "start"])
                yield documents.append_column("ids", list_array(ids, lengths[rows]))

    lookup_keys = keys.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(bigint(copy_no), 1) AS copy_no"
    )
    by_bucket = (
        _with_fingerprints(lookup_keys, reader.n_buckets)
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket")
    )
    locations = by_bucket.mapInArrow(
        locate, ", ".join([_KEY, *(f"{name} long" for name in location_fields)])
    )
    # Locations are far smaller than their payloads, so set the partition count explicitly, not from the shuffle size.
    n_partitions = max(reader.n_buckets, spark.sparkContext.defaultParallelism)
    partitioned_df = materialize(locations, "token-places").repartitionByRange(
        n_partitions, "start"
    )
    return partitioned_df.sortWithinPartitions("start").mapInArrow(
        fetch, f"{_KEY}, start long, ids array<int>"
    )


def _write_shards(
    sorted_df: DataFrame, store: str, tokenizer_json: str, end_id: int, id_type: str
) -> DataFrame:
    """Write each partition as a shard and return the location of each document."""
    split_at_spaces = _can_split_at_spaces(json.loads(tokenizer_json))
    n_threads = int(sorted_df.sparkSession.conf.get("spark.task.cpus", "1"))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        set_tokenizer_threads(n_threads)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        cache = PieceCache(
            lambda pieces: [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    pieces, add_special_tokens=False
                )
            ],
            split_at_spaces,
        )
        shard = TaskContext.get().partitionId()
        n_written = 0
        with create_file(shard_path(store, shard)) as file:
            for batch in split_batches(chain([first_batch], batches), BATCH_BYTES):
                ids, lengths = cache.encode(batch["text"])
                file.write(np.insert(ids.astype(id_type), np.cumsum(lengths), end_id))
                offsets = n_written + lengths_to_offsets(lengths + 1)
                n_written = offsets[-1]
                locations = {
                    "shard": np.full(len(batch), shard),
                    "offset": offsets[:-1],
                    "n_tokens": lengths + 1,
                }
                yield pa.record_batch({"doc_id": batch["doc_id"], **locations})

    return map_texts(
        sorted_df, write_shard, "doc_id long, shard long, offset long, n_tokens long"
    )


def _can_split_at_spaces(tokenizer_config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose regex splits before each word's leading space."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    return (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and all(token["special"] for token in tokenizer_config["added_tokens"])
    )


def _with_fingerprints(keys: DataFrame, n_buckets: int) -> DataFrame:
    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = compute_key_fingerprints(
                batch["doc_id"], batch["copy_no"].to_numpy()
            )
            yield batch.append_column("fingerprint", pa.array(fingerprints))

    hashed_df = keys.mapInArrow(
        add_fingerprints,
        ", ".join(f"{name} long" for name in (*keys.columns, "fingerprint")),
    )
    return hashed_df.selectExpr("*", f"pmod(fingerprint, {n_buckets}) AS bucket")


def _write_indexes(entries: DataFrame, store: str, n_shards: int) -> None:
    # Only one token count per shard is collected to the driver.
    shards, sizes = map(
        np.asarray, summarize(entries, ["shard"], n="sum(n_tokens)").toArrow().columns
    )
    shard_sizes = np.zeros(shards.max(initial=n_shards) + 1, np.int64)
    shard_sizes[shards] = sizes
    shard_starts = lengths_to_offsets(shard_sizes)

    def write_bucket(table: pa.Table) -> pa.Table:
        starts = shard_starts[table["shard"].to_numpy()] + table["offset"].to_numpy()
        write_index(
            store,
            table["bucket"][0].as_py(),
            table.append_column("start", pa.array(starts)),
        )
        return table.select(["bucket"])[:1]

    entries.groupBy("bucket").applyInArrow(write_bucket, "bucket long").count()
