"""SentencePiece encoding and decoding with the tokenizers library, validated against the reference implementation."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    slice_by_weight,
    list_array,
    lengths_to_offsets,
    split_batches,
    wrap_texts,
)
from tallyhouse.llm.documents import DOC_ID, map_texts, release_memory, select_texts
from tallyhouse.llm.piece_cache import PieceCache, set_tokenizer_threads
from tallyhouse.llm.sentencepiece_model import CONTROL, SentencePieceModel

# An encode/decode round trip uses about 20 times the batch size in memory.
_BATCH_BYTES = 768 * 1024
_IDS_PER_DECODE = 20_000

# Sentinel appended to the ids of a text segment that SentencePiece encodes differently. Removed before output.
_MISMATCH_ID = -1


def encode_documents(docs: DataFrame, model_file: str, n_threads: int = 2) -> DataFrame:
    """Encode each text, checking parity with SentencePiece and whether the ids decode back to the input.

    No BOS or EOS token is added. Null or empty texts produce no ids. Does not shuffle.

    Args:
        model_file: Path to a unigram or BPE model. Only needs to be accessible on the driver.
        n_threads: Number of threads per task for encoding and decoding.

    Returns:
        One row per input row with doc_id, ids, n_tokens, has_parity (SentencePiece produces the same ids for every
        segment of the text) and round_trips (the ids decode to exactly the input; false if normalization changes the
        text or it contains "▁").
    """
    codec = _Codec(model_file, n_threads)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec.tokenizer()
        reference = SentencePieceProcessor(model_proto=codec.serialized)

        def encode_and_compare(pieces: list[str]) -> list[list[int]]:
            texts = [piece[1:] for piece in pieces]
            actual = (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            )
            expected = reference.encode(texts, num_threads=1)
            return [
                ids if ids == expected_ids else [*ids, _MISMATCH_ID]
                for ids, expected_ids in zip(actual, expected)
            ]

        cache = PieceCache(encode_and_compare, codec.encodes_words_apart)
        for batch in split_batches(batches, _BATCH_BYTES):
            # Prepend a space so that every segment starts with one, which the model's dummy prefix then replaces.
            raw_ids, lengths = cache.encode(wrap_texts(batch["text"], before=" "))
            ids, n_tokens = _filter_ids(raw_ids, lengths, raw_ids != _MISMATCH_ID)
            columns = {
                "doc_id": batch["doc_id"],
                "ids": list_array(ids, n_tokens),
                "n_tokens": n_tokens,
                "has_parity": n_tokens == lengths,
                "round_trips": pc.equal(
                    codec.decode(tokenizer, ids, n_tokens), batch["text"]
                ),
            }
            yield pa.record_batch(columns)
            release_memory()

    schema = "doc_id long, ids array<int>, n_tokens long, has_parity boolean, round_trips boolean"
    return map_texts(select_texts(docs), encode, schema)


def decode_documents(
    encoded: DataFrame, model_file: str, n_threads: int = 2
) -> DataFrame:
    """Decode (doc_id, ids) to (doc_id, text). Null arrays and null, control or out-of-range ids produce no text."""
    codec = _Codec(model_file, n_threads)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec.tokenizer()
        for batch in batches:
            ids = batch["ids"].flatten().fill_null(-1)
            lengths = batch["ids"].value_lengths().fill_null(0)
            texts = codec.decode(tokenizer, ids.to_numpy(), lengths.to_numpy())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids_df = encoded.selectExpr(
        f"{DOC_ID} AS doc_id", "try_cast(ids AS array<int>) AS ids"
    )
    return map_texts(ids_df, decode, "doc_id long, text string")


class _Codec:
    """Serializable wrapper for sending a SentencePiece model to executors."""

    def __init__(self, model_file: str, n_threads: int) -> None:
        self.serialized = Path(model_file).read_bytes()
        model = SentencePieceModel.parse(self.serialized)
        self.encodes_words_apart = model.encodes_words_apart
        self._definition = model.tokenizer().to_str()
        self._is_text = np.array(
            [False, *(piece_type != CONTROL for piece_type in model.kinds), False]
        )
        self._n_threads = n_threads

    def tokenizer(self) -> Tokenizer:
        set_tokenizer_threads(self._n_threads)
        return Tokenizer.from_str(self._definition)

    def decode(
        self, tokenizer: Tokenizer, ids: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        ids, lengths = _filter_ids(
            ids, lengths, self._is_text.take(ids + np.int64(1), mode="clip")
        )
        offsets, texts = lengths_to_offsets(lengths), []
        for rows in slice_by_weight(lengths, _IDS_PER_DECODE):
            bounds = pairwise(offsets[rows.start : rows.stop + 1])
            texts += tokenizer.decode_batch(
                [ids[start:stop].tolist() for start, stop in bounds], False
            )
        return pa.array(texts, pa.string())


def _filter_ids(
    ids: np.ndarray, lengths: np.ndarray, keep_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids selected by ``keep_mask`` and the updated token count of each text."""
    n_dropped_before = np.searchsorted(
        np.flatnonzero(~keep_mask), lengths_to_offsets(lengths)
    )
    return ids[keep_mask], lengths - np.diff(n_dropped_before)
