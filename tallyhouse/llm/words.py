"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    concat_ranges,
    rolling_hashes,
    wrap_texts,
    get_utf8_buffers,
)

_IS_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_WORDLIKE = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words stored as spans of a shared byte buffer.

    Attributes:
        data: The UTF-8 bytes of the texts, each followed by a space.
        starts: The byte offset of each word in ``data``.
        lengths: The length of each word in bytes.
        offsets: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of each text's ``width``-word shingles.

        A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
        """
        return shingle_sets(self.hashes(), self.offsets, width)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, offsets = get_utf8_buffers(wrap_texts(pc.ascii_lower(texts), after=" "))
    return _words(data, offsets, translate_bytes(data, _IS_NOT_SPACE).view(bool))


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, ignoring differences in case, punctuation and whitespace."""
    data, offsets = get_utf8_buffers(wrap_texts(pc.utf8_lower(texts), after=" "))
    in_word = translate_bytes(data, _IS_WORDLIKE).astype(bool)
    # Exclude the spaces and punctuation in U+0080-00BF, U+2000-203F and U+3000-303F, matched by UTF-8 prefix.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data | 1) == 0xE3)
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    in_word[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return _words(data, offsets, in_word)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-byte lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTES[np.minimum(n_remaining, 8)])
            + n_remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        span_idx,
        hash_chunks(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        ),
    )
    return hashes


def shingle_sets(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each symbol sequence delimited by consecutive offsets."""
    shingles = rolling_hashes(symbols, width)
    return [
        (
            distinct(shingles[start : stop - width + 1])
            if stop - start >= width
            else rolling_hashes(symbols[start:stop], max(stop - start, 1))
        )
        for start, stop in pairwise(offsets.tolist())
    ]


def _words(
    data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    return TokenizedTexts(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )
