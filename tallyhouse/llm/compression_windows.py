"""Compare how well two zstandard dictionaries compress each window of a text.

Each word is first encoded as two fixed-width hashes: one for its stem and one for the whole word. The compressor then
matches whole stems and words rather than common substrings, and a short toxic word saves as many bytes as
a long one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.arrays import mix64, lengths_to_offsets, concat_ranges, segment_sums
from tallyhouse.llm.words import TokenizedTexts, tokenize_alphanumeric, hash_spans

_WINDOW_WORDS = 32
_STEM_BYTES = 7

# Zero padding makes every window compressible, so that zstandard never falls back to storing it uncompressed.
_PADDING_WORDS = 2

# Faster strategies miss some matches, which would look like a difference between the dictionaries. With a window this
# small, the greedy strategy searches plain hash chains and finds every encoded stem and word.
_SEARCH = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 14,
    "hash_log": 15,
    "chain_log": 14,
    "search_log": 3,
    "min_match": 6,
}


def encode_words(words: TokenizedTexts) -> np.ndarray:
    """Return one row per word with 64-bit hashes of its stem (the first seven bytes) and of the whole word."""
    stems = hash_spans(words.data, words.starts, np.minimum(words.lengths, _STEM_BYTES))
    return np.column_stack([mix64(stems), words.hashes()])


class WindowScorer:
    """Measures each window's compression gain: the bytes saved by the toxic dictionary over the non-toxic one."""

    def __init__(self, toxic_dictionary: bytes, non_toxic_dictionary: bytes) -> None:
        self._toxic = _build_compressor(toxic_dictionary)
        self._ordinary = _build_compressor(non_toxic_dictionary)

    def evidence(
        self, texts: pa.Array, gain_thresholds: Sequence[int]
    ) -> list[np.ndarray]:
        """Return one feature matrix per threshold, with a row per text, from the windows whose gain meets it.

        A row contains ``log1p`` of the total gain, the maximum gain and the word count, followed by a 1. If no window
        meets the threshold the row is all zeros, so that length alone never makes a text look toxic.
        """
        words = tokenize_alphanumeric(texts)
        n_words = np.diff(words.offsets)
        window_offsets = lengths_to_offsets(np.maximum(-(-n_words // _WINDOW_WORDS), 1))
        windows = np.zeros(
            (window_offsets[-1], _WINDOW_WORDS + _PADDING_WORDS, 2), "<u8"
        )
        windows[
            np.divmod(
                concat_ranges(_WINDOW_WORDS * window_offsets[:-1], n_words),
                _WINDOW_WORDS,
            )
        ] = encode_words(words)
        gains = np.array(
            [
                len(self._ordinary.compress(window)) - len(self._toxic.compress(window))
                for window in windows
            ]
        )

        def build_features(thresholded_gains: np.ndarray) -> np.ndarray:
            max_gains = np.maximum.reduceat(thresholded_gains, window_offsets[:-1])
            log_features = np.log1p(
                [segment_sums(thresholded_gains, window_offsets), max_gains, n_words]
            )
            return np.column_stack([*log_features * (max_gains > 0), max_gains > 0])

        return [
            build_features(np.where(gains >= threshold, gains, 0))
            for threshold in gain_thresholds
        ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_SEARCH)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
