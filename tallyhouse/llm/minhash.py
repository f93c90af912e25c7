"""MinHash signatures over character shingles, using densified one-permutation hashing (Shrivastava, 2017)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from tallyhouse.llm.words import shingle_sets

_EMPTY_BIN = np.iinfo(np.uint64).max


class MinHasher:
    """Hashes each shingle once into one of ``n_bands * band_rows`` bins and keeps the minimum hash per bin.

    Two lines with Jaccard similarity s collide in a bin with probability s, and in at least one full band with
    probability ``1 - (1 - s**band_rows)**n_bands``. A line shorter than the shingle size is padded to one shingle.
    """

    def __init__(self, shingle_chars: int, n_bands: int, band_rows: int) -> None:
        self._shingle_chars = shingle_chars
        self._shape = n_bands, band_rows
        self._n_bins = n_bands * band_rows
        # Densification probe order: row n holds, for each bin, the n-th bin to try copying from if it is empty.
        self._donors = np.argsort(
            mix64(np.arange(self._n_bins**2)).reshape(self._n_bins, -1), axis=0
        )

    def sets(self, lines: Sequence[str]) -> list[np.ndarray]:
        """Return the sorted hashes of each line's distinct shingles."""
        return shingle_sets(*self._characters(lines), self._shingle_chars)

    def bands(self, lines: Sequence[str]) -> np.ndarray:
        """Return the LSH band hashes, with one row per line and one column per band."""
        code_points, offsets = self._characters(lines)
        n_shingles = np.diff(offsets) - self._shingle_chars + 1
        hashes = rolling_hashes(code_points, self._shingle_chars)[
            concat_ranges(offsets[:-1], n_shingles)
        ]
        bins = ((hashes >> 32).view(np.int64) * self._n_bins) >> 32
        min_hashes = np.full(len(lines) * self._n_bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes,
            np.repeat(np.arange(len(lines)) * self._n_bins, n_shingles) + bins,
            hashes,
        )
        signatures = self._densified(min_hashes).reshape(len(lines), *self._shape)
        weights = (mix64(np.arange(self._n_bins)) | 1).reshape(self._shape)
        return mix64((signatures * weights).sum(axis=2))

    def _characters(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        padded = [line.ljust(self._shingle_chars, "\n") for line in lines]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        return code_points, lengths_to_offsets([len(line) for line in padded])

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY_BIN)
        bins = empty_indices % self._n_bins
        for source_bins in self._donors:
            if not len(empty_indices):
                break
            densified[empty_indices] = source_hashes = min_hashes[
                empty_indices - bins + source_bins[bins]
            ]
            still_empty = np.flatnonzero(source_hashes == _EMPTY_BIN)
            empty_indices = empty_indices[still_empty]
            bins = bins[still_empty]
        return densified
