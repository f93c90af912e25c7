"""SimHash fingerprints of sliding windows, and a multi-index search by Hamming distance (Norouzi et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import slice_by_weight, lengths_to_offsets, concat_ranges

_N_BLOCKS = 4
_BLOCK_VALUES = 2**16
_PAIRS_PER_STEP = 1_000_000


class RollingSimHash:
    """Per-bit prefix sums over 64-bit word hashes, which give any window's bit counts with one subtraction."""

    def __init__(self, hashes: np.ndarray, max_width: int) -> None:
        self._count_type = np.min_scalar_type(max_width)
        bits = np.zeros((len(hashes) + 1, 64), self._count_type)
        bits[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        # Sum several counters packed into one uint64. Carries cancel on subtraction, as no window overflows a counter.
        self._running = np.cumsum(bits.view(np.uint64), axis=0)

    def fingerprints(self, width: int) -> np.ndarray:
        """Return the SimHash of each window of ``width`` words: the bitwise majority of its word hashes."""
        bit_counts = (self._running[width:] - self._running[:-width]).view(
            self._count_type
        )
        return np.packbits(bit_counts > width // 2).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance ``radius`` of a query.

    A match differs from the query by at most ``radius // 4`` bits in at least one of four 16-bit blocks. Each block is
    therefore indexed under all values within that distance, so a query only reads four posting lists.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _N_BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            lengths = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (lengths > 0, lengths_to_offsets(lengths).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, stored indices) for all pairs within the radius. May yield duplicate pairs."""
        for block, (has_postings, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(has_postings.take(block))
            keys = block[hits].astype(np.int64)
            starts = offsets[keys]
            lengths = offsets[keys + 1] - offsets[keys]
            for chunk in slice_by_weight(lengths, _PAIRS_PER_STEP):
                query_idx = np.repeat(hits[chunk], lengths[chunk])
                stored_idx = postings[concat_ranges(starts[chunk], lengths[chunk])]
                is_match = (
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints[stored_idx]
                    )
                    <= self._radius
                )
                if is_match.any():
                    yield query_idx[is_match], stored_idx[is_match]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T
