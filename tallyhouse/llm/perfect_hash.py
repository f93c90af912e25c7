"""A minimal perfect hash function built from cascading bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import distinct, mix64, lengths_to_offsets

# At two bits per key, about 60% of the keys on each level are placed without a collision.
_BITS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct 64-bit keys to indices 0 to n - 1, using about 3.3 bits per key and without storing the keys.

    Each key sets a bit on the first level where it has no collision. Its index is the rank of that bit, i.e. the number
    of set bits before it.
    """

    def __init__(self, level_offsets: np.ndarray, words: np.ndarray) -> None:
        self._level_offsets = level_offsets
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash function for the given distinct keys."""
        if len(distinct(keys)) < len(keys):
            raise ValueError("a perfect hash needs keys that all differ")
        levels = []
        while len(keys):
            n_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            bit_positions = _hash_to_bit_positions(keys, len(levels), n_bits)
            is_unique = np.bincount(bit_positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_positions]]
        return cls(
            lengths_to_offsets([len(level) for level in levels]),
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, stop) in enumerate(pairwise(self._level_offsets.tolist())):
            word_idx, bit_idx = np.divmod(
                64 * start
                + _hash_to_bit_positions(keys[pending], level, 64 * (stop - start)),
                64,
            )
            words = self._words[word_idx]
            masks = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = (words & masks) > 0
            indices[pending[is_set]] = (
                self._set_before[word_idx] + np.bitwise_count(words & (masks - 1))
            )[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return indices

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: the offset count, the level offsets, then each level's bit array."""
        header = np.array([len(self._level_offsets), *self._level_offsets], "<i8")
        return header.tobytes() + self._words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialize the output of ``to_bytes``."""
        values = np.frombuffer(data, "<i8")
        return cls(values[1 : values[0] + 1], values[values[0] + 1 :].view("<u8"))


def _hash_to_bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(keys ^ mix64(np.array([level]))) % np.uint64(n_bits)).astype(np.int64)
