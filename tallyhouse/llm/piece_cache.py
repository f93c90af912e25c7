"""Per-task tokenization cache. Most words repeat, and a cache lookup is much cheaper than tokenizing again."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    text_slices,
    get_utf8_buffers,
)

# Target input size for each ``PieceCache.encode`` call.
BATCH_BYTES = 4 * 1024**2

_MAX_CACHE_BYTES = 48 * 1024**2

# Split before a space only if it cannot be adjacent to other whitespace or a word marker (U+2581). These lookup tables
# flag the bytes that can end a space or that marker, and the bytes that can start any whitespace character.
_ENDS_SPACE = np.isin(np.arange(256), [0x20, 0x81])
_STARTS_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def set_tokenizer_threads(n_threads: int) -> None:
    """Set the tokenizers library's thread pool size. The size is fixed after first use in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(n_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(n_threads)


class PieceCache:
    """Splits texts into pieces for encoding, and caches up to 48 MB of pieces and their token ids.

    Args:
        encode_pieces: Function that returns the token ids for each string in a batch.
        split_on_spaces: Whether the tokenizer is known to start an independent segment at the single space before a
            word. If true, texts are split before those spaces. Otherwise each text is a single piece.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], list[list[int]]],
        split_on_spaces: bool,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._cut_at_spaces = split_on_spaces
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._lengths.nbytes
            > _MAX_CACHE_BYTES
        ):
            self._forget()
        pieces, text_offsets = self._cut(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._entries_of(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return ids, np.diff(lengths_to_offsets(lengths)[text_offsets])

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids = self._lengths = np.zeros(0, np.int32)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cut_at_spaces:
            spaces = np.flatnonzero(data[:-1] == 0x20)
            is_unsafe_split = (
                _ENDS_SPACE[data[spaces - 1]] | _STARTS_SPACE[data[spaces + 1]]
            )
            is_boundary[spaces[~is_unsafe_split & ~is_boundary[spaces + 1]]] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pieces, np.searchsorted(boundaries, offsets)

    def _entries_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each of the given distinct pieces, encoding and caching any misses."""
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))

        new_pieces = pieces.take(misses)
        ids, lengths = [self._ids], [self._lengths]
        for batch_slice in text_slices(new_pieces, 32 * 1024):
            encoded = self._encode_pieces(
                new_pieces[batch_slice].to_numpy(zero_copy_only=False).tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths.append(np.fromiter(map(len, encoded), np.int32))
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        return cache_indices
