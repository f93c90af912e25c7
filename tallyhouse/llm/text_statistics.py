"""Document-level statistics that distinguish prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.arrays import (
    distinct,
    is_run_start,
    rolling_hashes,
    segment_sums,
    get_utf8_buffers,
)
from tallyhouse.llm.words import translate_bytes, tokenize_whitespace

_CHARACTER_CLASSES = {
    "small_letters": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "markup": b"|<>{}[]=/\\_",
    "symbols": b"#$%&*+@^~",
    "beyond_ascii": bytes(range(128, 256)),
}
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHARACTER_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

STATISTICS = (
    *_CHARACTER_CLASSES,
    "compression_ratio",
    "repeated_lines",
    "unfinished_lines",
    "log_line_length",
    "log_words",
    "log_word_length",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTICS`` per text. All but the log and ratio features are square roots of fractions."""
    data, offsets = get_utf8_buffers(texts)
    classes = translate_bytes(data, _CLASS_OF_BYTE)
    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    for start, stop in pairwise(offsets.tolist()):
        text = data[start:stop].tobytes()
        class_counts = np.bincount(
            classes[start:stop], minlength=len(_CHARACTER_CLASSES) + 1
        )[1:]
        ratio = min(len(compressor.compress(text)) / max(len(text), 1), 1.0)
        rows.append(
            [
                *np.sqrt(class_counts / max(len(text), 1)),
                ratio,
                *_compute_line_statistics(text),
            ]
        )
    return np.column_stack([np.array(rows), *_compute_word_statistics(texts)])


def _compute_line_statistics(text: bytes) -> tuple[float, float, float]:
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_lines = max(len(lines), 1)
    n_unterminated = sum(line[-1] not in b'.!?"' for line in lines)
    n_duplicates = len(lines) - len(set(lines))
    return (
        (n_duplicates / n_lines) ** 0.5,
        (n_unterminated / n_lines) ** 0.5,
        np.log1p(len(text) / n_lines),
    )


def _compute_word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    divisor = np.maximum(n_words, 1)
    repeats_previous = ~is_run_start(hashes)
    repeats_previous[words.offsets[:-1][n_words > 0]] = False

    def count_duplicates(width: int) -> np.ndarray:
        ngrams = rolling_hashes(hashes, width)
        n_ngrams = np.maximum(n_words - width + 1, 0)
        return n_ngrams - [
            len(distinct(ngrams[start : start + n]))
            for start, n in zip(words.offsets, n_ngrams)
        ]

    n_short = segment_sums(words.lengths <= 3, words.offsets)
    n_doubled = segment_sums(repeats_previous, words.offsets)
    return [
        np.log1p(n_words),
        np.log1p(segment_sums(words.lengths, words.offsets) / divisor),
        *(
            np.sqrt(count / divisor)
            for count in (n_short, n_doubled, count_duplicates(1), count_duplicates(3))
        ),
    ]
