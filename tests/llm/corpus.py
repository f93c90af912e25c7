"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import re
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.building import table
from tests.comparing import components_of

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc_key",
    "doc",
    "node",
    "score",
    "label",
    "kept",
    "spare_one",
    "words",
    "lines",
    "value",
    "a.b",
)


def generate_text(rng: Random, n_words: int, vocabulary: int = 3000) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    return " ".join(_make_word(int(vocabulary ** rng.random())) for _ in range(n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [_make_word(rng.randrange(10**6))][
            : rng.randint(0, 2)
        ]
    return " ".join(words)


def generate_edge_case_texts(rng: Random, n_texts: int) -> list[str]:
    """Generate short random texts from tokenizer edge cases such as whitespace, Unicode and special tokens."""
    whitespace = [*"      \n\t\r\x1c\x85\u00a0\u2003\u3000▁", "  "]
    tokens = "a b the 's 12 ?! é Á 語 😀 \x00 <s> <unk> <0x41> <|endoftext|>".split()
    return [
        "".join(rng.choices(whitespace + tokens, k=rng.randint(1, 20)))
        for _ in range(n_texts)
    ]


def _make_word(number: int) -> str:
    return "".join(
        "ba ce di fo gu ha je ki lo mu".split()[int(digit)] for digit in str(number)
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9004, "One"),
    (9004, "the same id with another text"),
    (None, "one"),
    (None, None),
    (-5, "ÉCOLE İ ß 😀 \x00 a b  c 　d\r\nlast line \n"),
    (2**62, generate_text(Random(0), 60_000, vocabulary=10**5)),
    (9005, "x" * 50_000),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of (doc_id, text) rows, adding a null ``source`` and ``CONFLICTING_COLUMNS``."""
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    docs = table(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs.selectExpr("*", "string(NULL) AS source", *extra_columns)


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def shingles(sequence, width: int) -> set:
    """Return the set of n-grams of length ``width``. A shorter, non-empty sequence forms a single shingle."""
    return (
        {
            tuple(sequence[i : i + width])
            for i in range(max(len(sequence) - width, 0) + 1)
        }
        if sequence
        else set()
    )


def word_shingles(text: str | None, width: int) -> set:
    """Return word-level ``shingles`` after ASCII lowercasing and splitting on ASCII whitespace."""
    return shingles(re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text)), width)


def find_similarity_components(sets: list[set], threshold: str) -> dict[int, int]:
    """Map each set's index to the smallest index in its connected component, using all-pairs Jaccard similarity."""

    def are_similar(a: set, b: set) -> bool:
        n_shared = len(a & b)
        return n_shared > 0 and n_shared >= Fraction(threshold) * (
            len(a) + len(b) - n_shared
        )

    indices = range(len(sets))
    return components_of(
        indices,
        ((a, b) for a, b in combinations(indices, 2) if are_similar(sets[a], sets[b])),
    )
