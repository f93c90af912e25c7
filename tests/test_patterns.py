"""Tests that optimizing away regex passes never changes what a list of patterns removes."""

from functools import reduce
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.patterns import (
    fuse_patterns,
    track_removal_lengths,
    remove_patterns,
    extract_literal_prefix,
)
from tallyhouse.functions.quoting import literal
from tests.building import table
from tests.comparing import collect_sorted_rows

CHARACTER_PATTERNS = [
    "a",
    ",",
    r"\.",
    r"\\",
    r"\^",
    "-",
    "&",
    " ",
    "é",
    "😀",
    "[;:]",
    "[()|]",
    "[a-b]",
    "[^a]",
    r"\]",
    "#",
]
WORD_PATTERNS = [r"\ba\b", r"\bab\b", r"\bb\b", r"\bba\b", r"\bA1\b", r"\babb\b"]
OTHER_PATTERNS = [
    *(
        "",
        "ab",
        "ba",
        "^a",
        "b$",
        "ab?",
        "ab*",
        "a+b",
        "ab{0,2}",
        "b{2}",
        "a|,",
        "a(b|,)",
        "(?i)ab",
        "a(?i)b",
    ),
    *(
        r"a\Q\E*b",
        r"\.\.",
        r"\d",
        r"a\b",
        "a.",
        r"(a)\1",
        "a(?=b)",
        "😀?a",
        "^*a",
        r"a\?",
    ),
]


def remove_patterns_sequentially(patterns):
    return reduce(
        lambda acc, pattern: F.regexp_replace(acc, pattern, ""), patterns, F.col("line")
    )


@pytest.fixture(scope="module")
def lines(spark):
    rng = Random(1)
    alphabet = "aaaabbbbAB1_    ,.\\^-&é😀;(|]#?\u0301"
    return table(
        spark,
        "line string",
        [("".join(rng.choices(alphabet, k=rng.randrange(25))),) for _ in range(600)],
    )


@pytest.mark.parametrize("seed", range(12))
def test_random_pattern_lists_match_sequential_removal(lines, seed):
    rng = Random(seed)
    patterns = [
        pattern
        for pattern_group in rng.sample(
            [CHARACTER_PATTERNS, WORD_PATTERNS, OTHER_PATTERNS], 3
        )
        for pattern in rng.sample(pattern_group, 3)
    ]
    assert (
        collect_sorted_rows(
            lines.filter(
                F.expr(remove_patterns("line", patterns))
                != remove_patterns_sequentially(patterns)
            )
        )
        == []
    )


def test_every_matching_line_contains_literal_prefix(lines):
    for pattern in CHARACTER_PATTERNS + WORD_PATTERNS + OTHER_PATTERNS:
        without_prefix_df = lines.filter(
            ~F.col("line").contains(extract_literal_prefix(pattern))
        )
        assert (
            collect_sorted_rows(without_prefix_df.filter(F.col("line").rlike(pattern)))
            == []
        ), pattern


@pytest.mark.parametrize(
    ("pattern", "text"),
    [
        ("https?://", "http"),
        ("^>", ">"),
        (r"\[[0-9]+\]", "["),
        ("-{2,}", "-"),
        ("a|b", ""),
        ("a*", ""),
        (r"\d", ""),
    ],
)
def test_extract_literal_prefix(pattern, text):
    assert extract_literal_prefix(pattern) == text


def test_only_adjacent_character_and_whole_word_patterns_are_fused():
    patterns = [r"\.", ",", "", "[;:]", "ab", "!", *(rf"\bw{n}\b" for n in range(500))]
    assert fuse_patterns(patterns)[:-1] == [r"[\.,;:]", "ab", "!"]


def test_remove_patterns_handles_list_exceeding_nesting_limit(spark):
    lines_df = table(spark, "line string", [("<0><<7>1199><<1199>7>!",), (None,)])
    cleaned_df = lines_df.selectExpr(
        remove_patterns("line", [f"<{n}>" for n in range(1200)])
    )
    assert collect_sorted_rows(cleaned_df) == [(None,), ("<7>!",)]


def test_lengths_are_in_code_points(spark):
    lines_df = table(spark, "line string", [("😀ab😀",)])
    assert collect_sorted_rows(
        lines_df.selectExpr(track_removal_lengths("line", ["", "😀", "x", "b"]))
    ) == [((4, 4, 2, 2, 1),)]


def test_sql_literal_round_trips_special_characters(spark):
    texts = ("", "it's", "\\", r"\'\u0041\%\n", "${spark.app.name}", '"--/*', "\t\0😀")
    assert collect_sorted_rows(spark.range(1).selectExpr(*map(literal, texts))) == [
        texts
    ]
