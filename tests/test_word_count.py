"""End-to-end tests for the word count job."""

import gzip
from datetime import date, datetime

import pytest

from tallyhouse.errors import InvalidPatternError, OutputError
from tallyhouse.jobs.word_count import (
    merge_monthly_counts,
    run_word_count,
    store_monthly_counts,
)
from tallyhouse.plans.word_counts import count_words
from tallyhouse.settings import session_settings
from tallyhouse.sinks.text import read_counts, read_output, write_counts
from tallyhouse.sources.archive import restore_texts
from tallyhouse.sources.skip_files import read_patterns
from tests.building import read_output_lines, table, write_lines
from tests.comparing import collect_sorted_rows

GREETINGS = [
    "Hello World, Bye World!",
    "Hello Spark, Goodbye to spark.",
    "",
    "a,b\tthe  other",
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "counts")


def test_keeps_case_and_punctuation_by_default(spark, tmp_path, output):
    assert (
        run_word_count(spark, write_lines(tmp_path / "in.txt", GREETINGS), output) == 12
    )
    words = "Bye Goodbye Hello Spark, World! World, a,b other spark. the to".split()
    assert read_output_lines(output) == [
        f"{word}\t{2 if word == 'Hello' else 1}" for word in words
    ]


def test_lowercases_before_applying_skip_patterns(spark, tmp_path, output):
    skip_path = write_lines(tmp_path / "skip.txt", [r"\.", ",", "!", "the"], end="\r\n")
    input_path = write_lines(tmp_path / "in.txt", GREETINGS)
    assert (
        run_word_count(
            spark, input_path, output, case_sensitive=False, skip_paths=[skip_path]
        )
        == 11
    )
    expected = {
        "ab": 1,
        "bye": 1,
        "goodbye": 1,
        "hello": 2,
        "or": 1,
        "spark": 2,
        "to": 1,
        "world": 2,
    }
    assert read_output_lines(output) == [f"{word}\t{n}" for word, n in expected.items()]


def test_output_is_unquoted_and_globally_sorted_by_utf8_bytes(
    spark, large_scale, tmp_path, output
):
    words = [
        "a",
        "Z",
        "é",
        "～",
        "\U0001f600",
        '"hi"',
        "back\\slash",
        "a\x01",
        *(f"w{n}" for n in range(300)),
    ]
    assert run_word_count(
        spark, write_lines(tmp_path / "in.txt", words), output
    ) == len(words)
    assert len(list((tmp_path / "counts").glob("part-*"))) > 1
    assert read_output_lines(output) == [
        f"{word}\t1" for word in sorted(words, key=str.encode)
    ]


def test_reads_nested_and_compressed_files_and_skips_marker_files(
    spark, tmp_path, output
):
    write_lines(tmp_path / "in" / "deep" / "a.txt", ["one two"])
    write_lines(tmp_path / "in" / "_notes", ["unread"])
    (tmp_path / "in" / "b.txt.gz").write_bytes(gzip.compress(b"two"))
    run_word_count(spark, str(tmp_path / "in"), output)
    assert read_output_lines(output) == ["one\t1", "two\t2"]


def test_blank_input_produces_empty_output(spark, tmp_path, output):
    assert (
        run_word_count(spark, write_lines(tmp_path / "in.txt", ["", " \t"]), output)
        == 0
    )
    assert read_output_lines(output) == []


def test_does_not_overwrite_existing_output(spark, tmp_path, output):
    write_lines(tmp_path / "counts" / "part-0", ["old\t1"])
    with pytest.raises(OutputError, match="already exists"):
        run_word_count(spark, write_lines(tmp_path / "in.txt", GREETINGS), output)
    assert read_output_lines(output) == ["old\t1"]


def test_invalid_pattern_fails_even_with_empty_input(spark, tmp_path, output):
    skip_path = write_lines(tmp_path / "skip.txt", ["fine", "a(b"])
    with pytest.raises(InvalidPatternError, match=r"a\(b"):
        run_word_count(
            spark, write_lines(tmp_path / "in.txt", []), output, skip_paths=[skip_path]
        )
    assert not (tmp_path / "counts").exists()


def test_deduplicates_patterns_keeping_first_occurrence(spark, tmp_path):
    first_path = write_lines(tmp_path / "z.txt", ["z", "y"])
    write_lines(tmp_path / "more" / "b.txt", ["c", "a", "d"])
    write_lines(tmp_path / "more" / "a.txt", ["b", "y", "", "a", "b"])
    assert read_patterns(spark, [first_path, str(tmp_path / "more")]) == [
        "z",
        "y",
        "b",
        "",
        "a",
        "c",
        "d",
    ]


@pytest.mark.parametrize(
    ("text", "options", "words"),
    [
        ("a\vb c\u00a0d\fe", {}, ["a\vb", "c\u00a0d", "e"]),
        ("The", {"case_sensitive": False, "patterns": ["The"]}, ["the"]),
        ("abc", {"patterns": ["ab", "bc"]}, ["c"]),
        ("abc", {"patterns": ["bc", "ab"]}, ["a"]),
        ("xa\nxb\rxc", {"patterns": ["^x"]}, ["a", "b", "c"]),
        ("a\nb", {"patterns": [r"a\sb"]}, ["a", "b"]),
        ("ÄÖ ΟΔΟΣ", {"case_sensitive": False}, ["äö", "οδος"]),
    ],
)
def test_tokenization_rules(spark, text, options, words):
    counts_df = count_words(
        table(spark, "text string", [(text,), (None,)]), "text", **options
    )
    assert collect_sorted_rows(counts_df) == [(word, 1) for word in words]


def test_restore_texts_preserves_leading_bom(spark, tmp_path, output):
    input_path = restore_texts(
        table(spark, "body string", [("\ufeffa a",), (None,)]), str(tmp_path / "in")
    )
    run_word_count(spark, input_path, output)
    assert read_output_lines(output) == ["a\t1", "\ufeffa\t1"]


def test_reloading_month_overwrites_its_counts(spark, output):
    def store_and_merge(*monthly_bodies):
        file_rows = [
            {"received_at": datetime(2024, month, 9), "body": body}
            for month, body in monthly_bodies
        ]
        store_monthly_counts(table(spark, "text_files", file_rows), output)
        return collect_sorted_rows(merge_monthly_counts(spark, output))

    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert store_and_merge((1, "a a b"), (2, "a")) == [
        ("a", 3, 2, january),
        ("b", 1, 1, january),
    ]
    assert store_and_merge((1, "c")) == [("a", 1, 1, february), ("c", 1, 1, january)]
    assert store_and_merge((1, None)) == [("a", 1, 1, february)]


def test_round_trip_preserves_bom_in_first_word_of_file(spark, tmp_path):
    output_path = str(tmp_path / "50% a+b")
    counts = [("\ufeff😀", 1), *((f"😀{n:03}", 2) for n in range(100))]
    write_counts(
        table(spark, "word string, n bigint", counts), output_path, max_files=1
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert collect_sorted_rows(read_counts(spark, output_path)) == counts
        assert collect_sorted_rows(read_output(spark, output_path)) == [
            (f"{word}\t{n}",) for word, n in counts
        ]


def test_monthly_merge_treats_bom_prefixed_word_as_distinct(spark, output):
    body_by_month = {1: "\ufeffa", 2: "a"}
    file_rows = [
        {"received_at": datetime(2024, month, 9), "body": body}
        for month, body in body_by_month.items()
    ]
    store_monthly_counts(table(spark, "text_files", file_rows), output)
    expected = [("a", 1, 1, date(2024, 2, 1)), ("\ufeffa", 1, 1, date(2024, 1, 1))]
    assert collect_sorted_rows(merge_monthly_counts(spark, output)) == expected


def test_lowercasing_is_locale_independent(spark):
    locale_class = getattr(spark._jvm, "java.util.Locale")
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        counts_df = count_words(
            table(spark, "body string", [("TITLE É",), ("TITLE",)]),
            "body",
            case_sensitive=False,
        )
        assert collect_sorted_rows(counts_df) == [("title", 2), ("é", 1)]
    finally:
        locale_class.setDefault(original_locale)
