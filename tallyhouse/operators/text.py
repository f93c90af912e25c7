"""Line splitting, tokenization and per-text word counts. None of these transformations shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.patterns import remove_patterns
from tallyhouse.functions.quoting import quoted
from tallyhouse.functions.text import lines_of, lower_case, split_words


def split_lines(texts: DataFrame, column: str) -> DataFrame:
    """Explode a text column into one row per line, replacing it with ``line_no`` (1-based) and ``line``."""
    return _explode_with_position(texts, column, lines_of(quoted(column)), "line")


def tokenize(texts: DataFrame, column: str) -> DataFrame:
    """Explode a text column into one row per word occurrence, replacing it with ``word_no`` (1-based) and ``word``."""
    return _explode_with_position(texts, column, split_words(quoted(column)), "word")


def lowercase_text(texts: DataFrame, column: str) -> DataFrame:
    """Lowercase a text column, independent of locale."""
    return texts.withColumn(column, F.expr(lower_case(quoted(column))))


def delete_patterns(
    lines: DataFrame, column: str, patterns: Sequence[str]
) -> DataFrame:
    """Delete all matches of each pattern, in order. Patterns anchor per row, so split texts into lines first."""
    return lines.withColumn(column, F.expr(remove_patterns(quoted(column), patterns)))


def count_words_per_text(texts: DataFrame, column: str) -> DataFrame:
    """Return one row per distinct word in each text, replacing the text column with ``word`` and its count ``n``."""
    other_cols = _other_columns(texts, column)
    word_counts = with_word_counts(
        texts.selectExpr(*other_cols, f"{split_words(quoted(column))} AS _words"),
        "_words",
    )
    # With a plain ``inline``, Spark would infer a filter on the array size and compute the word counts twice.
    return word_counts.selectExpr(*other_cols, "inline_outer(_words)").filter(
        "word IS NOT NULL"
    )


def with_word_counts(texts: DataFrame, column: str) -> DataFrame:
    """Convert a column of word arrays into arrays of (word, n), with one entry per distinct word.

    Each array is sorted and run-length encoded within its row.
    Grouping by text and word instead would shuffle every (text, word) pair.
    """
    other_cols = _other_columns(texts, column)
    run_ends_expr = "array_compact(transform(_sorted, (word, i) -> if(word = get(_sorted, i + 1), NULL, i)))"
    word_count_expr = "named_struct('word', _sorted[last], 'n', last - coalesce(get(_ends, i - 1), -1L))"
    return (
        texts.selectExpr(*other_cols, f"sort_array({quoted(column)}) AS _sorted")
        .selectExpr("*", f"{run_ends_expr} AS _ends")
        .selectExpr(
            *other_cols,
            f"transform(_ends, (last, i) -> {word_count_expr}) AS {quoted(column)}",
        )
    )


def _explode_with_position(
    texts: DataFrame, column: str, array_expr: str, output_col: str
) -> DataFrame:
    other_cols = _other_columns(texts, column)
    exploded = texts.selectExpr(
        *other_cols, f"posexplode({array_expr}) AS (_index, {output_col})"
    )
    return exploded.selectExpr(
        *other_cols, f"_index + 1L AS {output_col}_no", output_col
    )


def _other_columns(texts: DataFrame, column: str) -> list[str]:
    return [quoted(name) for name in texts.columns if name != column]
