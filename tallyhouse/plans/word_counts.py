"""Word counts and metrics on the effect of lowercasing and skip patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.patterns import track_removal_lengths, remove_patterns
from tallyhouse.functions.quoting import quoted
from tallyhouse.functions.text import lines_of, lower_case, number_of_words, split_words
from tallyhouse.operators.aggregates import count_by_key, summarize
from tallyhouse.operators.text import (
    delete_patterns,
    lowercase_text,
    split_lines,
    tokenize,
)


def count_words(
    texts: DataFrame,
    column: str,
    by: Sequence[str] = (),
    case_sensitive: bool = True,
    patterns: Sequence[str] = (),
) -> DataFrame:
    """Count word occurrences in a text column, returning (*by, word, n).

    Each line is lowercased unless ``case_sensitive`` is set, then matches of ``patterns`` are removed.
    Tokenization runs last, so a pattern can shorten words or merge adjacent ones.
    """
    texts = texts.select(*by, column)
    if not case_sensitive:
        texts = lowercase_text(texts, column)
    if patterns:
        texts = delete_patterns(split_lines(texts, column), "line", patterns)
        column = "line"
    return count_by_key(tokenize(texts, column), *by, "word")


def count_words_and_texts(
    texts: DataFrame, column: str, by: Sequence[str], n_texts: str
) -> DataFrame:
    """Compute each word's count ``n`` and document frequency (in the column named by ``n_texts``) per group.

    Each text emits all its words followed by its distinct words. Both counts are then simple sums, avoiding
    a distinct count that would shuffle every (text, word) pair.
    """
    group_cols = [quoted(name) for name in by]
    exploded_words = (
        texts.selectExpr(*group_cols, f"{split_words(quoted(column))} AS _words")
        .selectExpr("*", "size(_words) AS _size")
        .selectExpr(
            *group_cols,
            "_size",
            "posexplode(concat(_words, array_distinct(_words))) AS (_index, word)",
        )
    )
    agg_exprs = {"n": "count_if(_index < _size)", n_texts: "count_if(_index >= _size)"}
    return summarize(exploded_words, [*by, "word"], **agg_exprs)


def clean_lines(text_files: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return each lowercased line before (``folded_text``) and after (``clean_text``) removing pattern matches."""
    lines = lowercase_text(
        split_lines(text_files.select("file_id", "body"), "body"), "line"
    )
    projected = lines.selectExpr(
        "file_id", "line_no", "line AS folded_text", "line AS clean_text"
    )
    return delete_patterns(projected, "clean_text", patterns)


def compute_input_counters(text_files: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Count files, lines and words per folder: ``raw_words`` before cleaning and ``input_words`` after."""
    lines = text_files.selectExpr(
        "folder", f"posexplode_outer({lines_of('body')}) AS (index, line)"
    )
    raw_count = number_of_words("line")
    clean_count = number_of_words(remove_patterns(lower_case("line"), patterns))
    line_stats = lines.selectExpr(
        "folder", "index", f"{raw_count} AS raw", f"{clean_count} AS cleaned"
    )
    return summarize(
        line_stats,
        ["folder"],
        n_files="count_if(coalesce(index, 0) = 0)",
        n_lines="count(index)",
        raw_words="coalesce(sum(raw), 0)",
        input_words="coalesce(sum(cleaned), 0)",
    )


def measure_pattern_impact(text_files: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Count the lines changed and code points removed by each pattern in a single pass over the text."""
    lines = split_lines(text_files.select("body"), "body")
    # A plain explode would make the optimizer add a filter for empty arrays, which recomputes the lengths.
    removals = (
        lines.selectExpr(
            f"{track_removal_lengths(lower_case('line'), patterns)} AS lengths"
        )
        .selectExpr("lengths", "posexplode_outer(lengths) AS (step_no, length)")
        .selectExpr(
            "step_no", "if(step_no = 0, 0, lengths[step_no - 1] - length) AS lost"
        )
        .filter("lost > 0")
    )
    step_stats = summarize(
        removals, ["step_no"], lines_changed="count(*)", chars_removed="sum(lost)"
    )
    pattern_array = F.lit(list(patterns)).cast("array<string>")
    steps = text_files.sparkSession.tvf.posexplode(pattern_array).selectExpr(
        "pos + 1 AS step_no", "col AS skip_regex"
    )
    return steps.join(step_stats, "step_no", "left").fillna(0)
