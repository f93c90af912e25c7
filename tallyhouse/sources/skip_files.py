"""Readers for skip files, which list regular expressions to remove from text, one per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import InvalidPatternError
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.ordering import sort_and_number
from tallyhouse.scratch import materialize
from tallyhouse.sources.lines import number_lines, read_lines, line_order_expr
from tallyhouse.sources.tables import read_archived_lines

# The skip file for routine cleaning, which mostly removes punctuation.
STANDARD_SKIP_FILE = "standard.txt"


def read_patterns(spark: SparkSession, skip_paths: Sequence[str]) -> list[str]:
    """Read distinct patterns from files or directories, in the given path order and then by file name."""
    patterns = (
        pattern
        for path in skip_paths
        for pattern in collect_ordered_patterns(read_lines(spark, path))
    )
    return list(dict.fromkeys(patterns))


def read_pattern_steps(spark: SparkSession, path: str) -> DataFrame:
    """Return the first occurrence of each pattern under ``path`` as (step_no, skip_regex, file_name, line_no).

    Steps are numbered from 1, by file name and then line number. Patterns are not compiled, so invalid ones are
    included.
    """
    lines = number_lines(materialize(read_lines(spark, path), "skip-lines"))
    deduplicated = summarize(
        lines, ["raw_line"], place="min(struct(file_name, line_no))"
    ).select("raw_line", "place.*")
    steps = sort_and_number(
        deduplicated, ["file_name", "line_no", "raw_line"], "step_no"
    )
    return steps.selectExpr(
        "int(step_no) AS step_no", "raw_line AS skip_regex", "file_name", "line_no"
    )


def read_archived_skip_lines(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Read the archived skip file lines in ``data_dir``, optionally filtered to one file."""
    lines = read_archived_lines(spark, data_dir, "skip_patterns")
    return lines if file_name is None else lines.filter(lines.file_name == file_name)


def read_archived_patterns(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> list[str]:
    """Read the archived skip patterns in ``data_dir``, optionally filtered to one file."""
    return collect_ordered_patterns(
        read_archived_skip_lines(spark, data_dir, file_name)
    )


def collect_ordered_patterns(lines: DataFrame) -> list[str]:
    """Collect distinct patterns in order of first occurrence, by file name and then line number.

    Patterns are collected to the driver because they are job configuration and become part of the query plan. Each is
    compiled during collection, so an invalid one raises ``InvalidPatternError`` before any text is read.
    """
    compiled = lines.selectExpr(
        line_order_expr(lines), "raw_line", "regexp_replace('', raw_line, '')"
    )
    try:
        rows = compiled.collect()
    except SparkRuntimeException as error:
        if error.getCondition() != "INVALID_PARAMETER_VALUE.PATTERN":
            raise
        raise InvalidPatternError(
            f"invalid skip pattern {error.getMessageParameters()['value']}"
        ) from error
    return list(dict.fromkeys(row.raw_line for row in sorted(rows)))
