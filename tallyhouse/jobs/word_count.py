"""Word count jobs that read and write text files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import paths
from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.text import has_words
from tallyhouse.operators.aggregates import summarize
from tallyhouse.plans.word_counts import count_words
from tallyhouse.sinks.text import COUNT_LINE_EXPR, read_counts, write_counts
from tallyhouse.sources.lines import read_text
from tallyhouse.sources.skip_files import read_patterns

logger = logging.getLogger(__name__)


def run_word_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    case_sensitive: bool = True,
    skip_paths: Sequence[str] = (),
    max_files: int | None = None,
) -> int:
    """Count the words in a file or directory and write sorted, tab-separated (word, count) lines to a new directory.

    Args:
        case_sensitive: If false, lines are lowercased first. Patterns are never lowercased.
        skip_paths: Files of regular expressions whose matches are removed from each line before tokenization.
        max_files: Maximum number of output files, which also limits the number of write tasks.

    Returns:
        The number of input words after the skip patterns are applied.

    Raises:
        OutputError: ``output_path`` already exists. It is left unchanged.
        InvalidPatternError: A pattern does not compile. Nothing is written.
    """
    paths.check_output_absent(spark, output_path)
    patterns = read_patterns(spark, skip_paths)
    counts = count_words(
        read_text(spark, input_path),
        "line",
        case_sensitive=case_sensitive,
        patterns=patterns,
    )
    n_input_words = write_counts(counts, output_path, max_files)
    logger.info("counted %d input words into %s", n_input_words, output_path)
    return n_input_words


def store_monthly_counts(text_files: DataFrame, store: str) -> None:
    """Write word counts to ``store/month=...``, partitioned by month received.

    ``text_files`` must contain complete months. A redelivered month overwrites its partition; the others are unchanged.
    """
    batches = text_files.selectExpr(
        f"{truncate_to_month('received_at')} AS month", "body"
    )
    if paths.exists(text_files.sparkSession, store):
        _clear_empty_month_partitions(batches, store)
    lines = (
        count_words(batches, "body", ["month"])
        .selectExpr(COUNT_LINE_EXPR, "month")
        .hint("rebalance", "month")
    )
    lines.write.partitionBy("month").option("partitionOverwriteMode", "dynamic").mode(
        "overwrite"
    ).text(store)


def merge_monthly_counts(spark: SparkSession, store: str) -> DataFrame:
    """Aggregate stored monthly counts into (word, n, n_batches, first_month) without rereading the source text."""
    monthly_counts = read_counts(spark, store, partitions="month date")
    return summarize(
        monthly_counts,
        ["word"],
        n="sum(n)",
        n_batches="count(*)",
        first_month="min(month)",
    )


def _clear_empty_month_partitions(batches: DataFrame, store: str) -> None:
    """Clear the partitions of months with no words, since dynamic overwrite only replaces partitions that get rows."""
    months = summarize(batches, ["month"], worded=f"bool_or({has_words('body')})")
    for (month,) in (
        months.filter("worded IS NOT TRUE").selectExpr("string(month)").collect()
    ):
        batches.select("body").filter("false").write.mode("overwrite").text(
            f"{store}/month={month}"
        )
