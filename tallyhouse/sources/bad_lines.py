"""Error handling policies for invalid feed lines.

Jobs take a ``BadLineHandler``: ``fail_on_bad_lines`` (the default everywhere), ``skip_bad_lines`` or
``quarantine_to(path)``. The handler is called with the rejected lines before the job modifies its output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import BadLineError
from tallyhouse.sinks.tables import AppendTable
from tallyhouse.sources.feeds import REJECTS_SCHEMA, ParsedFeed

BadLineHandler = Callable[[DataFrame], None]


def fail_on_bad_lines(rejects_df: DataFrame) -> None:
    """Raise ``BadLineError`` if any lines were rejected, reporting the count and the location of the first."""
    n_rejects, first_reject = rejects_df.selectExpr(
        "count(*)", "min(struct(feed, file_name, line_no, reason, bad_field))"
    ).first()
    if n_rejects:
        field_suffix = (
            ""
            if first_reject.bad_field is None
            else f" in field {first_reject.bad_field}"
        )
        raise BadLineError(
            f"{n_rejects} bad line(s); the first is line {first_reject.line_no} of {first_reject.feed} "
            f"file '{first_reject.file_name}': {first_reject.reason}{field_suffix}"
        )


def skip_bad_lines(rejects_df: DataFrame) -> None:
    """Ignore rejected lines without evaluating them."""


def needs_rejects(on_bad_lines: BadLineHandler) -> bool:
    """Return whether the handler uses rejected lines, in which case the job must capture and number them."""
    return on_bad_lines is not skip_bad_lines


def get_quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected lines at ``path``."""
    return AppendTable(spark, path, REJECTS_SCHEMA)


def quarantine_to(path: str) -> BadLineHandler:
    """Return a handler that idempotently appends rejected lines to the Parquet table at ``path``."""

    def quarantine(rejects_df: DataFrame) -> None:
        table = get_quarantine_table(rejects_df.sparkSession, path)
        table.append_missing(
            rejects_df.hint("rebalance"),
            keys=["file_name", "line_no", "feed", "raw_line"],
        )

    return quarantine


def handle_rejects(feed: ParsedFeed, on_bad_lines: BadLineHandler) -> DataFrame:
    """Pass a feed's rejects to ``on_bad_lines``, and return its valid rows unless the handler raises."""
    on_bad_lines(feed.rejects)
    return feed.rows


def handle_all_rejects(
    feeds: Sequence[ParsedFeed], on_bad_lines: BadLineHandler
) -> list[DataFrame]:
    """Pass the union of all feeds' rejects to ``on_bad_lines``, and return each feed's valid rows."""
    on_bad_lines(reduce(DataFrame.union, (feed.rejects for feed in feeds)))
    return [feed.rows for feed in feeds]
