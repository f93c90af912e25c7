"""Restore archived deliveries as text files so the file-based jobs can reprocess them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.text import BYTE_ORDER_MARK
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources import pieces
from tallyhouse.sources.tables import read_archived_lines

LINES_PER_CHUNK = 250_000


def restore_texts(texts: DataFrame, folder: str) -> str:
    """Write each non-null ``body`` to a new folder, with multiple texts per file, and return the folder."""
    # Readers strip a byte order mark at the start of a file. Prepending an empty line keeps it as part of its word.
    body_expr = rf"if(startswith(body, '{BYTE_ORDER_MARK}'), concat('\n', body), body)"
    texts.filter("body IS NOT NULL").selectExpr(body_expr).write.text(folder)
    return folder


def restore_lines(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> str:
    """Write numbered lines as text files that round-trip exactly through ``read_lines``, and return the new folder.

    Files are split into chunks so large files are written in parallel. A new chunk also starts wherever line numbers
    are not consecutive. The overflow encoding described in ``sources.pieces`` is used only for lines that contain
    a line terminator, start with a byte order mark or have a file name that is empty or too long for a folder name.
    """
    needs_encoding = rf"contains(raw_line, '\r') OR contains(raw_line, '\n') OR startswith(raw_line, '{BYTE_ORDER_MARK}')"
    flagged_df = lines.selectExpr(
        f"{pieces.escape_file_name('file_name')} AS name", "line_no", "raw_line"
    ).selectExpr(
        "*",
        f"(line_no - 1) div {lines_per_piece:d} AS stretch",
        f"{needs_encoding} OR length(name) NOT BETWEEN 1 AND {pieces.MAX_NAME_LENGTH} AS is_aside",
    )
    over_clause = "OVER (PARTITION BY name, stretch ORDER BY line_no{})".format
    continues_chunk = f"lag(if(is_aside, NULL, line_no)) {over_clause('')} <=> line_no - 1 AND NOT is_aside"
    boundaries_df = flagged_df.selectExpr(
        "*",
        f"if({continues_chunk}, NULL, concat(line_no, '.', row_number() {over_clause('')})) AS opens",
    )
    chunked_df = boundaries_df.selectExpr(
        "*", f"last(opens, true) {over_clause(' ROWS UNBOUNDED PRECEDING')} AS piece"
    ).selectExpr(
        f"if(is_aside, '{pieces.OVERFLOW_MARKER}', name) AS file_name",
        "if(is_aside, '0', piece) AS first_line",
        "line_no",
        f"if(is_aside, {pieces.encode_overflow_line('name', 'piece', 'raw_line')}, raw_line) AS raw_line",
    )
    writer = (
        chunked_df.sortWithinPartitions("file_name", "first_line", "line_no")
        .drop("line_no")
        .write
    )
    writer.partitionBy("file_name", "first_line").option("maxRecordsPerFile", 0).text(
        folder
    )
    return folder


def restore_feeds(spark: SparkSession, data_dir: str, *feed_names: str) -> list[str]:
    """Restore the given feeds from ``data_dir`` to the scratch folder, and return their paths."""

    def restore_feed(name: str) -> str:
        lines_df = read_archived_lines(spark, data_dir, name, unnamed=f"{name}.tsv")
        return restore_lines(lines_df, new_scratch_path(spark, name))

    return run_concurrently(
        spark, *(partial(restore_feed, name) for name in feed_names)
    )
