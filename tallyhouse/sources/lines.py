"""Read text files as DataFrames of lines.

A path is a file, a folder (read recursively) or a glob pattern. Files are UTF-8, optionally
compressed, with LF, CR or CRLF line endings. Names that start with ``_`` or ``.`` are ignored.

A file's name is its path relative to the input folder, or to the literal prefix of a glob, so ``jan/orders.tsv`` and
``feb/orders.tsv`` are distinct files. Jobs that track processed files should therefore always use the same folder.

Lines with a source position come in two forms. *Numbered* lines have (file_name, line_no, raw_line).
A task that reads the middle of a large file cannot know line numbers, so *scanned* lines have
``SPLIT_COLUMNS``, row_id and raw_line instead, and ``number_lines`` computes the line numbers afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import paths
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.sources import pieces
from tallyhouse.sources.tables import LINES_SCHEMA

# A split is the byte range of a file read by one task. Numbering needs only its extent (line count and first row ID).
SPLIT_COLUMNS = ("file_path", "root_depth", "split_start")
SPLIT_EXTENT_AGGREGATES = {"split_lines": "count(*)", "first_id": "min(row_id)"}

_PATH_SEGMENTS_EXPR = "split(regexp_replace(file_path, '^[^/]*(//[^/]*)?/', ''), '/')"
_RELATIVE_PATH_EXPR = f"array_join(filter({_PATH_SEGMENTS_EXPR}, (part, depth) -> depth >= root_depth), '/')"
_FILE_NAME_EXPR = f"coalesce({pieces.FILE_NAME_EXPR}, url_decode(replace({_RELATIVE_PATH_EXPR}, '+', '%2B')))"
_FIRST_LINE_EXPR = f"coalesce({pieces.FIRST_LINE_EXPR}, 1)"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` into the ``line`` column."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read scanned lines from the text files under ``path``, or numbered lines from a ``*.parquet`` archive.

    Row IDs are not stable across evaluations, so materialize scanned lines before numbering them.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    return with_row_ids(
        with_split_metadata(spark.read.text(path, recursiveFileLookup=True), path)
    )


def with_split_metadata(text_df: DataFrame, path: str) -> DataFrame:
    """Select ``SPLIT_COLUMNS`` and raw_line from a batch or streaming text source that reads ``path``."""
    file_path_expr, raw_line_expr = pieces.decode_overflow_line(
        "_metadata.file_path", "value"
    )
    return text_df.selectExpr(
        f"{file_path_expr} AS file_path",
        f"{paths.get_root_depth(text_df.sparkSession, path)} AS root_depth",
        "_metadata.file_block_start AS split_start",
        f"{raw_line_expr} AS raw_line",
    )


def with_row_ids(lines_df: DataFrame) -> DataFrame:
    """Add row IDs to ``with_split_metadata`` output to produce scanned lines. Streams must do this per micro-batch."""
    return lines_df.selectExpr(
        *SPLIT_COLUMNS, "monotonically_increasing_id() AS row_id", "raw_line"
    )


def has_line_numbers(lines_df: DataFrame) -> bool:
    """Return whether the lines are numbered rather than scanned."""
    return "line_no" in lines_df.columns


def with_file_name(lines_df: DataFrame) -> DataFrame:
    """Add ``file_name`` to scanned lines. Numbered lines already have it."""
    return (
        lines_df
        if has_line_numbers(lines_df)
        else lines_df.selectExpr("*", f"{_FILE_NAME_EXPR} AS file_name")
    )


def line_order_expr(lines_df: DataFrame) -> str:
    """Return a SQL sort key that orders numbered or scanned lines by file name, then by position in the file."""
    if has_line_numbers(lines_df):
        return "struct(file_name, line_no)"
    return (
        f"struct({_FILE_NAME_EXPR}, {_FIRST_LINE_EXPR}, file_path, split_start, row_id)"
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Replace the split metadata and row IDs of a full scan with file names and 1-based line numbers, without sorting."""
    if has_line_numbers(lines_df):
        return lines_df
    return _apply_line_offsets(
        balanced_join(
            lines_df,
            _compute_line_offsets(compute_split_extents(lines_df)),
            SPLIT_COLUMNS,
            "left",
        )
    )


def number_selected_lines(lines_df: DataFrame, extents: DataFrame) -> DataFrame:
    """Number a subset of scanned lines, given the ``compute_split_extents`` result for the full scan."""
    return _apply_line_offsets(
        lines_df.join(_compute_line_offsets(extents), list(SPLIT_COLUMNS), "left")
    )


def compute_split_extents(lines_df: DataFrame) -> DataFrame:
    """Return the line count and first row ID of each split."""
    return summarize(lines_df, SPLIT_COLUMNS, **SPLIT_EXTENT_AGGREGATES)


def _compute_line_offsets(extents: DataFrame) -> DataFrame:
    """Compute each split's offset from row ID to line number.

    Row IDs are consecutive within a split, and line numbers continue from the file's preceding splits.
    """
    preceding_lines_expr = "sum(split_lines) OVER (PARTITION BY file_path ORDER BY split_start) - split_lines"
    offset_expr = f"{_FIRST_LINE_EXPR} + {preceding_lines_expr} - first_id"
    return extents.selectExpr(
        *SPLIT_COLUMNS, f"{_FILE_NAME_EXPR} AS file_name", f"{offset_expr} AS shift"
    )


def _apply_line_offsets(lines_df: DataFrame) -> DataFrame:
    other_cols_expr = f"* EXCEPT ({', '.join(SPLIT_COLUMNS)}, row_id, file_name, shift)"
    return lines_df.selectExpr(
        "file_name", "row_id + shift AS line_no", other_cols_expr
    )
