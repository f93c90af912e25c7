"""Load raw feeds into typed tables and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import paths
from tallyhouse.errors import OutputError
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.lookups import fill_missing_key, last_value
from tallyhouse.sinks.tables import AppendTable
from tallyhouse.sources.bad_lines import (
    BadLineHandler,
    handle_rejects,
    fail_on_bad_lines,
    needs_rejects,
)
from tallyhouse.sources.feeds import ParsedFeed, parse_feed, parse_and_summarize_feed
from tallyhouse.sources.layouts import ORDER_FEED, PRODUCT_FEED, FeedLayout
from tallyhouse.sources.lines import read_lines, line_order_expr

_SOURCE_POSITION_COLUMNS = ["file_name", "line_no"]


def loaded_table(spark: SparkSession, path: str, layout: FeedLayout) -> AppendTable:
    """Return the table of typed feed rows with their source file and line number, stored as one batch per load."""
    return AppendTable(
        spark, path, f"file_name string, line_no bigint, {layout.schema}"
    )


def load_orders(
    spark: SparkSession,
    feed_path: str,
    table: str,
    on_bad_lines: BadLineHandler = fail_on_bad_lines,
) -> DataFrame:
    """Append the valid lines of order files to a typed Parquet table and return the full table.

    Rows are keyed by file name and line number, so loads are idempotent: reloading a file appends nothing, and
    retrying an interrupted load appends only the missing rows.

    Raises:
        BadLineError: A line does not match its layout, and ``on_bad_lines`` is the default.
        OutputError: ``table`` overlaps the feed path, or a file of the same name was loaded with different content.
    """
    paths.check_no_input_overlap(spark, table, [feed_path])
    orders = handle_rejects(
        parse_feed(read_lines(spark, feed_path), ORDER_FEED), on_bad_lines
    )
    return _append_new_rows(orders, loaded_table(spark, table, ORDER_FEED))


def load_products(
    spark: SparkSession,
    feed_path: str,
    table: str,
    on_bad_lines: BadLineHandler = fail_on_bad_lines,
) -> DataFrame:
    """Load product files with the same semantics as ``load_orders``. An empty subcategory defaults to 0."""
    paths.check_no_input_overlap(spark, table, [feed_path])
    products = handle_rejects(
        parse_feed(read_lines(spark, feed_path), PRODUCT_FEED), on_bad_lines
    )
    return _append_new_rows(
        fill_missing_key(products, "subcategory_id"),
        loaded_table(spark, table, PRODUCT_FEED),
    )


def load_lookup(
    spark: SparkSession,
    path: str,
    layout: FeedLayout,
    key: str,
    value: str,
    on_bad_lines: BadLineHandler = fail_on_bad_lines,
) -> DataFrame:
    """Load reference files of any size as a (key, value, n_lines) lookup table, keeping the last value per key."""
    return handle_rejects(
        validate_lookup(
            read_lines(spark, path), layout, key, value, needs_rejects(on_bad_lines)
        ),
        on_bad_lines,
    )


def validate_lookup(
    lines: DataFrame, layout: FeedLayout, key: str, value: str, with_rejects: bool
) -> ParsedFeed:
    """Parse lines into the rows for ``load_lookup``, rejecting lines that lack the key or the value."""
    aggregations = {
        value: last_value(value, line_order_expr(lines)),
        "n_lines": "count(*)",
    }
    return parse_and_summarize_feed(
        lines, layout.requiring_only(key, value), [key], with_rejects, **aggregations
    )


def _append_new_rows(df: DataFrame, table: AppendTable) -> DataFrame:
    if paths.exists(table.spark, table.path):
        _check_files_unchanged(df, table.read())
    table.append_missing(df, _SOURCE_POSITION_COLUMNS)
    return table.read()


def _check_files_unchanged(df: DataFrame, target_df: DataFrame) -> None:
    new_hashes = df.selectExpr(*_SOURCE_POSITION_COLUMNS, "xxhash64(*) AS arriving")
    old_hashes = prefilter_by_keys(target_df, df, "file_name").selectExpr(
        *_SOURCE_POSITION_COLUMNS, "xxhash64(*) AS loaded"
    )
    conflict = (
        new_hashes.join(old_hashes, _SOURCE_POSITION_COLUMNS)
        .filter("arriving != loaded")
        .first()
    )
    if conflict is not None:
        raise OutputError(
            f"file '{conflict.file_name}' was loaded before with another line {conflict.line_no}"
        )
