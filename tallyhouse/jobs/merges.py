"""Incrementally merge raw feeds into the order line, catalog and product totals tables.

Each merge takes the output of ``read_lines`` and writes only the changed rows. Merges are atomic and
idempotent: a failed merge leaves its table unchanged, and rerunning one is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import OutputError
from tallyhouse.functions.quoting import quoted
from tallyhouse.jobs.sales_report import validate_and_sum_orders
from tallyhouse.operators.aggregates import greatest_per_key, summarize
from tallyhouse.operators.joins import balanced_join, prefilter_by_keys
from tallyhouse.plans.catalog import DESCRIPTION_COLUMNS
from tallyhouse.plans.sales_breakdowns import LINE_PRECEDENCE, get_latest_order_lines
from tallyhouse.plans.sales_report import (
    IS_REPORTED,
    cast_decimals_to_double,
    compute_product_totals,
)
from tallyhouse.sinks.tables import AppendTable
from tallyhouse.sinks.upserts import UpsertTable
from tallyhouse.sources.bad_lines import (
    BadLineHandler,
    handle_rejects,
    fail_on_bad_lines,
    needs_rejects,
)
from tallyhouse.sources.feeds import parse_and_summarize_feed
from tallyhouse.sources.layouts import ORDER_FEED, PRODUCT_FEED, FeedLayout
from tallyhouse.sources.lines import with_file_name

# Merging also requires the order id and order line id, which identify the record.
_KEYED_ORDER_FEED = ORDER_FEED.requiring_only(
    "sales_order_id", "sales_order_detail_id", *ORDER_FEED.required
)

_ORDER_LINE_PRECEDENCE = "modified_date, origin = 'feed' AS from_feed, order_qty, line_total, product_id, sales_order_id"
_CATALOG_PRECEDENCE = ("modified_date", "subcategory_id", *DESCRIPTION_COLUMNS)


def order_lines_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table holding the current version of each order line. ``origin`` is ``table`` or ``feed``."""
    schema = (
        "sales_order_detail_id bigint, sales_order_id bigint, product_id bigint, order_qty int, "
        "line_total decimal(28,6), modified_date timestamp_ntz, origin string"
    )
    return UpsertTable(spark, path, schema, ("sales_order_detail_id",))


def open_order_lines(order_details: DataFrame, path: str) -> None:
    """Initialize the order lines table with the latest version of each loaded order line."""
    latest_df = get_latest_order_lines(order_details).selectExpr(
        "*", "'table' AS origin"
    )
    _initialize_table(order_lines_table(order_details.sparkSession, path), latest_df)


def merge_order_feed(
    lines: DataFrame, path: str, on_bad_lines: BadLineHandler = fail_on_bad_lines
) -> DataFrame:
    """Upsert new and corrected order lines, then return the table.

    The latest ``modified_date`` wins, and on equal dates the feed takes precedence over the loaded table.
    Remaining ties are broken by column values, so batches can be merged in any order.
    """
    table = order_lines_table(lines.sparkSession, path)
    key = "sales_order_detail_id"
    source_df = _get_latest_feed_records(
        lines, _KEYED_ORDER_FEED, key, LINE_PRECEDENCE, on_bad_lines
    )
    changes_df = _filter_new_or_updated(
        source_df.selectExpr("*", "'feed' AS origin"),
        table.read(),
        key,
        _ORDER_LINE_PRECEDENCE,
    )
    table.upsert(changes_df.drop("is_new"))
    return table.read()


def catalog_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table holding the current version of each product."""
    schema = (
        "product_id bigint, product_name string, product_number string, "
        "subcategory_id bigint, modified_date timestamp_ntz"
    )
    return UpsertTable(spark, path, schema, ("product_id",))


def open_catalog(products: DataFrame, path: str) -> None:
    """Initialize the catalog table with the latest version of each loaded product."""
    versions = products.select("product_id", *_CATALOG_PRECEDENCE)
    _initialize_table(
        catalog_table(products.sparkSession, path),
        greatest_per_key(versions, ["product_id"], _CATALOG_PRECEDENCE),
    )


def merge_product_feed(
    lines: DataFrame, path: str, on_bad_lines: BadLineHandler = fail_on_bad_lines
) -> DataFrame:
    """Upsert a catalog export and return the table with this merge's ``outcome`` for every product.

    The outcome is ``inserted``, ``updated`` or ``kept``. Only a strictly newer record updates a product, and
    products missing from the export are retained. Empty product names and numbers are stored as null.
    """
    table = catalog_table(lines.sparkSession, path)
    source_df = _get_latest_feed_records(
        lines, PRODUCT_FEED, "product_id", _CATALOG_PRECEDENCE, on_bad_lines
    )
    changes_df = _filter_new_or_updated(
        source_df.replace("", None, DESCRIPTION_COLUMNS),
        table.read(),
        "product_id",
        "modified_date",
    )
    table.upsert(changes_df.drop("is_new"))
    outcome_expr = "CASE is_new WHEN true THEN 'inserted' WHEN false THEN 'updated' ELSE 'kept' END AS outcome"
    merged_df = table.read().join(
        changes_df.select("product_id", "is_new"), "product_id", "left"
    )
    return merged_df.selectExpr("* EXCEPT (is_new)", outcome_expr)


def totals_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of net totals per product. ``added_qty`` is the quantity merged in from order files."""
    schema = "product_id bigint, total_qty bigint, total_amount decimal(38,6), added_qty bigint"
    return UpsertTable(spark, f"{path}/totals", schema, ("product_id",))


def open_totals(order_details: DataFrame, path: str) -> None:
    """Initialize the totals table from the loaded order lines. This is the only aggregation over the full history."""
    initial_totals = compute_product_totals(order_details).selectExpr(
        "* EXCEPT (n_lines)", "0L AS added_qty"
    )
    _initialize_table(totals_table(order_details.sparkSession, path), initial_totals)


def add_order_files(
    lines: DataFrame, path: str, on_bad_lines: BadLineHandler = fail_on_bad_lines
) -> DataFrame:
    """Add unprocessed order files to the stored totals, then return the totals.

    A manifest records each file under the table version that will include it. An entry takes effect only
    once that version is committed, so an interrupted run neither loses nor double-counts a file.

    Raises:
        OutputError: A file of the same name was already added with different content.
    """
    table = totals_table(lines.sparkSession, path)
    version = table.next_version()
    source_df = with_file_name(lines)
    new_files = _register_new_files(source_df, f"{path}/files", version)
    new_lines = balanced_join(source_df, new_files, ["file_name"], "inner").select(
        *lines.columns
    )
    increments_df = handle_rejects(
        validate_and_sum_orders(new_lines, needs_rejects(on_bad_lines)), on_bad_lines
    )
    table.add(increments_df.selectExpr("*", "total_qty AS added_qty"), version)
    return cast_decimals_to_double(
        table.read().selectExpr("*", f"{IS_REPORTED} AS in_report")
    )


def _register_new_files(lines: DataFrame, path: str, version: int) -> DataFrame:
    """Record files not included in any earlier version in the manifest under ``version``, and return their names."""
    manifest = AppendTable(
        lines.sparkSession, path, "file_name string, checksum bigint"
    )
    processed_files = manifest.read_partitioned().filter(f"batch < {version}")
    incoming_files = summarize(lines, ["file_name"], checksum="sum(hash(raw_line))")
    manifest.write(
        incoming_files.join(processed_files, incoming_files.columns, "left_anti"),
        version,
    )

    new_files = (
        manifest.read_partitioned().filter(f"batch = {version}").select("file_name")
    )
    conflict = new_files.join(processed_files, "file_name").first()
    if conflict is not None:
        raise OutputError(
            f"file '{conflict.file_name}' was added before with other lines"
        )
    return new_files


def _initialize_table(table: UpsertTable, df: DataFrame) -> None:
    if table.next_version() > 0:
        raise OutputError(f"{table.path} already holds a table")
    table.upsert(df)


def _get_latest_feed_records(
    lines: DataFrame,
    layout: FeedLayout,
    key: str,
    precedence: Sequence[str],
    on_bad_lines: BadLineHandler,
) -> DataFrame:
    """Return the ``precedence`` columns of the latest valid record per key, as ranked by those columns."""
    latest_expr = f"max(struct({quoted(*precedence)}))"
    feed = parse_and_summarize_feed(
        lines, layout, [key], needs_rejects(on_bad_lines), newest=latest_expr
    )
    return handle_rejects(feed, on_bad_lines).select(key, "newest.*")


def _filter_new_or_updated(
    source_df: DataFrame, target_df: DataFrame, key: str, precedence: str
) -> DataFrame:
    """Return the source rows that are new (``is_new``) or supersede the matching target row by ``precedence``."""
    existing_df = prefilter_by_keys(target_df, source_df, key).selectExpr(
        key, f"struct({precedence}) AS rival"
    )
    joined_df = source_df.join(existing_df, key, "left").selectExpr(
        "*", "rival IS NULL AS is_new"
    )
    return joined_df.filter(f"is_new OR struct({precedence}) > rival").drop("rival")
