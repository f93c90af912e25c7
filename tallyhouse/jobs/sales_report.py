"""Build the product sales report from raw feeds or loaded tables and write it as text files.

Each feed is read once. That pass validates and aggregates its lines, so later stages never process raw order lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import paths
from tallyhouse.concurrency import run_concurrently
from tallyhouse.jobs.loads import validate_lookup
from tallyhouse.operators.lookups import OnMissing
from tallyhouse.plans.catalog import (
    DESCRIPTION_COLUMNS,
    count_descriptions,
    with_subcategory_name,
)
from tallyhouse.plans.sales_report import (
    TOTAL_AGGREGATES,
    compute_product_totals,
    build_text_report,
)
from tallyhouse.scratch import materialize
from tallyhouse.sinks.text import PART_FILE_PATTERN, write_report
from tallyhouse.sources.bad_lines import (
    BadLineHandler,
    handle_all_rejects,
    fail_on_bad_lines,
    needs_rejects,
)
from tallyhouse.sources.feeds import ParsedFeed, parse_and_summarize_feed
from tallyhouse.sources.layouts import (
    ORDER_FEED,
    PRODUCT_FEED,
    SUBCATEGORY_FEED,
    FeedLayout,
)
from tallyhouse.sources.lines import read_lines
from tallyhouse.sources.tables import read_tables, table_path

# Without subcategories, the report needs only the first three fields of a product line.
PRODUCT_DESCRIPTIONS = PRODUCT_FEED.requiring_only("product_id", *DESCRIPTION_COLUMNS)


def run_sales_report(
    spark: SparkSession,
    orders_path: str,
    products_path: str,
    output_path: str,
    on_bad_lines: BadLineHandler = fail_on_bad_lines,
    max_files: int | None = None,
) -> DataFrame:
    """Report net sales per product from tab-separated files, overwriting any existing report in ``output_path``.

    Args:
        max_files: Maximum number of output files, which also limits the number of write tasks.

    Returns:
        The rows from ``build_text_report`` that were written.

    Raises:
        BadLineError: A line does not match its layout, and ``on_bad_lines`` is the default.
        OutputError: ``output_path`` overlaps an input, or contains something other than text output.
    """
    orders, products = _read_inputs(spark, [orders_path, products_path], output_path)
    with_rejects = needs_rejects(on_bad_lines)
    feeds = run_concurrently(
        spark,
        lambda: validate_and_sum_orders(orders, with_rejects),
        lambda: _validate_descriptions(products, PRODUCT_DESCRIPTIONS, with_rejects),
    )
    totals, descriptions = handle_all_rejects(feeds, on_bad_lines)
    return _publish(build_text_report(totals, descriptions), output_path, max_files)


def run_subcategory_report(
    spark: SparkSession,
    orders_path: str,
    products_path: str,
    subcategories_path: str,
    output_path: str,
    on_bad_lines: BadLineHandler = fail_on_bad_lines,
    on_missing: OnMissing = "fail",
    max_files: int | None = None,
) -> DataFrame:
    """Write the ``run_sales_report`` report with each product's subcategory name, looked up in a third file.

    If there are too many unmatched subcategories to list in a message, they are written to ``<output_path>-unlisted``.

    Raises:
        LookupMissError: A product, sold or not, has an unmatched subcategory, and ``on_missing`` is ``fail``.
    """
    orders, products, subcategories = _read_inputs(
        spark, [orders_path, products_path, subcategories_path], output_path
    )
    with_rejects = needs_rejects(on_bad_lines)
    feeds = run_concurrently(
        spark,
        lambda: validate_and_sum_orders(orders, with_rejects),
        lambda: _validate_descriptions(products, PRODUCT_FEED, with_rejects),
        lambda: validate_lookup(
            subcategories,
            SUBCATEGORY_FEED,
            "subcategory_id",
            "subcategory_name",
            with_rejects,
        ),
    )
    totals, descriptions, lookup = handle_all_rejects(feeds, on_bad_lines)
    enriched = with_subcategory_name(
        descriptions, lookup, on_missing, f"{output_path.rstrip('/')}-unlisted"
    ).drop("subcategory_id")
    return _publish(build_text_report(totals, enriched), output_path, max_files)


def run_report_from_tables(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    received_before: date | None = None,
) -> DataFrame:
    """Write the sales report from the loaded tables, optionally limited to orders received before a given date."""
    tables = ("order_details", "products")
    _check_output(spark, output_path, [table_path(data_dir, name) for name in tables])
    orders, products = read_tables(spark, data_dir, *tables)
    if received_before is not None:
        orders = orders.filter(
            f"received_at < TIMESTAMP_NTZ '{received_before.isoformat()}'"
        )
    return _publish(
        build_text_report(compute_product_totals(orders), count_descriptions(products)),
        output_path,
    )


def validate_and_sum_orders(lines: DataFrame, with_rejects: bool) -> ParsedFeed:
    """Aggregate valid order lines into (product_id, total_qty, total_amount) and separate out the rejects."""
    return parse_and_summarize_feed(
        lines, ORDER_FEED, ["product_id"], with_rejects, **TOTAL_AGGREGATES
    )


def _validate_descriptions(
    lines: DataFrame, layout: FeedLayout, with_rejects: bool
) -> ParsedFeed:
    return parse_and_summarize_feed(
        lines,
        layout,
        layout.required + layout.optional_keys,
        with_rejects,
        n="count(*)",
    )


def _read_inputs(
    spark: SparkSession, input_paths: list[str], output_path: str
) -> list[DataFrame]:
    """Return the lines of each input. An invalid path fails here, before any feed is read."""
    _check_output(spark, output_path, input_paths)
    return [read_lines(spark, path) for path in input_paths]


def _check_output(
    spark: SparkSession, output_path: str, input_paths: list[str]
) -> None:
    paths.check_no_input_overlap(spark, output_path, input_paths)
    paths.check_no_unexpected_files(spark, output_path, PART_FILE_PATTERN)


def _publish(
    report: DataFrame, output_path: str, max_files: int | None = None
) -> DataFrame:
    """Materialize the report before writing it, so that a failure on bad input leaves the previous report intact."""
    materialized = materialize(report, "report")
    write_report(materialized, output_path, max_files)
    return materialized
