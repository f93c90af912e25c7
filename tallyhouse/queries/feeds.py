"""Queries that report on, load and merge the raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.jobs import loads, merges
from tallyhouse.jobs.sales_report import run_sales_report, run_subcategory_report
from tallyhouse.plans.feed_profile import profile_fields
from tallyhouse.plans.sales_audits import compute_order_file_totals
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.archive import restore_feeds
from tallyhouse.sources.bad_lines import (
    BadLineHandler,
    get_quarantine_table,
    quarantine_to,
    skip_bad_lines,
)
from tallyhouse.sources.feeds import find_rejected_lines
from tallyhouse.sources.layouts import (
    ORDER_FEED,
    PRODUCT_FEED,
    SUBCATEGORY_FEED,
    FeedLayout,
)
from tallyhouse.sources.tables import read_archived_lines, read_table

_LAYOUTS = (ORDER_FEED, PRODUCT_FEED, SUBCATEGORY_FEED)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net sales per product from order and product files, with bad lines quarantined."""
    orders, products = restore_feeds(spark, data_dir, "order_feed", "product_feed")
    return run_sales_report(
        spark,
        orders,
        products,
        new_scratch_path(spark, "sales"),
        _make_quarantine_handler(spark),
    )


def product_sales_with_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net sales per product with its subcategory, from the files of all three feeds.

    Bad lines are quarantined, and subcategories missing from the lookup are logged.
    """
    feed_paths = restore_feeds(
        spark, data_dir, "order_feed", "product_feed", "subcategory_feed"
    )
    output_path = new_scratch_path(spark, "sales")
    return run_subcategory_report(
        spark,
        *feed_paths,
        output_path,
        _make_quarantine_handler(spark),
        on_missing="warn",
    )


def load_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files into a typed table, with bad lines quarantined."""
    (feed_path,) = restore_feeds(spark, data_dir, "order_feed")
    return loads.load_orders(
        spark,
        feed_path,
        new_scratch_path(spark, "orders"),
        _make_quarantine_handler(spark),
    )


def load_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product files into a typed table, with bad lines quarantined."""
    (feed_path,) = restore_feeds(spark, data_dir, "product_feed")
    return loads.load_products(
        spark,
        feed_path,
        new_scratch_path(spark, "products"),
        _make_quarantine_handler(spark),
    )


def load_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ID-to-name lookups from the subcategory and product files, with bad lines skipped."""

    def load(name: str, layout: FeedLayout) -> DataFrame:
        (feed_path,) = restore_feeds(spark, data_dir, layout.feed)
        lookup = loads.load_lookup(
            spark, feed_path, layout, f"{name}_id", f"{name}_name", skip_bad_lines
        )
        return lookup.toDF("lookup_id", "lookup_value", "n_lines").selectExpr(
            f"'{name}' AS lookup_name", "*"
        )

    subcategories, products = run_concurrently(
        spark,
        lambda: load("subcategory", SUBCATEGORY_FEED),
        lambda: load("product", PRODUCT_FEED),
    )
    return subcategories.union(products)


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every feed line that would fail the sales reports, with its source location and rejection reason."""
    rejects = (
        find_rejected_lines(read_archived_lines(spark, data_dir, layout.feed), layout)
        for layout in _LAYOUTS
    )
    table_path = new_scratch_path(spark, "quarantine")
    quarantine_to(table_path)(reduce(DataFrame.union, rejects))
    return get_quarantine_table(spark, table_path).read()


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for each order feed file."""
    return compute_order_file_totals(read_archived_lines(spark, data_dir, "order_feed"))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, inferred types and cardinality for every field of the raw feeds."""
    return profile_fields(
        {layout.feed: read_table(spark, data_dir, layout.feed) for layout in _LAYOUTS}
    )


def merge_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a table with the current order lines, then upsert lines from the order feed."""
    table_path = new_scratch_path(spark, "order-lines")
    merges.open_order_lines(read_table(spark, data_dir, "order_details"), table_path)
    lines = read_archived_lines(spark, data_dir, "order_feed")
    return merges.merge_order_feed(lines, table_path, _make_quarantine_handler(spark))


def merge_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a table with the current products, upsert the new catalog export and report the merge outcomes."""
    table_path = new_scratch_path(spark, "catalog")
    merges.open_catalog(read_table(spark, data_dir, "products"), table_path)
    lines = read_archived_lines(spark, data_dir, "product_feed")
    return merges.merge_product_feed(lines, table_path, _make_quarantine_handler(spark))


def merge_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a table of per-product totals, then update it incrementally from the new order files."""
    table_path = new_scratch_path(spark, "product-totals")
    merges.open_totals(read_table(spark, data_dir, "order_details"), table_path)
    lines = read_archived_lines(spark, data_dir, "order_feed")
    return merges.add_order_files(lines, table_path, _make_quarantine_handler(spark))


def _make_quarantine_handler(spark: SparkSession) -> BadLineHandler:
    return quarantine_to(new_scratch_path(spark, "quarantine"))
