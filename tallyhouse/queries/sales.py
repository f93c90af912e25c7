"""Queries on the loaded order lines and the product catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.exports import (
    export_monthly_sales,
    export_product_history,
    export_sorted_lines,
)
from tallyhouse.jobs.sales_report import run_report_from_tables
from tallyhouse.operators import lookups
from tallyhouse.plans import (
    catalog,
    ledger,
    sales_audits,
    sales_breakdowns,
    sales_report,
)
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.lines import read_text
from tallyhouse.sources.tables import read_table, read_tables


def product_sales_rerun(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Write the report as of ``cutoff_date``, overwrite it with a full rerun, and read back the output."""
    output_path = new_scratch_path(spark, "sales")
    run_report_from_tables(spark, data_dir, output_path, received_before=cutoff_date)
    run_report_from_tables(spark, data_dir, output_path)
    return read_text(spark, output_path).toDF("report_line")


def product_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales report with subcategory names as a flat table."""
    order_lines = read_table(spark, data_dir, "order_details")
    enriched_products = lookup_subcategory_names(spark, data_dir)
    return sales_report.build_flat_report(
        order_lines, enriched_products, catalog.DESCRIPTION_WITH_SUBCATEGORY_COLUMNS
    )


def product_sales_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross sales per product, excluding returns and products missing from the catalog."""
    return sales_report.build_gross_report(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def product_sales_with_subcategory_documented(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute gross sales per product and subcategory, for products that match the subcategory lookup."""
    order_lines, products = read_tables(spark, data_dir, "order_details", "products")
    subcategory_lookup = catalog.build_subcategory_lookup(
        read_table(spark, data_dir, "subcategories")
    )
    return sales_report.build_gross_report_with_subcategory(
        order_lines, products, subcategory_lookup
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all order lines, globally sorted by product."""
    order_lines = read_table(spark, data_dir, "order_details")
    return export_sorted_lines(order_lines, new_scratch_path(spark, "sorted-lines"))


def join_orders_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to the catalog to add the product name and number."""
    return ledger.join_lines_with_products(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def cogroup_totals_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ordered product's totals with all its catalog rows as a nested array."""
    order_lines, products = read_tables(spark, data_dir, "order_details", "products")
    totals = sales_report.cast_decimals_to_double(
        sales_report.compute_product_totals(order_lines)
    )
    return sales_report.nest_products(totals, products)


def lookup_subcategory_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the subcategory name to each catalog row, defaulting to an empty string."""
    products, subcategories = read_tables(spark, data_dir, "products", "subcategories")
    descriptions = products.select(
        "product_id", *catalog.DESCRIPTION_COLUMNS, "subcategory_id"
    )
    return catalog.with_subcategory_name(
        descriptions,
        catalog.build_subcategory_lookup(subcategories),
        on_missing="ignore",
    )


def find_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog rows with an unmatched subcategory ID, which would cause the subcategory report to fail."""
    products, subcategories = read_tables(spark, data_dir, "products", "subcategories")
    product_rows = products.select("product_id", "product_name", "subcategory_id")
    return lookups.find_lookup_misses(product_rows, subcategories, "subcategory_id")


def union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union catalog rows and order lines, tagging each row with its source."""
    return ledger.union_products_and_orders(
        *read_tables(spark, data_dir, "products", "order_details")
    )


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's ledger: catalog rows, then order lines sorted by time with a running quantity."""
    return ledger.build_product_ledger(
        *read_tables(spark, data_dir, "products", "order_details")
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net sales to subcategory, category and grand total levels."""
    tables = read_tables(spark, data_dir, "order_details", "products", "subcategories")
    return sales_breakdowns.compute_category_rollup(*tables)


def top_products_per_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per subcategory by net amount."""
    tables = read_tables(spark, data_dir, "order_details", "products", "subcategories")
    return sales_breakdowns.find_top_products(*tables)


def monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export net sales per product and month, with the previous month's quantity and the running amount."""
    order_lines = read_table(spark, data_dir, "order_details")
    return export_monthly_sales(order_lines, new_scratch_path(spark, "monthly-sales"))


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reported products by net amount, with cumulative shares."""
    return sales_breakdowns.rank_products_by_revenue(
        read_table(spark, data_dir, "order_details")
    )


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross sales, returns and the return rate for each product with returns."""
    return sales_breakdowns.compute_return_rates(
        read_table(spark, data_dir, "order_details")
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per order after deduplicating resent and corrected lines."""
    return sales_breakdowns.compute_order_totals(
        read_table(spark, data_dir, "order_details")
    )


def offer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discounts by special offer and subcategory."""
    return sales_breakdowns.compute_offer_sales(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def product_margin_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's margin using the catalog cost as of each order line's date."""
    return sales_breakdowns.compute_margins(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def products_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalog products excluded from the sales report, with the reason for each."""
    return sales_audits.find_excluded_products(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales of products missing from the catalog."""
    return sales_audits.find_orphan_sales(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product IDs with multiple catalog rows, distinguishing exact duplicates from conflicting versions."""
    return catalog.find_duplicate_products(read_table(spark, data_dir, "products"))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile quantity differences between the net and gross reports."""
    return sales_audits.reconcile_reports(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def line_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose total does not match the amount computed from quantity, price and discount."""
    return sales_audits.find_line_total_mismatches(
        read_table(spark, data_dir, "order_details")
    )


def sales_outside_selling_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products sold before their selling period began or after it ended."""
    order_lines, products = read_tables(spark, data_dir, "order_details", "products")
    return sales_audits.find_sales_outside_selling_period(order_lines, products)


def join_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile key skew in the order-to-catalog join, returning the top 100 product IDs by joined row count."""
    return sales_audits.find_skewed_join_keys(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving sales by month to identify past reports that need a rerun."""
    return sales_audits.late_arrivals(read_table(spark, data_dir, "order_details"))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the SCD Type 2 history of each product's name, number, subcategory, cost and price."""
    return export_product_history(
        read_table(spark, data_dir, "products"),
        new_scratch_path(spark, "product-history"),
    )


def price_volume_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each subcategory's year-over-year sales change into volume, price, and gained or lost products."""
    return sales_breakdowns.compute_price_volume_effects(
        *read_tables(spark, data_dir, "order_details", "products")
    )
