"""Row-level joins, unions and sorted views of order lines and catalogue rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import balanced_join, union_tagged
from tallyhouse.operators.ordering import compute_running_totals, sort_and_number
from tallyhouse.plans.catalog import DESCRIPTION_COLUMNS

# The values of record_type. A product sorts before its order lines.
PRODUCT_RECORD = 0
ORDER_RECORD = 1


def join_lines_with_products(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join order lines to all matching catalogue rows. Unmatched lines have ``has_product`` set to false."""
    lines = order_lines.select(
        "sales_order_detail_id", "product_id", "order_qty", "line_total"
    )
    descriptions = products.selectExpr(
        "product_id", *DESCRIPTION_COLUMNS, "true AS has_product"
    )
    return balanced_join(
        lines, descriptions, ["product_id"], "left", many_to_many=True
    ).selectExpr(
        *lines.columns, *DESCRIPTION_COLUMNS, "has_product IS NOT NULL AS has_product"
    )


def union_products_and_orders(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Union catalogue rows and order lines, tagging each row with its ``record_type``."""
    return union_tagged(
        {
            PRODUCT_RECORD: products.select("product_id", *DESCRIPTION_COLUMNS),
            ORDER_RECORD: order_lines.select("product_id", "order_qty", "line_total"),
        }
    )


def build_product_ledger(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Number each product's catalogue rows, then its order lines, chronologically and add a running quantity."""
    lines = order_lines.select(
        "product_id", "modified_date", "sales_order_detail_id", "order_qty"
    )
    entries = union_tagged(
        {
            PRODUCT_RECORD: products.select("product_id", "modified_date"),
            ORDER_RECORD: lines.filter("product_id IS NOT NULL"),
        }
    )
    sort_columns = [
        "record_type",
        "modified_date",
        "sales_order_detail_id",
        "order_qty",
    ]
    increments = entries.selectExpr(
        "*", "1 AS seq", "coalesce(order_qty, 0) AS running_qty"
    )
    ledger = compute_running_totals(
        increments, ["product_id"], sort_columns, sums=["seq", "running_qty"]
    )
    return ledger.select("product_id", "seq", *sort_columns, "running_qty")


def sort_lines_by_product(order_lines: DataFrame) -> DataFrame:
    """Sort order lines globally by product and add the one-based row number ``seq``."""
    sort_columns = ["product_id", "sales_order_detail_id", "order_qty", "line_total"]
    return sort_and_number(order_lines.select(*sort_columns), sort_columns, "seq")
