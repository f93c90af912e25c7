"""The product sales report: net quantity and amount per product.

Order lines are aggregated before joining the catalogue. This shuffles partial sums instead of individual lines,
avoids skew from best sellers, and prevents join fan-out from duplicate catalogue rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.money import format_amount
from tallyhouse.functions.quoting import quoted
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import SaltedJoin, balanced_join, join_nested
from tallyhouse.operators.sizing import detect_hot_keys
from tallyhouse.plans.catalog import (
    DESCRIPTION_COLUMNS,
    DESCRIPTION_WITH_SUBCATEGORY_COLUMNS,
    count_descriptions,
    get_first_descriptions,
)

# A product is reported if its net quantity (sold minus returned) is positive.
IS_REPORTED = "total_qty > 0"

TOTAL_AGGREGATES = {"total_qty": "sum(order_qty)", "total_amount": "sum(line_total)"}


def filter_complete_lines(order_lines: DataFrame) -> DataFrame:
    """Keep order lines with a non-null product id, quantity and amount, including returns and resent lines."""
    return order_lines.filter(
        "product_id IS NOT NULL AND order_qty IS NOT NULL AND line_total IS NOT NULL"
    )


def filter_dated_lines(order_lines: DataFrame) -> DataFrame:
    """Keep complete order lines with a non-null ``modified_date``."""
    return filter_complete_lines(order_lines).filter("modified_date IS NOT NULL")


def filter_sold_lines(order_lines: DataFrame) -> DataFrame:
    """Keep order lines with a product id and a positive quantity, excluding returns. The amount may be null."""
    return order_lines.filter("product_id IS NOT NULL AND order_qty > 0")


def compute_product_totals(order_lines: DataFrame) -> DataFrame:
    """Aggregate complete lines into (product_id, n_lines, total_qty, total_amount). The amount is exact."""
    return summarize(
        filter_complete_lines(order_lines),
        ["product_id"],
        n_lines="count(*)",
        **TOTAL_AGGREGATES,
    )


def compute_reported_totals(order_lines: DataFrame) -> DataFrame:
    """Return (product_id, total_qty, total_amount) for products with a positive net quantity."""
    return compute_product_totals(order_lines).filter(IS_REPORTED).drop("n_lines")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Apply this last, after all arithmetic."""
    return df.selectExpr(
        *(
            (
                f"CAST({quoted(name)} AS double) AS {quoted(name)}"
                if dtype.startswith("decimal")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def nest_products(
    totals: DataFrame, products: DataFrame, columns: Sequence[str] = DESCRIPTION_COLUMNS
) -> DataFrame:
    """Add ``product_rows``: the ``columns`` of all the product's catalogue rows, as a sorted array."""
    return join_nested(
        totals, count_descriptions(products, columns), "product_id", "product_rows"
    )


def build_text_report(totals: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return (product_id, total_qty, total_amount, report_line) for each reported product.

    The inputs come from ``compute_product_totals`` and ``count_descriptions``. Each line lists the id and description
    once per catalogue row, followed by the totals, delimited by a comma and a space: ``1, Bolt, B-1, 4, 40.5``.
    Products missing from the catalogue show only their totals.
    """
    reported = cast_decimals_to_double(totals.filter(IS_REPORTED))
    nested = join_nested(reported, descriptions.fillna(""), "product_id", "entries")
    fields = ", ".join(
        f"entry.{quoted(name)}"
        for name in descriptions.columns
        if name not in ("product_id", "n")
    )
    descriptions_expr = (
        f"transform(entries, entry -> concat_ws(', ', string(product_id), {fields}))"
    )
    line_expr = f"concat_ws(', ', {descriptions_expr}, string(total_qty), {format_amount('total_amount')})"
    return nested.selectExpr(
        "product_id", *TOTAL_AGGREGATES, f"{line_expr} AS report_line"
    )


def build_flat_report(
    order_lines: DataFrame,
    products: DataFrame,
    columns: Sequence[str] = DESCRIPTION_COLUMNS,
) -> DataFrame:
    """Build the report as a flat table, using each product's first description ordered by ``columns``."""
    report = compute_reported_totals(order_lines).join(
        get_first_descriptions(products, columns), "product_id", "left"
    )
    row_count_expr = "coalesce(n_product_rows, 0) AS n_product_rows"
    return cast_decimals_to_double(
        report.selectExpr(
            "product_id", *map(quoted, columns), row_count_expr, *TOTAL_AGGREGATES
        )
    )


def build_gross_report(
    order_lines: DataFrame,
    products: DataFrame,
    columns: Sequence[str] = DESCRIPTION_COLUMNS,
) -> DataFrame:
    """Compute gross sales per product and description, as if sold lines were inner joined to the catalogue.

    Returns and unknown products are excluded, and sales count once per duplicate catalogue row. Totals are
    multiplied by the row count to avoid a row-level join.
    """
    sold_totals = compute_product_totals(filter_sold_lines(order_lines)).drop("n_lines")
    # Checking whether the totals are small enough to broadcast would aggregate the order lines twice.
    salted_join = SaltedJoin(
        ["product_id"], "inner", detect_hot_keys(products, ["product_id"])
    )
    gross = salted_join(count_descriptions(products, columns), sold_totals).selectExpr(
        "product_id",
        *map(quoted, columns),
        "total_qty * n AS total_qty",
        "total_amount * n AS total_amount",
    )
    return cast_decimals_to_double(gross)


def build_gross_report_with_subcategory(
    order_lines: DataFrame, products: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Build the gross report with subcategory names, dropping catalogue rows with no match in ``lookup``."""
    descriptions = products.select("product_id", *DESCRIPTION_COLUMNS, "subcategory_id")
    matched_products = balanced_join(descriptions, lookup, ["subcategory_id"], "inner")
    return build_gross_report(
        order_lines, matched_products, DESCRIPTION_WITH_SUBCATEGORY_COLUMNS
    )
