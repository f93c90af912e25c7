"""Data quality and reconciliation checks for the sales report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.functions.money import exact_amount
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.ordering import join_max_as_of, top_k
from tallyhouse.plans.catalog import with_product_row_count
from tallyhouse.plans.sales_breakdowns import aggregate_sales_and_returns
from tallyhouse.plans.sales_report import (
    IS_REPORTED,
    TOTAL_AGGREGATES,
    cast_decimals_to_double,
    filter_complete_lines,
    filter_dated_lines,
    compute_product_totals,
    filter_sold_lines,
)
from tallyhouse.sources.feeds import validate_lines
from tallyhouse.sources.layouts import ORDER_FEED
from tallyhouse.sources.lines import with_file_name

_SALE_DATE_RANGE_AGGREGATES = {
    "first_day": "date(min(modified_date))",
    "last_day": "date(max(modified_date))",
}


def compute_order_file_totals(feed_lines: DataFrame) -> DataFrame:
    """Compute control totals per order file: total and rejected line counts, plus aggregates over valid lines."""
    valid_filter = "FILTER (WHERE reason IS NULL)"
    per_file = summarize(
        validate_lines(with_file_name(feed_lines), ORDER_FEED),
        ["file_name"],
        n_lines="count(*)",
        n_rejected="count(reason)",
        n_products="count(DISTINCT if(reason IS NULL, product_id, NULL))",
        total_qty=f"coalesce(sum(order_qty) {valid_filter}, 0)",
        total_amount=f"coalesce(sum(line_total) {valid_filter}, 0)",
    )
    return cast_decimals_to_double(per_file)


def find_excluded_products(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Find catalogue products excluded from the report, with the reason: unsold, net_zero or net_negative."""
    product_ids = products.select("product_id").distinct()
    totals = product_ids.join(
        cast_decimals_to_double(compute_product_totals(order_lines)),
        "product_id",
        "left",
    ).fillna(0)
    reason_expr = "CASE WHEN n_lines = 0 THEN 'unsold' WHEN total_qty = 0 THEN 'net_zero' ELSE 'net_negative' END"
    return totals.filter(f"NOT {IS_REPORTED}").selectExpr(
        "product_id", f"{reason_expr} AS reason", "n_lines", *TOTAL_AGGREGATES
    )


def find_orphan_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return totals and first and last sale dates for ordered products missing from the catalogue."""
    totals = summarize(
        filter_complete_lines(order_lines),
        ["product_id"],
        n_lines="count(*)",
        **TOTAL_AGGREGATES,
        **_SALE_DATE_RANGE_AGGREGATES,
    )
    return cast_decimals_to_double(
        totals.join(products.select("product_id").distinct(), "product_id", "left_anti")
    )


def reconcile_reports(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Find products whose quantity differs between the net and gross reports.

    The net report subtracts returns; the gross report multiplies sales by the catalogue row count. A null quantity
    means the product is absent from that report.
    """
    return (
        with_product_row_count(aggregate_sales_and_returns(order_lines), products)
        .selectExpr(
            "product_id",
            "sold_qty",
            "returned_qty",
            "n_product_rows",
            "if(sold_qty > returned_qty, sold_qty - returned_qty, NULL) AS report_qty",
            "nullif(sold_qty * n_product_rows, 0) AS documented_qty",
        )
        .filter("report_qty IS DISTINCT FROM documented_qty")
    )


def find_line_total_mismatches(order_lines: DataFrame) -> DataFrame:
    """Find lines whose amount differs from quantity times discounted price by more than half a cent."""
    expected_expr = exact_amount("order_qty", "unit_price", "1 - unit_price_discount")
    with_expected = order_lines.selectExpr("*", f"{expected_expr} AS expected")
    return with_expected.filter("abs(line_total - expected) > 0.005").selectExpr(
        "sales_order_detail_id",
        "product_id",
        "line_total",
        "double(expected) AS expected_total",
        "double(line_total - expected) AS difference",
    )


def find_sales_outside_selling_period(
    order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate each catalogue product's sales that fall outside all of its selling periods.

    Each sale is checked against the latest end date among the periods that started at or before the time of sale.
    """
    sales = filter_sold_lines(order_lines).filter("modified_date IS NOT NULL")
    periods = products.selectExpr(
        "product_id",
        "sell_start_date AS modified_date",
        "struct(sell_end_date IS NULL AS is_open, sell_end_date) AS period",
    )
    with_period = join_max_as_of(
        sales.select("product_id", "modified_date", "order_qty"),
        periods,
        "product_id",
        "modified_date",
        "period",
    )
    out_of_period = with_period.filter(
        "period IS NULL OR period.sell_end_date < modified_date"
    )
    totals = summarize(
        out_of_period,
        ["product_id"],
        n_lines="count(*)",
        total_qty="sum(order_qty)",
        **_SALE_DATE_RANGE_AGGREGATES,
    )
    return totals.join(
        products.select("product_id").distinct(), "product_id", "left_semi"
    )


def find_skewed_join_keys(
    order_lines: DataFrame, products: DataFrame, k: int = 100
) -> DataFrame:
    """Find the ``k`` product ids that produce the most rows when order lines are joined to the catalogue.

    Each key's row count and share of the output are derived from counts on each side, without running the join.
    """
    counts = summarize(
        order_lines.filter("product_id IS NOT NULL"),
        ["product_id"],
        n_order_rows="count(*)",
    )
    join_sizes = with_product_row_count(counts, products).selectExpr(
        "*", "n_order_rows * greatest(n_product_rows, 1) AS joined_rows"
    )
    sort_columns = [F.desc("joined_rows"), "product_id"]
    hot_keys = (
        join_sizes.orderBy(*sort_columns)
        .limit(k)
        .withColumn("all_rows", join_sizes.selectExpr("sum(joined_rows)").scalar())
    )
    return top_k(hot_keys, ["all_rows"], sort_columns, k, "key_rank").selectExpr(
        "product_id",
        "key_rank",
        "n_order_rows",
        "n_product_rows",
        "joined_rows",
        "joined_rows / all_rows AS joined_share",
    )


def late_arrivals(order_lines: DataFrame, allowed_delay_days: int = 1) -> DataFrame:
    """Summarize lines received more than ``allowed_delay_days`` calendar days after the sale, by month of sale."""
    lines = filter_dated_lines(order_lines).selectExpr(
        f"{truncate_to_month('modified_date')} AS month_start",
        "datediff(date(received_at), date(modified_date)) AS delay",
        "line_total",
    )
    per_month = summarize(
        lines,
        ["month_start"],
        n_lines="count(*)",
        n_late=f"count_if(delay > {allowed_delay_days:d})",
        late_amount=f"sum(if(delay > {allowed_delay_days:d}, line_total, 0))",
        max_delay_days="max(delay)",
    )
    return cast_decimals_to_double(per_month)
