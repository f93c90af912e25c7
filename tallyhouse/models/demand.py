"""Demand forecasting and discount response models per subcategory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import summarize
from tallyhouse.plans.catalog import add_subcategory_to_lines
from tallyhouse.plans.sales_report import filter_sold_lines
from tallyhouse.scratch import materialize_with_metrics

# Order count at which a subcategory's own seasonal ratio gets the same weight as the pooled ratio.
_CREDIBLE_ORDERS = 10_000


def forecast_demand(
    order_lines: DataFrame, products: DataFrame, horizon: int = 3
) -> DataFrame:
    """Forecast monthly orders per subcategory for the latest ``horizon`` months, using the preceding history.

    A month's forecast is the total demand in the last twelve training months, times the ratio of the same
    month to the corresponding twelve-month total in earlier years. This ratio captures both seasonality and
    trend. For small subcategories it is shrunk towards the ratio pooled over all subcategories. With under
    two years of history, the forecast is the mean of the last twelve months.
    """
    if not 1 <= horizon <= 12:
        raise ValueError(f"horizon must be 1 to 12 months, not {horizon}")
    demand, month_range = materialize_with_metrics(
        _count_monthly_orders(order_lines, products),
        "monthly-demand",
        first="coalesce(min(month_no), 0)",
        last="coalesce(max(month_no), 0)",
    )
    forecast_start = month_range["last"] - horizon + 1
    n_training_months = max(forecast_start - month_range["first"], 1)
    n_lookback_months = 12 * max(n_training_months // 12 - 1, 0)

    with_offsets = demand.selectExpr(
        "*",
        f"{forecast_start} - month_no AS age",
        f"explode(sequence(0, {horizon - 1})) AS ahead",
    )
    history = summarize(
        with_offsets,
        ["subcategory_id", "ahead"],
        has_history="bool_or(age > 0)",
        actual_orders="sum(if(age = -ahead, n_orders, 0))",
        last_year="sum(if(age BETWEEN 1 AND 12, n_orders, 0))",
        same_months=f"sum(if(age BETWEEN 1 AND {n_lookback_months} AND (age + ahead) % 12 = 0, n_orders, 0))",
        years_before=f"sum(if(age BETWEEN 13 AND {n_lookback_months + 12}, n_orders, 0))",
    ).filter("has_history")
    # One row per month of the horizon, so it is safe to broadcast.
    pooled_ratios = summarize(
        history,
        ["ahead"],
        common_ratio="try_divide(sum(same_months), sum(years_before))",
    )
    ratio_expr = f"(same_months + {_CREDIBLE_ORDERS} * common_ratio) / (years_before + {_CREDIBLE_ORDERS})"
    return history.join(F.broadcast(pooled_ratios), "ahead").selectExpr(
        "subcategory_id",
        f"make_date(int(({forecast_start} + ahead) div 12), ({forecast_start} + ahead) % 12 + 1, 1) AS month_start",
        "actual_orders",
        f"last_year * coalesce({ratio_expr}, 1 / {min(n_training_months, 12)}) AS forecast_orders",
    )


def fit_discount_response(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a linear regression of ``ln(order_qty)`` on discount per subcategory; null if the discount is constant."""
    sold_lines = filter_sold_lines(order_lines).filter(
        "unit_price_discount IS NOT NULL"
    )
    observations = sold_lines.selectExpr(
        "product_id", "unit_price_discount AS discount", "ln(order_qty) AS log_qty"
    )
    discount_varies = "min(discount) < max(discount)"
    return summarize(
        add_subcategory_to_lines(observations, products),
        ["subcategory_id"],
        n_lines="count(*)",
        intercept=f"if({discount_varies}, regr_intercept(log_qty, double(discount)), NULL)",
        slope=f"if({discount_varies}, regr_slope(log_qty, double(discount)), NULL)",
    )


def _count_monthly_orders(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count distinct orders per subcategory and month, with months numbered consecutively across years."""
    sold_lines = (
        filter_sold_lines(order_lines)
        .filter("modified_date IS NOT NULL")
        .selectExpr(
            "product_id",
            "sales_order_id",
            "year(modified_date) * 12 + month(modified_date) - 1 AS month_no",
        )
    )
    with_subcategory = add_subcategory_to_lines(sold_lines, products)
    return summarize(
        with_subcategory,
        ["subcategory_id", "month_no"],
        n_orders="count(DISTINCT sales_order_id)",
    )
