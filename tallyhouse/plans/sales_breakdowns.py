"""Sales breakdowns by category, month, order and offer, and product rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month, value_in_previous_month
from tallyhouse.functions.money import exact_amount, prorated_amount
from tallyhouse.operators.aggregates import greatest_per_key, summarize
from tallyhouse.operators.lookups import (
    join_lookup_name,
    build_lookup,
    fill_missing_key,
)
from tallyhouse.operators.ordering import (
    join_max_as_of,
    rank_with_cumulative_share,
    top_k,
)
from tallyhouse.plans.catalog import (
    add_subcategory_to_lines,
    build_subcategory_lookup,
    add_subcategory_to_totals,
)
from tallyhouse.plans.sales_report import (
    TOTAL_AGGREGATES,
    cast_decimals_to_double,
    filter_complete_lines,
    filter_dated_lines,
    compute_product_totals,
    compute_reported_totals,
)
from tallyhouse.scratch import materialize_with_metrics

# The current version of an order line is the greatest by these columns, compared in order.
LINE_PRECEDENCE = (
    "modified_date",
    "order_qty",
    "line_total",
    "product_id",
    "sales_order_id",
)


def compute_category_rollup(
    order_lines: DataFrame, products: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Roll up net sales to subcategory, category and overall ``grain``. Unassigned products fall under id 0."""
    per_subcategory = summarize(
        add_subcategory_to_totals(compute_product_totals(order_lines), products),
        ["subcategory_id"],
        n_products="count(*)",
        total_qty="sum(total_qty)",
        total_amount="sum(total_amount)",
    )
    category_lookup = build_lookup(
        subcategories.filter("subcategory_id > 0"), "subcategory_id", "category_id"
    )
    with_category = fill_missing_key(
        per_subcategory.join(category_lookup, "subcategory_id", "left"), "category_id"
    )
    measures = ["n_products", "total_qty", "total_amount"]
    # A rollup of empty input has no grand total. Add a row of zeros to guarantee one, then drop its subtotal rows.
    zero_row = order_lines.sparkSession.sql(
        f"SELECT {', '.join(f'0 AS {name}' for name in measures)}"
    )
    rolled_up = (
        with_category.unionByName(zero_row, allowMissingColumns=True)
        .rollup("category_id", "subcategory_id")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'all' END AS grain"
            ),
            *(F.expr(f"sum({name}) AS {name}") for name in measures),
        )
    )
    totals = rolled_up.filter("grain = 'all' OR n_products > 0")
    return cast_decimals_to_double(
        totals.select("grain", "category_id", "subcategory_id", *measures)
    )


def find_top_products(
    order_lines: DataFrame, products: DataFrame, subcategories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` reported products by net amount in each subcategory."""
    totals = add_subcategory_to_totals(compute_reported_totals(order_lines), products)
    top_products = top_k(
        totals,
        ["subcategory_id"],
        [F.desc("total_amount"), "product_id"],
        k,
        "product_rank",
    )
    with_names = join_lookup_name(
        top_products,
        build_subcategory_lookup(subcategories),
        "subcategory_id",
        "subcategory_name",
        "ignore",
    )
    return cast_decimals_to_double(with_names).select(
        "subcategory_id",
        "product_rank",
        "subcategory_name",
        "product_id",
        "total_qty",
        "total_amount",
    )


def compute_monthly_sales(order_lines: DataFrame) -> DataFrame:
    """Compute net sales per product and month, with the previous month's quantity and a running amount."""
    lines = filter_dated_lines(order_lines).selectExpr(
        "*", f"{truncate_to_month('modified_date')} AS month_start"
    )
    monthly = summarize(
        lines, ["product_id", "month_start"], **TOTAL_AGGREGATES
    ).selectExpr(
        "*",
        f"{value_in_previous_month('total_qty', 'product_id')} AS previous_qty",
        "sum(total_amount) OVER (PARTITION BY product_id ORDER BY month_start) AS running_amount",
    )
    return cast_decimals_to_double(monthly)


def compute_price_volume_effects(
    order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each subcategory's year-over-year change in reported sales, for every year after the first.

    A product is reported in years when its net quantity is positive. For products reported in both years,
    ``volume_effect`` is the quantity change at the prior year's average price, and ``price_effect`` is the remainder.
    Products reported in only one of the two years contribute to ``gained_amount`` or ``lost_amount``.
    The total change equals ``volume_effect + price_effect + gained_amount - lost_amount``.
    """
    lines = filter_dated_lines(order_lines).selectExpr(
        "*", "year(modified_date) AS sales_year"
    )
    yearly, year_range = materialize_with_metrics(
        summarize(lines, ["product_id", "sales_year"], **TOTAL_AGGREGATES),
        "yearly-totals",
        earliest="min(sales_year)",
        latest="max(sales_year)",
    )
    # Copy each year's totals into the next year as its baseline, so products no longer reported still get a row.
    reported = add_subcategory_to_totals(yearly.filter("total_qty > 0"), products)
    shifted = reported.selectExpr("*", "explode(array(0, 1)) AS age")
    shifted = shifted.withColumn("sales_year", F.expr("sales_year + age"))
    year_over_year = summarize(
        shifted.filter(
            (F.col("sales_year") > year_range["earliest"])
            & (F.col("sales_year") <= year_range["latest"])
        ),
        ["product_id", "subcategory_id", "sales_year"],
        qty="max(total_qty) FILTER (WHERE age = 0)",
        amount="max(total_amount) FILTER (WHERE age = 0)",
        base_qty="max(total_qty) FILTER (WHERE age = 1)",
        base_amount="max(total_amount) FILTER (WHERE age = 1)",
    )
    amount_at_base_prices = f"sum({prorated_amount('base_amount', 'qty', 'base_qty')})"
    effect_exprs = {
        "volume_effect": f"{amount_at_base_prices} - sum(base_amount) FILTER (WHERE qty IS NOT NULL)",
        "price_effect": f"sum(amount) FILTER (WHERE base_qty IS NOT NULL) - {amount_at_base_prices}",
        "gained_amount": "sum(amount) FILTER (WHERE base_qty IS NULL)",
        "lost_amount": "sum(base_amount) FILTER (WHERE qty IS NULL)",
    }
    double_exprs = {
        name: f"coalesce(double({expr}), 0D)" for name, expr in effect_exprs.items()
    }
    return summarize(year_over_year, ["subcategory_id", "sales_year"], **double_exprs)


def rank_products_by_revenue(order_lines: DataFrame) -> DataFrame:
    """Rank reported products with a positive net amount by revenue and add their cumulative share."""
    positive_totals = compute_reported_totals(order_lines).filter("total_amount > 0")
    ranked = rank_with_cumulative_share(
        positive_totals,
        "total_amount",
        tie_break="product_id",
        rank="product_rank",
        share="cumulative_share",
    )
    return cast_decimals_to_double(ranked)


def aggregate_sales_and_returns(order_lines: DataFrame) -> DataFrame:
    """Sum the quantity and exact amount sold and returned per product. Returns are expressed as positive values."""
    return summarize(
        filter_complete_lines(order_lines),
        ["product_id"],
        sold_qty="sum(if(order_qty > 0, order_qty, 0))",
        sold_amount="sum(if(order_qty > 0, line_total, 0))",
        returned_qty="-sum(if(order_qty < 0, order_qty, 0))",
        returned_amount="-sum(if(order_qty < 0, line_total, 0))",
    )


def compute_return_rates(order_lines: DataFrame) -> DataFrame:
    """Compute sold and returned totals and ``return_rate`` (null if never sold) for products with returns."""
    returned = aggregate_sales_and_returns(order_lines).filter("returned_qty > 0")
    return cast_decimals_to_double(
        returned.selectExpr("*", "try_divide(returned_qty, sold_qty) AS return_rate")
    )


def get_latest_order_lines(order_lines: DataFrame) -> DataFrame:
    """Deduplicate resent and corrected order lines, keeping the latest version of each."""
    versions = order_lines.select("sales_order_detail_id", *LINE_PRECEDENCE)
    return greatest_per_key(versions, ["sales_order_detail_id"], LINE_PRECEDENCE)


def compute_order_totals(order_lines: DataFrame) -> DataFrame:
    """Compute line and product counts, quantity and amount per order, using the latest version of each line."""
    lines = filter_complete_lines(get_latest_order_lines(order_lines))
    return cast_decimals_to_double(
        summarize(
            lines,
            ["sales_order_id"],
            n_lines="count(*)",
            n_products="count(DISTINCT product_id)",
            **TOTAL_AGGREGATES,
        )
    )


def compute_offer_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute order count, net sales and discount amount per special offer and subcategory."""
    lines = filter_complete_lines(order_lines).selectExpr(
        "special_offer_id",
        "sales_order_id",
        "product_id",
        "order_qty",
        "line_total",
        f"{exact_amount('order_qty', 'unit_price', 'unit_price_discount')} AS discount",
    )
    per_offer = summarize(
        add_subcategory_to_lines(lines, products),
        ["special_offer_id", "subcategory_id"],
        n_orders="count(DISTINCT sales_order_id)",
        **TOTAL_AGGREGATES,
        discount_amount="coalesce(sum(discount), 0)",
    )
    return cast_decimals_to_double(per_offer)


def compute_margins(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, cost and margin per product, using an as-of join to get the cost at the time of each sale.

    Lines that predate the product's first known cost are counted in ``n_uncosted`` and excluded from all amounts.
    """
    lines = filter_dated_lines(order_lines).select(
        "product_id", "modified_date", "order_qty", "line_total"
    )
    costs = products.filter(
        "standard_cost IS NOT NULL AND modified_date IS NOT NULL"
    ).selectExpr(
        "product_id", "modified_date", "struct(modified_date, standard_cost) AS version"
    )
    per_product = summarize(
        join_max_as_of(lines, costs, "product_id", "modified_date", "version"),
        ["product_id"],
        n_costed="count(version)",
        n_uncosted="count_if(version IS NULL)",
        revenue="sum(if(version IS NULL, 0, line_total))",
        total_cost="coalesce(sum(order_qty * version.standard_cost), 0)",
    )
    return cast_decimals_to_double(
        per_product.selectExpr("*", "revenue - total_cost AS margin")
    )
