"""DuckDB SQL equivalents of the model queries that have a closed-form solution."""

from tallyhouse.queries.common_sql import WITH_SALES

DISCOUNT_RESPONSE = f"""{WITH_SALES}
SELECT subcategory_id, count(*) AS n_lines,
       CASE WHEN count(DISTINCT discount) > 1 THEN regr_intercept(log_qty, discount) END AS intercept,
       CASE WHEN count(DISTINCT discount) > 1 THEN regr_slope(log_qty, discount) END AS slope
FROM (SELECT product_id, ln(order_qty) AS log_qty, unit_price_discount::DOUBLE AS discount
      FROM order_details WHERE order_qty > 0 AND unit_price_discount IS NOT NULL)
JOIN placed USING (product_id) GROUP BY subcategory_id"""
