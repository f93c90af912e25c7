"""DuckDB SQL equivalents of the sales queries."""

from tallyhouse.queries.common_sql import (
    TOTALS_SQL,
    WITH_SALES,
    decimal_to_double,
    build_report_sql,
)

PRODUCT_SALES_RERUN = f"""{WITH_SALES}
SELECT report_line FROM ({build_report_sql("totals", "products", "product_name", "product_number")})"""

LOOKUP_SUBCATEGORY_NAMES = f"""{WITH_SALES}
SELECT product_id, product_name, product_number, coalesce(p.subcategory_id, 0) AS subcategory_id,
       coalesce(subcategory_name, '') AS subcategory_name
FROM products p LEFT JOIN lookup l ON p.subcategory_id = l.subcategory_id AND l.subcategory_id > 0"""

PRODUCT_SALES_TABLE = f"""{WITH_SALES},
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n_rows FROM ({LOOKUP_SUBCATEGORY_NAMES})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY product_name NULLS FIRST, product_number NULLS FIRST, subcategory_name))
SELECT product_id, product_name, product_number, subcategory_name, coalesce(n_rows, 0) AS n_product_rows,
       total_qty, total_amount
FROM totals LEFT JOIN firsts USING (product_id) WHERE total_qty > 0"""

PRODUCT_SALES_DOCUMENTED = f"""{WITH_SALES}
SELECT product_id, product_name, product_number, {TOTALS_SQL}
FROM counted JOIN products USING (product_id) WHERE order_qty > 0 GROUP BY ALL"""

PRODUCT_SALES_WITH_SUBCATEGORY_DOCUMENTED = f"""{WITH_SALES}
SELECT product_id, product_name, product_number, subcategory_name, {TOTALS_SQL}
FROM counted JOIN products USING (product_id) JOIN lookup USING (subcategory_id)
WHERE order_qty > 0 GROUP BY ALL"""

SORT_BY_KEY = """
SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, sales_order_detail_id,
                                   order_qty NULLS FIRST, line_total NULLS FIRST) AS seq,
       product_id, sales_order_detail_id, order_qty, line_total
FROM order_details"""

JOIN_ORDERS_PRODUCTS = """
SELECT sales_order_detail_id, o.product_id, order_qty, line_total, product_name, product_number,
       p.product_id IS NOT NULL AS has_product
FROM order_details o LEFT JOIN products p ON o.product_id = p.product_id"""

COGROUP_TOTALS_PRODUCTS = f"""{WITH_SALES}
SELECT product_id, n_lines, total_qty, total_amount, coalesce(nested, []) AS product_rows
FROM totals
LEFT JOIN (SELECT product_id, list(struct_pack(product_name, product_number)
                                   ORDER BY product_name NULLS FIRST, product_number NULLS FIRST) AS nested
           FROM products GROUP BY product_id) USING (product_id)"""

FIND_LOOKUP_MISSES = """
SELECT product_id, product_name, subcategory_id FROM products
WHERE subcategory_id > 0 AND subcategory_id NOT IN (SELECT subcategory_id FROM subcategories)"""

UNION_TAGGED = """
SELECT 0 AS record_type, product_id, product_name, product_number FROM products
UNION ALL BY NAME
SELECT 1 AS record_type, product_id, order_qty, line_total FROM order_details"""

SECONDARY_SORT = """
WITH entries AS (
    SELECT product_id, 0 AS record_type, modified_date FROM products
    UNION ALL BY NAME
    SELECT product_id, 1 AS record_type, modified_date, sales_order_detail_id, order_qty
    FROM order_details WHERE product_id IS NOT NULL),
numbered AS (
    SELECT product_id,
           row_number() OVER (PARTITION BY product_id ORDER BY record_type, modified_date NULLS FIRST,
                              sales_order_detail_id, order_qty NULLS FIRST) AS seq,
           * EXCLUDE (product_id)
    FROM entries)
SELECT *, (sum(coalesce(order_qty, 0)) OVER (PARTITION BY product_id ORDER BY seq))::BIGINT AS running_qty
FROM numbered"""

CATEGORY_SALES_ROLLUP = f"""{WITH_SALES}
SELECT * REPLACE (coalesce(total_qty, 0) AS total_qty, coalesce(total_amount, 0) AS total_amount) FROM (
    SELECT ['subcategory', 'category', 'all'][1 + grouping(category_id) + grouping(subcategory_id)] AS grain,
           category_id, subcategory_id, count(DISTINCT product_id) AS n_products, {TOTALS_SQL}
    FROM (SELECT product_id, order_qty, line_total, subcategory_id,
                 if(subcategory_id = 0, 0, coalesce(category_id, 0)) AS category_id
          FROM counted JOIN placed USING (product_id) LEFT JOIN lookup USING (subcategory_id))
    GROUP BY ROLLUP (category_id, subcategory_id))"""

TOP_PRODUCTS_PER_SUBCATEGORY = f"""{WITH_SALES}
SELECT subcategory_id,
       (row_number() OVER (PARTITION BY subcategory_id ORDER BY exact_amount DESC, product_id))::INT
           AS product_rank,
       if(subcategory_id = 0, '', coalesce(subcategory_name, '')) AS subcategory_name,
       product_id, total_qty, total_amount
FROM totals JOIN placed USING (product_id) LEFT JOIN lookup USING (subcategory_id)
WHERE total_qty > 0 QUALIFY product_rank <= 10"""

MONTHLY_PRODUCT_SALES = f"""{WITH_SALES},
monthly AS (
    SELECT product_id, date_trunc('month', modified_date)::DATE AS month_start, {TOTALS_SQL},
           sum(line_total) AS exact_amount
    FROM counted WHERE modified_date IS NOT NULL GROUP BY ALL)
SELECT m.product_id, m.month_start, m.total_qty, m.total_amount, coalesce(p.total_qty, 0) AS previous_qty,
       {decimal_to_double("sum(m.exact_amount) OVER (PARTITION BY m.product_id ORDER BY m.month_start)")} AS running_amount
FROM monthly m
LEFT JOIN monthly p ON p.product_id = m.product_id AND p.month_start + INTERVAL 1 MONTH = m.month_start"""

PRODUCT_REVENUE_RANKING = f"""{WITH_SALES}
SELECT product_id, total_qty, total_amount, row_number() OVER by_rank AS product_rank,
       (sum(exact_amount) OVER by_rank)::DOUBLE / (sum(exact_amount) OVER ())::DOUBLE AS cumulative_share
FROM totals WHERE total_qty > 0 AND exact_amount > 0
WINDOW by_rank AS (ORDER BY exact_amount DESC, product_id)"""

PRODUCT_RETURNS = f"""{WITH_SALES}
SELECT product_id, coalesce(sum(order_qty) FILTER (order_qty > 0), 0)::BIGINT AS sold_qty,
       {decimal_to_double("coalesce(sum(line_total) FILTER (order_qty > 0), 0)")} AS sold_amount,
       (-sum(order_qty) FILTER (order_qty < 0))::BIGINT AS returned_qty,
       {decimal_to_double("-sum(line_total) FILTER (order_qty < 0)")} AS returned_amount,
       returned_qty / nullif(sold_qty, 0) AS return_rate
FROM counted GROUP BY product_id HAVING min(order_qty) < 0"""

ORDER_TOTALS = f"""
SELECT sales_order_id, count(*) AS n_lines, count(DISTINCT product_id) AS n_products, {TOTALS_SQL}
FROM (SELECT * FROM order_details QUALIFY 1 = row_number() OVER (
          PARTITION BY sales_order_detail_id
          ORDER BY modified_date DESC NULLS LAST, order_qty DESC NULLS LAST, line_total DESC NULLS LAST,
                   product_id DESC NULLS LAST, sales_order_id DESC))
WHERE product_id IS NOT NULL AND order_qty IS NOT NULL AND line_total IS NOT NULL GROUP BY sales_order_id"""

OFFER_SALES = f"""{WITH_SALES}
SELECT special_offer_id, subcategory_id, count(DISTINCT sales_order_id) AS n_orders, {TOTALS_SQL},
       {decimal_to_double("coalesce(sum(order_qty * unit_price * unit_price_discount), 0)")} AS discount_amount
FROM counted JOIN placed USING (product_id) GROUP BY special_offer_id, subcategory_id"""

PRODUCT_MARGIN_AS_OF = f"""{WITH_SALES},
costs AS (
    SELECT product_id, modified_date, max(standard_cost) AS cost FROM products
    WHERE standard_cost IS NOT NULL AND modified_date IS NOT NULL GROUP BY ALL)
SELECT product_id, count(cost) AS n_costed, count(*) - count(cost) AS n_uncosted,
       {decimal_to_double("coalesce(sum(line_total) FILTER (cost IS NOT NULL), 0)")} AS revenue,
       {decimal_to_double("coalesce(sum(order_qty * cost), 0)")} AS total_cost,
       {decimal_to_double("coalesce(sum(line_total - order_qty * cost), 0)")} AS margin
FROM (SELECT * FROM counted WHERE modified_date IS NOT NULL)
ASOF LEFT JOIN costs USING (product_id, modified_date) GROUP BY product_id"""

PRODUCTS_LEFT_OUT = f"""{WITH_SALES}
SELECT DISTINCT product_id,
       CASE WHEN totals.total_qty < 0 THEN 'net_negative' WHEN totals.total_qty = 0 THEN 'net_zero'
            ELSE 'unsold' END AS reason,
       coalesce(n_lines, 0) AS n_lines, coalesce(total_qty, 0) AS total_qty,
       coalesce(total_amount, 0) AS total_amount
FROM products LEFT JOIN totals USING (product_id) WHERE coalesce(totals.total_qty, 0) <= 0"""

ORPHAN_SALES = f"""{WITH_SALES}
SELECT product_id, count(*) AS n_lines, {TOTALS_SQL},
       min(modified_date)::DATE AS first_day, max(modified_date)::DATE AS last_day
FROM counted WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id"""

DUPLICATE_PRODUCTS = """
SELECT product_id, count(*) AS n_rows, count(DISTINCT products) AS n_versions,
       count(DISTINCT [product_name]) AS n_names, count(DISTINCT [product_number]) AS n_numbers,
       count(DISTINCT [subcategory_id]) AS n_subcategories
FROM products GROUP BY product_id HAVING count(*) > 1"""

REPORT_RECONCILIATION = f"""{WITH_SALES},
parts AS (
    SELECT product_id, sum(greatest(order_qty, 0))::BIGINT AS sold_qty,
           (-sum(least(order_qty, 0)))::BIGINT AS returned_qty,
           (SELECT count(*) FROM products p WHERE p.product_id = counted.product_id) AS n_product_rows
    FROM counted GROUP BY product_id)
SELECT *, nullif(greatest(sold_qty - returned_qty, 0), 0) AS report_qty,
       nullif(sold_qty * n_product_rows, 0) AS documented_qty
FROM parts WHERE report_qty IS DISTINCT FROM documented_qty"""

LINE_TOTAL_AUDIT = f"""
SELECT sales_order_detail_id, product_id, line_total, {decimal_to_double("expected")} AS expected_total,
       {decimal_to_double("line_total - expected")} AS difference
FROM (SELECT *, order_qty * unit_price * (1 - unit_price_discount) AS expected FROM order_details)
WHERE abs(line_total - expected) > 0.005"""

SALES_OUTSIDE_SELLING_PERIOD = """
SELECT product_id, count(*) AS n_lines, sum(order_qty)::BIGINT AS total_qty,
       min(modified_date)::DATE AS first_day, max(modified_date)::DATE AS last_day
FROM order_details o
WHERE order_qty > 0 AND modified_date IS NOT NULL AND product_id IN (SELECT product_id FROM products)
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id
                  AND coalesce(sell_start_date <= o.modified_date, true)
                  AND coalesce(sell_end_date >= o.modified_date, true))
GROUP BY product_id"""

JOIN_KEY_PROFILE = """
WITH joined AS (
    SELECT product_id, count(*) AS joined_rows FROM order_details LEFT JOIN products USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, (row_number() OVER (ORDER BY joined_rows DESC, product_id))::INT AS key_rank,
       (SELECT count(*) FROM order_details o WHERE o.product_id = joined.product_id) AS n_order_rows,
       (SELECT count(*) FROM products p WHERE p.product_id = joined.product_id) AS n_product_rows,
       joined_rows, joined_rows / sum(joined_rows) OVER () AS joined_share
FROM joined QUALIFY key_rank <= 100"""

LATE_ARRIVALS = f"""{WITH_SALES}
SELECT date_trunc('month', modified_date)::DATE AS month_start, count(*) AS n_lines,
       count(*) FILTER (delay > 1) AS n_late,
       {decimal_to_double("coalesce(sum(line_total) FILTER (delay > 1), 0)")} AS late_amount,
       max(delay)::INT AS max_delay_days
FROM (SELECT *, received_at::DATE - modified_date::DATE AS delay FROM counted WHERE modified_date IS NOT NULL)
GROUP BY month_start"""

PRODUCT_HISTORY = """
WITH kept AS (
    SELECT *, (subcategory_id, product_name, product_number, standard_cost, list_price) AS state
    FROM products WHERE modified_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, modified_date
        ORDER BY subcategory_id DESC NULLS LAST, product_name DESC NULLS LAST, product_number DESC NULLS LAST,
                 standard_cost DESC NULLS LAST, list_price DESC NULLS LAST)),
changes AS (
    SELECT * FROM kept QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY modified_date))
SELECT product_id, row_number() OVER history AS version_no, modified_date AS valid_from,
       lead(modified_date) OVER history AS valid_to,
       subcategory_id, product_name, product_number, standard_cost, list_price
FROM changes WINDOW history AS (PARTITION BY product_id ORDER BY modified_date)"""

# DuckDB divides decimals as doubles, so scale amounts by 1e12 and use integer division.
PRICE_VOLUME_EFFECTS = f"""{WITH_SALES},
yearly AS (
    SELECT product_id, year(modified_date) AS sales_year, sum(order_qty) AS q,
           (sum(line_total) * 1000000)::HUGEINT * 1000000 AS a
    FROM counted WHERE modified_date IS NOT NULL GROUP BY ALL),
compared AS (
    FROM (FROM yearly WHERE q > 0)
    FULL JOIN (SELECT product_id, sales_year + 1 AS sales_year, q AS q0, a AS a0 FROM yearly WHERE q > 0)
    USING (product_id, sales_year))
SELECT subcategory_id, sales_year::INT AS sales_year,
       coalesce(sum((q - q0) * a0 // q0), 0) / 1e12 AS volume_effect,
       coalesce(sum(a - q * a0 // q0), 0) / 1e12 AS price_effect,
       {decimal_to_double("(coalesce(sum(a) FILTER (q0 IS NULL), 0) // 1000000)::DECIMAL(31,0) * 0.000001")} AS gained_amount,
       {decimal_to_double("(coalesce(sum(a0) FILTER (q IS NULL), 0) // 1000000)::DECIMAL(31,0) * 0.000001")} AS lost_amount
FROM compared JOIN placed USING (product_id)
WHERE sales_year > (SELECT min(sales_year) FROM yearly) AND sales_year <= (SELECT max(sales_year) FROM yearly)
GROUP BY subcategory_id, sales_year"""
