"""Brute-force DuckDB SQL equivalents of the market basket queries."""

_WITH_PAIRS = """
WITH RECURSIVE holdings AS (
    SELECT DISTINCT sales_order_id, product_id FROM order_details
    WHERE order_qty > 0 AND product_id IS NOT NULL),
all_orders AS (SELECT count(DISTINCT sales_order_id)::DOUBLE FROM holdings),
popularity AS (SELECT product_id, count(*) AS n FROM holdings GROUP BY product_id),
pairs AS (
    SELECT product_a, product_b, n_orders, a.n AS orders_a, b.n AS orders_b
    FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
          FROM holdings a JOIN holdings b USING (sales_order_id) WHERE a.product_id < b.product_id GROUP BY ALL)
    JOIN popularity a ON a.product_id = product_a JOIN popularity b ON b.product_id = product_b)"""

PRODUCTS_BOUGHT_TOGETHER = f"""{_WITH_PAIRS}
SELECT *, n_orders * (FROM all_orders) / (orders_a * orders_b) AS lift FROM pairs WHERE n_orders >= 3"""

FREQUENT_PRODUCT_SETS = f"""{_WITH_PAIRS},
found AS (
    SELECT sales_order_id, [product_id] AS product_ids FROM holdings
    UNION ALL
    SELECT sales_order_id, list_append(product_ids, product_id)
    FROM found JOIN holdings USING (sales_order_id)
    WHERE product_id > product_ids[-1] AND len(product_ids) < 4
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= greatest(3, (FROM all_orders) / 10000))
SELECT product_ids, count(*) AS n_orders, count(*) / (FROM all_orders) AS order_share
FROM found WHERE len(product_ids) > 1 GROUP BY product_ids"""

PRODUCT_GROUPS = f"""{_WITH_PAIRS},
ties AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM pairs WHERE n_orders >= 2 AND 10 * n_orders >= orders_a AND 10 * n_orders >= orders_b),
reached AS (
    SELECT product_id, product_id AS origin FROM popularity
    UNION
    SELECT other, origin FROM reached JOIN ties USING (product_id) WHERE origin < other)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_id"""
