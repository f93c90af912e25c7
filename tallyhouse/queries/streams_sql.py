"""DuckDB SQL for the expected output of each streaming job once all input is consumed."""

from tallyhouse.queries import text_sql
from tallyhouse.queries.common_sql import TOTALS_SQL, WITH_FEEDS, WITH_SALES, WITH_TEXT

STREAM_WORD_COUNT = text_sql.WORD_COUNT

STREAM_DAILY_WORD_COUNTS = f"""{WITH_TEXT}
SELECT modified_at::DATE AS written_day, word, count(*) AS n, count(DISTINCT file_id) AS n_files
FROM folded_words GROUP BY ALL"""

STREAM_PRODUCT_SALES = f"""{WITH_FEEDS}
SELECT product_id, product_name, product_number, total_qty, total_amount
FROM feed_totals LEFT JOIN products USING (product_id) WHERE total_qty > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id ORDER BY product_name NULLS FIRST, product_number NULLS FIRST)"""

STREAM_WEEKLY_SUBCATEGORY_SALES = f"""{WITH_SALES}
SELECT window_start, subcategory_id, count(*) AS n_lines, {TOTALS_SQL}
FROM (SELECT *, modified_date::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM counted WHERE received_at <= modified_date + INTERVAL 720 HOURS)
JOIN placed USING (product_id) GROUP BY window_start, subcategory_id"""

STREAM_DISTINCT_ORDER_ROWS = """
SELECT DISTINCT * EXCLUDE (received_at) FROM order_details"""

STREAM_PRODUCT_UPSERT = """
SELECT product_id, product_name, product_number, subcategory_id, list_price, modified_date,
       count(*) OVER (PARTITION BY product_id) AS n_received
FROM products
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY modified_date DESC NULLS LAST, subcategory_id DESC NULLS LAST, product_name DESC NULLS LAST,
             product_number DESC NULLS LAST, list_price DESC NULLS LAST)"""

STREAM_RETURNS_MATCHED = """
SELECT DISTINCT s.sales_order_detail_id AS sale_id, r.sales_order_detail_id AS return_id, product_id,
       s.modified_date AS sold_at, r.modified_date AS returned_at, -(r.order_qty::BIGINT) AS returned_qty
FROM order_details s JOIN order_details r USING (sales_order_id, product_id)
WHERE s.order_qty > 0 AND r.order_qty < 0
  AND s.modified_date BETWEEN r.modified_date - INTERVAL 1080 HOURS AND r.modified_date"""
