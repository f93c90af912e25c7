"""DuckDB SQL equivalents of the feed queries."""

from tallyhouse.queries.common_sql import (
    TOTALS_SQL,
    WITH_FEEDS,
    decimal_to_double,
    parse_boolean,
    parse_integer,
    parse_decimal,
    parse_optional_text,
    build_report_sql,
    parse_timestamp,
)

PRODUCT_SALES = WITH_FEEDS + build_report_sql(
    "feed_totals", "described_products", "product_name", "product_number"
)

PRODUCT_SALES_WITH_SUBCATEGORY = WITH_FEEDS + build_report_sql(
    "feed_totals",
    "named_products",
    "product_name",
    "product_number",
    "subcategory_name",
)

LOAD_ORDER_FEED = f"""{WITH_FEEDS}
SELECT * FROM valid_orders"""

LOAD_PRODUCT_FEED = f"""{WITH_FEEDS}
SELECT file_name, line_no, product_id, product_name, product_number,
       {parse_boolean(3)} AS make_flag, {parse_boolean(4)} AS finished_goods_flag, {parse_optional_text(5)} AS color,
       {parse_integer(6, "INT")} AS safety_stock_level, {parse_integer(7, "INT")} AS reorder_point,
       {parse_decimal(8, "DECIMAL(19,4)")} AS standard_cost, {parse_decimal(9, "DECIMAL(19,4)")} AS list_price,
       {parse_optional_text(10)} AS product_size, {parse_optional_text(11)} AS size_unit_measure_code,
       {parse_optional_text(12)} AS weight_unit_measure_code, {parse_decimal(13, "DECIMAL(8,2)")} AS weight,
       {parse_integer(14, "INT")} AS days_to_manufacture, {parse_optional_text(15)} AS product_line,
       {parse_optional_text(16)} AS product_class, {parse_optional_text(17)} AS product_style,
       coalesce(subcategory_id, 0) AS subcategory_id, {parse_integer(19)} AS product_model_id,
       {parse_timestamp(20)} AS sell_start_date, {parse_timestamp(21)} AS sell_end_date, {parse_timestamp(22)} AS discontinued_date,
       {parse_optional_text(23)} AS rowguid, {parse_timestamp(24)} AS modified_date
FROM valid_products"""

LOAD_LOOKUP = f"""{WITH_FEEDS}
SELECT 'subcategory' AS lookup_name, subcategory_id AS lookup_id, subcategory_name AS lookup_value, n_lines
FROM feed_lookup
UNION ALL
SELECT 'product', product_id, last(product_name ORDER BY file_name, line_no), count(*)
FROM product_lines WHERE product_id IS NOT NULL AND len(f) >= 2 GROUP BY product_id"""

REJECTED_FEED_LINES = f"""{WITH_FEEDS},
checked AS (
    SELECT 'order_feed' AS feed, file_name, line_no, raw_line, n_fields < 9 AS is_short,
           CASE WHEN order_qty IS NULL THEN 3 WHEN product_id IS NULL THEN 4
                WHEN line_total IS NULL THEN 8 END AS fault
    FROM order_lines
    UNION ALL
    SELECT 'product_feed', file_name, line_no, raw_line, len(f) < 19,
           CASE WHEN product_id IS NULL THEN 0 WHEN f[19] != '' AND subcategory_id IS NULL THEN 18 END
    FROM product_lines
    UNION ALL
    SELECT 'subcategory_feed', '', line_no, raw_line, len(f) < 3, CASE WHEN subcategory_id IS NULL THEN 0 END
    FROM subcategory_lines)
SELECT feed, file_name, line_no,
       CASE WHEN raw_line = '' THEN 'blank' WHEN is_short THEN 'short' ELSE 'bad_number' END AS reason,
       CASE WHEN NOT is_short THEN fault END AS bad_field, raw_line
FROM checked WHERE is_short OR fault IS NOT NULL"""

FEED_FILE_AUDIT = f"""{WITH_FEEDS}
SELECT file_name, count(*) AS n_lines, count(*) - count(product_id) AS n_rejected,
       count(DISTINCT product_id) AS n_products, coalesce(sum(order_qty), 0)::BIGINT AS total_qty,
       {decimal_to_double("coalesce(sum(line_total), 0)")} AS total_amount
FROM order_feed LEFT JOIN valid_orders USING (file_name, line_no) GROUP BY file_name"""

MERGE_ORDER_DETAILS = f"""{WITH_FEEDS}
SELECT sales_order_detail_id, sales_order_id, product_id, order_qty, line_total, modified_date, origin
FROM (SELECT *, 'table' AS origin FROM order_details UNION ALL BY NAME
      SELECT *, 'feed' AS origin FROM valid_orders
      WHERE sales_order_id IS NOT NULL AND sales_order_detail_id IS NOT NULL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY sales_order_detail_id
    ORDER BY modified_date DESC NULLS LAST, origin = 'feed' DESC, order_qty DESC NULLS LAST,
             line_total DESC NULLS LAST, product_id DESC NULLS LAST, sales_order_id DESC)"""

MERGE_PRODUCT_CATALOG = f"""{WITH_FEEDS},
candidates AS (
    SELECT product_id, product_name, product_number, subcategory_id, modified_date, true AS loaded FROM products
    UNION ALL
    SELECT product_id, {parse_optional_text(1)}, {parse_optional_text(2)}, subcategory_id, {parse_timestamp(24)}, false
    FROM valid_products)
SELECT * EXCLUDE (loaded),
       CASE WHEN loaded THEN 'kept' WHEN product_id IN (SELECT product_id FROM products) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY modified_date DESC NULLS LAST, loaded DESC, subcategory_id DESC NULLS LAST,
             product_name DESC NULLS LAST, product_number DESC NULLS LAST)"""

MERGE_PRODUCT_TOTALS = f"""{WITH_FEEDS}
SELECT product_id, {TOTALS_SQL}, sum(added)::BIGINT AS added_qty, sum(order_qty) > 0 AS in_report
FROM (SELECT product_id, order_qty, line_total, 0 AS added FROM counted
      UNION ALL SELECT product_id, order_qty, line_total, order_qty FROM valid_orders)
GROUP BY product_id"""

FEED_FIELD_PROFILE = rf"""
WITH lines AS (
    SELECT feed, string_split(raw_line, chr(9)) AS parts
    FROM (SELECT 'order_feed' AS feed, raw_line FROM order_feed
          UNION ALL SELECT 'product_feed', raw_line FROM product_feed
          UNION ALL SELECT 'subcategory_feed', raw_line FROM subcategory_feed)),
cells AS (
    SELECT feed, field_no::INT AS field_no, parts[field_no + 1] AS cell, [parts[field_no + 1]] AS f
    FROM lines JOIN (SELECT feed, unnest(range(max(len(parts)))) AS field_no FROM lines GROUP BY feed) USING (feed)),
kinds AS (
    SELECT *, CASE WHEN cell IS NULL THEN 'absent'
                   WHEN cell = '' THEN 'empty'
                   WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN 'integer'
                   WHEN regexp_full_match(cell, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN 'decimal'
                   WHEN year({parse_timestamp(0)}) > 0 THEN 'time'
                   ELSE 'text' END AS kind
    FROM cells),
tops AS (
    SELECT feed, field_no, cell AS top_value, count(*) AS n FROM cells WHERE cell != '' GROUP BY feed, field_no, cell
    QUALIFY 1 = row_number() OVER (PARTITION BY feed, field_no ORDER BY n DESC, cell))
SELECT feed, field_no, count(*) FILTER (kind = 'absent') AS n_absent, count(*) FILTER (kind = 'empty') AS n_empty,
       count(*) FILTER (kind = 'integer') AS n_integer, count(*) FILTER (kind = 'decimal') AS n_decimal,
       count(*) FILTER (kind = 'time') AS n_time, count(*) FILTER (kind = 'text') AS n_text,
       count(DISTINCT nullif(cell, '')) AS n_distinct, max(length(cell))::INT AS max_length,
       any_value(top_value) AS top_value, coalesce(any_value(n), 0) AS top_n
FROM kinds LEFT JOIN tops USING (feed, field_no) GROUP BY feed, field_no"""
