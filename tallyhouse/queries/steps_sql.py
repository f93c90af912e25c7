"""DuckDB SQL equivalents of the individual pipeline steps."""

from tallyhouse.queries import feeds_sql
from tallyhouse.queries.common_sql import WITH_FEEDS, WITH_TEXT, clean_line_sql, words

FOLD_CASE = f"""{WITH_TEXT}
SELECT file_id, line_no, lower(line) AS line FROM lines"""

REMOVE_PATTERNS = f"""{WITH_TEXT}
SELECT file_id, line_no, {clean_line_sql("line", "all_patterns")} AS line FROM lines"""

COUNT_BY_KEY = f"""
SELECT source, count(*) AS n FROM (SELECT source, unnest({words("text")}) FROM documents) GROUP BY source"""

WRITE_KEY_VALUE = f"""{WITH_TEXT}
SELECT word || chr(9) || count(*) AS line FROM words GROUP BY word"""

SCAN_TSV = f"""{WITH_FEEDS}
SELECT * EXCLUDE (file_name, line_no) FROM valid_orders"""

PROJECT_SALES = f"""{WITH_FEEDS}
SELECT product_id, order_qty, line_total FROM valid_orders"""

PROJECT_PRODUCTS = f"""{WITH_FEEDS}
SELECT product_id, product_name, product_number FROM described_products"""

DEFAULT_OPTIONAL_KEY = f"""{WITH_FEEDS}
SELECT product_id, subcategory_id FROM named_products"""

JOIN_BROADCAST_LOOKUP = f"""{WITH_FEEDS}
SELECT * FROM named_products"""

SUM_BY_KEY = f"""{WITH_FEEDS}
SELECT * FROM feed_totals"""

FILTER_POSITIVE_TOTAL = f"""{WITH_FEEDS}
SELECT product_id, total_qty, total_amount FROM feed_totals WHERE total_qty > 0"""

JOIN_REPARTITION = f"""{WITH_FEEDS}
SELECT product_id, order_qty, line_total, product_name, product_number
FROM valid_orders LEFT JOIN described_products USING (product_id)"""

JOIN_COGROUP = f"""{WITH_FEEDS}
SELECT feed_totals.*, coalesce(nested, []) AS product_rows
FROM feed_totals
LEFT JOIN (SELECT product_id,
                  list(struct_pack(product_name, product_number) ORDER BY product_name, product_number) AS nested
           FROM described_products GROUP BY product_id) USING (product_id)"""

WRITE_REPORT = f"SELECT report_line AS line FROM ({feeds_sql.PRODUCT_SALES})"

WRITE_OVERWRITE = (
    f"SELECT report_line AS line FROM ({feeds_sql.PRODUCT_SALES_WITH_SUBCATEGORY})"
)
