"""Common table expressions and helpers shared by the DuckDB SQL queries."""


def parse_integer(field_index: int, data_type: str = "BIGINT") -> str:
    """Return SQL that parses a field (zero-based) of the split line ``f`` as an integer, or null if invalid."""
    text = f"f[{field_index + 1}]"
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {data_type}) END)"


def parse_decimal(field_index: int, data_type: str) -> str:
    """Return SQL that parses a field as a decimal, or null if invalid."""
    text = f"f[{field_index + 1}]"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast(trim({text}) AS {data_type}) END)"


def parse_timestamp(field_index: int) -> str:
    """Return SQL that parses a field as a timestamp, or null if invalid."""
    text = f"f[{field_index + 1}]"
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END)"


def parse_boolean(field_index: int) -> str:
    """Return SQL that parses a field as a boolean, or null if invalid."""
    return f"(CASE WHEN f[{field_index + 1}] IN ('0', '1') THEN f[{field_index + 1}] = '1' END)"


def parse_optional_text(field_index: int) -> str:
    """Return SQL that reads a field as text, or null if empty."""
    return f"nullif(f[{field_index + 1}], '')"


def decimal_to_double(amount: str) -> str:
    """Return SQL that converts a decimal to the nearest double. A direct cast can be off by one ULP."""
    return f"({amount})::VARCHAR::DOUBLE"


def words(text: str) -> str:
    """Return SQL that tokenizes text into a list of words."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f]+')"


def clean_line_sql(line: str, patterns_table: str) -> str:
    """Return SQL that removes matches of each pattern in ``patterns_table`` from a line, in step order."""
    pattern_list = f"(SELECT list(skip_regex ORDER BY step_no) FROM {patterns_table})"
    return f"list_reduce(list_prepend({line}, {pattern_list}), lambda rest, p: regexp_replace(rest, p, '', 'g'))"


def build_report_sql(totals_table: str, products_table: str, *columns: str) -> str:
    """Return SQL that builds the text report from a totals table and a products table."""
    fields = [f"coalesce({column}, '')" for column in columns]
    description = " || ', ' || ".join(["product_id", *fields])
    unscaled_digits = "ltrim(replace(abs(total_amount)::VARCHAR::DECIMAL(38,6)::VARCHAR, '.', ''), '0')"
    digits = f"rtrim({unscaled_digits}, '0')"
    exponent = f"(length({unscaled_digits}) - 7)"
    return f"""
SELECT product_id, total_qty, total_amount,
       coalesce(descriptions, '') || total_qty || ', ' || CASE
           WHEN total_amount = 0 OR abs(total_amount) >= 0.001 AND abs(total_amount) < 1e7
           THEN total_amount::VARCHAR
           ELSE if(total_amount < 0, '-', '') || left({digits}, 1) || '.'
                || coalesce(nullif(substr({digits}, 2), ''), '0') || 'E' || {exponent}
       END AS report_line
FROM {totals_table}
LEFT JOIN (SELECT product_id, string_agg({description} || ', ', '' ORDER BY {", ".join(fields)}) AS descriptions
           FROM {products_table} GROUP BY product_id) USING (product_id)
WHERE total_qty > 0"""


TOTALS_SQL = f"sum(order_qty)::BIGINT AS total_qty, {decimal_to_double('sum(line_total)')} AS total_amount"

WITH_TEXT = rf"""
WITH RECURSIVE bodies AS (
    SELECT file_id, folder,
           string_split(regexp_replace(regexp_replace(body, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10)) AS parts
    FROM text_files WHERE body != ''),
lines AS (
    SELECT file_id, folder, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM bodies),
words AS (
    SELECT file_id, folder, modified_at, received_at,
           generate_subscripts({words("body")}, 1) AS word_no, unnest({words("body")}) AS word
    FROM text_files),
folded_words AS (SELECT * REPLACE (lower(word) AS word) FROM words),
all_patterns AS (
    SELECT skip_regex, row_number() OVER (ORDER BY min((file_name, line_no))) AS step_no
    FROM skip_patterns GROUP BY skip_regex),
standard_patterns AS (
    SELECT skip_regex, row_number() OVER (ORDER BY min(line_no)) AS step_no
    FROM skip_patterns WHERE file_name = 'standard.txt' GROUP BY skip_regex)"""

WITH_SALES = f"""
WITH RECURSIVE counted AS (
    SELECT * FROM order_details
    WHERE product_id IS NOT NULL AND order_qty IS NOT NULL AND line_total IS NOT NULL),
totals AS (
    SELECT product_id, count(*) AS n_lines, {TOTALS_SQL}, sum(line_total) AS exact_amount
    FROM counted GROUP BY product_id),
lookup AS (
    SELECT * FROM subcategories QUALIFY line_no = max(line_no) OVER (PARTITION BY subcategory_id)),
placed AS (
    SELECT product_id, greatest(coalesce(subcategory_id, 0), 0) AS subcategory_id
    FROM (SELECT DISTINCT product_id FROM order_details) LEFT JOIN products USING (product_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY modified_date DESC NULLS LAST, products.subcategory_id DESC NULLS LAST))"""

WITH_FEEDS = f"""{WITH_SALES},
order_lines AS (
    SELECT file_name, line_no, raw_line, len(f) AS n_fields,
           {parse_integer(0)} AS sales_order_id, {parse_integer(1)} AS sales_order_detail_id,
           {parse_optional_text(2)} AS carrier_tracking_number, {parse_integer(3, "INT")} AS order_qty,
           {parse_integer(4)} AS product_id, {parse_integer(5)} AS special_offer_id,
           {parse_decimal(6, "DECIMAL(19,4)")} AS unit_price, {parse_decimal(7, "DECIMAL(19,4)")} AS unit_price_discount,
           {parse_decimal(8, "DECIMAL(28,6)")} AS line_total, {parse_optional_text(9)} AS rowguid,
           {parse_timestamp(10)} AS modified_date
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM order_feed)),
valid_orders AS (
    SELECT * EXCLUDE (raw_line, n_fields) FROM order_lines
    WHERE order_qty IS NOT NULL AND product_id IS NOT NULL AND line_total IS NOT NULL),
feed_totals AS (SELECT product_id, count(*) AS n_lines, {TOTALS_SQL} FROM valid_orders GROUP BY product_id),
product_lines AS (
    SELECT *, {parse_integer(0)} AS product_id, f[2] AS product_name, f[3] AS product_number,
           {parse_integer(18)} AS subcategory_id
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM product_feed)),
described_products AS (SELECT * FROM product_lines WHERE product_id IS NOT NULL AND len(f) >= 3),
valid_products AS (SELECT * FROM described_products WHERE f[19] = '' OR subcategory_id IS NOT NULL),
subcategory_lines AS (
    SELECT *, {parse_integer(0)} AS subcategory_id, f[3] AS subcategory_name
    FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM subcategory_feed)),
feed_lookup AS (
    SELECT subcategory_id, arg_max(subcategory_name, line_no) AS subcategory_name, count(*) AS n_lines
    FROM subcategory_lines WHERE subcategory_id IS NOT NULL AND len(f) >= 3 GROUP BY subcategory_id),
named_products AS (
    SELECT product_id, product_name, product_number, coalesce(p.subcategory_id, 0) AS subcategory_id,
           coalesce(subcategory_name, '') AS subcategory_name
    FROM valid_products p LEFT JOIN feed_lookup l ON p.subcategory_id = l.subcategory_id AND l.subcategory_id > 0)"""
