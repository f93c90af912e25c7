"""DuckDB SQL reference implementations of the text queries."""

from tallyhouse.queries.common_sql import WITH_SALES, WITH_TEXT, clean_line_sql, words

WORD_COUNT = f"""{WITH_TEXT}
SELECT word, count(*) AS n FROM words GROUP BY word"""

WORD_COUNT_NORMALIZED = f"""{WITH_TEXT}
SELECT word, count(*) AS n
FROM (SELECT unnest({words(clean_line_sql("lower(line)", "standard_patterns"))}) AS word FROM lines) GROUP BY word"""

WORD_COUNT_ALL_SKIP_FILES = f"""{WITH_TEXT}
SELECT word, count(*) AS n
FROM (SELECT unnest({words(clean_line_sql("line", "all_patterns"))}) AS word FROM lines) GROUP BY word"""

MERGE_COUNTS = f"""{WITH_TEXT}
SELECT word, count(*) AS n, count(DISTINCT date_trunc('month', received_at)) AS n_batches,
       date_trunc('month', min(received_at))::DATE AS first_month
FROM words GROUP BY word"""

LOAD_PATTERNS = """
SELECT (row_number() OVER (ORDER BY file_name, line_no, skip_regex))::INT AS step_no, skip_regex, file_name, line_no
FROM (FROM skip_patterns QUALIFY row_number() OVER (PARTITION BY skip_regex ORDER BY file_name, line_no) = 1)"""

SCAN_TEXT_LINES = f"""{WITH_TEXT}
SELECT file_id, line_no, line AS line_text FROM lines"""

CLEAN_TEXT_LINES = f"""{WITH_TEXT}
SELECT file_id, line_no, lower(line) AS folded_text,
       {clean_line_sql("lower(line)", "standard_patterns")} AS clean_text
FROM lines"""

TOKENIZE = f"""{WITH_TEXT}
SELECT file_id, word_no, word FROM words"""

COUNT_INPUT_WORDS = f"""{WITH_TEXT}
SELECT folder, count(DISTINCT file_id) AS n_files, count(line) AS n_lines,
       coalesce(sum(raw), 0)::BIGINT AS raw_words, coalesce(sum(kept), 0)::BIGINT AS input_words
FROM text_files
LEFT JOIN (SELECT file_id, line, len({words("line")}) AS raw,
                  len({words(clean_line_sql("lower(line)", "standard_patterns"))}) AS kept
           FROM lines) USING (file_id)
GROUP BY folder"""

WORD_COUNT_BY_SOURCE = f"""
SELECT source, word, count(*) AS n, count(DISTINCT doc_id) AS n_docs
FROM (SELECT doc_id, source, unnest({words("text")}) AS word FROM documents) GROUP BY source, word"""

SKIP_PATTERN_IMPACT = f"""{WITH_TEXT},
steps AS (
    SELECT 0::BIGINT AS step_no, lower(line) AS rest, 0::BIGINT AS lost FROM lines
    UNION ALL
    SELECT p.step_no, regexp_replace(rest, skip_regex, '', 'g'),
           length(rest) - length(regexp_replace(rest, skip_regex, '', 'g'))
    FROM steps JOIN standard_patterns p ON p.step_no = steps.step_no + 1)
SELECT step_no::INT AS step_no, skip_regex, count(*) FILTER (lost > 0) AS lines_changed,
       coalesce(sum(lost), 0)::BIGINT AS chars_removed
FROM standard_patterns LEFT JOIN steps USING (step_no) GROUP BY step_no, skip_regex"""

TOP_WORDS_PER_FOLDER = f"""{WITH_TEXT}
SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, word))::INT AS word_rank,
       word, count(*) AS n
FROM (SELECT folder, unnest({words(clean_line_sql("lower(line)", "all_patterns"))}) AS word FROM lines)
GROUP BY folder, word QUALIFY word_rank <= 20"""

VOCABULARY_COVERAGE = f"""{WITH_TEXT}
SELECT word, n, row_number() OVER by_rank AS word_rank, sum(n) OVER by_rank / sum(n) OVER () AS coverage
FROM (SELECT word, count(*) AS n FROM folded_words GROUP BY word)
WINDOW by_rank AS (ORDER BY n DESC, word)"""

CASE_VARIANTS = f"""{WITH_TEXT}
SELECT lower(word) AS folded_word, count(*) AS n_spellings, sum(uses)::BIGINT AS n,
       first(word ORDER BY uses DESC, word) AS top_spelling, max(uses) AS top_n
FROM (SELECT word, count(*) AS uses FROM words GROUP BY word) GROUP BY folded_word HAVING count(*) > 1"""

MONTHLY_WORD_TRENDS = f"""{WITH_TEXT},
monthly AS (
    SELECT date_trunc('month', modified_at)::DATE AS month_start, word, count(*) AS n
    FROM folded_words GROUP BY ALL),
moved AS (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, word, n AS earlier FROM monthly),
compared AS (
    SELECT month_start, word, n, coalesce(earlier, 0) AS previous_n, (n + 1) / (previous_n + 1) AS growth
    FROM monthly LEFT JOIN moved USING (month_start, word)
    WHERE month_start IN (SELECT month_start FROM moved))
SELECT month_start, (row_number() OVER (PARTITION BY month_start ORDER BY growth DESC, word))::INT AS word_rank,
       word, n, previous_n, growth
FROM compared QUALIFY word_rank <= 20"""

_WITH_PLACES = f"""{WITH_TEXT},
places AS (
    SELECT file_id, line_no, generate_subscripts(in_line, 1) AS place, unnest(in_line) AS word
    FROM (SELECT *, {words("lower(line)")} AS in_line FROM lines))"""

PHRASE_COUNTS = f"""{_WITH_PLACES},
runs AS (
    SELECT word || ' ' || lead(word) OVER along AS two, lead(word, 2) OVER along AS third
    FROM places WINDOW along AS (PARTITION BY file_id, line_no ORDER BY place))
SELECT phrase, n_words, count(*) AS n
FROM (SELECT two AS phrase, 2 AS n_words FROM runs UNION ALL SELECT two || ' ' || third, 3 FROM runs)
WHERE phrase IS NOT NULL GROUP BY phrase, n_words HAVING count(*) >= 2"""

WORD_COOCCURRENCE = f"""{_WITH_PLACES},
meetings AS (
    SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b
    FROM (SELECT file_id, line_no, word, place + unnest([1, 2, 3]) AS place FROM places) a
    JOIN places b USING (file_id, line_no, place) WHERE a.word != b.word),
involved AS (
    SELECT word, count(*)::DOUBLE AS n FROM (SELECT unnest([word_a, word_b]) AS word FROM meetings) GROUP BY word)
SELECT word_a, word_b, count(*) AS n,
       ln(2 * (SELECT count(*)::DOUBLE FROM meetings) * count(*) / (a.n * b.n)) AS pmi
FROM meetings JOIN involved a ON a.word = word_a JOIN involved b ON b.word = word_b
GROUP BY word_a, word_b, a.n, b.n HAVING count(*) >= 5"""

INVERTED_INDEX = f"""{WITH_TEXT}
SELECT word, block_no, list(struct_pack(file_id, n) ORDER BY file_id) AS postings
FROM (SELECT word, file_id, count(*) AS n,
             ((row_number() OVER (PARTITION BY word ORDER BY file_id) + 999) // 1000)::INT AS block_no
      FROM folded_words GROUP BY word, file_id)
GROUP BY word, block_no"""

DOCUMENT_KEYWORDS = f"""
WITH counts AS (
    SELECT doc_id, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_docs
    FROM (SELECT doc_id, unnest({words("lower(text)")}) AS word FROM documents) GROUP BY doc_id, word),
scored AS (SELECT *, n * ln((SELECT count(DISTINCT doc_id) FROM counts) / n_docs) AS score FROM counts)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, word))::INT AS word_rank,
       word, n, n_docs, score
FROM scored QUALIFY word_rank <= 5"""

PRODUCT_MENTIONS = f"""{WITH_SALES},
terms AS (SELECT file_id, upper(unnest(regexp_extract_all(body, '[A-Za-z0-9-]+'))) AS term FROM text_files),
numbers AS (
    SELECT DISTINCT product_id, upper(product_number) AS term FROM products
    WHERE strlen(product_number) = length(product_number))
SELECT product_id, count(*) AS n_mentions, count(DISTINCT file_id) AS n_files,
       coalesce(any_value(total_qty), 0) AS total_qty
FROM terms JOIN numbers USING (term) LEFT JOIN totals USING (product_id) GROUP BY product_id"""
