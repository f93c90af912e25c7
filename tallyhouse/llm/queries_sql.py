"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_DEDUP = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS folded FROM documents)
WINDOW same AS (PARTITION BY folded)"""
