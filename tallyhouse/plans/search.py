"""Inverted index construction, TF-IDF keyword extraction and product mention counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import lower_case
from tallyhouse.operators.aggregates import count_by_key, summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.ordering import (
    prune_top_k_candidates,
    compute_running_totals,
    top_k,
)
from tallyhouse.operators.sizing import find_broadcast_cutoff
from tallyhouse.operators.text import count_words_per_text, lowercase_text
from tallyhouse.plans.sales_report import compute_product_totals
from tallyhouse.scratch import materialize

# Regex for a candidate product number in free text.
_TERM = "[A-Za-z0-9-]+"


def build_inverted_index(text_files: DataFrame, block_size: int = 1000) -> DataFrame:
    """Map each lowercased word to its (file_id, n) postings, sorted by file ID in blocks of ``block_size``.

    Postings are numbered across tasks and aggregated per block, so very common words do not cause skew.
    """
    postings = count_words_per_text(
        lowercase_text(text_files.select("file_id", "body"), "body"), "body"
    )
    postings = materialize(postings, "postings")
    numbered = compute_running_totals(
        postings.selectExpr("*", "1 AS place"), ["word"], ["file_id"], sums=["place"]
    )
    blocks = numbered.selectExpr(
        "*", f"CAST((place - 1) div {block_size:d} + 1 AS int) AS block_no"
    )
    return summarize(
        blocks,
        ["word", "block_no"],
        postings="sort_array(collect_list(struct(file_id, n)))",
    )


def extract_keywords(documents: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` lowercased words per document by TF-IDF score, ``n * ln(D / n_docs)``.

    ``D`` is the number of documents with at least one word. Scores are compared at nine decimal places, with ties
    broken by word in ascending order.
    """
    counts = count_words_per_text(
        lowercase_text(documents.select("doc_id", "text"), "text"), "text"
    )
    counts = materialize(counts, "document-words")
    # Most words occur in only one document, so omit them from the lookup side of the join.
    doc_freqs = materialize(
        summarize(counts, ["word"], n_docs="count(*)").filter("n_docs > 1"),
        "shared-words",
    )
    n_documents = counts.select("doc_id").distinct().count()
    scored = (
        balanced_join(
            _find_keyword_candidates(counts, doc_freqs, n_documents, k),
            doc_freqs,
            ["word"],
            "left",
        )
        .selectExpr("doc_id", "word", "n", "coalesce(n_docs, 1) AS n_docs")
        .selectExpr("*", f"{_tf_idf_expr(n_documents, 'n_docs')} AS score")
    )
    keywords = top_k(
        scored,
        ["doc_id"],
        [F.expr(_rounded_score_expr("score")).desc(), "word"],
        k,
        "word_rank",
    )
    return keywords.select("doc_id", "word_rank", "word", "n", "n_docs", "score")


def count_product_mentions(
    text_files: DataFrame, products: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return the mention count, distinct file count and net quantity for each mentioned product.

    A mention is a whole token of ASCII letters, digits and hyphens that matches any of the product's numbers,
    ignoring case.
    """
    product_numbers = (
        products.filter(rf"product_number RLIKE r'^{_TERM}\z'")
        .selectExpr(f"{lower_case('product_number')} AS term", "product_id")
        .distinct()
    )
    terms = text_files.selectExpr(
        "file_id", f"explode(regexp_extract_all(body, '{_TERM}', 0)) AS written"
    ).selectExpr("file_id", f"{lower_case('written')} AS term")
    counts = materialize(
        count_by_key(
            _filter_by_number_format(terms, product_numbers), "term", "file_id"
        ),
        "term-uses",
    )
    quantities = compute_product_totals(order_lines).select("product_id", "total_qty")
    return (
        _count_mentions(counts, product_numbers)
        .join(quantities, "product_id", "left")
        .fillna({"total_qty": 0})
    )


def _find_keyword_candidates(
    counts: DataFrame, doc_freqs: DataFrame, n_documents: int, k: int
) -> DataFrame:
    """Prune ``counts`` to the rows that could rank in their document's top ``k``, without shuffling it.

    Document frequencies are broadcast for as many of the most common words as fit, giving exact scores for those.
    Every other word is rarer but occurs in at least one document, which gives lower and upper bounds on its score.
    """
    cutoff = find_broadcast_cutoff(doc_freqs, "n_docs")
    if cutoff is None:
        return counts
    bounds = counts.join(
        F.broadcast(doc_freqs.filter(f"n_docs > {cutoff}")), "word", "left"
    ).selectExpr(
        *counts.columns,
        f"{_rounded_score_expr(_tf_idf_expr(n_documents, f'coalesce(n_docs, {max(cutoff, 1)})'))} AS least",
        f"{_rounded_score_expr(_tf_idf_expr(n_documents, 'coalesce(n_docs, 1)'))} AS most",
    )
    return materialize(
        prune_top_k_candidates(bounds, "doc_id", "least", "most", k).select(
            counts.columns
        ),
        "contenders",
    )


def _tf_idf_expr(n_documents: int, n_docs: str) -> str:
    return f"n * ln({n_documents} / {n_docs})"


def _rounded_score_expr(score: str) -> str:
    """Return a SQL expression that scales and rounds a score for comparison at nine decimal places."""
    return f"rint({score} * 1E9)"


def _count_mentions(counts: DataFrame, product_numbers: DataFrame) -> DataFrame:
    """Aggregate per-file term counts into (product_id, n_mentions, n_files).

    Products are joined to per-term totals to avoid fan-out when many share a number. Only products matched by
    multiple numbers are recounted from the per-file rows, since one file may contain several of those numbers.
    """
    term_totals = summarize(counts, ["term"], n="sum(n)", n_files="count(*)")
    matched = materialize(
        balanced_join(product_numbers, term_totals, ["term"], "inner"),
        "mentioned-numbers",
    )
    totals = summarize(
        matched,
        ["product_id"],
        n_mentions="sum(n)",
        n_files="sum(n_files)",
        n_terms="count(*)",
    )
    multi_term = balanced_join(
        matched,
        totals.filter("n_terms > 1").select("product_id"),
        ["product_id"],
        "inner",
    )
    file_mentions = balanced_join(
        counts,
        multi_term.select("term", "product_id"),
        ["term"],
        "inner",
        many_to_many=True,
    )
    recounted = summarize(
        file_mentions,
        ["product_id"],
        n_mentions="sum(n)",
        n_files="count(DISTINCT file_id)",
    )
    return totals.filter("n_terms = 1").drop("n_terms").union(recounted)


def _filter_by_number_format(terms: DataFrame, product_numbers: DataFrame) -> DataFrame:
    """Keep terms whose length and first hyphen position match those of a product number.

    This filters out ordinary words before the join. Both values are capped at 100, so at most about 10,000 format
    keys are broadcast.
    """
    format_key_expr = (
        "least(length(term), 100) * 101 + least(instr(term, '-'), 100) AS shape"
    )
    format_keys = F.broadcast(product_numbers.selectExpr(format_key_expr).distinct())
    return (
        terms.selectExpr("*", format_key_expr)
        .join(format_keys, "shape", "left_semi")
        .drop("shape")
    )
