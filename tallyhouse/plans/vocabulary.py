"""Vocabulary statistics: top words, coverage, case variants and monthly trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_month, value_in_previous_month
from tallyhouse.functions.text import lower_case
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.ordering import rank_with_cumulative_share, top_k
from tallyhouse.plans.word_counts import count_words
from tallyhouse.scratch import materialize


def find_top_words_per_folder(
    text_files: DataFrame, patterns: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent words per folder, after lowercasing and removing pattern matches."""
    counts = count_words(
        text_files, "body", ["folder"], case_sensitive=False, patterns=patterns
    )
    top_words = top_k(counts, ["folder"], [F.desc("n"), "word"], k, "word_rank")
    return top_words.select("folder", "word_rank", "word", "n")


def compute_coverage(text_files: DataFrame) -> DataFrame:
    """Rank all lowercased words by frequency and compute their cumulative share of word occurrences."""
    counts = count_words(text_files, "body", case_sensitive=False)
    return rank_with_cumulative_share(
        counts, "n", tie_break="word", rank="word_rank", share="coverage"
    )


def find_case_variants(text_files: DataFrame) -> DataFrame:
    """Return words with multiple case variants, along with the most frequent variant of each."""
    variants = count_words(text_files, "body").selectExpr(
        f"{lower_case('word')} AS folded_word", "word", "n AS uses"
    )
    variant_stats = summarize(
        variants,
        ["folded_word"],
        n_spellings="count(*)",
        n="sum(uses)",
        top_spelling="min(struct(-uses, word)).word",
        top_n="max(uses)",
    )
    return variant_stats.filter("n_spellings > 1")


def compute_monthly_trends(text_files: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` lowercased words per calendar month by month-over-month growth.

    Growth is ``(n + 1) / (previous_n + 1)``; add-one smoothing keeps it finite for new words. A month is
    excluded if the previous month has no words to use as a baseline.
    """
    monthly_texts = text_files.selectExpr(
        f"{truncate_to_month('modified_at')} AS month_start", "body"
    )
    growth = (
        count_words(monthly_texts, "body", ["month_start"], case_sensitive=False)
        .selectExpr("*", f"{value_in_previous_month('n', 'word')} AS previous_n")
        .selectExpr("*", "(n + 1) / (previous_n + 1) AS growth")
    )
    trending_words = materialize(
        top_k(growth, ["month_start"], [F.desc("growth"), "word"], k, "word_rank"),
        "risers",
    )
    months_with_baseline = trending_words.selectExpr(
        "add_months(month_start, 1) AS month_start"
    )
    return trending_words.join(months_with_baseline, "month_start", "left_semi").select(
        "month_start", "word_rank", "word", "n", "previous_n", "growth"
    )
