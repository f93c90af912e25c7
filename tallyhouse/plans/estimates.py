"""Approximate word and sales aggregations that avoid shuffling every word or order line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.sketches import CountMinSketch, find_heavy_hitters
from tallyhouse.operators.text import lowercase_text, tokenize
from tallyhouse.plans.catalog import add_subcategory_to_lines
from tallyhouse.plans.sales_report import filter_sold_lines
from tallyhouse.scratch import materialize_with_metrics

# HyperLogLog with 2^14 registers has a standard error of 0.8% and takes 16 KB at most.
_HLL_BITS = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1000

# Below this limit, an amount with six decimal places round-trips through a double without precision loss.
_MAX_EXACT_DOUBLE_AMOUNT = 10**9


def build_vocabulary_sketches(text_files: DataFrame) -> DataFrame:
    """Return each folder's exact word count and a HyperLogLog ``sketch`` of its distinct words."""
    words = tokenize(text_files.select("folder", "body"), "body")
    return summarize(
        words,
        ["folder"],
        n_words="count(*)",
        sketch=f"hll_sketch_agg(word, {_HLL_BITS})",
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct word counts per folder and overall (null folder). A folder may have multiple sketches."""
    measures = {
        "n_words": "coalesce(sum(n_words), 0)",
        "distinct_estimate": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    overall = summarize(sketches, [], **measures)
    return summarize(sketches, ["folder"], **measures).unionByName(
        overall, allowMissingColumns=True
    )


def find_frequent_words(text_files: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find lowercased words that make up at least ``min_share`` of all words, using ``find_heavy_hitters``."""
    words = tokenize(lowercase_text(text_files.select("body"), "body"), "body")
    return find_heavy_hitters(words, "word", min_share).withColumnRenamed(
        "total", "total_words"
    )


def build_word_count_sketch(text_files: DataFrame) -> DataFrame:
    """Build a fixed-size count-min sketch for estimating the count of any word."""
    return CountMinSketch().summarize(
        tokenize(text_files.select("body"), "body"), "word"
    )


def estimate_product_number_counts(sketch: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate how often each product number occurs as a word, using a sketch from ``build_word_count_sketch``."""
    return CountMinSketch().estimate(
        sketch, products.filter("product_number IS NOT NULL"), "product_number"
    )


def estimate_orders_per_product(order_lines: DataFrame) -> DataFrame:
    """Count sold lines and estimate their distinct orders for each product.

    The HyperLogLog sketch starts sparse and grows with cardinality, whereas ``approx_count_distinct`` would
    allocate all its registers for every product.
    """
    return summarize(
        filter_sold_lines(order_lines),
        ["product_id"],
        n_lines="count(*)",
        orders_estimate=f"least(hll_sketch_estimate(hll_sketch_agg(sales_order_id, {_HLL_BITS})), count(*))",
    )


def estimate_amount_quantiles(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of sold line amounts per subcategory, with at most 0.1% rank error.

    Each estimate is an amount present in the input. The sketch stores doubles, so if an estimate is large enough
    to have lost precision, a second pass recovers the original decimal amounts.
    """
    sold_lines = filter_sold_lines(order_lines).filter("line_total IS NOT NULL")
    amounts = add_subcategory_to_lines(
        sold_lines.select("product_id", "line_total"), products
    )
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    quantiles_expr = f"percentile_approx(double(line_total), array({probabilities}), {_QUANTILE_ACCURACY})"
    estimates, metrics = materialize_with_metrics(
        summarize(
            amounts, ["subcategory_id"], n_lines="count(*)", quantiles=quantiles_expr
        ),
        "amount-quantiles",
        n_inexact=f"count_if(greatest(array_max(quantiles), -array_min(quantiles)) >= {_MAX_EXACT_DOUBLE_AMOUNT})",
    )
    if metrics["n_inexact"] == 0:
        decimal_exprs = (
            f"CAST(quantiles[{i}] AS decimal(28,6)) AS {name}"
            for i, name in enumerate(_QUANTILES)
        )
        return estimates.selectExpr("subcategory_id", "n_lines", *decimal_exprs)
    original_amount_exprs = {
        name: f"min(line_total) FILTER (WHERE double(line_total) = quantiles[{i}])"
        for i, name in enumerate(_QUANTILES)
    }
    joined = balanced_join(amounts, estimates, ["subcategory_id"], "inner")
    return summarize(joined, ["subcategory_id", "n_lines"], **original_amount_exprs)
