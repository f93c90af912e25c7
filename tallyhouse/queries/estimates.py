"""Approximate aggregation and sampling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.exports import export_vocabulary_summaries, export_word_summary
from tallyhouse.models.holdout import sample_whole_orders
from tallyhouse.plans import estimates
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table, read_tables, read_texts


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per folder and overall, using one persisted sketch per folder."""
    sketches = export_vocabulary_summaries(
        read_texts(spark, data_dir), new_scratch_path(spark, "vocabulary-summaries")
    )
    return estimates.estimate_vocabulary_sizes(sketches)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters at a threshold of 0.1% of word occurrences, without counting every word."""
    return estimates.find_frequent_words(read_texts(spark, data_dir))


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency of each product number from a persisted fixed-size sketch of the text."""
    sketch = export_word_summary(
        read_texts(spark, data_dir), new_scratch_path(spark, "word-summary")
    )
    return estimates.estimate_product_number_counts(
        sketch, read_table(spark, data_dir, "products")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sales line amounts per subcategory."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, data_dir, "order_details", "products")
    )


def approx_orders_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct order count per product."""
    return estimates.estimate_orders_per_product(
        read_table(spark, data_dir, "order_details")
    )


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines for a deterministic 10% sample of orders."""
    sample = sample_whole_orders(read_table(spark, data_dir, "order_details"))
    return sample.select(
        "sales_order_id",
        "sales_order_detail_id",
        "product_id",
        "order_qty",
        "line_total",
    )
