"""Market basket analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import bought_together
from tallyhouse.sources.tables import read_table


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-purchase counts and lift for product pairs."""
    return bought_together.find_product_pairs(
        read_table(spark, data_dir, "order_details")
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products."""
    return bought_together.find_frequent_bundles(
        read_table(spark, data_dir, "order_details")
    )


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of frequently co-purchased products."""
    return bought_together.find_product_groups(
        read_table(spark, data_dir, "order_details")
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return bought_together.compute_product_centrality(
        read_table(spark, data_dir, "order_details")
    )
