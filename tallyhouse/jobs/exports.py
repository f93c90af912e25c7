"""Export jobs that write results in layouts suited to downstream reads. Each job returns the written table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse import paths
from tallyhouse.plans.catalog import build_product_history
from tallyhouse.plans.estimates import (
    build_vocabulary_sketches,
    build_word_count_sketch,
)
from tallyhouse.plans.ledger import sort_lines_by_product
from tallyhouse.plans.sales_breakdowns import compute_monthly_sales
from tallyhouse.plans.search import build_inverted_index
from tallyhouse.sinks.tables import overwrite_partitioned_table


def export_sorted_lines(order_lines: DataFrame, output: str) -> DataFrame:
    """Write all order lines to a new directory, globally sorted by product when read in file name order."""
    return _store(sort_lines_by_product(order_lines), output)


def export_monthly_sales(order_lines: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with monthly sales, partitioned by month to allow partition pruning."""
    monthly_sales_df = compute_monthly_sales(order_lines)
    overwrite_partitioned_table(monthly_sales_df, output, "month_start")
    return _read_back(monthly_sales_df, output)


def export_product_history(products: DataFrame, output: str) -> DataFrame:
    """Write the validity periods of all products to a new directory, sorting each file by product and version."""
    return _store(
        build_product_history(products).sortWithinPartitions(
            "product_id", "version_no"
        ),
        output,
    )


def export_index(text_files: DataFrame, output: str) -> DataFrame:
    """Write the inverted index to a new directory, sorting each file by word to enable data skipping."""
    return _store(
        build_inverted_index(text_files).sortWithinPartitions("word", "block_no"),
        output,
    )


def export_vocabulary_summaries(text_files: DataFrame, output: str) -> DataFrame:
    """Write a vocabulary sketch per source folder to a new directory, for use by ``estimate_vocabulary_sizes``."""
    return _store(build_vocabulary_sketches(text_files), output)


def export_word_summary(text_files: DataFrame, output: str) -> DataFrame:
    """Write a fixed-size word count sketch to a new directory, for use by ``estimate_product_number_counts``."""
    return _store(build_word_count_sketch(text_files), output)


def _store(df: DataFrame, path: str) -> DataFrame:
    paths.check_output_absent(df.sparkSession, path)
    df.write.parquet(path)
    return _read_back(df, path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
