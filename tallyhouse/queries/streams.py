"""Queries that backfill a streaming job from a table and return the job's final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sizing import estimate_partition_count
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.archive import restore_lines, restore_texts
from tallyhouse.sources.tables import read_archived_lines, read_table, read_texts
from tallyhouse.streaming.records import (
    CurrentProductsStream,
    DistinctOrderRowsStream,
    ReturnMatchStream,
)
from tallyhouse.streaming.replay import BY_RECEIVED_DAY, replay
from tallyhouse.streaming.sales import ProductSalesStream, WeeklySalesStream
from tallyhouse.streaming.words import DailyWordCountStream, WordCountStream


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update word counts as text files arrive."""
    texts = read_texts(spark, data_dir)
    job = WordCountStream(
        spark,
        *_make_stream_paths(spark),
        state_partitions=estimate_partition_count(texts),
    )
    return replay(job, texts, BY_RECEIVED_DAY, deliver=restore_texts)


def stream_daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words by file modification date as files arrive, updating past days for late-arriving files."""
    job = DailyWordCountStream(spark, *_make_stream_paths(spark))
    return replay(job, read_texts(spark, data_dir), BY_RECEIVED_DAY)


def stream_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the product sales report as order files arrive."""
    raw_lines = read_archived_lines(spark, data_dir, "order_feed")
    products = read_table(spark, data_dir, "products")
    job = ProductSalesStream(
        spark,
        *_make_stream_paths(spark),
        state_partitions=estimate_partition_count(raw_lines),
        products=products,
    )
    return replay(job, raw_lines, "hash(file_name)", deliver=restore_lines)


def stream_weekly_subcategory_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per subcategory over sliding seven-day windows, excluding lines past the lateness threshold."""
    job = WeeklySalesStream(
        spark,
        *_make_stream_paths(spark),
        products=read_table(spark, data_dir, "products"),
    )
    return replay(job, read_table(spark, data_dir, "order_details"), BY_RECEIVED_DAY)


def stream_distinct_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming order lines to a table, deduplicating resent lines but keeping corrections."""
    job = DistinctOrderRowsStream(spark, *_make_stream_paths(spark))
    return replay(job, read_table(spark, data_dir, "order_details"), BY_RECEIVED_DAY)


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert catalog versions that arrive out of order, keeping the latest row per product."""
    products = read_table(spark, data_dir, "products")
    job = CurrentProductsStream(
        spark,
        *_make_stream_paths(spark),
        state_partitions=estimate_partition_count(products),
    )
    return replay(job, products, "hash(product_id, modified_date)")


def stream_returns_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming returns to their sales, regardless of arrival order."""
    job = ReturnMatchStream(spark, *_make_stream_paths(spark))
    required_columns = [
        "sales_order_id",
        "sales_order_detail_id",
        "product_id",
        "order_qty",
        "modified_date",
        "received_at",
    ]
    return replay(
        job,
        read_table(spark, data_dir, "order_details").select(*required_columns),
        BY_RECEIVED_DAY,
    )


def _make_stream_paths(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "landing"), new_scratch_path(spark, "stream")
