"""Individual steps of the word count and sales report pipelines, for inspecting intermediate results.

The sales steps read the raw feeds and skip invalid lines, which are listed by ``rejected_feed_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.sales_report import PRODUCT_DESCRIPTIONS
from tallyhouse.operators import aggregates, joins, lookups, sizing, text
from tallyhouse.plans import catalog, sales_report, word_counts
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sinks import text as text_sink
from tallyhouse.sources.archive import restore_feeds
from tallyhouse.sources.feeds import parse_valid_rows
from tallyhouse.sources.layouts import (
    ORDER_FEED,
    PRODUCT_FEED,
    SUBCATEGORY_FEED,
    FeedLayout,
)
from tallyhouse.sources.lines import read_lines
from tallyhouse.sources.skip_files import read_archived_patterns
from tallyhouse.sources.tables import read_archived_lines, read_texts


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase every line of the text files."""
    return text.lowercase_text(_read_text_lines(spark, data_dir), "line")


def remove_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all skip patterns from every line of the text files, preserving case."""
    return text.delete_patterns(
        _read_text_lines(spark, data_dir),
        "line",
        read_archived_patterns(spark, data_dir),
    )


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the documents, grouped by source."""
    documents = read_texts(spark, data_dir, "documents")
    return aggregates.count_by_key(text.tokenize(documents, "text"), "source")


def write_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts for the text files and read back the output lines."""
    output_path = new_scratch_path(spark, "counts")
    text_sink.write_counts(
        word_counts.count_words(read_texts(spark, data_dir), "body"), output_path
    )
    return text_sink.read_output(spark, output_path)


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines from the order files into 11 typed columns without persisting the result."""
    (feed_path,) = restore_feeds(spark, data_dir, "order_feed")
    return parse_valid_rows(read_lines(spark, feed_path), ORDER_FEED).select(
        *ORDER_FEED.fields
    )


def project_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the product ID, quantity and amount from each valid order line."""
    return _read_valid_rows(spark, data_dir, ORDER_FEED).select(
        "product_id", "order_qty", "line_total"
    )


def project_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ID, name and number from product feed rows that contain all three fields."""
    return _read_valid_rows(spark, data_dir, PRODUCT_DESCRIPTIONS).select(
        *PRODUCT_DESCRIPTIONS.required
    )


def default_optional_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subcategory ID of each valid product row, defaulting to 0 when empty."""
    products = _read_valid_rows(spark, data_dir, PRODUCT_FEED).select(
        "product_id", "subcategory_id"
    )
    return lookups.fill_missing_key(products, "subcategory_id")


def join_broadcast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add subcategory names to valid product rows using a broadcast lookup built from the subcategory feed."""
    subcategory_lookup = catalog.build_subcategory_lookup(
        _read_valid_rows(spark, data_dir, SUBCATEGORY_FEED)
    )
    products = _read_valid_rows(spark, data_dir, PRODUCT_FEED).select(
        "product_id", *catalog.DESCRIPTION_COLUMNS, "subcategory_id"
    )
    return catalog.with_subcategory_name(
        products, subcategory_lookup, on_missing="ignore"
    )


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order feed by product, including products with a zero or negative net quantity."""
    return sales_report.cast_decimals_to_double(
        sales_report.compute_product_totals(project_sales(spark, data_dir))
    )


def filter_positive_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the order feed totals to products with a positive net quantity, as the report does."""
    return sales_report.cast_decimals_to_double(
        sales_report.compute_reported_totals(project_sales(spark, data_dir))
    )


def join_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the order feed to the product feed using a shuffle join that salts hot keys."""
    join_keys = ["product_id"]

    def detect_feed_hot_keys(layout: FeedLayout) -> sizing.HotKeys:
        raw_lines = read_archived_lines(spark, data_dir, layout.feed)
        return sizing.detect_hot_keys(
            raw_lines, join_keys, parse=lambda sample: parse_valid_rows(sample, layout)
        )

    salted_join = joins.SaltedJoin(
        join_keys,
        "left",
        detect_feed_hot_keys(ORDER_FEED),
        detect_feed_hot_keys(PRODUCT_DESCRIPTIONS),
    )
    return salted_join(
        project_sales(spark, data_dir), project_products(spark, data_dir)
    )


def join_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order feed totals per product with all matching product feed rows as a nested array."""
    return sales_report.nest_products(
        sum_by_key(spark, data_dir), project_products(spark, data_dir)
    )


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales report from the feeds and read back the output lines."""
    return text_sink.read_output(spark, _write_plain_report(spark, data_dir))


def write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plain report, overwrite it with the subcategory report, and read back the output lines."""
    output_path = _write_plain_report(spark, data_dir)
    descriptions = catalog.count_descriptions(
        join_broadcast_lookup(spark, data_dir),
        catalog.DESCRIPTION_WITH_SUBCATEGORY_COLUMNS,
    )
    text_sink.write_report(
        sales_report.build_text_report(sum_by_key(spark, data_dir), descriptions),
        output_path,
    )
    return text_sink.read_output(spark, output_path)


def _read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.split_lines(
        read_texts(spark, data_dir).select("file_id", "body"), "body"
    )


def _read_valid_rows(
    spark: SparkSession, data_dir: str, layout: FeedLayout
) -> DataFrame:
    return parse_valid_rows(read_archived_lines(spark, data_dir, layout.feed), layout)


def _write_plain_report(spark: SparkSession, data_dir: str) -> str:
    output_path = new_scratch_path(spark, "sales")
    descriptions = catalog.count_descriptions(project_products(spark, data_dir))
    text_sink.write_report(
        sales_report.build_text_report(sum_by_key(spark, data_dir), descriptions),
        output_path,
    )
    return output_path
