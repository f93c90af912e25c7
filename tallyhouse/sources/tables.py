"""Schemas and readers for the Parquet tables in a data directory.

- ``order_details``: every received order line. Returns have a negative quantity. Resends and corrections share
  the ``sales_order_detail_id`` of the original line.
- ``products``: every loaded version of a product, effective from its ``modified_date``.
- ``subcategories``: the lines of the lookup file. For duplicate IDs, the last line takes precedence.
- ``order_feed``, ``product_feed``, ``subcategory_feed``: the raw lines of the files delivered since the last load.
- ``text_files`` and ``documents``: full texts, one per row.
- ``skip_patterns``: the lines of the skip files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import paths
from tallyhouse.sources.layouts import ORDER_FEED, PRODUCT_FEED, SUBCATEGORY_FEED

# Below this size per core, a table has too few row groups to use all cores.
_MIN_BYTES_PER_CORE = 32 * 1024**2

LINES_SCHEMA = "file_name string, line_no bigint, raw_line string"

SCHEMAS = {
    "order_details": f"{ORDER_FEED.schema}, received_at timestamp_ntz",
    "products": PRODUCT_FEED.schema,
    "subcategories": f"line_no bigint, {SUBCATEGORY_FEED.schema}",
    "order_feed": LINES_SCHEMA,
    "product_feed": LINES_SCHEMA,
    "subcategory_feed": "line_no bigint, raw_line string",
    "skip_patterns": "file_name string, line_no bigint, skip_regex string",
    "text_files": (
        "file_id bigint, folder string, file_name string, "
        "modified_at timestamp_ntz, received_at timestamp_ntz, body string"
    ),
    "documents": "doc_id bigint, text string, source string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "text_files"
) -> DataFrame:
    """Read a text table, repartitioning it if it is too small for the scan to use all cores.

    Tokenizing and cleaning text costs far more than shuffling it. Large tables are read without a shuffle.
    """
    texts = read_table(spark, data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        paths.get_total_bytes(spark, table_path(data_dir, table_name))
        < n_cores * _MIN_BYTES_PER_CORE
    ):
        return texts.repartition(n_cores)
    return texts


def read_archived_lines(
    spark: SparkSession, data_dir: str, table_name: str, unnamed: str = ""
) -> DataFrame:
    """Read a table of archived input lines as (file_name, line_no, raw_line).

    Single-file archives have no ``file_name`` column, so ``unnamed`` is used as the file name.
    """
    archive = read_table(spark, data_dir, table_name)
    file_name_col = "file_name" if "file_name" in archive.columns else F.lit(unnamed)
    return archive.select(file_name_col, "line_no", archive.columns[-1]).toDF(
        "file_name", "line_no", "raw_line"
    )
