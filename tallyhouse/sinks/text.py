"""Plain text output. Nothing is quoted or escaped, which rules out Spark's CSV writer."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse import paths
from tallyhouse.functions.text import BYTE_ORDER_MARK
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.ordering import sort_across_files
from tallyhouse.sinks.tables import empty_table

COUNT_LINE_EXPR = r"concat(word, '\t', n)"

# Matches the part file names in a text output folder.
PART_FILE_PATTERN = r"part-[^.]+(\.txt)?"


def write_counts(
    counts_df: DataFrame, folder: str, max_files: int | None = None
) -> int:
    """Write (word, n) rows to a new folder as tab-separated lines, and return the sum of the counts.

    Words are globally sorted by their UTF-8 bytes when the files are read in name order. The sum is observed
    in the write stage, where Spark counts each task once even if it is retried.
    """
    observation = Observation()
    sorted_df = sort_across_files(counts_df, ["word"], max_files).observe(
        observation, F.expr("coalesce(sum(n), 0) AS total")
    )
    sorted_df.selectExpr(COUNT_LINE_EXPR).write.mode("errorifexists").text(folder)
    return observation.get["total"]


def read_counts(
    spark: SparkSession, folder: str, partitions: str | None = None
) -> DataFrame:
    """Read tab-separated word counts as (word, n), followed by the partition columns declared in ``partitions``."""
    if partitions is None:
        lines_df = _restore_leading_bom(spark.read.text(folder))
    elif paths.exists(spark, folder) and not paths.glob(spark, f"{folder}/*=*"):
        lines_df = empty_table(spark, f"value string, {partitions}")
    else:
        lines_df = _restore_leading_bom(
            spark.read.schema(f"value string, {partitions}").text(folder)
        )
    return lines_df.selectExpr(
        r"substring_index(value, '\t', 1) AS word",
        r"CAST(substring_index(value, '\t', -1) AS bigint) AS n",
        "* EXCEPT (value)",
    )


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read text output into the ``line`` column, exactly as it was written."""
    return _restore_leading_bom(spark.read.text(folder)).toDF("line")


def write_report(
    report_df: DataFrame, folder: str, max_files: int | None = None
) -> None:
    """Overwrite ``folder`` with the ``report_line`` values, globally sorted by product ID."""
    paths.check_no_unexpected_files(report_df.sparkSession, folder, PART_FILE_PATTERN)
    sort_across_files(report_df, ["product_id"], max_files).select(
        "report_line"
    ).write.mode("overwrite").text(folder)


def _restore_leading_bom(text_df: DataFrame) -> DataFrame:
    """Restore a leading U+FEFF that Spark stripped from a file's first line as a byte order mark (BOM).

    Only in this rare case is a second scan added, to find the first line of each file that is three bytes larger than
    the lines read from it. Both scans are part of the same plan, so they assign the same row IDs.
    """
    spark = text_df.sparkSession
    if not any(
        paths.file_starts_with(spark, unquote(uri), BYTE_ORDER_MARK.encode())
        for uri in text_df.inputFiles()
    ):
        return text_df
    lines_df = text_df.selectExpr(
        "*", "_metadata AS file", "monotonically_increasing_id() AS row_id"
    )
    file_stats_df = summarize(
        lines_df,
        ["file.file_path", "file.file_size"],
        n_bytes="sum(octet_length(value) + 1)",
        first_row="min(row_id) FILTER (WHERE file.file_block_start = 0)",
    )
    stripped_row_ids = (
        file_stats_df.filter("file_size = n_bytes + 3")
        .selectExpr("collect_list(first_row)")
        .scalar()
    )
    bom_prefix = F.when(
        F.array_contains(stripped_row_ids, F.col("row_id")), BYTE_ORDER_MARK
    ).otherwise("")
    return lines_df.withColumn("value", F.concat(bom_prefix, "value")).select(
        *text_df.columns
    )
