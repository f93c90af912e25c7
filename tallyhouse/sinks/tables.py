"""Plain Parquet tables with idempotent writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import paths
from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.operators.joins import prefilter_by_keys


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL schema. The optimizer knows it is empty and prunes joins with it."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def overwrite_partitioned_table(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the table at ``path`` with ``df``, partitioned by ``partition_col``.

    Rebalancing splits large partitions across tasks and avoids writing many small files for small ones.
    """
    paths.check_no_unexpected_files(
        df.sparkSession, path, own_names=f"{partition_col}=.*"
    )
    writer = df.hint("rebalance", partition_col).write.partitionBy(partition_col)
    writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)


@dataclass(frozen=True)
class AppendTable:
    """A table appended to in numbered batches, each in its own ``batch=N`` partition.

    Rewriting a batch overwrites its partition, so retries are idempotent.

    Attributes:
        schema: The table schema as a DDL string.
        dated_by: An optional date or timestamp column. If set, batches are subpartitioned by its ``month``.
    """

    spark: SparkSession
    path: str
    schema: str
    dated_by: str | None = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, overwriting it if it exists."""
        folder = f"{self.path}/batch={batch_id}"
        if self.dated_by:
            overwrite_partitioned_table(
                df.selectExpr("*", f"{truncate_to_month(self.dated_by)} AS month"),
                folder,
                "month",
            )
        else:
            df.write.mode("overwrite").parquet(folder)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose ``keys`` are not yet in the table as a new batch. A retry completes an interrupted append.

        Spark's append mode is unsafe here because it also commits files that a killed run left uncommitted.
        The first key should identify the delivery, so existing rows from other deliveries are not shuffled.
        """
        batch_ids = [
            int(folder.rpartition("=")[2])
            for folder in paths.glob(self.spark, f"{self.path}/batch=*")
        ]
        if batch_ids:
            df = df.join(
                prefilter_by_keys(self.read(), df, keys[0]), list(keys), "left_anti"
            ).select(*df.columns)
        self.write(df, max(batch_ids, default=-1) + 1)

    def read(self) -> DataFrame:
        """Read all rows without the partition columns."""
        return self.read_partitioned().drop("batch", "month")

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given subfolders of the table without listing any others."""
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def read_partitioned(self) -> DataFrame:
        """Read all rows with the partition columns, so filters on them can prune partitions."""
        schema = f"{self.schema}, batch bigint" + (
            ", month date" if self.dated_by else ""
        )
        if not paths.exists(self.spark, self.path):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)
