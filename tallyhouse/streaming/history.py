"""Prune reads of a stored table to the data that a micro-batch can affect."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse import paths
from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.sinks.tables import AppendTable

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_dates(dates: DataFrame) -> list[str | None]:
    """Collect the distinct values of a DataFrame's single date column, including null.

    Dates have low cardinality, so the result is safe to collect.
    """
    (column,) = dates.columns
    return [
        value for (value,) in dates.distinct().selectExpr(f"string({column})").collect()
    ]


def build_date_predicate(dates: DataFrame) -> str:
    """Build a SQL predicate matching ``dates``, using literals to enable partition and row group pruning."""
    (column,), values = dates.columns, collect_distinct_dates(dates)
    literals = (
        ", ".join(f"DATE '{value}'" for value in values if value is not None) or "NULL"
    )
    return (
        f"({column} IN ({literals}){f' OR {column} IS NULL' if None in values else ''})"
    )


@dataclass(frozen=True)
class HistoryTable:
    """A month-partitioned table for streaming appends and lookups whose cost does not grow with the batch count.

    Each batch writes a manifest of the directories holding each month so far, so the next batch lists only those. Once
    a month has ``max_folders`` directories, they are compacted into one copy sorted by ``key``. Manifests and compacted
    copies are stored in the hidden ``_history`` directory. A retried batch rebuilds them from the previous manifest.
    """

    table: AppendTable
    key: str
    max_folders: int = 8

    def before(
        self, batch_id: int, months: Sequence[str | None], batch_df: DataFrame
    ) -> DataFrame:
        """Read earlier batches' rows in ``months`` that share a ``key`` with ``batch_df``. May include other keys."""
        manifest = self._folders_after(batch_id - 1)
        partition_dirs = [
            folder
            for month in months
            for folder in manifest.get(month or _NULL_PARTITION, ())
        ]
        return prefilter_by_keys(
            self.table.read_folders(partition_dirs), batch_df, self.key
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the next consecutive batch and return a DataFrame that scans the written rows."""
        spark, path = self.table.spark, self.table.path
        self.table.write(df, batch_id)
        months = [
            folder.rpartition("=")[2]
            for folder in paths.glob(spark, f"{path}/batch={batch_id}/month=*")
        ]
        new_dirs = {month: f"batch={batch_id}/month={month}" for month in months}
        manifest = self._folders_after(batch_id - 1)
        for month, folder in new_dirs.items():
            manifest.setdefault(month, []).append(folder)
        if to_compact := [
            month for month in months if len(manifest[month]) >= self.max_folders
        ]:
            self._compact(
                [folder for month in to_compact for folder in manifest[month]],
                f"{path}/_history/batch={batch_id}",
            )
            manifest |= {month: [f"_history/{new_dirs[month]}"] for month in to_compact}
        paths.write_small_file(spark, self._note(batch_id), json.dumps(manifest))
        return self.table.read_folders(list(new_dirs.values()))

    def _compact(self, folders: Sequence[str], target_path: str) -> None:
        df = self.table.read_folders(folders).selectExpr(
            "*", f"{truncate_to_month(self.table.dated_by)} AS month"
        )
        sorted_df = df.repartitionByRange("month", self.key).sortWithinPartitions(
            "month", self.key
        )
        sorted_df.write.partitionBy("month").mode("overwrite").parquet(target_path)

    def _folders_after(self, batch_id: int) -> dict[str, list[str]]:
        return (
            json.loads(paths.read_small_file(self.table.spark, self._note(batch_id)))
            if batch_id >= 0
            else {}
        )

    def _note(self, batch_id: int) -> str:
        return f"{self.table.path}/_history/after-{batch_id}.json"
