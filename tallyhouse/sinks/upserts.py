"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import paths
from tallyhouse.functions.quoting import quoted
from tallyhouse.operators.aggregates import greatest_per_key
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.scratch import materialized
from tallyhouse.sinks.tables import empty_table

TOMBSTONE_COLUMN = "is_removed"

_COMMIT_MARKER_PATTERN = re.compile(r"/(snapshots|changes)/version=([0-9]+)/_SUCCESS$")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus versioned change sets.

    Each upsert writes only the changed rows to its own folder, which becomes visible once Spark writes the
    ``_SUCCESS`` marker. An interrupted write leaves the table unchanged, and readers never see a partial upsert.
    Concurrent writers are not supported.

    Attributes:
        schema: The table schema as a DDL string.
        keys: The primary key columns. They must not be null.
        snapshot_every: The number of upserts between compactions. A new snapshot lets readers skip older versions.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    snapshot_every: int = 20

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has never been written."""
        return max(self._live_versions(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read the current version of the table. Later upserts do not affect the returned DataFrame."""
        versions = self._live_versions()
        if not versions:
            return empty_table(self.spark, self.schema)
        snapshot_df = self.spark.read.schema(self.schema).parquet(
            self._folder("snapshots", versions[0])
        )
        if len(versions) == 1:
            return snapshot_df
        changes_df = (
            self.spark.read.schema(
                f"{self.schema}, {TOMBSTONE_COLUMN} boolean, version bigint"
            )
            .option("basePath", f"{self.path}/changes")
            .parquet(*(self._folder("changes", version) for version in versions[1:]))
        )
        unchanged_df = snapshot_df.join(changes_df, list(self.keys), "left_anti")
        upserted_df = greatest_per_key(changes_df, self.keys, ["version"]).filter(
            f"{TOMBSTONE_COLUMN} IS NOT TRUE"
        )
        return unchanged_df.unionByName(
            upserted_df.drop("version", TOMBSTONE_COLUMN)
        ).select(*snapshot_df.columns)

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Insert or replace one row per key, or delete it if the optional ``is_removed`` column is true.

        ``version`` defaults to the next version and must be greater than all committed versions.
        """
        versions = self._live_versions()
        next_version = max(versions, default=-1) + 1
        version = next_version if version is None else version
        if version < next_version:
            raise ValueError(f"{self.path} is already past version {version}")
        if not versions:
            active_df = (
                changes_df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
                if TOMBSTONE_COLUMN in changes_df.columns
                else changes_df
            )
            self._write(active_df.drop(TOMBSTONE_COLUMN), "snapshots", version)
            return
        self._write(changes_df, "changes", version)
        if len(versions) >= self.snapshot_every:
            self._write(
                self.read().repartitionByRange(*self.keys), "snapshots", version
            )

    def add(
        self, increments_df: DataFrame, version: int | None = None, within: str = "true"
    ) -> None:
        """Add ``increments_df`` (one row per key) to the stored measures. New keys start from 0.

        ``within`` is a SQL predicate that all affected rows must satisfy. It lets the scan skip the rest of the table.
        """
        if self.next_version() == 0:
            self.upsert(increments_df, version)
            return
        # Prefiltering the table reads the increments two more times, so materialize them to avoid recomputation.
        measure_cols = [
            quoted(name) for name in increments_df.columns if name not in self.keys
        ]
        with materialized(increments_df, "increments") as new_df:
            stored_df = prefilter_by_keys(
                self.read().filter(within), new_df, self.keys[-1]
            ).alias("stored")
            joined_df = new_df.alias("new").join(stored_df, list(self.keys), "left")
            totals_df = joined_df.selectExpr(
                *map(quoted, self.keys),
                *(
                    f"new.{name} + coalesce(stored.{name}, 0) AS {name}"
                    for name in measure_cols
                ),
            )
            self.upsert(totals_df, version)

    def _live_versions(self) -> list[int]:
        """Return the latest committed snapshot version, followed by the change versions committed after it."""
        matches = (
            _COMMIT_MARKER_PATTERN.search(path)
            for path in paths.glob(self.spark, f"{self.path}/*/*/_SUCCESS")
        )
        commits = [(match[1], int(match[2])) for match in matches if match]
        snapshot_versions = [
            version for kind, version in commits if kind == "snapshots"
        ]
        if not snapshot_versions:
            return []
        latest_snapshot_version = max(snapshot_versions)
        return sorted(
            {version for _, version in commits if version >= latest_snapshot_version}
        )

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        writer = df.sortWithinPartitions(*self.keys).write.mode("overwrite")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(kind, version))
