"""Base class for streaming jobs that read a landing directory and write to sinks with exactly-once semantics."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyhouse import paths
from tallyhouse.errors import OutputError
from tallyhouse.settings import session_settings
from tallyhouse.sinks.upserts import UpsertTable

BatchSink = Callable[[DataFrame, int], None]

# State can be as large as a vocabulary or product catalog, so keep it on disk and checkpoint only the changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that monitors the ``landing`` directory and writes its tables under ``output``.

    Files must appear in ``landing`` atomically, via a rename or a Spark write, and must not change afterwards.

    Attributes:
        interval: The trigger interval, such as ``"1 minute"``. If unset, the job processes the available
            files and exits, which suits scheduled runs.
        max_files_per_batch: The maximum number of files per micro-batch.
        state_partitions: Overrides the session's shuffle partition count. Existing state keeps its initial count.
    """

    spark: SparkSession
    landing: str
    output: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        paths.check_no_input_overlap(self.spark, self.output, [self.landing])

    def start(self) -> list[StreamingQuery]:
        """Start one streaming query per sink, resuming from checkpoints. If any fails to start, stop the others."""
        queries = []
        with ExitStack() as cleanup_stack:
            for query in self._start_queries():
                cleanup_stack.callback(query.stop)
                queries.append(query)
            cleanup_stack.pop_all()
        return queries

    @abstractmethod
    def _start_queries(self) -> Iterator[StreamingQuery]:
        """Start and yield the job's queries one at a time."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def run(self) -> None:
        """Start the job and await termination. If a query fails, stop the others and raise."""
        queries = self.start()
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _reader(self) -> DataStreamReader:
        # By default, Spark ignores files with a timestamp more than a week older than the latest file's.
        reader = self.spark.readStream.options(
            recursiveFileLookup="true", maxFileAge="36500d"
        )
        if self.max_files_per_batch is None:
            return reader
        return reader.option("maxFilesPerTrigger", self.max_files_per_batch)

    def _start_sink(
        self, stream_df: DataFrame, name: str, sink: BatchSink, mode: str = "append"
    ) -> StreamingQuery:
        """Start the query that writes to table ``name``, and bind that table to the query's checkpoint.

        Raises:
            OutputError: The table was built with a different checkpoint, or is missing even though its checkpoint has
                committed batches. Continuing would lose or duplicate input.
        """
        spark = self.spark
        table_dir = f"{self.output}/{name}"
        checkpoint = f"{self.output}/checkpoints/{name}"

        def get_marker_path() -> str:
            return f"{table_dir}/_query-{json.loads(paths.read_small_file(spark, f'{checkpoint}/metadata'))['id']}"

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == 0:
                paths.write_small_file(spark, get_marker_path(), "")
            sink(batch_df, batch_id)

        has_run = paths.glob(spark, f"{table_dir}/_query-*") or paths.glob(
            spark, f"{checkpoint}/commits/[0-9]*"
        )
        if has_run and not (
            paths.exists(spark, f"{checkpoint}/metadata")
            and paths.exists(spark, get_marker_path())
        ):
            raise OutputError(
                f"{table_dir} was not built with the checkpoint {checkpoint}"
            )
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        with session_settings(spark, self._state_settings()):
            return writer.option("checkpointLocation", checkpoint).start()

    def _state_settings(self) -> dict[str, str]:
        """Return the Spark settings to apply while a query starts and clones the session.

        State store settings already configured on the session take precedence.
        """
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_SETTINGS.items()
        }
        if self.state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def _start_upserts(
        self,
        aggregated_df: DataFrame,
        name: str,
        table: UpsertTable,
        build_changes: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Upsert the groups of a streaming aggregate into ``table`` whenever they change."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if is_batch_committed(batch_id, table):
                # The state store only advances if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(build_changes(batch_df), batch_id)

        return self._start_sink(aggregated_df, name, upsert_batch, mode="update")


def is_batch_committed(batch_id: int, table: UpsertTable) -> bool:
    """Return whether the table committed this batch before a restart. Only its latest batch can be retried.

    Raises:
        OutputError: The table is ahead of this batch, so it was built with a different checkpoint.
    """
    last_committed = table.next_version() - 1
    if batch_id < last_committed:
        raise OutputError(
            f"{table.path} is at batch {last_committed}, ahead of its checkpoint at batch {batch_id}"
        )
    return batch_id == last_committed
