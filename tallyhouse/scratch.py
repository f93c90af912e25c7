"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse import paths
from tallyhouse.errors import JobError

_RUN_FOLDER = f"tallyhouse-{uuid.uuid4().hex}"

# Spark chooses the checkpoint paths, so track the ones this process creates for later cleanup.
_own_checkpoints: list[str] = []


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then gets a temporary folder that lasts
    as long as the Python process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_temporary_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_temporary_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise JobError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage, enables downstream column pruning and gives the optimizer accurate size statistics.
    """
    return _store(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete the table on exit, so long-running jobs do not accumulate scratch tables."""
    path = new_scratch_path(df.sparkSession, label)
    try:
        yield _store(df, path)
    finally:
        _delete_process_folder(df.sparkSession, path)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the SQL aggregate ``metrics`` observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``df``. Unlike ``materialize``, this preserves partitioning and row order."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _own_checkpoints.append(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def clear_scratch(spark: SparkSession) -> None:
    """Delete the scratch tables and checkpoints this library created in this process, invalidating their DataFrames."""
    if spark.sparkContext.getCheckpointDir() is None:
        return
    for folder in (f"{get_shared_folder(spark)}/{_RUN_FOLDER}", *_own_checkpoints):
        _delete_process_folder(spark, folder)
    _own_checkpoints.clear()


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete_process_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = paths.locate(spark, folder)
    file_system.delete(hadoop_path, True)
