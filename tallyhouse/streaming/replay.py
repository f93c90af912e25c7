"""Backfill a streaming job by replaying a table in batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse import paths
from tallyhouse.concurrency import run_concurrently
from tallyhouse.streaming.runner import StreamJob

BY_RECEIVED_DAY = "unix_date(date(received_at))"


def deliver_as_parquet(df: DataFrame, folder: str) -> None:
    """Write an input batch for jobs that read Parquet files."""
    df.write.parquet(folder)


def replay(
    job: StreamJob,
    history_df: DataFrame,
    arrival_expr: str,
    deliver: Callable[[DataFrame, str], object] = deliver_as_parquet,
    n_batches: int = 3,
) -> DataFrame:
    """Replay all of ``history_df`` through a new job in roughly equal batches and return the job's result.

    Batches are staged under names that the job ignores, then published one at a time by renaming. The job
    runs to completion after each batch and resumes from its checkpoint for the next.

    Args:
        arrival_expr: A non-null integer SQL expression that orders rows into batches.
        deliver: Writes one batch to a new directory, in the job's input format.
    """
    if job.interval is not None:
        raise ValueError("a job with an interval never ends, so it cannot be replayed")
    batches = split_by_arrival(history_df, arrival_expr, n_batches)
    staging_dirs = [f"{job.landing}/_pending-{index}" for index in range(len(batches))]
    run_concurrently(
        job.spark,
        *(partial(deliver, df, folder) for df, folder in zip(batches, staging_dirs)),
    )
    for index, folder in enumerate(staging_dirs):
        paths.move(job.spark, folder, f"{job.landing}/delivery-{index}")
        job.run()
    return job.result()


def split_by_arrival(
    history_df: DataFrame, arrival_expr: str, n_batches: int
) -> list[DataFrame]:
    """Split ``history_df`` at quantiles of ``arrival_expr``. Every row belongs to exactly one batch."""
    percentiles = ", ".join(
        f"{index / n_batches}D" for index in range(1, n_batches + 1)
    )
    (quantiles,) = history_df.selectExpr(
        f"percentile_approx({arrival_expr}, array({percentiles}), 100)"
    ).first()
    batches, remaining_df = [], history_df
    for boundary in sorted(set(quantiles or ()))[:-1]:
        batches.append(remaining_df.filter(f"{arrival_expr} <= {boundary}"))
        remaining_df = history_df.filter(f"{arrival_expr} > {boundary}")
    return [*batches, remaining_df]
