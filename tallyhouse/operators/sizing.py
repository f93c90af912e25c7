"""Size estimation and skew detection, used to choose join strategies and partition counts."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tallyhouse import settings
from tallyhouse.functions.quoting import quoted

_ROW_OVERHEAD_BYTES = 32

# Estimates are based on compressed file sizes, so a partition actually holds several times this much.
_BYTES_PER_PARTITION = 4 * 1024**2
_MIN_PARTITIONS = 8

# A shuffle creates one block per mapper-reducer pair. Beyond this count, larger tasks are cheaper even if they spill.
_MAX_TEXT_TASKS = 20_000

# The sample is sized so that a key right at the hot-key threshold has about this many sampled rows.
_SAMPLED_ROWS_PER_HOT_KEY = 25

# Salt buckets are hash-partitioned. Making them smaller than an average partition evens out collisions.
_SALT_BUCKETS_PER_SHARE = 8


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have too many rows for one task. Falsy if there are none.

    Attributes:
        pieces: Maps the hash of each hot key to its number of salt buckets, most frequent key first.
    """

    keys: Sequence[str]
    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def is_hot(self) -> str:
        """SQL predicate that is true for rows with a hot key. It is never null."""
        return f"({_key_hash_expr(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.pieces)}))"

    @property
    def n_pieces(self) -> str:
        """SQL expression for the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        entries = ", ".join(f"{key_hash}L, {n}" for key_hash, n in self.pieces.items())
        return f"if({self.is_hot}, map({entries})[{_key_hash_expr(self.keys)}], 1)"


def detect_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    least_rows: int | None = None,
    parse: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> HotKeys:
    """Sample ``df`` to find keys whose row count exceeds both ``least_rows`` and the average partition size.

    ``least_rows`` defaults to ``spark.tallyhouse.hotKeyRows``. There are always fewer such keys than shuffle
    partitions, which bounds what is collected to the driver. If the keys must be derived by ``parse``, it is applied
    only to the sample.
    """
    n_partitions = settings.get_shuffle_partitions(df.sparkSession)
    least_rows = least_rows or settings.get_hot_key_rows(df.sparkSession)
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / least_rows, 1.0)
    sample = parse(df.sample(fraction, seed=0)).selectExpr(
        f"{_key_hash_expr(keys)} AS key_hash"
    )
    counts = dict(
        sample.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .take(n_partitions + 1)
    )
    n_sampled = counts.pop(None, 0)
    threshold = max(n_sampled / n_partitions, least_rows * fraction)
    return HotKeys(
        keys,
        {
            key: math.ceil(_SALT_BUCKETS_PER_SHARE * n / threshold)
            for key, n in counts.items()
            if n > threshold
        },
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without reading any data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and ``df``, measured by a scan, fits ``spark.tallyhouse.broadcastBytes``."""
    if settings.get_auto_broadcast_bytes(df.sparkSession) < 0:
        return False
    (n_bytes,) = df.selectExpr(_total_bytes_expr(df)).first()
    return n_bytes <= settings.broadcast_bytes(df.sparkSession)


def find_broadcast_cutoff(df: DataFrame, count_col: str) -> int | None:
    """Return a cutoff on the positive column ``count_col`` such that the rows above it can be broadcast.

    Returns 0 if all rows fit, and None if broadcasts are disabled. Collects a histogram with four bins per doubling
    of the count.
    """
    if settings.get_auto_broadcast_bytes(df.sparkSession) < 0:
        return None
    bins = df.groupBy(F.floor(4 * F.log2(quoted(count_col)))).agg(
        F.max(quoted(count_col)), F.expr(_total_bytes_expr(df))
    )
    remaining_bytes = settings.broadcast_bytes(df.sparkSession)
    for _, max_count, n_bytes in sorted(bins.collect(), reverse=True):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            return max_count
    return 0


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from the size of ``df``, for partitionings that adaptive execution cannot coalesce."""
    n_partitions = max(
        math.ceil(estimate_size_bytes(df) / _BYTES_PER_PARTITION), _MIN_PARTITIONS
    )
    return min(n_partitions, settings.get_shuffle_partitions(df.sparkSession))


def estimate_text_task_count(texts: DataFrame, column: str) -> int:
    """Enough tasks for each core to have one, and for each to get ``spark.tallyhouse.taskTextBytes`` of a column.

    The text is measured by a scan, as the size of compressed files says little about it.
    """
    spark = texts.sparkSession
    (n_bytes,) = texts.selectExpr(
        f"coalesce(sum(octet_length({quoted(column)})), 0)"
    ).first()
    n_tasks = min(
        math.ceil(n_bytes / settings.get_task_text_bytes(spark)), _MAX_TEXT_TASKS
    )
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({quoted(*keys)})"


def _total_bytes_expr(df: DataFrame) -> str:
    row_bytes = " + ".join(
        [str(_ROW_OVERHEAD_BYTES), *map(_field_bytes_expr, df.schema)]
    )
    return f"coalesce(sum({row_bytes}), 0)"


def _field_bytes_expr(field: StructField) -> str:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, (StringType, BinaryType)
    ):
        return "16"
    return f"16L + coalesce(octet_length(CAST({quoted(field.name)} AS string)), 0)"
