"""Session settings that tune how work is distributed across the cluster. They do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tallyhouse.broadcastBytes"
HOT_KEY_ROWS = "spark.tallyhouse.hotKeyRows"
LARGE_BASKET_ITEMS = "spark.tallyhouse.largeBasketItems"
TASK_TEXT_BYTES = "spark.tallyhouse.taskTextBytes"

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_auto_broadcast_bytes(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if the session forbids broadcasts."""
    return spark._jconf.autoBroadcastJoinThreshold()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which one side of a join is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024**2)))


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is never treated as skewed, regardless of its share of the table."""
    return int(spark.conf.get(HOT_KEY_ROWS, "10000"))


def get_large_basket_items(spark: SparkSession) -> int:
    """Return the distinct item count above which a basket is too large for direct pair generation."""
    return int(spark.conf.get(LARGE_BASKET_ITEMS, "500"))


def get_task_text_bytes(spark: SparkSession) -> int:
    """Return the target bytes of text per task when counting phrases or word pairs."""
    return int(spark.conf.get(TASK_TEXT_BYTES, str(6 * 1024**2)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def use_min_shuffle_partitions(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily raise the initial number of shuffle partitions to at least ``n_partitions``."""
    key = (
        _INITIAL_PARTITIONS
        if spark.conf.get(_INITIAL_PARTITIONS, None)
        else "spark.sql.shuffle.partitions"
    )
    return session_settings(
        spark,
        (
            {key: str(n_partitions)}
            if n_partitions > get_shuffle_partitions(spark)
            else {}
        ),
    )


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore their previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
