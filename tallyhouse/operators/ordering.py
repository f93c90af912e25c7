"""Ranks and running totals that never sort a skewed group, or the whole table, in a single task."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.functions.quoting import quoted
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import union_tagged
from tallyhouse.operators.sizing import detect_hot_keys
from tallyhouse.scratch import materialize_with_metrics, checkpoint_partitions

SortOrder = Sequence[Column | str]

_N_SLICES_EXPR = "coalesce(max(_slice), 0) + 1"

# Spark pads part file numbers to five digits, so more files than this would no longer sort by name.
_MAX_RANGE_PARTITIONS = 100_000


def top_k(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``rank``.

    For ``k`` up to 1,000 Spark applies the limit within each task, so a skewed group is truncated before the shuffle.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{quoted(rank)} <= {k:d}")


def prune_top_k_candidates(
    df: DataFrame, key: str, lower_col: str, upper_col: str, k: int
) -> DataFrame:
    """Drop rows that cannot be in their group's top ``k`` by score, without a shuffle.

    The non-null columns ``lower_col`` and ``upper_col`` bound each row's score. A row is dropped only if ``k`` rows
    of its group in the same batch are guaranteed to score higher, so ties are kept. This is correct for any data
    layout, and prunes the most when rows are clustered by group.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            group_sizes = np.bincount(group_ids)
            lower_bounds = batch[lower_col].to_numpy()
            sorted_bounds = lower_bounds[np.lexsort((-lower_bounds, group_ids))]
            thresholds = sorted_bounds[
                group_sizes.cumsum() - group_sizes + np.minimum(group_sizes, k) - 1
            ]
            yield batch.filter(batch[upper_col].to_numpy() >= thresholds[group_ids])

    return df.mapInArrow(prune_batches, df.schema)


def sort_across_files(
    df: DataFrame, order: SortOrder, max_files: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` so that its output files, read in name order, are globally sorted.

    Without ``max_files``, Spark chooses the file count based on the data.
    """
    return _partition_by_range(df, order, max_files).sortWithinPartitions(*order)


def sort_and_number(df: DataFrame, order: SortOrder, position_col: str) -> DataFrame:
    """Sort globally and prepend a 1-based row number. The result is ordered both across and within partitions."""
    sliced = _assign_range_slices(df, order).sortWithinPartitions(*order)
    ordered = checkpoint_partitions(
        sliced.selectExpr("*", "monotonically_increasing_id() AS _row_id")
    )
    # Only one row per shuffle partition is collected, regardless of table size.
    slice_stats = sorted(
        summarize(ordered, ["_slice"], n="count(*)", first_id="min(_row_id)").collect()
    )
    start_positions = accumulate((n for _, n, _ in slice_stats), initial=1)
    offsets = {
        slice_id: start - first_id
        for (slice_id, _, first_id), start in zip(slice_stats, start_positions)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(slice_id, 0)}L"
        for slice_id in range(max(offsets, default=0) + 1)
    )
    return ordered.selectExpr(
        f"_row_id + array({offsets_sql})[_slice] AS {quoted(position_col)}",
        *map(quoted, df.columns),
    )


def compute_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Replace the columns in ``sums`` and ``maxima`` with their running sum or maximum within each group.

    Nulls are ignored and tied rows accumulate one at a time, so summing a column of ones gives the row number. If
    ``inclusive`` is false, the totals exclude the current row and are null for a group's first row.

    Non-skewed groups use a single window. Skewed groups are sorted across many tasks, each starting from the group's
    totals in the preceding partitions. Detecting skew rescans ``df``, so materialize an expensive input.
    """
    agg_funcs = {**dict.fromkeys(sums, "sum"), **dict.fromkeys(maxima, "max")}
    through = Window.currentRow if inclusive else -1
    hot_keys = detect_hot_keys(df, keys)
    if not hot_keys:
        return _accumulate(df, keys, order, agg_funcs, through)
    sliced = _assign_range_slices(df.filter(hot_keys.is_hot), [*keys, *order])
    sliced, metrics = materialize_with_metrics(
        sliced, "hot-groups", n_slices=_N_SLICES_EXPR
    )
    regular_totals = _accumulate(
        df.filter(f"NOT {hot_keys.is_hot}"), keys, order, agg_funcs, through
    )
    skewed_totals = _accumulate_across_slices(
        sliced, metrics["n_slices"], keys, order, agg_funcs, through
    )
    return regular_totals.unionByName(skewed_totals)


def rank_with_cumulative_share(
    df: DataFrame, measure: str, tie_break: str, rank: str, share: str
) -> DataFrame:
    """Rank all rows by descending ``measure`` and add the cumulative share of the total at each rank."""
    order = [F.desc(measure), tie_break]
    single_group = _assign_range_slices(df, order).selectExpr("*", "0 AS _group")
    sliced, metrics = materialize_with_metrics(
        single_group,
        "ranking",
        n_slices=_N_SLICES_EXPR,
        total=f"double(sum({quoted(measure)}))",
    )
    increments = sliced.selectExpr(
        "*", f"1L AS {quoted(rank)}", f"{quoted(measure)} AS {quoted(share)}"
    )
    ranked = _accumulate_across_slices(
        increments, metrics["n_slices"], ["_group"], order, {rank: "sum", share: "sum"}
    )
    return ranked.drop("_group").withColumn(
        share, F.col(share).cast("double") / metrics["total"]
    )


def join_max_as_of(
    events: DataFrame, history: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add to each event the maximum ``value_col`` among its key's history rows at or before the event time.

    History rows with a null time precede all events. If the value sorts by time first, this is an as-of join.
    Both tables are processed in one time-ordered pass, so long histories cause no join fan-out.
    """
    timeline = union_tagged(
        {0: history.select(key, time_col, value_col), 1: events}, tag="_is_event"
    )
    running_max = compute_running_totals(
        timeline, [key], [time_col, "_is_event"], maxima=[value_col]
    )
    return running_max.filter("_is_event = 1").select(*events.columns, value_col)


def _partition_by_range(
    df: DataFrame, order: SortOrder, max_partitions: int | None = None
) -> DataFrame:
    limit = min(max_partitions or _MAX_RANGE_PARTITIONS, _MAX_RANGE_PARTITIONS)
    if settings.get_shuffle_partitions(df.sparkSession) > limit:
        return df.repartitionByRange(limit, *order)
    return df.repartitionByRange(*order)


def _assign_range_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition ``df`` and add each row's partition id as ``_slice``.

    The input partition id breaks ties, so even many identical rows are spread out. Range boundaries are sampled
    and differ between evaluations, so materialize the result before reading it twice.
    """
    partitioned = _partition_by_range(
        df.selectExpr("*", "spark_partition_id() AS _origin"), [*order, "_origin"]
    )
    return partitioned.selectExpr(
        *map(quoted, df.columns), "spark_partition_id() AS _slice"
    )


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    agg_funcs: Mapping[str, str],
    through: int = Window.currentRow,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, through)
    )
    return df.withColumns(
        {
            name: F.expr(sql).over(window)
            for name, sql in _build_aggregate_exprs(agg_funcs).items()
        }
    )


def _accumulate_across_slices(
    sliced: DataFrame,
    n_slices: int,
    keys: Sequence[str],
    order: SortOrder,
    agg_funcs: Mapping[str, str],
    through: int = Window.currentRow,
) -> DataFrame:
    """Compute running totals within each slice, starting from a seed row with the totals of the preceding slices."""
    slice_totals = summarize(
        sliced, ["_slice", *keys], **_build_aggregate_exprs(agg_funcs)
    )
    seed_rows = _accumulate(slice_totals, keys, ["_slice"], agg_funcs, through=-1)
    seeded = union_tagged({1: sliced, 0: seed_rows}, tag="_is_row").repartitionById(
        n_slices, "_slice"
    )
    accumulated = _accumulate(
        seeded, ["_slice", *keys], ["_is_row", *order], agg_funcs, through
    )
    return accumulated.filter("_is_row = 1").drop("_is_row", "_slice")


def _build_aggregate_exprs(agg_funcs: Mapping[str, str]) -> dict[str, str]:
    return {name: f"{func}({quoted(name)})" for name, func in agg_funcs.items()}
