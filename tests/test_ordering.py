"""Tests for running totals, ranks and sorted exports, checked against plain Python reference results."""

from datetime import datetime
from decimal import Decimal
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.jobs.exports import export_monthly_sales, export_sorted_lines
from tallyhouse.operators.ordering import (
    join_max_as_of,
    rank_with_cumulative_share,
    compute_running_totals,
)
from tallyhouse.plans.search import build_inverted_index
from tallyhouse.settings import session_settings
from tallyhouse.sources.tables import read_table
from tests.building import table
from tests.comparing import normalize_rows, collect_sorted_rows


def test_running_totals_with_skewed_null_and_regular_keys(spark, either_scale):
    rng = Random(4)
    group_sizes = {"hot": 90, None: 70, "a": 5, "b": 1}
    values = {
        key: [rng.randrange(-9, 10) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        (key, time, value, value)
        for key in values
        for time, value in enumerate(values[key])
    ]
    expected = [
        (key, time, *running_values)
        for key in values
        for time, running_values in enumerate(
            zip(accumulate(values[key]), accumulate(values[key], max))
        )
    ]
    unordered_df = table(
        spark, "key string, time int, total int, peak int", rng.sample(rows, len(rows))
    )
    assert collect_sorted_rows(
        compute_running_totals(unordered_df, ["key"], ["time"], ["total"], ["peak"])
    ) == normalize_rows(expected)


def test_numbering_duplicate_rows_is_spread_across_partitions(spark, large_scale):
    duplicates_df = spark.range(40_000, numPartitions=16).selectExpr(
        "'same' AS key", "id div 1000000 AS time", "1 AS place"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = compute_running_totals(
            duplicates_df, ["key"], ["time"], sums=["place"]
        )
        assert (
            max(
                n
                for _, n in numbered_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            <= 10_000
        )
        assert collect_sorted_rows(numbered_df.select("place")) == [
            (row_number,) for row_number in range(1, 40_001)
        ]


def test_rank_with_cumulative_share(spark, either_scale):
    ranked_rows = sorted(
        ((f"w{i:03}", i % 7 + 1) for i in range(200)), key=lambda row: (-row[1], row[0])
    )
    cumulative_counts = list(accumulate(n for _, n in ranked_rows))
    expected = [
        (*row, rank + 1, cumulative_counts[rank] / cumulative_counts[-1])
        for rank, row in enumerate(ranked_rows)
    ]
    counts_df = table(spark, "word string, n bigint", sorted(ranked_rows))
    assert collect_sorted_rows(
        rank_with_cumulative_share(counts_df, "n", "word", "rank", "share")
    ) == normalize_rows(expected)


def test_as_of_join_includes_history_at_or_before_event_time(spark, either_scale):
    history_df = table(
        spark,
        "key int, time int, value int",
        [(1, 10, 5), (1, 20, 8), (1, 20, 7), (2, None, 1)],
    )
    events_df = table(
        spark,
        "key int, time int",
        [(1, 9), (1, 10), (1, 19), (1, 20), (1, 20), (2, 0), (3, 50)],
    )
    expected = [
        (1, 9, None),
        (1, 10, 5),
        (1, 19, 5),
        (1, 20, 8),
        (1, 20, 8),
        (2, 0, 1),
        (3, 50, None),
    ]
    assert (
        collect_sorted_rows(
            join_max_as_of(events_df, history_df, "key", "time", "value")
        )
        == expected
    )


def test_inverted_index_splits_postings_by_block_size(spark, either_scale):
    files = [
        (file_id, "All all" + " rare" * (file_id == 4)) for file_id in range(23, 0, -1)
    ]
    index_df = build_inverted_index(
        table(spark, "file_id bigint, body string", files), block_size=10
    )
    postings = [(file_id, 2) for file_id in range(1, 24)]
    blocks = [("all", i + 1, postings[10 * i : 10 * i + 10]) for i in range(3)]
    assert collect_sorted_rows(index_df) == normalize_rows(
        [*blocks, ("rare", 1, [(4, 1)])]
    )


def test_sorted_export_is_globally_ordered_across_part_files(
    spark, large_scale, awkward_dir, tmp_path
):
    order_lines_df = read_table(spark, awkward_dir, "order_details")
    export_sorted_lines(order_lines_df, str(tmp_path / "sorted"))
    part_files = sorted((tmp_path / "sorted").glob("part-*"))
    assert len(part_files) > 1
    row_numbers = [
        row_number
        for part_file in part_files
        for row_number in pq.read_table(part_file)["seq"].to_pylist()
    ]
    assert row_numbers == list(range(1, order_lines_df.count() + 1))


def test_monthly_sales_are_partitioned_by_month_and_fully_overwritten_on_rerun(
    spark, tmp_path
):
    sale = {"product_id": 1, "order_qty": 2, "line_total": Decimal(3)}
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for months in [(1, 2), (2, 4)]:
            order_lines_df = table(
                spark,
                "order_details",
                [sale | {"modified_date": datetime(2024, m, 5)} for m in months],
            )
            export_monthly_sales(order_lines_df, str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("month*")) == [
        "month_start=2024-02-01",
        "month_start=2024-04-01",
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "month_start=2024-04-01"))
    ) == [(1, 2, 3.0, 0, 6.0)]
