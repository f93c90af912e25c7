"""Tests that results relying on row IDs, partitions or counters stay correct when tasks are retried."""

import pytest
from pyspark import TaskContext

from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.ordering import sort_and_number
from tallyhouse.scratch import materialize_with_metrics
from tallyhouse.settings import session_settings
from tallyhouse.sources.feeds import parse_and_summarize_feed
from tallyhouse.sources.layouts import ORDER_FEED
from tallyhouse.sources.lines import read_lines
from tests.building import make_order_line, write_lines
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("large_scale")


def fail_first_task_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_metrics_count_each_row_once(spark):
    materialized_df, metrics = materialize_with_metrics(
        fail_first_task_attempt(spark.range(100, numPartitions=2)), "ids", n="count(*)"
    )
    assert (materialized_df.count(), metrics["n"]) == (100, 100)


def test_global_row_numbers_have_no_gaps(spark):
    numbered_df = sort_and_number(
        fail_first_task_attempt(spark.range(300, 0, -1, numPartitions=3)),
        ["id"],
        "place",
    )
    assert collect_sorted_rows(numbered_df) == [
        (row_number, row_number) for row_number in range(1, 301)
    ]


def test_salted_join_preserves_all_rows(spark):
    facts_df = spark.range(300, numPartitions=3).selectExpr("least(id, 9) AS key", "id")
    assert collect_sorted_rows(
        balanced_join(
            fail_first_task_attempt(facts_df),
            spark.range(10).toDF("key"),
            ["key"],
            "inner",
        )
    ) == collect_sorted_rows(facts_df)


def test_rejected_lines_preserve_line_numbers(spark, tmp_path):
    feed_path = write_lines(
        tmp_path / "week.tsv",
        [make_order_line(1, 1, 1) if n % 50 else "bad" for n in range(1, 151)],
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "800"}):
        parsed_feed = parse_and_summarize_feed(
            fail_first_task_attempt(read_lines(spark, feed_path)),
            ORDER_FEED,
            ["product_id"],
            n="count(*)",
        )
    assert collect_sorted_rows(parsed_feed.rows) == [(1, 147)]
    assert collect_sorted_rows(parsed_feed.rejects.select("line_no")) == [
        (50,),
        (100,),
        (150,),
    ]
