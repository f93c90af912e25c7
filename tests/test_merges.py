"""Tests for upsert tables and the incremental merge jobs that update them."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.errors import BadLineError, OutputError
from tallyhouse.jobs import merges
from tallyhouse.sinks.upserts import UpsertTable
from tallyhouse.sources.lines import read_lines
from tests.building import (
    make_lines_df,
    make_order_line,
    make_product_line,
    table,
    write_lines,
)
from tests.comparing import collect_sorted_rows

NEW_YEAR = datetime(2025, 1, 1)


def timestamp_for_day(day: int) -> str:
    return f"2025-01-{day:02} 00:00:00.000"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def history(spark):
    base_row = {
        "sales_order_id": 1,
        "product_id": 5,
        "order_qty": 3,
        "line_total": Decimal(6),
        "modified_date": NEW_YEAR,
    }
    return table(
        spark,
        "order_details",
        [base_row | {"sales_order_detail_id": line_id} for line_id in (1, 2)],
    )


def test_upsert_inserts_updates_and_deletes_across_snapshots(spark, path):
    upsert_table = UpsertTable(
        spark, path, "id int, value string", ("id",), snapshot_every=3
    )
    assert collect_sorted_rows(upsert_table.read()) == []
    expected, versions = {}, []
    for changes in [
        {1: "a", 2: "b", 9: None},
        {2: "c", 3: "d"},
        {1: None},
        {1: "e", 3: None},
        {2: None},
    ]:
        rows = [(key, value, value is None) for key, value in changes.items()]
        upsert_table.upsert(
            table(spark, "id int, value string, is_removed boolean", rows)
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        versions.append((upsert_table.read(), expected))
    for version_df, expected_at_version in versions:
        assert dict(collect_sorted_rows(version_df)) == expected_at_version
    with pytest.raises(ValueError, match="already past"):
        upsert_table.upsert(upsert_table.read(), version=4)


def test_add_applies_small_increment_batch_to_large_table(spark, path):
    upsert_table = UpsertTable(spark, path, "id bigint, n bigint", ("id",))
    upsert_table.add(spark.range(20_000).selectExpr("id", "1L AS n"))
    upsert_table.add(table(spark, upsert_table.schema, [(7, 2), (-1, 5)]))
    assert collect_sorted_rows(upsert_table.read().groupBy("n").count()) == [
        (1, 19_999),
        (3, 1),
        (5, 1),
    ]


def test_uncommitted_upsert_is_ignored(spark, path):
    upsert_table = UpsertTable(spark, path, "id int, value string", ("id",))
    upsert_table.upsert(table(spark, upsert_table.schema, [(1, "kept")]))
    uncommitted_writer = table(
        spark, upsert_table.schema, [(1, "lost"), (2, "lost")]
    ).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{path}/changes/version=1")
    assert collect_sorted_rows(upsert_table.read()) == [(1, "kept")]
    upsert_table.upsert(table(spark, upsert_table.schema, [(3, "new")]))
    assert collect_sorted_rows(upsert_table.read()) == [(1, "kept"), (3, "new")]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 0)])
def test_order_feed_merge_is_idempotent_and_independent_of_batch_order(
    spark, history, path, order
):
    def make_line(line_id, quantity, modified_date):
        return make_order_line(
            5,
            quantity,
            1,
            sales_order_id=1,
            sales_order_detail_id=line_id,
            modified_date=modified_date,
        )

    batches = [
        [make_line(1, 1, timestamp_for_day(1)), make_line(3, 7, timestamp_for_day(9))],
        [make_line(2, 9, "no date"), make_line(3, 8, timestamp_for_day(2))],
    ]
    merges.open_order_lines(history, path)
    for batch_index in order:
        merged_df = merges.merge_order_feed(
            make_lines_df(spark, week=batches[batch_index]), path
        )
    current_df = merged_df.select("sales_order_detail_id", "order_qty", "origin")
    assert collect_sorted_rows(current_df) == [
        (1, 1, "feed"),
        (2, 3, "table"),
        (3, 7, "feed"),
    ]


def test_merge_rejects_order_line_without_id(spark, path):
    with pytest.raises(BadLineError, match="field 1"):
        merges.merge_order_feed(
            make_lines_df(spark, week=[make_order_line(5, 1, 1, sales_order_id=1)]),
            path,
        )


def test_initializing_existing_table_raises(history, path):
    merges.open_totals(history, path)
    with pytest.raises(OutputError, match="already holds"):
        merges.open_totals(history, path)


def test_catalog_merge_reports_outcome_per_product(spark, tmp_path, path):
    initial_rows = [
        {"product_id": product_id, "product_name": "old", "modified_date": NEW_YEAR}
        for product_id in (1, 2, 3)
    ]
    merges.open_catalog(table(spark, "products", initial_rows), path)
    lines = [
        make_product_line(1, "new", "", modified_date=timestamp_for_day(2)),
        make_product_line(2, "tie", "", modified_date=timestamp_for_day(1)),
    ]
    export_path = write_lines(
        tmp_path / "export.tsv", [*lines, make_product_line(4, "", "")]
    )

    def run_merge():
        merged_df = merges.merge_product_feed(read_lines(spark, export_path), path)
        return collect_sorted_rows(
            merged_df.select("product_id", "product_name", "outcome")
        )

    first_result = run_merge()
    assert first_result == [
        (1, "new", "updated"),
        (2, "old", "kept"),
        (3, "old", "kept"),
        (4, None, "inserted"),
    ]
    assert run_merge() == [
        (product_id, name, "kept") for product_id, name, _ in first_result
    ]


def test_files_are_ingested_exactly_once_after_interrupted_run(
    spark, history, tmp_path, path, monkeypatch
):
    def ingest_files():
        return collect_sorted_rows(
            merges.add_order_files(read_lines(spark, str(tmp_path / "in")), path)
        )

    def raise_interrupted(*args):
        raise InterruptedError

    merges.open_totals(history, path)
    write_lines(tmp_path / "in" / "week1.tsv", [make_order_line(5, -6, "-11.5")])
    assert ingest_files() == ingest_files() == [(5, 0, 0.5, -6, False)]

    write_lines(
        tmp_path / "in" / "week2.tsv",
        [make_order_line(5, 1, 2), make_order_line(8, 2, 3)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", raise_interrupted)
        ingest_files()
    assert ingest_files() == [(5, 1, 2.5, -5, True), (8, 2, 3.0, 2, True)]


def test_rejects_file_modified_after_ingestion(spark, path):
    initial_totals = collect_sorted_rows(
        merges.add_order_files(
            make_lines_df(spark, week1=[make_order_line(5, 1, 2)]), path
        )
    )
    with pytest.raises(OutputError, match="week1"):
        merges.add_order_files(
            make_lines_df(spark, week1=[make_order_line(5, 9, 2)]), path
        )
    assert (
        collect_sorted_rows(
            merges.add_order_files(
                make_lines_df(spark, week1=[make_order_line(5, 1, 2)]), path
            )
        )
        == initial_totals
    )


def test_same_named_files_in_different_folders_are_each_ingested_once(spark, tmp_path):
    def ingest_files():
        totals_df = merges.add_order_files(
            read_lines(spark, str(tmp_path / "in")), str(tmp_path / "totals")
        )
        return collect_sorted_rows(totals_df.select("product_id", "total_qty"))

    write_lines(tmp_path / "in" / "jan" / "orders.tsv", [make_order_line(1, 1, 1)])
    assert ingest_files() == [(1, 1)]
    write_lines(tmp_path / "in" / "feb" / "orders.tsv", [make_order_line(1, 2, 2)])
    assert ingest_files() == ingest_files() == [(1, 3)]
