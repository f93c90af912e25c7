"""Tests that streaming jobs process input exactly once across restarts and late-arriving data."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.errors import OutputError
from tallyhouse.settings import session_settings
from tallyhouse.sinks.tables import AppendTable
from tallyhouse.sources.archive import restore_lines
from tallyhouse.streaming.history import HistoryTable
from tallyhouse.streaming.records import (
    CurrentProductsStream,
    DistinctOrderRowsStream,
    ReturnMatchStream,
)
from tallyhouse.streaming.replay import replay, split_by_arrival
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.streaming.sales import ProductSalesStream, WeeklySalesStream
from tallyhouse.streaming.words import DailyWordCountStream, WordCountStream
from tests.building import make_lines_df, make_order_line, table, write_lines
from tests.comparing import collect_sorted_rows

SALE_TIME = datetime(2024, 1, 31, 12)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "output")


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a runner that fails a job between the sink write and the checkpoint commit, then restarts it."""
    original_start_sink = StreamJob._start_sink

    def start_failing_sink(job, stream_df, name, sink, **options):
        def write_then_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        return original_start_sink(job, stream_df, name, write_then_fail, **options)

    def run_with_restart(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(StreamJob, "_start_sink", start_failing_sink)
            job.run()
        job.run()

    return run_with_restart


def append_to_landing(job, table_name, *rows):
    table(job.spark, table_name, rows).coalesce(1).write.mode("append").parquet(
        job.landing
    )


def order_row(line_id, quantity, sold=SALE_TIME, delay=timedelta(0), **overrides):
    return {
        "sales_order_id": 1,
        "sales_order_detail_id": line_id,
        "product_id": 5,
        "order_qty": quantity,
        "line_total": Decimal(quantity),
        "modified_date": sold,
        "received_at": (sold or SALE_TIME) + delay,
        **overrides,
    }


def test_word_counts(spark, tmp_path, folders, run_with_a_stop):
    job = WordCountStream(spark, *folders, max_files_per_batch=1, state_partitions=3)
    write_lines(tmp_path / "landing" / "1.txt", ["a b a"])
    run_with_a_stop(job)
    assert collect_sorted_rows(job.result()) == [("a", 2), ("b", 1)]
    write_lines(tmp_path / "landing" / "2.txt", [""])
    write_lines(tmp_path / "landing" / "3.txt", ["a c"])
    job.run()
    assert collect_sorted_rows(job.result()) == [("a", 3), ("b", 1), ("c", 1)]
    assert (
        len(list((tmp_path / "output").glob("checkpoints/counts/state/0/[0-9]"))) == 3
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_processes_new_file_with_old_modification_time(spark, tmp_path, folders):
    job = WordCountStream(spark, *folders)
    write_lines(tmp_path / "landing" / "new.txt", ["a"])
    job.run()
    os.utime(
        write_lines(tmp_path / "landing" / "old.txt", ["a"]),
        (SALE_TIME.timestamp(), SALE_TIME.timestamp()),
    )
    job.run()
    assert collect_sorted_rows(job.result()) == [("a", 2)]


@pytest.mark.parametrize(
    ("job_type", "landed"),
    [
        (WordCountStream, None),
        (ProductSalesStream, None),
        (DailyWordCountStream, "text_files"),
        (CurrentProductsStream, "products"),
        (WeeklySalesStream, "order_details"),
        (DistinctOrderRowsStream, "order_details"),
        (ReturnMatchStream, "order_details"),
    ],
)
def test_fails_when_checkpoint_is_lost_after_first_batch(
    spark, tmp_path, folders, job_type, landed
):
    job_kwargs = (
        {"products": table(spark, "products", [])}
        if "products" in job_type.__dataclass_fields__
        else {}
    )
    job = job_type(spark, *folders, **job_kwargs)
    if landed is None:
        write_lines(tmp_path / "landing" / "1.tsv", [make_order_line(1, 1, 1)])
    else:
        append_to_landing(job, landed, order_row(1, 1, modified_at=SALE_TIME, body="a"))
    job.run()
    original_rows = collect_sorted_rows(job.result())
    (tmp_path / "output" / "checkpoints").rename(tmp_path / "lost")
    with pytest.raises(OutputError, match="not built with the checkpoint"):
        job.run()
    assert collect_sorted_rows(job.result()) == original_rows


def test_rejects_checkpoint_from_another_job_and_leaves_no_active_queries(
    spark, tmp_path
):
    write_lines(tmp_path / "landing" / "1.tsv", [make_order_line(1, 1, 1)])
    products_df = table(spark, "products", [])
    jobs = [
        ProductSalesStream(
            spark, f"{tmp_path}/landing", f"{tmp_path}/{name}", products=products_df
        )
        for name in "ab"
    ]
    for job in jobs:
        job.run()
    (tmp_path / "a" / "checkpoints" / "quarantine").rename(tmp_path / "lost")
    (tmp_path / "b" / "checkpoints" / "quarantine").rename(
        tmp_path / "a" / "checkpoints" / "quarantine"
    )
    with pytest.raises(OutputError, match="quarantine was not built with"):
        jobs[0].run()
    assert not spark.streams.active


def test_history_lookup_scans_bounded_number_of_directories(spark, tmp_path):
    log_table = AppendTable(
        spark, str(tmp_path / "log"), "id bigint, at timestamp_ntz", dated_by="at"
    )
    history = HistoryTable(log_table, "id", max_folders=3)
    timestamps = [SALE_TIME, datetime(2020, 5, 1), None]
    for batch_id in range(8):
        prior_df = history.before(batch_id, ["2024-01-01", None], spark.range(10**6))
        assert len({path.rpartition("/")[0] for path in prior_df.inputFiles()}) <= 4
        assert collect_sorted_rows(prior_df) == [
            (key, ts) for key in range(batch_id) for ts in (None, SALE_TIME)
        ]
        for _attempt in range(2 if batch_id == 4 else 1):
            history.append(
                table(
                    spark, history.table.schema, [(batch_id, ts) for ts in timestamps]
                ),
                batch_id,
            )
    assert history.table.read().count() == 8 * len(timestamps)


def test_replay_preserves_lines_and_file_names(spark, folders):
    lines = [
        make_order_line(1, 2, 5, carrier_tracking_number="a\rb"),
        make_order_line(1, 1, 1),
        "bad\nline",
        "header",
    ]
    job = ProductSalesStream(spark, *folders, products=table(spark, "products", []))
    report_df = replay(
        job,
        make_lines_df(spark, **{"week 1.tsv": lines}),
        "hash(file_name)",
        deliver=restore_lines,
    )
    assert collect_sorted_rows(report_df) == [(1, None, None, 3, 6.0)]
    rejected_df = job.quarantine.read().select("file_name", "line_no", "raw_line")
    assert collect_sorted_rows(rejected_df) == [
        ("week 1.tsv", 3, "bad\nline"),
        ("week 1.tsv", 4, "header"),
    ]


def test_job_with_trigger_interval_stays_active(spark, tmp_path, folders):
    job = WordCountStream(spark, *folders, interval="100 milliseconds")
    (tmp_path / "landing").mkdir()
    (query,) = job.start()
    try:
        write_lines(tmp_path / "new.txt", ["a"])
        (tmp_path / "new.txt").rename(tmp_path / "landing" / "new.txt")
        query.processAllAvailable()
        assert query.isActive
        assert collect_sorted_rows(job.result()) == [("a", 1)]
    finally:
        query.stop()


def test_late_file_updates_counts_for_its_event_date(spark, folders, run_with_a_stop):
    job = DailyWordCountStream(spark, *folders)
    append_to_landing(
        job,
        "text_files",
        {"modified_at": SALE_TIME, "body": "A a"},
        {"modified_at": datetime(2025, 6, 1), "body": "a"},
    )
    job.run()
    append_to_landing(
        job,
        "text_files",
        {"modified_at": SALE_TIME, "body": "a"},
        {"modified_at": SALE_TIME},
    )
    run_with_a_stop(job)
    assert collect_sorted_rows(job.result()) == [
        (SALE_TIME.date(), "a", 3, 2),
        (date(2025, 6, 1), "a", 1, 1),
    ]


def test_product_is_excluded_from_report_while_net_quantity_is_negative(
    spark, tmp_path, folders, run_with_a_stop
):
    job = ProductSalesStream(
        spark,
        *folders,
        products=table(spark, "products", [(1, "Bolt", "B-1"), (1, "Axle")]),
    )
    write_lines(
        tmp_path / "landing" / "1.tsv",
        [make_order_line(1, 2, 20), make_order_line(9, 1, 1)],
    )
    job.run()
    write_lines(tmp_path / "landing" / "2.tsv", [make_order_line(1, -3, -29), "header"])
    run_with_a_stop(job)
    assert collect_sorted_rows(job.result()) == [(9, None, None, 1, 1.0)]
    write_lines(tmp_path / "landing" / "3.tsv", [make_order_line(1, 5, 50)])
    job.run()
    assert collect_sorted_rows(job.result()) == [
        (1, "Axle", None, 4, 41.0),
        (9, None, None, 1, 1.0),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [
        ("order_feed", "2.tsv", 2, "short", None, "header")
    ]


def test_routes_only_lines_over_30_days_late_to_late_table(
    spark, folders, run_with_a_stop
):
    products_df = table(spark, "products", [{"product_id": 5, "subcategory_id": 3}])
    job = WeeklySalesStream(spark, *folders, products=products_df)
    append_to_landing(job, "order_details", order_row(1, 1))
    job.run()
    at_threshold = timedelta(days=30)
    over_threshold = timedelta(days=30, microseconds=1)
    append_to_landing(
        job,
        "order_details",
        order_row(2, 2, delay=at_threshold),
        order_row(3, 4, delay=over_threshold),
    )
    run_with_a_stop(job)
    assert collect_sorted_rows(job.result()) == [
        (date(2024, 1, day), 3, 2, 3, 3.0) for day in range(25, 32)
    ]
    assert collect_sorted_rows(
        job.late_lines.read().select("sales_order_detail_id")
    ) == [(3,)]


def test_drops_duplicates_and_keeps_corrections(spark, folders, run_with_a_stop):
    job = DistinctOrderRowsStream(spark, *folders)
    append_to_landing(
        job,
        "order_details",
        order_row(1, 1),
        order_row(1, 1),
        order_row(2, 1, sold=None),
    )
    job.run()
    long_delay = timedelta(days=900)
    append_to_landing(
        job,
        "order_details",
        order_row(1, 1, delay=long_delay),
        order_row(1, 2),
        order_row(2, 1, None, long_delay),
    )
    run_with_a_stop(job)
    assert collect_sorted_rows(
        job.result().select("sales_order_detail_id", "order_qty")
    ) == [(1, 1), (1, 2), (2, 1)]


def test_deduplicates_small_batch_against_large_history(spark, folders):
    job = DistinctOrderRowsStream(spark, *folders)
    append_to_landing(
        job, "order_details", *(order_row(line_id, 1) for line_id in range(20_000))
    )
    job.run()
    append_to_landing(job, "order_details", order_row(7, 1), order_row(7, 2))
    job.run()
    assert collect_sorted_rows(job.result().groupBy("order_qty").count()) == [
        (1, 20_000),
        (2, 1),
    ]


def test_stale_version_does_not_overwrite_newer_version(
    spark, folders, run_with_a_stop
):
    job = CurrentProductsStream(spark, *folders)
    append_to_landing(job, "products", {"product_id": 1, "modified_date": SALE_TIME})
    run_with_a_stop(job)
    append_to_landing(
        job,
        "products",
        {
            "product_id": 1,
            "product_name": "old",
            "modified_date": SALE_TIME - timedelta(days=1),
        },
    )
    job.run()
    assert collect_sorted_rows(job.result()) == [
        (1, None, None, None, None, SALE_TIME, 2)
    ]


def test_matches_returns_within_45_days_regardless_of_arrival_order(
    spark, folders, run_with_a_stop
):
    job = ReturnMatchStream(spark, *folders)
    window_end = SALE_TIME + timedelta(days=45)
    epsilon = timedelta(microseconds=1)
    returns = [
        order_row(10, -1, window_end),
        order_row(11, -1, window_end + epsilon),
        order_row(12, -1, SALE_TIME - epsilon),
    ]
    append_to_landing(
        job, "order_details", *returns, order_row(13, -1, sales_order_id=2)
    )
    job.run()
    append_to_landing(job, "order_details", order_row(1, 3))
    run_with_a_stop(job)
    append_to_landing(
        job, "order_details", *returns, order_row(1, 4), order_row(14, -2)
    )
    job.run()
    assert collect_sorted_rows(job.result()) == [
        (1, 10, 5, SALE_TIME, window_end, 1),
        (1, 14, 5, SALE_TIME, SALE_TIME, 2),
    ]


def test_split_by_arrival_emits_each_row_once_in_order(spark):
    history_df = spark.range(90).selectExpr("id", "id div 4 AS arrival")
    batches = [
        collect_sorted_rows(batch_df)
        for batch_df in split_by_arrival(history_df, "arrival", 3)
    ]
    assert len(batches) == 3
    assert sum(batches, []) == collect_sorted_rows(history_df)
