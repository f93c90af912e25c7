"""Tests for CLI argument parsing, exit codes and job dispatch. The corrupt input is synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.cli import execute, parse_arguments
from tallyhouse.jobs.merges import totals_table
from tallyhouse.queries.text_sql import WORD_COUNT
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.sales import ProductSalesStream
from tests.building import (
    make_order_line,
    read_output_lines,
    make_product_line,
    write_lines,
)
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture
def run(spark):
    return lambda *args: execute(spark, parse_arguments([str(arg) for arg in args]))


@pytest.fixture
def orders(tmp_path):
    return write_lines(
        tmp_path / "orders" / "week.tsv", [make_order_line(1000, 2, "3.5"), "header"]
    )


def test_word_count_runs_in_subprocess(tmp_path):
    input_path = write_lines(tmp_path / "in.txt", ["A a, b"])
    skip_path = write_lines(tmp_path / "skip.txt", [","])
    args = [
        "word-count",
        input_path,
        tmp_path / "out",
        "--ignore-case",
        "--skip",
        skip_path,
    ]
    result = subprocess.run(
        [sys.executable, "-m", "tallyhouse", *args],
        cwd=Path(tallyhouse.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert (result.returncode, result.stdout) == (0, "input words: 3\n")
    assert read_output_lines(tmp_path / "out") == ["a\t2", "b\t1"]


@pytest.mark.parametrize(
    "line",
    [
        "",
        "word-count in",
        "word-count in out more",
        "word-count in out --max-files 0",
        "sales-report a b c --quarantine q --skip-bad-lines",
        "stream product-sales in out",
        "query no_such_query data",
    ],
)
def test_invalid_arguments_print_usage(line, capsys):
    with pytest.raises(SystemExit) as exc_info:
        parse_arguments(line.split())
    assert exc_info.value.code == 2
    assert "usage: tallyhouse" in capsys.readouterr().err


def test_missing_input_exits_with_error(run, tmp_path, caplog):
    assert run("word-count", tmp_path / "nowhere", tmp_path / "out") == 1
    assert "nowhere" in caplog.text


def test_sales_report(run, tmp_path, orders, caplog):
    products_path = write_lines(
        tmp_path / "products.tsv",
        [make_product_line(1000, "Bolt", "B-1", subcategory_id=4)],
    )
    args = ("sales-report", orders, products_path, tmp_path / "out")
    assert run(*args) == 1
    assert "line 2 of order_feed" in caplog.text
    assert run(*args, "--quarantine", tmp_path / "bad") == 0
    assert read_output_lines(tmp_path / "out") == ["1000, Bolt, B-1, 2, 3.5"]
    assert (
        run(
            *args,
            "--skip-bad-lines",
            "--subcategories",
            write_lines(tmp_path / "s.tsv", ["4\t\tParts"]),
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == ["1000, Bolt, B-1, Parts, 2, 3.5"]


@pytest.mark.parametrize(
    "line",
    [
        "sales-report {0}/orders {0}/orders {0}/out --quarantine {0}/orders/bad",
        "sales-report {0}/orders {0}/orders {0}/out --quarantine {0}/out",
        "load orders {0}/orders {0}/orders/table",
        "merge totals {0}/orders {0}/orders/table",
        "stream word-count {0}/orders {0}/orders/counts",
    ],
)
def test_overlapping_paths_are_rejected_before_writing(
    run, tmp_path, orders, caplog, line
):
    assert run(*(arg.format(tmp_path) for arg in line.split())) == 1
    assert "overlaps" in caplog.text
    assert [path.name for path in tmp_path.rglob("*")] == ["orders", "week.tsv"]


def test_max_files_limits_output_to_one_file(run, large_scale, tmp_path):
    orders_path = write_lines(
        tmp_path / "orders.tsv",
        [make_order_line(product_id, 1, 1) for product_id in range(50)],
    )
    products_path = write_lines(tmp_path / "products.tsv", [])
    assert (
        run(
            "sales-report",
            orders_path,
            products_path,
            tmp_path / "report",
            "--max-files",
            1,
        )
        == 0
    )
    assert run("word-count", orders_path, tmp_path / "counts", "--max-files", 1) == 0
    for output_dir in (tmp_path / "report", tmp_path / "counts"):
        assert (
            len(list(output_dir.glob("part-*"))),
            len(read_output_lines(output_dir)),
        ) == (1, 50)


def test_load(spark, run, tmp_path, orders):
    assert run("load", "orders", orders, tmp_path / "table", "--skip-bad-lines") == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "table")).select("product_id")
    ) == [(1000,)]


def test_open_and_merge(spark, run, tmp_path, orders, awkward_dir):
    assert (
        run(
            "open",
            "totals",
            table_path(awkward_dir, "order_details"),
            tmp_path / "table",
        )
        == 0
    )
    assert run("merge", "totals", orders, tmp_path / "table", "--skip-bad-lines") == 0
    added_quantities = dict(
        collect_sorted_rows(
            totals_table(spark, str(tmp_path / "table"))
            .read()
            .select("product_id", "added_qty")
        )
    )
    assert added_quantities.pop(1000) == 2
    assert set(added_quantities.values()) == {0}


def test_exported_monthly_counts_sum_to_total_word_count(run, tmp_path, awkward_dir):
    texts_path = table_path(awkward_dir, "text_files")
    assert run("merge-counts", tmp_path / "store", tmp_path / "out") == 1
    assert run("export", "monthly-counts", texts_path, awkward_dir) == 1
    assert run("export", "monthly-counts", texts_path, tmp_path / "store") == 0
    assert run("merge-counts", tmp_path / "store", tmp_path / "out") == 0
    assert read_output_lines(tmp_path / "out") == [
        f"{word}\t{n}" for word, n in sorted(run_sql(awkward_dir, WORD_COUNT))
    ]


def test_stream(spark, run, tmp_path, orders, awkward_dir):
    stream_dirs = (str(tmp_path / "orders"), str(tmp_path / "out"))
    products_path = table_path(awkward_dir, "products")
    assert (
        run("stream", "product-sales", *stream_dirs, "--products", products_path) == 0
    )
    job = ProductSalesStream(
        spark, *stream_dirs, products=spark.read.parquet(products_path)
    )
    assert collect_sorted_rows(job.result()) == [(1000, None, None, 2, 3.5)]


def test_query(spark, run, tmp_path, awkward_dir, capsys):
    assert run("query", "late_arrivals", awkward_dir) == 0
    assert "max_delay_days" in capsys.readouterr().out
    assert run("query", "late_arrivals", awkward_dir, "--output", tmp_path / "out") == 0
    assert "max_delay_days" in spark.read.parquet(str(tmp_path / "out")).columns
