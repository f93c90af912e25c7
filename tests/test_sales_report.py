"""End-to-end tests for the sales report, from input files to output files. The corrupt input is synthetic."""

from pathlib import Path
from typing import NamedTuple

import pytest

from tallyhouse.errors import BadLineError, LookupMissError, OutputError
from tallyhouse.jobs.sales_report import (
    run_report_from_tables,
    run_sales_report,
    run_subcategory_report,
)
from tallyhouse.sources.bad_lines import quarantine_to
from tests.building import (
    make_order_line,
    read_output_lines,
    make_product_line,
    write_lines,
)
from tests.comparing import collect_sorted_rows

ORDERS = [
    *(
        make_order_line(1, 2, "20.0"),
        make_order_line(1, 3, "30.5"),
        make_order_line(1, -1, "-10.0"),
    ),
    make_order_line(2, 1, "12345678.5"),
    *(make_order_line(4, 2, "8.0"), make_order_line(4, -2, "-8.0")),
    make_order_line(5, 1, "4.25"),
    make_order_line(9, 7, "70.0"),
]
PRODUCTS = [
    make_product_line(1, "Bolt", "B-1", subcategory_id=1),
    make_product_line(2, "Nut", "N-2"),
    make_product_line(3, "Cap", "C-3", subcategory_id=2),
    make_product_line(4, "Fork", "F-4", subcategory_id=1),
    *[make_product_line(5, "Lock", "L-5", subcategory_id=3)] * 2,
]
SUBCATEGORIES = [
    "1\t1\tReplaced",
    "0\t1\tUnused",
    "1\t1\tParts",
    "2\t1\tWear",
    "3\t2\tSafety",
]

REPORT = [
    "1, Bolt, B-1, 4, 40.5",
    "2, Nut, N-2, 1, 1.23456785E7",
    "5, Lock, L-5, 5, Lock, L-5, 1, 4.25",
    "7, 70.0",
]
REPORT_WITH_SUBCATEGORIES = [
    "1, Bolt, B-1, Parts, 4, 40.5",
    "2, Nut, N-2, , 1, 1.23456785E7",
    "5, Lock, L-5, Safety, 5, Lock, L-5, Safety, 1, 4.25",
    "7, 70.0",
]


class Feeds(NamedTuple):
    orders: str
    products: str
    subcategories: str


def write_feeds(
    base_dir: Path, orders=ORDERS, products=PRODUCTS, subcategories=SUBCATEGORIES
) -> Feeds:
    return Feeds(
        write_lines(base_dir / "in" / "orders.tsv", orders),
        write_lines(base_dir / "in" / "products.tsv", products),
        write_lines(base_dir / "in" / "subcategories.tsv", subcategories, end="\r\n"),
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "report")


def test_report_overwrites_output_of_completed_or_interrupted_run(
    spark, tmp_path, output
):
    write_lines(tmp_path / "report" / "part-99999", ["old"])
    write_lines(
        tmp_path / "report" / "_temporary" / "0" / "task_1" / "part-00007",
        ["half written"],
    )
    feeds = write_feeds(tmp_path)
    report_df = run_sales_report(spark, feeds.orders, feeds.products, output)
    assert (
        read_output_lines(output)
        == [line for *_, line in collect_sorted_rows(report_df)]
        == REPORT
    )
    assert not (tmp_path / "report" / "_temporary").exists()


def test_report_with_subcategories(spark, either_scale, tmp_path, output):
    run_subcategory_report(spark, *write_feeds(tmp_path), output)
    assert read_output_lines(output) == REPORT_WITH_SUBCATEGORIES


def test_report_is_sorted_by_id_across_files_and_sums_do_not_overflow(
    spark, large_scale, tmp_path, output
):
    product_ids = range(-20, 150)
    orders = [
        make_order_line(product_id, 2**31 - 1, "0.1")
        for product_id in reversed(product_ids)
    ] * 3
    feeds = write_feeds(
        tmp_path,
        orders,
        [
            make_product_line(f"{product_id:+05}", '"q"', " n")
            for product_id in product_ids
        ],
    )
    run_sales_report(spark, feeds.orders, feeds.products, output)
    assert len(list(Path(output).glob("part-*"))) > 1
    assert read_output_lines(output) == [
        f'{product_id}, "q",  n, 6442450941, 0.3' for product_id in product_ids
    ]


def test_bad_line_fails_run_and_preserves_existing_report(spark, tmp_path, output):
    write_lines(tmp_path / "report" / "part-0", ["old"])
    feeds = write_feeds(tmp_path, products=[*PRODUCTS, "6\tShort"])
    with pytest.raises(
        BadLineError, match="line 7 of product_feed file 'products.tsv': short"
    ):
        run_sales_report(spark, feeds.orders, feeds.products, output)
    assert read_output_lines(output) == ["old"]


def test_bad_lines_from_all_feeds_can_be_quarantined(spark, tmp_path, output):
    feeds = write_feeds(
        tmp_path,
        [make_order_line(1, 5, "12,50"), *ORDERS],
        [*PRODUCTS, ""],
        [*SUBCATEGORIES, "1\t1"],
    )
    run_subcategory_report(spark, *feeds, output, quarantine_to(str(tmp_path / "bad")))
    assert read_output_lines(output) == REPORT_WITH_SUBCATEGORIES
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "bad")).select(
            "file_name", "line_no", "reason"
        )
    ) == [
        ("orders.tsv", 1, "bad_number"),
        ("products.tsv", 7, "blank"),
        ("subcategories.tsv", 6, "short"),
    ]


def test_missing_subcategory_is_reported_even_for_unsold_product(
    spark, tmp_path, output, caplog
):
    unsold_products = [
        make_product_line(50, "Odd", "O-1", subcategory_id=subcategory_id)
        for subcategory_id in (99, -3, 42)
    ]
    feeds = write_feeds(tmp_path, products=PRODUCTS + unsold_products)
    with pytest.raises(LookupMissError, match="subcategory_id 42, 99$"):
        run_subcategory_report(spark, *feeds, output)
    assert not Path(output).exists()

    run_subcategory_report(spark, *feeds, output, on_missing="warn")
    assert "subcategory_id 42, 99" in caplog.text
    assert read_output_lines(output) == REPORT_WITH_SUBCATEGORIES


def test_all_missing_subcategory_ids_are_saved_on_failure_and_on_warning(
    spark, tmp_path, output, caplog
):
    missing_ids = range(1000, 1250)
    feeds = write_feeds(
        tmp_path,
        products=[
            make_product_line(n, "Odd", "O-1", subcategory_id=n) for n in missing_ids
        ],
    )
    with pytest.raises(LookupMissError) as exc_info:
        run_subcategory_report(spark, *feeds, output)
    run_subcategory_report(spark, *feeds, output, on_missing="warn")
    for message in (str(exc_info.value), caplog.messages[-1]):
        path = message.split()[-1]
        assert path.startswith(f"{output}-unlisted/")
        assert collect_sorted_rows(spark.read.parquet(path)) == [
            (key,) for key in missing_ids
        ]


@pytest.mark.parametrize("target", ["in/orders.tsv", "in", ".", "in/../in/", "link"])
def test_rejects_output_path_overlapping_input(spark, tmp_path, target):
    feeds = write_feeds(tmp_path)
    (tmp_path / "link").symlink_to(tmp_path / "in")
    with pytest.raises(OutputError, match="overlaps"):
        run_sales_report(spark, feeds.orders, feeds.products, f"{tmp_path}/{target}")
    assert all(Path(feed_path).exists() for feed_path in feeds)


def test_rejects_data_dir_as_output(spark, awkward_dir):
    with pytest.raises(OutputError, match="overlaps"):
        run_report_from_tables(spark, awkward_dir, awkward_dir)


@pytest.mark.parametrize(
    "name", ["notes.txt", "part-00000.snappy.parquet", "month=2024-01-01"]
)
def test_output_dir_with_unrelated_files_is_not_overwritten(
    spark, tmp_path, output, name
):
    unrelated_file = write_lines(tmp_path / "report" / name, ["keep me"])
    feeds = write_feeds(tmp_path)
    with pytest.raises(OutputError, match=name):
        run_sales_report(spark, feeds.orders, feeds.products, output)
    assert Path(unrelated_file).exists()
