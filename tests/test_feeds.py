"""Tests for reading, numbering, validating and loading TSV lines. The corrupt input is synthetic."""

from decimal import Decimal

import pytest

from tallyhouse.errors import BadLineError, OutputError
from tallyhouse.jobs.loads import load_lookup, load_orders, load_products
from tallyhouse.plans.sales_audits import compute_order_file_totals
from tallyhouse.settings import session_settings
from tallyhouse.sources.archive import restore_lines
from tallyhouse.sources.bad_lines import quarantine_to, skip_bad_lines
from tallyhouse.sources.feeds import (
    find_rejected_lines,
    parse_feed,
    parse_and_summarize_feed,
)
from tallyhouse.sources.layouts import (
    ORDER_FEED,
    PRODUCT_FEED,
    SUBCATEGORY_FEED,
    FeedLayout,
)
from tallyhouse.sources.lines import number_lines, read_lines
from tallyhouse.sources.tables import LINES_SCHEMA
from tests.building import (
    make_lines_df,
    make_order_line,
    make_product_line,
    table,
    write_lines,
)
from tests.comparing import collect_sorted_rows

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "400"}


def test_reads_mixed_line_endings(spark, tmp_path):
    path = write_lines(tmp_path / "50% a+b.txt", ["a\r\nb\rc\n\nd"], end="")
    expected = [
        ("50% a+b.txt", line_no, line)
        for line_no, line in enumerate(["a", "b", "c", "", "d"], start=1)
    ]
    assert collect_sorted_rows(number_lines(read_lines(spark, path))) == expected


def test_line_numbers_are_contiguous_across_splits_and_stable_when_split_size_changes(
    spark, tmp_path
):
    for name in ("a.tsv", "b.tsv"):
        write_lines(
            tmp_path / name,
            [make_order_line(n, 1, 1) if n % 7 else f"bad {n}" for n in range(1, 200)],
            "\r\n",
        )
    with session_settings(spark, SMALL_SPLITS_CONF):
        parsed = parse_feed(read_lines(spark, str(tmp_path)), ORDER_FEED)
        aggregated = parse_and_summarize_feed(
            read_lines(spark, str(tmp_path)), ORDER_FEED, ["order_qty"], n="count(*)"
        )

    assert collect_sorted_rows(
        parsed.rows.selectExpr("count_if(line_no = product_id)", "count(*)")
    ) == [(342, 342)]
    assert collect_sorted_rows(aggregated.rows) == [(1, 342)]
    expected_rejects = [
        ("order_feed", name, n, "short", None, f"bad {n}")
        for name in ("a.tsv", "b.tsv")
        for n in range(7, 200, 7)
    ]
    assert (
        collect_sorted_rows(parsed.rejects)
        == collect_sorted_rows(aggregated.rejects)
        == expected_rejects
    )


def test_lines_restored_in_chunks_round_trip(spark, tmp_path):
    lines_df = make_lines_df(
        spark, long=[f"line\t{n}" for n in range(25)], short=["", " x "]
    )
    restored_dir = restore_lines(lines_df, str(tmp_path / "files"), lines_per_piece=10)
    assert collect_sorted_rows(
        number_lines(read_lines(spark, restored_dir))
    ) == collect_sorted_rows(lines_df)


def test_special_file_names_and_line_number_gaps_restore_as_plain_text(spark, tmp_path):
    names = ("week 1.tsv", "a/b", "50% é*~+=.tsv")
    rows = [(name, n, f"{name}\t{n}") for name in names for n in (-1, 1, 2, 5, 5, 5, 6)]
    restored_dir = restore_lines(
        table(spark, LINES_SCHEMA, rows), str(tmp_path / "files")
    )
    assert collect_sorted_rows(number_lines(read_lines(spark, restored_dir))) == sorted(
        rows
    )
    written_lines = [
        line
        for part_file in tmp_path.rglob("part-*")
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]
    assert sorted(written_lines) == sorted(line for _, _, line in rows)


def test_lines_not_representable_as_plain_text_files_round_trip(spark, tmp_path):
    texts = ["before", "two\rlines", "/after", "\ufeffx", "a b\n+%20\t", "last"]
    rows = [("a", n, text) for n, text in enumerate(texts, 1)] + [
        ("a", 2, texts[1]),
        ("", 1, ""),
        ("n" * 300, 7, "x"),
    ]
    restored_dir = restore_lines(
        table(spark, LINES_SCHEMA, rows), str(tmp_path / "files")
    )
    assert collect_sorted_rows(number_lines(read_lines(spark, restored_dir))) == sorted(
        rows
    )


@pytest.mark.parametrize(
    ("given", "name"),
    [
        ("in box/", "jan/a b.tsv"),
        ("in box/*/*.tsv", "jan/a b.tsv"),
        ("in box/jan", "a b.tsv"),
    ],
)
def test_file_name_is_relative_to_input_root(spark, tmp_path, given, name):
    write_lines(tmp_path / "in box" / "jan" / "a b.tsv", ["x"])
    assert collect_sorted_rows(
        number_lines(read_lines(spark, f"{tmp_path}/{given}"))
    ) == [(name, 1, "x")]


def test_same_named_files_in_different_directories_are_each_loaded_once(
    spark, tmp_path
):
    for month, amount in (("jan", 1), ("feb", 2)):
        write_lines(
            tmp_path / "in" / month / "orders.tsv", [make_order_line(1, 1, amount)]
        )
    for _ in range(2):
        loaded_df = load_orders(spark, str(tmp_path / "in"), str(tmp_path / "table"))
        actual = collect_sorted_rows(
            loaded_df.select("file_name", "line_no", "line_total")
        )
        assert actual == [
            ("feb/orders.tsv", 1, Decimal(2)),
            ("jan/orders.tsv", 1, Decimal(1)),
        ]


def test_rejects_report_first_reason_and_first_invalid_field(spark):
    def collect_rejects(layout, *lines):
        return collect_sorted_rows(
            find_rejected_lines(make_lines_df(spark, f=lines), layout).select(
                "line_no", "reason", "bad_field"
            )
        )

    accepted_line = make_order_line(1, 1, 1, unit_price="junk") + "\textra"
    assert collect_rejects(
        ORDER_FEED,
        "",
        "x\ty",
        make_order_line("x", "3.0", 1),
        make_order_line(1, 1, ""),
        accepted_line,
    ) == [
        (1, "blank", None),
        (2, "short", None),
        (3, "bad_number", 3),
        (4, "bad_number", 8),
    ]
    product_lines = [
        make_product_line(1, "", ""),
        make_product_line(1, "a", "b", subcategory_id=" 2"),
    ]
    assert collect_rejects(PRODUCT_FEED, *product_lines) == [(2, "bad_number", 18)]


def test_control_totals_include_files_without_valid_lines(spark, tmp_path):
    write_lines(tmp_path / "bad.tsv", ["header", ""])
    write_lines(
        tmp_path / "good.tsv",
        [
            make_order_line(1, 2, "3.5"),
            make_order_line(1, -1, "-1"),
            make_order_line(2, 9, "x"),
        ],
    )
    totals_df = compute_order_file_totals(read_lines(spark, str(tmp_path)))
    assert collect_sorted_rows(totals_df) == [
        ("bad.tsv", 2, 2, 0, 0, 0.0),
        ("good.tsv", 3, 1, 1, 1, 2.5),
    ]


def test_layout_rejects_unknown_required_field():
    with pytest.raises(ValueError, match="price"):
        FeedLayout("tiny", {"id": "int"}, required=("price",))


def test_bad_line_fails_load_by_default(spark, tmp_path):
    feed_path = write_lines(
        tmp_path / "week1.tsv",
        [make_order_line(1, 1, 1), make_order_line(1, "NULL", 1), ""],
    )
    with pytest.raises(
        BadLineError,
        match=r"2 bad line.*line 2 of order_feed file 'week1.tsv': bad_number in field 3",
    ):
        load_orders(spark, feed_path, str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()


def test_incremental_load_appends_only_new_files(spark, either_scale, tmp_path):
    def load():
        loaded_df = load_orders(
            spark,
            str(tmp_path / "in"),
            str(tmp_path / "table"),
            quarantine_to(str(tmp_path / "bad")),
        )
        return collect_sorted_rows(
            loaded_df.select("file_name", "line_no", "line_total")
        )

    write_lines(
        tmp_path / "in" / "week1.tsv",
        [make_order_line(1, 1, 2), "header", make_order_line(1, 1, 2)],
    )
    initial_rows = load()
    assert initial_rows == [("week1.tsv", 1, Decimal(2)), ("week1.tsv", 3, Decimal(2))]
    write_lines(tmp_path / "in" / "week2.tsv", [make_order_line(1, 1, 5)])
    assert load() == [*initial_rows, ("week2.tsv", 1, Decimal(5))]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "bad")).select("line_no", "raw_line")
    ) == [(2, "header")]


def test_retry_after_uncommitted_load_creates_no_duplicates(spark, tmp_path):
    feed_path = write_lines(tmp_path / "week.tsv", [make_order_line(1, 1, 2)])
    target_path = tmp_path / "table"
    expected = collect_sorted_rows(load_orders(spark, feed_path, str(target_path)))
    # Simulate a killed load: completed task output stays in _temporary until the job commits.
    (part_file,) = target_path.rglob("part-*")
    staging_dir = part_file.parent / "_temporary" / "0" / "task_1_0001_m_000000"
    staging_dir.mkdir(parents=True)
    part_file.rename(staging_dir / part_file.name)
    assert (
        collect_sorted_rows(load_orders(spark, feed_path, str(target_path))) == expected
    )


def test_rejects_file_modified_after_load(spark, tmp_path):
    feed_path = tmp_path / "export.tsv"
    target_path = str(tmp_path / "table")
    loaded_df = load_products(
        spark, write_lines(feed_path, [make_product_line(1, "", '"q"')]), target_path
    )
    assert collect_sorted_rows(
        loaded_df.select("product_name", "product_number", "color", "subcategory_id")
    ) == [("", '"q"', None, 0)]
    with pytest.raises(OutputError, match="export.tsv"):
        load_products(
            spark,
            write_lines(feed_path, [make_product_line(2, "Nut", "N-2")]),
            target_path,
        )


def test_lookup_keeps_last_record_per_key_by_file_and_line(spark, tmp_path):
    write_lines(tmp_path / "a" / "z.tsv", ["1\t\tearly", "2\t\tonly", "oops"])
    write_lines(tmp_path / "b.tsv", [*(f"1\t\tz{n}" for n in range(200)), "01\t\t"])
    args = (
        spark,
        str(tmp_path),
        SUBCATEGORY_FEED,
        "subcategory_id",
        "subcategory_name",
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert collect_sorted_rows(load_lookup(*args, skip_bad_lines)) == [
            (1, "", 202),
            (2, "only", 1),
        ]
    with pytest.raises(
        BadLineError, match="line 3 of subcategory_feed file 'a/z.tsv': short"
    ):
        load_lookup(*args)
