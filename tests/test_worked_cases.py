"""Query tests on small inputs with hand-computed results: ties, inclusive bounds, null groups and missing months."""

from datetime import date, datetime, timedelta
from math import log

import pytest

from tallyhouse.queries import feeds, models, sales, text
from tests.awkward_data import write_table
from tests.comparing import collect_sorted_rows

JAN, FEB, APR = (date(2024, month, 1) for month in (1, 2, 4))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def file_rows(*bodies, **columns):
    return [
        {"file_id": file_id, "body": body, **columns}
        for file_id, body in enumerate(bodies)
    ]


def order_row(product, quantity, amount=1, **columns):
    return {
        "sales_order_id": 1,
        "product_id": product,
        "order_qty": quantity,
        "line_total": amount,
        **columns,
    }


def product_row(product_id, subcategory_id=None, **columns):
    return {"product_id": product_id, "subcategory_id": subcategory_id, **columns}


def subcategory_row(line_no, subcategory_id, category_id=None, name=None):
    return {
        "line_no": line_no,
        "subcategory_id": subcategory_id,
        "category_id": category_id,
        "subcategory_name": name,
    }


def skip_pattern_rows(*lines):
    return [dict(zip(("file_name", "line_no", "skip_regex"), line)) for line in lines]


def test_load_patterns(run):
    lines = skip_pattern_rows(
        ("b", 1, "x"),
        ("b", 2, "("),
        ("a", 10, "x"),
        ("a", 9, ""),
        ("a", 9, ""),
        ("B", 3, "X "),
    )
    expected = [(1, "X ", "B", 3), (2, "", "a", 9), (3, "x", "a", 10), (4, "(", "b", 2)]
    assert run(text.load_patterns, skip_patterns=lines) == expected


def test_case_variants(run):
    result = run(
        text.case_variants,
        text_files=file_rows("go Go GO go Go only only", None, "É é é e\u0301 go,"),
    )
    assert result == [("go", 3, 5, "Go", 2), ("é", 2, 3, "é", 2)]


def test_monthly_word_trends(run):
    bodies = {JAN: "a a a b", FEB: "A b b b c", APR: "after a month without words"}
    result = run(
        text.monthly_word_trends,
        text_files=[{"body": bodies[month], "modified_at": month} for month in bodies],
    )
    assert result == [
        (FEB, 1, "b", 3, 1, 2.0),
        (FEB, 2, "c", 1, 0, 2.0),
        (FEB, 3, "a", 1, 3, 0.5),
    ]


def test_phrase_counts(run):
    result = run(
        text.phrase_counts, text_files=file_rows("a A\t a  a", "x\ry x\ny", "x y", None)
    )
    assert result == [("a a", 2, 3), ("a a a", 3, 2)]


def test_word_cooccurrence(run):
    # In each long line, (a, b) and (b, c) each co-occur three times; a and c are four tokens apart, outside the window.
    result = run(
        text.word_cooccurrence, text_files=file_rows("a b B b c\na b b b c", "a d")
    )
    assert result == [
        ("a", "b", 6, pytest.approx(log(156 / 84))),
        ("b", "c", 6, pytest.approx(log(156 / 72))),
    ]


def test_document_keywords(run):
    texts = ["z Z e d c b a all", "all", None, " "]
    result = run(
        text.document_keywords,
        documents=[
            {"doc_id": doc_id, "text": body} for doc_id, body in enumerate(texts)
        ],
    )
    tied_rows = [
        (0, rank, word, 1, 1, pytest.approx(log(2)))
        for rank, word in enumerate("abcd", 2)
    ]
    assert result == [
        (0, 1, "z", 2, 1, pytest.approx(2 * log(2))),
        *tied_rows,
        (1, 1, "all", 1, 2, 0.0),
    ]


def test_product_mentions(run):
    product_numbers = [(1, "AB-1"), (1, "AB-1"), (1, "old-1"), (2, "ab-1"), (3, " C-3")]
    result = run(
        text.product_mentions,
        text_files=file_rows("(ab-1), AB-1 AB-12 C-3", "éOLD-1", None),
        products=[
            product_row(product_id, product_number=number)
            for product_id, number in product_numbers
        ],
        order_details=[order_row(1, 5), order_row(1, -2), order_row(1, 9, None)],
    )
    assert result == [(1, 3, 2, 3), (2, 2, 1, 0)]


def test_top_words_per_folder(run):
    long_body = " ".join(f"w{n:02}" for n in range(25))
    result = run(
        text.top_words_per_folder,
        text_files=file_rows("The other, OR b", folder="A")
        + file_rows(long_body, "w24", folder="a"),
        skip_patterns=skip_pattern_rows(("s", 1, "the"), ("s", 2, ",")),
    )
    tied_rows = [("a", n + 2, f"w{n:02}", 1) for n in range(19)]
    assert result == [
        ("A", 1, "or", 2),
        ("A", 2, "b", 1),
        ("a", 1, "w24", 2),
        *tied_rows,
    ]


def test_category_sales_rollup(run):
    result = run(
        sales.category_sales_rollup,
        order_details=[
            order_row(1, 2, 20),
            order_row(1, -2, -19),
            order_row(2, 1, 5),
            order_row(9, 4, 8),
            order_row(None, 1),
            order_row(3, 1, None),
        ],
        products=[
            product_row(1, 6),
            product_row(1, 5, modified_date=JAN),
            product_row(2, 7),
            product_row(3, 5),
        ],
        subcategories=[
            subcategory_row(1, 5, 1),
            subcategory_row(2, 5, 2),
            subcategory_row(3, 0, 4),
        ],
    )
    assert result == [
        ("all", None, None, 3, 5, 14.0),
        ("category", 0, None, 2, 5, 13.0),
        ("category", 2, None, 1, 0, 1.0),
        ("subcategory", 0, 0, 1, 4, 8.0),
        ("subcategory", 0, 7, 1, 1, 5.0),
        ("subcategory", 2, 5, 1, 0, 1.0),
    ]


def test_category_sales_rollup_emits_grand_total_when_no_lines_are_valid(run):
    result = run(
        sales.category_sales_rollup,
        order_details=[order_row(None, 1)],
        products=[],
        subcategories=[],
    )
    assert result == [("all", None, None, 0, 0, 0.0)]


def test_top_products_per_subcategory(run):
    result = run(
        sales.top_products_per_subcategory,
        order_details=[
            *(order_row(product_id, 1, 3) for product_id in range(1, 13)),
            order_row(12, 1, 1),
            order_row(1, -1, 50),
            order_row(99, 2, -4),
        ],
        products=[product_row(product_id, 5) for product_id in range(1, 13)],
        subcategories=[
            subcategory_row(1, 5, name="Old"),
            subcategory_row(2, 5, name="Parts"),
            subcategory_row(3, 0, name="Never"),
        ],
    )
    tied_rows = [
        (5, product_id, "Parts", product_id, 1, 3.0) for product_id in range(2, 11)
    ]
    assert result == [(0, 1, "", 99, 2, -4.0), (5, 1, "Parts", 12, 2, 4.0), *tied_rows]


def test_product_returns(run):
    lines = [
        order_row(1, 2, 20),
        order_row(1, -3, -27),
        order_row(1, 0, 99),
        order_row(2, -1, -5),
        order_row(3, 4),
        order_row(3, -1, None),
    ]
    assert run(sales.product_returns, order_details=lines) == [
        (1, 2, 20.0, 3, 27.0, 1.5),
        (2, 0, 0.0, 1, 5.0, None),
    ]


def test_offer_sales(run):
    offer_fields = {
        "special_offer_id": 2,
        "unit_price": "0.0005",
        "unit_price_discount": "0.25",
    }
    lines = [
        order_row(1, 3, **offer_fields),
        order_row(1, -1, **offer_fields),
        order_row(1, 1, unit_price=9),
        order_row(1, 1, sales_order_id=2),
    ]
    result = run(
        sales.offer_sales,
        order_details=[*lines, order_row(2, 1)],
        products=[product_row(1, 5)] * 2 + [product_row(2, -1)],
    )
    assert result == [
        (None, 0, 1, 1, 1.0, 0.0),
        (None, 5, 2, 2, 2.0, 0.0),
        (2, 5, 1, 2, 2.0, 0.00025),
    ]


def test_orphan_sales(run):
    dated_lines = [
        order_row(7, 1, 2, modified_date="2024-01-01 23:59:59"),
        order_row(7, -3, -6, modified_date=APR),
    ]
    lines = [
        *dated_lines,
        order_row(7, 1),
        order_row(8, 1),
        order_row(1, 1),
        order_row(9, None),
        order_row(None, 1),
    ]
    result = run(sales.orphan_sales, order_details=lines, products=[product_row(1)])
    assert result == [(7, 3, -1, -3.0, JAN, APR), (8, 1, 1, 1.0, None, None)]


def test_duplicate_products(run):
    name_variants = [
        product_row(1, product_name=name) for name in (None, "", "a", "A", "a")
    ]
    rows = [
        *name_variants,
        product_row(2),
        product_row(2, 0),
        product_row(2, color="red"),
        product_row(3),
    ]
    assert run(sales.duplicate_products, products=rows) == [
        (1, 5, 4, 4, 1, 1),
        (2, 3, 3, 1, 1, 2),
    ]


def test_sales_outside_selling_period(run):
    timestamps = [
        JAN,
        FEB,
        "2024-02-01 00:00:00.000001",
        "2023-12-31 23:59:59.999999",
        APR,
        None,
    ]
    result = run(
        sales.sales_outside_selling_period,
        order_details=[
            order_row(product_id, qty, modified_date=ts)
            for ts in timestamps
            for product_id in (1, 2, 3)
            for qty in (2, -1)
        ],
        products=[
            product_row(1, sell_start_date=JAN, sell_end_date=FEB),
            product_row(1, sell_start_date=APR),
            product_row(2),
        ],
    )
    assert result == [(1, 2, 4, date(2023, 12, 31), FEB)]


def test_join_key_profile(run):
    lines = [
        order_row(3, None),
        order_row(2, 1),
        order_row(2, 1),
        order_row(None, 1),
        *(order_row(key, 1) for key in range(100, 296)),
    ]
    result = run(
        sales.join_key_profile,
        order_details=lines,
        products=[product_row(3), product_row(3), product_row(4)],
    )
    unique_key_rows = [(key, key - 97, 1, 0, 1, 0.005) for key in range(100, 198)]
    assert result == [(2, 1, 2, 0, 2, 0.01), (3, 2, 1, 2, 2, 0.01), *unique_key_rows]


def test_late_arrivals(run):
    lines = [
        order_row(
            1,
            1,
            3,
            modified_date="2024-01-05 00:00:00",
            received_at="2024-01-06 23:59:59",
        ),
        order_row(
            1,
            1,
            5,
            modified_date="2024-01-31 23:59:59",
            received_at="2024-02-02 00:00:00",
        ),
        order_row(
            1,
            1,
            7,
            modified_date="2024-04-09 12:00:00",
            received_at="2024-04-08 12:00:00",
        ),
        order_row(1, 1, None, modified_date=FEB, received_at=APR),
    ]
    assert run(sales.late_arrivals, order_details=lines) == [
        (JAN, 2, 1, 5.0, 2),
        (APR, 1, 0, 0.0, -1),
    ]


def test_discount_response(run):
    observations = [
        (1, 1, 0),
        (1, 4, 0),
        (1, 8, 0.5),
        (1, -9, 0.9),
        (1, 9, None),
        (2, 1, 0.1),
        (2, 5, 0.1),
    ]
    lines = [
        order_row(product_id, quantity, unit_price_discount=discount)
        for product_id, quantity, discount in observations
    ]
    result = run(
        models.discount_response, order_details=lines, products=[product_row(1, 5)]
    )
    assert result == [
        (0, 2, None, None),
        (5, 3, pytest.approx(log(2)), pytest.approx(4 * log(2))),
    ]


def timestamp_for_day(day_offset):
    return datetime(2024, 1, 1) + timedelta(days=day_offset)


def test_product_history_merges_only_consecutive_unchanged_versions(run, either_scale):
    versions = [
        (None, 9, "z"),
        (0, None, "z"),
        (0, 1, "a"),
        (1, 1, "a"),
        (1, 1, "a"),
        (2, 1, "A"),
        (3, 1, "a"),
    ]
    products = [
        product_row(
            1,
            subcategory_id,
            product_name=name,
            modified_date=None if day is None else timestamp_for_day(day),
            color=str(day),
        )
        for day, subcategory_id, name in versions
    ]
    products += [
        product_row(2, modified_date=timestamp_for_day(0)),
        product_row(2, modified_date=timestamp_for_day(1)),
        product_row(3, 4),
    ]
    assert run(sales.product_history, products=products) == [
        (1, 1, timestamp_for_day(0), timestamp_for_day(2), 1, "a", None, None, None),
        (1, 2, timestamp_for_day(2), timestamp_for_day(3), 1, "A", None, None, None),
        (1, 3, timestamp_for_day(3), None, 1, "a", None, None, None),
        (2, 1, timestamp_for_day(0), None, None, None, None, None, None),
    ]


def test_product_history_for_skewed_key_is_contiguous_across_partitions(
    run, large_scale
):
    products = [
        product_row(1, day // 70 % 2, modified_date=timestamp_for_day(day))
        for day in range(700)
    ]
    assert [row[:5] for row in run(sales.product_history, products=products)] == [
        (
            1,
            n + 1,
            timestamp_for_day(70 * n),
            timestamp_for_day(70 * n + 70) if n < 9 else None,
            n % 2,
        )
        for n in range(10)
    ]


def yearly_order_rows(product_id, *yearly_sales):
    return [
        order_row(product_id, qty, amount, modified_date=datetime(year, 6, 1))
        for year, qty, amount in yearly_sales
    ]


def test_price_volume_effects_separate_continuing_from_new_lost_and_reactivated_products(
    run,
):
    order_details = [
        *yearly_order_rows(1, (2021, 2, 20), (2022, 4, 48), (2022, -1, -12)),
        *yearly_order_rows(2, (2021, 1, 5), (2022, 0, 3), (2023, 1, 7)),
        *yearly_order_rows(3, (2020, -1, -9), (2023, 2, 4)),
        order_row(1, 5, 50),
    ]
    assert run(
        sales.price_volume_effects,
        order_details=order_details,
        products=[product_row(1, 7), product_row(2, 7)],
    ) == [
        (0, 2023, 0, 0, 4, 0),
        (7, 2021, 0, 0, 25, 0),
        (7, 2022, 10, 6, 0, 5),
        (7, 2023, 0, 0, 7, 36),
    ]


def test_price_volume_effects_do_not_accumulate_rounding_error(run):
    order_details = [
        row
        for product_id in range(6000)
        for row in yearly_order_rows(product_id, (2022, 3, 1), (2023, 4, 1))
    ]
    assert run(
        sales.price_volume_effects, order_details=order_details, products=[]
    ) == [(0, 2023, 2000, -2000, 0, 0)]


def test_feed_field_profile_counts_each_line_once_per_field(run):
    integers = ["+417", "00417", "9" * 50]
    decimals = ["3.", "-.5", "3.0"]
    texts = [
        " 3",
        ".",
        "1.25E2",
        "٣",
        "2025-02-29 00:00:00.000",
        "2025-01-01 24:00:00.000",
        "2025-01-01 23:59:60.000",
    ]
    order_lines = [
        *integers,
        *decimals,
        *texts,
        "2024-02-29 23:59:59.999",
        "",
        "3.\t😀😀\t",
        "\t\uff21\t",
    ]

    def make_feed_rows(raw_lines):
        return [
            {"file_name": "a.tsv", "line_no": line_no, "raw_line": line}
            for line_no, line in enumerate(raw_lines, start=1)
        ]

    tables = {
        "order_feed": make_feed_rows(order_lines),
        "product_feed": make_feed_rows([""]),
        "subcategory_feed": [],
    }
    assert run(feeds.feed_field_profile, **tables) == [
        ("order_feed", 0, 0, 2, 3, 4, 1, 7, 14, 50, "3.", 2),
        ("order_feed", 1, 15, 0, 0, 0, 0, 2, 2, 2, "\uff21", 1),
        ("order_feed", 2, 15, 2, 0, 0, 0, 0, 0, 0, None, 0),
        ("product_feed", 0, 0, 1, 0, 0, 0, 0, 0, 0, None, 0),
    ]
