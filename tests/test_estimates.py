"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from math import ceil, sqrt

import pytest

from tallyhouse.models.holdout import sample_whole_orders
from tallyhouse.operators.sketches import CountMinSketch, find_heavy_hitters
from tallyhouse.plans.estimates import estimate_amount_quantiles
from tallyhouse.queries import estimates
from tallyhouse.queries.common_sql import WITH_SALES, WITH_TEXT
from tests.building import table
from tests.comparing import normalize_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_dir):
    if request.param == "sample":
        return str(sample_data / "sf0.1")
    request.getfixturevalue("large_scale")
    return awkward_dir


def test_approx_distinct_words_within_error_bounds(spark, data_dir):
    sql = f"{WITH_TEXT} SELECT folder, count(*), count(DISTINCT word) FROM words GROUP BY ROLLUP (folder)"
    exact = normalize_rows(run_sql(data_dir, sql))
    estimated = collect_sorted_rows(estimates.approx_distinct_words(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )


def test_approx_frequent_words_within_error_bounds(spark, data_dir):
    exact = dict(
        run_sql(
            data_dir,
            f"{WITH_TEXT} SELECT word, count(*) FROM folded_words GROUP BY word",
        )
    )
    total = sum(exact.values())
    estimated = collect_sorted_rows(estimates.approx_frequent_words(spark, data_dir))
    assert {word for word, _, _ in estimated} >= {
        word for word, n in exact.items() if n >= 0.001 * total
    }
    for word, estimate, total_words in estimated:
        assert total_words == total
        assert abs(estimate - exact[word]) <= 0.0005 * total <= exact[word]


def test_empty_input_has_no_heavy_hitters(spark):
    assert (
        collect_sorted_rows(
            find_heavy_hitters(spark.range(9).filter("hash(id) = 0"), "id", 0.1)
        )
        == []
    )


def test_approx_word_lookup_within_error_bounds(spark, data_dir):
    exact = dict(
        run_sql(data_dir, f"{WITH_TEXT} SELECT word, count(*) FROM words GROUP BY word")
    )
    product_numbers = run_sql(
        data_dir,
        "SELECT DISTINCT product_number FROM products WHERE product_number IS NOT NULL",
    )
    estimated = collect_sorted_rows(estimates.approx_word_lookup(spark, data_dir))
    assert [(number,) for number, _ in estimated] == normalize_rows(product_numbers)
    errors = sorted(estimate - exact.get(number, 0) for number, estimate in estimated)
    assert errors[0] >= 0
    assert errors[ceil(0.99 * len(errors)) - 1] <= ceil(sum(exact.values()) / 100_000)


def test_saturated_count_min_sketch_has_fixed_size_and_never_underestimates(spark):
    values_df = spark.range(3000).selectExpr("string(id % 1000) AS value")
    sketch = CountMinSketch(width=64, depth=2)
    summary_df = sketch.summarize(values_df, "value")
    assert summary_df.count() == 128
    assert (
        min(
            n
            for _, n in collect_sorted_rows(
                sketch.estimate(summary_df, values_df, "value")
            )
        )
        >= 3
    )


def test_approx_amount_quantiles_within_error_bounds(spark, data_dir):
    sql = f"""{WITH_SALES} SELECT subcategory_id, list(line_total ORDER BY line_total)
              FROM counted JOIN placed USING (product_id) WHERE order_qty > 0 GROUP BY subcategory_id"""
    amounts = dict(run_sql(data_dir, sql))
    estimated = collect_sorted_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert [row[:2] for row in estimated] == sorted(
        (key, len(values)) for key, values in amounts.items()
    )
    for subcategory, n_lines, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts[subcategory], value) + 1
            max_rank = bisect_right(amounts[subcategory], value)
            tolerance = 0.005 * n_lines + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * n_lines <= max_rank + tolerance


def test_quantiles_preserve_amounts_beyond_double_precision(spark):
    amount = Decimal("1234567890123456789.000001")
    lines_df = table(
        spark,
        "order_details",
        [{"product_id": 1, "order_qty": 1, "line_total": amount}],
    )
    assert collect_sorted_rows(
        estimate_amount_quantiles(lines_df, table(spark, "products", []))
    ) == [(0, 1, amount, amount, amount)]


def test_approx_orders_per_product_within_error_bounds(spark, data_dir):
    sql = """SELECT product_id, count(*), count(DISTINCT sales_order_id) FROM order_details
             WHERE order_qty > 0 AND product_id IS NOT NULL GROUP BY product_id"""
    exact = normalize_rows(run_sql(data_dir, sql))
    estimated = collect_sorted_rows(
        estimates.approx_orders_per_product(spark, data_dir)
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=1
    )


def test_sample_contains_ten_percent_of_orders_with_all_their_lines(spark, data_dir):
    sample_df = estimates.sample_orders(spark, data_dir)
    lines = run_sql(
        data_dir, f"SELECT {', '.join(sample_df.columns)} FROM order_details"
    )
    sampled_ids = {row[0] for row in collect_sorted_rows(sample_df)}
    n_orders = len({line[0] for line in lines})
    assert collect_sorted_rows(sample_df) == normalize_rows(
        line for line in lines if line[0] in sampled_ids
    )
    assert abs(len(sampled_ids) - n_orders / 10) <= 1.5 * sqrt(n_orders) + 1


def test_sampling_is_stable_when_orders_are_added(spark):
    small_sample_df, large_sample_df = (
        sample_whole_orders(spark.range(n).toDF("sales_order_id")) for n in (500, 5000)
    )
    assert collect_sorted_rows(small_sample_df) == collect_sorted_rows(
        large_sample_df.filter("sales_order_id < 500")
    )
