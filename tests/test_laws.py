"""Tests for invariants between results that must hold for any input."""

import pytest

from tallyhouse.operators.aggregates import summarize
from tallyhouse.plans.sales_audits import find_excluded_products, reconcile_reports
from tallyhouse.plans.sales_breakdowns import compute_order_totals
from tallyhouse.plans.sales_report import (
    build_flat_report,
    build_gross_report,
    filter_sold_lines,
)
from tallyhouse.plans.word_counts import count_words, compute_input_counters
from tallyhouse.sources.skip_files import read_archived_patterns
from tallyhouse.sources.tables import read_table
from tests.comparing import collect_sorted_rows


@pytest.fixture
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, "order_details")


@pytest.fixture
def products(spark, awkward_dir):
    return read_table(spark, awkward_dir, "products")


@pytest.fixture
def texts(spark, awkward_dir):
    return read_table(spark, awkward_dir, "text_files")


def test_partial_word_counts_sum_to_global_counts(texts):
    merged_df = summarize(
        count_words(texts.repartition(7), "body", by=["folder"]), ["word"], n="sum(n)"
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        count_words(texts, "body")
    )


def test_word_counts_sum_to_input_word_counter(spark, awkward_dir, texts):
    patterns = read_archived_patterns(spark, awkward_dir)
    total_df = count_words(
        texts, "body", case_sensitive=False, patterns=patterns
    ).selectExpr("sum(n)")
    assert collect_sorted_rows(total_df) == collect_sorted_rows(
        compute_input_counters(texts, patterns).selectExpr("sum(input_words)")
    )


def test_net_and_gross_reports_match_without_returns_or_duplicate_products(lines):
    sales_df = filter_sold_lines(lines)
    catalog_df = sales_df.selectExpr(
        "product_id", "'Bolt' AS product_name", "'B-1' AS product_number"
    ).distinct()
    assert collect_sorted_rows(
        build_flat_report(sales_df, catalog_df).drop("n_product_rows")
    ) == collect_sorted_rows(build_gross_report(sales_df, catalog_df))
    assert collect_sorted_rows(reconcile_reports(sales_df, catalog_df)) == []


def test_every_catalog_product_is_either_reported_or_excluded(lines, products):
    reported_df = (
        build_flat_report(lines, products)
        .filter("n_product_rows > 0")
        .select("product_id")
    )
    excluded_df = find_excluded_products(lines, products).select("product_id")
    assert collect_sorted_rows(reported_df.union(excluded_df)) == collect_sorted_rows(
        products.select("product_id").distinct()
    )


def test_order_totals_ignore_duplicate_lines(lines):
    assert collect_sorted_rows(
        compute_order_totals(lines.union(lines))
    ) == collect_sorted_rows(compute_order_totals(lines))
