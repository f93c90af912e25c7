"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tallyhouse.queries import estimates, sales, steps, text
from tallyhouse.settings import session_settings
from tests.building import get_physical_plan


@pytest.fixture
def plan_of(spark, awkward_dir):
    def get_plan(query):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_physical_plan(query(spark, awkward_dir))

    return get_plan


@pytest.mark.parametrize(
    "query",
    [
        text.tokenize,
        text.scan_text_lines,
        sales.union_tagged,
        sales.line_total_audit,
        estimates.sample_orders,
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_report_prunes_columns_and_partially_aggregates_before_shuffle(
    plan_of, large_scale
):
    plan = plan_of(sales.product_sales_table)
    assert (
        "ReadSchema: struct<order_qty:int,product_id:bigint,line_total:decimal(28,6)>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(product_id), IsNotNull(order_qty), IsNotNull(line_total)]"
        in plan
    )
    plan_above_scan = plan[: plan.index("order_details.parquet")]
    assert plan_above_scan.rindex("partial_sum(order_qty") > plan_above_scan.rindex(
        "Exchange"
    )


def test_subcategory_lookup_uses_broadcast_join(plan_of):
    assert "BroadcastHashJoin [subcategory_id" in plan_of(
        sales.lookup_subcategory_names
    )


def test_top_words_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"Exchange hashpartitioning\(folder.*\n.*WindowGroupLimit",
        plan_of(text.top_words_per_folder),
    )


def test_feed_line_is_split_once_and_only_required_fields_are_parsed(plan_of):
    plan = plan_of(steps.sum_by_key)
    assert plan.count("split(raw_line") == 1
    assert "timestamp" not in plan


@pytest.mark.parametrize(
    "query",
    [
        text.clean_text_lines,
        text.count_input_words,
        text.skip_pattern_impact,
        text.top_words_per_folder,
    ],
)
def test_patterns_are_applied_once(plan_of, query):
    assert plan_of(query).count("elt(") == 1


def test_as_of_join_plan_has_no_join_operator(plan_of, either_scale):
    assert "Join" not in plan_of(sales.product_margin_as_of)
