"""Tests that joins return the same rows under every strategy and distribute hot keys across partitions."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse import settings
from tallyhouse.errors import LookupMissError
from tallyhouse.operators.joins import (
    SaltedJoin,
    balanced_join,
    join_nested,
    prefilter_by_keys,
)
from tallyhouse.operators.lookups import join_lookup_name
from tallyhouse.operators.sizing import detect_hot_keys
from tallyhouse.settings import session_settings
from tests.building import get_physical_plan, table
from tests.comparing import collect_sorted_rows

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, large_scale, how):
    rng = Random(3)
    fact_keys = [1] * 30 + [None] * 30 + [99] * 30 + [2, 3, 3, 4]
    dimension_keys = [1] * 8 + [2] * 8 + [None] * 8 + [3, 5]
    fact_df = table(
        spark, "key int, fact int", [(key, rng.randrange(9)) for key in fact_keys]
    )
    dimension_df = table(
        spark,
        "key int, name int",
        [(key, rng.choice([1, 2, 3, None])) for key in dimension_keys],
    )
    assert len(detect_hot_keys(fact_df, ["key"]).pieces) == 3
    joined_df = balanced_join(fact_df, dimension_df, ["key"], how, many_to_many=True)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dimension_df, "key", how)
    )


def test_salting_supports_map_columns(spark, large_scale):
    fact_df = spark.range(50).selectExpr("0L AS key", "struct(map('id', id)) AS tags")
    assert (
        balanced_join(fact_df, spark.range(1).toDF("key"), ["key"], "inner").count()
        == 50
    )


def test_hot_key_is_distributed_across_partitions(spark, large_scale):
    fact_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    dimension_df = spark.range(5000).toDF("key")
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "32", settings.HOT_KEY_ROWS: "10000"}
    ):
        assert (
            largest_partition_fraction(fact_df.join(dimension_df, "key", "left")) > 0.33
        )
        assert (
            largest_partition_fraction(
                balanced_join(fact_df, dimension_df, ["key"], "left")
            )
            < 0.08
        )


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("200000", True), ("50000", False)]
)
def test_dimension_is_broadcast_only_within_size_limit(spark, limit, is_broadcast):
    dimension_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS name")
    with session_settings(
        spark, {**NO_AUTO_BROADCAST_CONF, settings.BROADCAST_BYTES: limit}
    ):
        plan = get_physical_plan(
            balanced_join(spark.range(1000), dimension_df, ["id"], "left")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_prefilter_applies_only_when_batch_keys_fit_broadcast(spark):
    stored_df = spark.range(100)
    batch_df = spark.range(98, 103)
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        assert collect_sorted_rows(prefilter_by_keys(stored_df, batch_df, "id")) == [
            (98,),
            (99,),
        ]
        with session_settings(spark, {settings.BROADCAST_BYTES: "10"}):
            assert prefilter_by_keys(stored_df, batch_df, "id") is stored_df


def test_join_nested_sorts_details_and_preserves_duplicates(spark, either_scale):
    totals_df = table(spark, "key int, n int", [(1, 10), (2, 20)])
    details_df = table(
        spark,
        "key int, name string, n bigint",
        [(1, "b", 2), (1, None, 1), (1, "a", 1), (3, "c", 10**12)],
    )
    expected = [(1, 10, ((None,), ("a",), ("b",), ("b",))), (2, 20, ())]
    assert (
        collect_sorted_rows(join_nested(totals_df, details_df, "key", "names"))
        == expected
    )


def test_rejects_mismatched_join_key_types(spark):
    fact_df = spark.range(3)
    with pytest.raises(ValueError, match="same types"):
        SaltedJoin(["id"], "inner", detect_hot_keys(fact_df, ["id"]))(
            fact_df, fact_df.selectExpr("int(id) AS id")
        )


def test_large_dimension_with_small_compressed_size_is_not_broadcast(spark, tmp_path):
    spark.range(1000).selectExpr("id", "repeat('x', 100000) AS name").write.parquet(
        str(tmp_path / "names")
    )
    fact_df = spark.range(10**7).selectExpr("id % 1000 AS id")
    dimension_df = spark.read.parquet(str(tmp_path / "names"))
    assert "Broadcast" in get_physical_plan(fact_df.join(dimension_df, "id", "left"))
    assert "Broadcast" not in get_physical_plan(
        balanced_join(fact_df, dimension_df, ["id"], "left")
    )


def test_all_lookup_misses_are_saved_when_error_message_is_truncated(spark):
    with pytest.raises(
        LookupMissError, match="id 2, 3, .* all of them are in "
    ) as exc_info:
        join_lookup_name(
            spark.range(250),
            table(spark, "id bigint, name string", [(1, "one")]),
            "id",
            "name",
        )
    assert collect_sorted_rows(spark.read.parquet(str(exc_info.value).split()[-1])) == [
        (key,) for key in range(2, 250)
    ]
