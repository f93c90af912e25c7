"""Equi-joins that choose between a broadcast join and a salted shuffle join based on measured input size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.quoting import quoted
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.sizing import (
    HotKeys,
    estimate_size_bytes,
    fits_broadcast,
    detect_hot_keys,
)

JoinType = Literal["inner", "left"]

# Prefiltering costs two extra passes over the incoming data, so it only pays off if the stored table is this much larger.
_MIN_PREFILTER_SIZE_RATIO = 5


@dataclass(frozen=True)
class BroadcastJoin:
    """A join that broadcasts a dimension already measured to be small, so the fact table is not shuffled."""

    keys: Sequence[str]
    how: JoinType

    def __call__(self, facts: DataFrame, dimension: DataFrame) -> DataFrame:
        return facts.join(F.broadcast(dimension), list(self.keys), self.how)


@dataclass(frozen=True)
class SaltedJoin:
    """A shuffle join that salts hot keys to spread each of them across many tasks.

    The rows of a hot key are split into salt buckets, and the other side's rows for that key are replicated to every
    bucket. Each pair of rows is therefore joined exactly once, even when a key is hot on both sides. A merge hint stops
    Spark from broadcasting a side that only looks small because its files compress well.
    """

    keys: Sequence[str]
    how: JoinType
    hot_facts: HotKeys
    hot_dimension: HotKeys | None = None

    def __call__(self, facts: DataFrame, dimension: DataFrame) -> DataFrame:
        keys = list(self.keys)
        if self.how not in get_args(JoinType):
            raise ValueError(
                f"a salted join is one of {get_args(JoinType)}, not {self.how!r}"
            )
        if facts.select(keys).dtypes != dimension.select(keys).dtypes:
            raise ValueError(
                f"hot keys are known by their hash, so {keys} need the same types on both sides"
            )

        salt_cols = []
        if self.hot_facts:
            facts, dimension = _salt_and_replicate(
                facts, dimension, self.hot_facts, "_fact_piece"
            )
            salt_cols.append("_fact_piece")
        if not self.hot_dimension:
            return facts.join(dimension.hint("merge"), keys + salt_cols, self.how).drop(
                *salt_cols
            )

        dimension, facts = _salt_and_replicate(
            dimension, facts, self.hot_dimension, "_dimension_piece"
        )
        salt_cols.append("_dimension_piece")
        joined = facts.join(
            dimension.selectExpr("*", "true AS _matched").hint("merge"),
            keys + salt_cols,
            self.how,
        )
        # A replicated fact row always matches in some bucket, so replicas in empty buckets must not appear as unmatched.
        return joined.filter(f"_matched OR NOT {self.hot_dimension.is_hot}").drop(
            "_matched", *salt_cols
        )


def balanced_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    many_to_many: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``dimension``, keeping tasks balanced even when the join keys are skewed.

    The dimension is broadcast if its measured size allows. Otherwise both sides are shuffled, with hot keys salted.
    Measuring rescans the inputs, so materialize any that are expensive to compute.

    Args:
        many_to_many: The dimension may contain duplicate keys, so detect hot keys on that side as well.
    """
    return choose_join_strategy(facts, dimension, keys, how, many_to_many)(
        facts, dimension
    )


def choose_join_strategy(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    many_to_many: bool = False,
) -> BroadcastJoin | SaltedJoin:
    """Measure the inputs once and return a join strategy that can be reused for tables with the same keys."""
    if fits_broadcast(dimension):
        return BroadcastJoin(keys, how)
    hot_dimension = (
        detect_hot_keys(dimension.dropna(subset=list(keys)), keys)
        if many_to_many
        else None
    )
    return SaltedJoin(keys, how, detect_hot_keys(facts, keys), hot_dimension)


def prefilter_by_keys(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Prefilter ``stored`` to reduce the data shuffled when it is compared with ``incoming``.

    If ``incoming`` is much smaller and its keys can be broadcast, ``stored`` is semi-joined to those keys.
    Otherwise it is returned unchanged.
    """
    if estimate_size_bytes(stored) <= _MIN_PREFILTER_SIZE_RATIO * estimate_size_bytes(
        incoming
    ):
        return stored
    incoming_keys = incoming.select(key).distinct()
    return (
        stored.join(F.broadcast(incoming_keys), key, "left_semi")
        if fits_broadcast(incoming_keys)
        else stored
    )


def join_nested(
    totals: DataFrame, details: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the matching ``details`` to each row of ``totals`` as a sorted array, empty if there are none.

    ``totals`` must have one row per key, and only its keys are aggregated. Each ``details`` row represents ``n``
    duplicates, as returned by ``count_by_key``, so duplicates are shuffled as one row and expanded in the final array.
    """
    detail_expr = f"struct({quoted(*(name for name in details.columns if name not in (key, 'n')))})"
    runs = details.selectExpr(
        quoted(key), f"struct({detail_expr} AS detail, n) AS _run"
    )
    aggregated = summarize(
        totals.join(runs, key, "left"),
        totals.columns,
        _runs="sort_array(collect_list(_run))",
    )
    expand_expr = (
        "flatten(transform(_runs, run -> array_repeat(run.detail, CAST(run.n AS int))))"
    )
    return aggregated.selectExpr(
        *map(quoted, totals.columns), f"{expand_expr} AS {quoted(output_col)}"
    )


def union_tagged(
    tables: Mapping[int, DataFrame], tag: str = "record_type"
) -> DataFrame:
    """Union tables by column name, with a leading ``tag`` column identifying the source. Missing columns are null."""
    tagged = [
        table.selectExpr(f"{value:d} AS {quoted(tag)}", "*")
        for value, table in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def _salt_and_replicate(
    skewed: DataFrame, other: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Hashing the input partition id spreads identical rows. Unlike a random salt, it is stable across task retries.
    hash_inputs = ", ".join(
        _hashable_expr(name, dtype) for name, dtype in skewed.dtypes
    )
    salt_expr = f"CAST(pmod(xxhash64(spark_partition_id(), {hash_inputs}), {hot_keys.n_pieces}) AS int)"
    return (
        skewed.selectExpr("*", f"{salt_expr} AS {salt_col}"),
        other.selectExpr(
            "*", f"explode(sequence(0, {hot_keys.n_pieces} - 1)) AS {salt_col}"
        ),
    )


def _hashable_expr(name: str, dtype: str) -> str:
    """Return SQL for a column, cast to string if it contains a map or variant, which Spark cannot hash."""
    return (
        f"string({quoted(name)})"
        if "map<" in dtype or "variant" in dtype
        else quoted(name)
    )
