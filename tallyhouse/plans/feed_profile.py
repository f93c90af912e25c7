"""Field-level profiling of untyped feeds, for choosing data types and validation rules before loading."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import FIELD_KINDS, infer_field_kind
from tallyhouse.operators.aggregates import count_by_key, summarize


def profile_fields(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the tab-separated fields of ``raw_line``, returning one row per feed and zero-based field index.

    Every line is counted, including headers and malformed lines: in ``n_absent`` if it has too few fields, otherwise
    under the value's inferred kind. ``n_distinct``, ``max_length``, ``top_value`` and ``top_n`` cover non-empty values,
    without trimming. Ties for ``top_value`` go to the smallest value. If all values are empty, ``top_value`` is null
    and the other three statistics are 0.

    The feeds are scanned once. Pre-aggregating by value distributes each field across all tasks and classifies each
    distinct value only once.
    """
    tagged_feeds = (
        lines.select(F.lit(name).alias("feed"), "raw_line")
        for name, lines in feeds.items()
    )
    lines = reduce(DataFrame.union, tagged_feeds)
    fields = lines.selectExpr(
        "feed", r"posexplode(split(raw_line, '\t')) AS (field_no, value)"
    )
    value_counts = count_by_key(fields, "feed", "field_no", "value").selectExpr(
        "*", f"{infer_field_kind('value')} AS kind"
    )
    kind_count_exprs = {
        f"n_{kind}": f"sum(if(kind = '{kind}', n, 0))" for kind in FIELD_KINDS
    }
    profiles = summarize(
        value_counts,
        ["feed", "field_no"],
        n_present="sum(n)",
        **kind_count_exprs,
        n_distinct="count_if(value != '')",
        max_length="max(length(value))",
        top="min(struct(-n AS minus_n, value)) FILTER (WHERE value != '')",
    )
    # Every line has a first field, so max(n_present) is the feed's line count.
    return profiles.selectExpr(
        "feed",
        "field_no",
        "max(n_present) OVER (PARTITION BY feed) - n_present AS n_absent",
        *kind_count_exprs,
        "n_distinct",
        "max_length",
        "top.value AS top_value",
        "coalesce(-top.minus_n, 0) AS top_n",
    )
