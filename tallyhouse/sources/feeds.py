"""Parse raw tab-separated lines into typed rows and rejected lines.

Lines are split manually because Spark's CSV reader strips quotes, skips blank lines and pads short ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.fields import parse_field
from tallyhouse.functions.quoting import quoted
from tallyhouse.operators.aggregates import named_columns, summarize
from tallyhouse.scratch import materialize
from tallyhouse.sinks.tables import empty_table
from tallyhouse.sources.layouts import FeedLayout
from tallyhouse.sources.lines import (
    SPLIT_COLUMNS,
    SPLIT_EXTENT_AGGREGATES,
    has_line_numbers,
    number_lines,
    number_selected_lines,
    compute_split_extents,
)

REJECTS_SCHEMA = "feed string, file_name string, line_no bigint, reason string, bad_field int, raw_line string"


class ParsedFeed(NamedTuple):
    """The result of parsing a feed in one pass. Both DataFrames are materialized, so neither rescans the feed.

    Attributes:
        rows: The rows parsed or aggregated from the valid lines.
        rejects: The invalid lines, with schema ``REJECTS_SCHEMA``.
    """

    rows: DataFrame
    rejects: DataFrame


def validate_lines(lines_df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Add the typed fields of ``raw_line`` and the validation result to every line, valid or not.

    ``reason`` is null for a valid line, otherwise ``blank``, ``short`` or ``bad_number``. For ``bad_number``,
    ``bad_field`` is the position of the first invalid field.
    """
    field_exprs = {
        name: f"{_typed_field_expr(layout, name)} AS {quoted(name)}"
        for name in layout.fields
    }
    validation_exprs = ", ".join(
        ["size(fields) AS n_fields", *(field_exprs[name] for name in layout.checked)]
    )
    # The generator blocks predicate pushdown. Without it, each predicate would split and parse the line again.
    parsed_df = lines_df.selectExpr("*", r"split(raw_line, '\t') AS fields").selectExpr(
        "*", f"inline(array(struct({validation_exprs})))"
    )
    is_short = f"n_fields < {layout.min_fields}"
    first_invalid_field = _first_invalid_field_expr(layout)
    reason_expr = f"""CASE
        WHEN raw_line = '' THEN 'blank'
        WHEN {is_short} THEN 'short'
        WHEN {first_invalid_field} IS NOT NULL THEN 'bad_number'
    END"""
    return parsed_df.selectExpr(
        *map(quoted, lines_df.columns),
        *(
            quoted(name) if name in layout.checked else expr
            for name, expr in field_exprs.items()
        ),
        f"{reason_expr} AS reason",
        f"if({is_short}, NULL, {first_invalid_field}) AS bad_field",
    )


def parse_valid_rows(lines_df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Return the valid lines, with typed fields in place of ``raw_line``."""
    return _select_valid(validate_lines(lines_df, layout))


def find_rejected_lines(lines_df: DataFrame, layout: FeedLayout) -> DataFrame:
    """Return the invalid lines, with schema ``REJECTS_SCHEMA``.

    Scanned lines are read twice, so their row IDs must be stable, as they are in a streaming micro-batch.
    """
    rejects_df = validate_lines(lines_df, layout).filter("reason IS NOT NULL")
    return _select_rejected(
        (
            rejects_df
            if has_line_numbers(lines_df)
            else number_selected_lines(rejects_df, compute_split_extents(lines_df))
        ),
        layout,
    )


def parse_feed(lines_df: DataFrame, layout: FeedLayout) -> ParsedFeed:
    """Parse lines into numbered, typed rows and rejects in a single pass."""
    validated_df = validate_lines(lines_df, layout).selectExpr(
        "* EXCEPT (raw_line)", "nvl2(reason, raw_line, NULL) AS raw_line"
    )
    numbered_df = number_lines(materialize(validated_df, layout.feed))
    return ParsedFeed(_select_valid(numbered_df), _select_rejected(numbered_df, layout))


def parse_and_summarize_feed(
    lines_df: DataFrame,
    layout: FeedLayout,
    keys: Sequence[str],
    with_rejects: bool = True,
    /,
    **aggregates: str,
) -> ParsedFeed:
    """Aggregate the valid lines and capture the rejects in a single pass, materializing only those results.

    Each rejected line passes through the aggregation as its own group. For scanned lines, a second grouping
    set computes the split extents used to assign line numbers to the rejects. If ``with_rejects`` is false,
    both steps are skipped and ``rejects`` is empty.
    """
    if not with_rejects:
        summary_df = materialize(
            summarize(parse_valid_rows(lines_df, layout), keys, **aggregates),
            layout.feed,
        )
        return ParsedFeed(
            summary_df, empty_table(lines_df.sparkSession, REJECTS_SCHEMA)
        )
    reject_expr = f"nvl2(reason, struct({quoted(*lines_df.columns)}, reason, bad_field), NULL) AS reject"
    validated_df = validate_lines(lines_df, layout).selectExpr("*", reject_expr)
    group_cols = [*keys, "reject"]
    if has_line_numbers(lines_df):
        summary_df = materialize(
            summarize(validated_df, group_cols, **aggregates), layout.feed
        )
        rejects_df = _unpack_rejects(summary_df)
    else:
        aggregated_df = validated_df.groupingSets(
            [group_cols, SPLIT_COLUMNS], *group_cols, *SPLIT_COLUMNS
        ).agg(*named_columns(**aggregates, **SPLIT_EXTENT_AGGREGATES))
        materialized_df = materialize(aggregated_df, layout.feed)
        summary_df = materialized_df.filter("file_path IS NULL")
        rejects_df = number_selected_lines(
            _unpack_rejects(summary_df),
            extents=materialized_df.filter("file_path IS NOT NULL"),
        )
    return ParsedFeed(
        summary_df.filter("reject IS NULL").select(*keys, *aggregates),
        _select_rejected(rejects_df, layout),
    )


def _unpack_rejects(summary_df: DataFrame) -> DataFrame:
    return summary_df.filter("reject IS NOT NULL").select("reject.*")


def _select_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").drop("raw_line", "reason", "bad_field")


def _select_rejected(validated_df: DataFrame, layout: FeedLayout) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL").selectExpr(
        f"'{layout.feed}' AS feed",
        "file_name",
        "line_no",
        "reason",
        "bad_field",
        "raw_line",
    )


def _raw_field_expr(layout: FeedLayout, name: str) -> str:
    return f"get(fields, {layout.position(name)})"


def _typed_field_expr(layout: FeedLayout, name: str) -> str:
    if layout.fields[name] == "string" and name in layout.required:
        return _raw_field_expr(layout, name)
    return parse_field(_raw_field_expr(layout, name), layout.fields[name])


def _first_invalid_field_expr(layout: FeedLayout) -> str:
    when_clauses = []
    for name in layout.checked:
        must_parse = (
            f"{_raw_field_expr(layout, name)} != ''"
            if name in layout.optional_keys
            else "true"
        )
        when_clauses.append(
            f"WHEN {quoted(name)} IS NULL AND {must_parse} THEN {layout.position(name)}"
        )
    return f"CASE {' '.join(when_clauses)} END" if when_clauses else "CAST(NULL AS int)"
