"""Id-to-name lookups. Only positive ids are treated as valid references."""

from __future__ import annotations

import logging
import uuid
from typing import Literal, get_args

from pyspark.sql import DataFrame

from tallyhouse.errors import LookupMissError
from tallyhouse.functions.quoting import quoted
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.scratch import get_shared_folder

logger = logging.getLogger(__name__)

OnMissing = Literal["fail", "warn", "ignore"]

_MAX_IDS_IN_MESSAGE = 100


def last_value(value_col: str, order_by: str = "line_no") -> str:
    """Return a SQL aggregate for ``value_col`` in the last row by ``order_by``, even if that value is null."""
    return f"max(struct({order_by}, {quoted(value_col)})).{quoted(value_col)}"


def build_lookup(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Build a (key, value) lookup from one file's rows, keeping the row with the highest ``line_no`` per key."""
    return summarize(df, [key], **{value_col: last_value(value_col)})


def fill_missing_key(df: DataFrame, key: str, default: int = 0) -> DataFrame:
    """Replace nulls in the ``key`` column with ``default``."""
    return df.fillna({key: default})


def find_lookup_misses(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is positive and missing from ``lookup``."""
    lookup_keys = lookup.selectExpr(quoted(key), "true AS _listed").distinct()
    joined = balanced_join(df.filter(f"{quoted(key)} > 0"), lookup_keys, [key], "left")
    return joined.filter("_listed IS NULL").select(*df.columns)


def join_lookup_name(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    name_col: str,
    on_missing: OnMissing = "fail",
    misses_folder: str | None = None,
) -> DataFrame:
    """Add ``name_col`` from a lookup with one row per ``key``.

    The name is an empty string where the key is null or below 1, even if the lookup contains that key. Unmatched
    positive keys raise ``LookupMissError``; with ``on_missing`` set to ``warn`` or ``ignore`` they also get an empty
    name. The check runs as a separate action, so it covers rows that downstream filters would drop.

    The error or warning lists the unmatched keys. If there are too many, it gives the path of a Parquet table with
    the full list. That table is kept after the run, in ``misses_folder`` or, by default, the cluster's shared folder.
    """
    if on_missing not in get_args(OnMissing):
        raise ValueError(
            f"on_missing is one of {get_args(OnMissing)}, not {on_missing!r}"
        )
    if on_missing != "ignore":
        _report_misses(
            df.select(key).distinct(), lookup, key, on_missing, misses_folder
        )
    joined = balanced_join(df, lookup.select(key, name_col), [key], "left")
    return joined.selectExpr(
        *map(quoted, df.columns),
        f"if({quoted(key)} > 0, coalesce({quoted(name_col)}, ''), '') AS {quoted(name_col)}",
    )


def _report_misses(
    keys_df: DataFrame,
    lookup: DataFrame,
    key: str,
    on_missing: OnMissing,
    folder: str | None,
) -> None:
    unmatched = keys_df.filter(f"{quoted(key)} > 0").join(lookup, key, "left_anti")
    ids = [
        str(row[key]) for row in unmatched.orderBy(key).take(_MAX_IDS_IN_MESSAGE + 1)
    ]
    if not ids:
        return
    message = f"the lookup does not list {key} {', '.join(ids[:_MAX_IDS_IN_MESSAGE])}"
    if len(ids) > _MAX_IDS_IN_MESSAGE:
        misses_path = f"{folder or get_shared_folder(keys_df.sparkSession)}/unlisted-{uuid.uuid4().hex[:12]}"
        unmatched.write.parquet(misses_path)
        n_omitted = (
            keys_df.sparkSession.read.parquet(misses_path).count() - _MAX_IDS_IN_MESSAGE
        )
        message += f" and {n_omitted} more; all of them are in {misses_path}"
    if on_missing == "fail":
        raise LookupMissError(message)
    logger.warning(message)
