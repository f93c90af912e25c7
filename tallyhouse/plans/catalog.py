"""Product catalogue transformations and subcategory lookups. A product id may have multiple rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.quoting import quoted
from tallyhouse.operators.aggregates import count_by_key, greatest_per_key, summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.lookups import (
    OnMissing,
    join_lookup_name,
    build_lookup,
    fill_missing_key,
)
from tallyhouse.operators.ordering import compute_running_totals
from tallyhouse.scratch import materialize

# Columns that describe a product in reports.
DESCRIPTION_COLUMNS = ("product_name", "product_number")
DESCRIPTION_WITH_SUBCATEGORY_COLUMNS = (*DESCRIPTION_COLUMNS, "subcategory_name")

# Columns tracked in the product history. Ties on product and date go to the greatest row by these columns, in order.
TRACKED_COLUMNS = (
    "subcategory_id",
    *DESCRIPTION_COLUMNS,
    "standard_cost",
    "list_price",
)


def build_subcategory_lookup(subcategories: DataFrame) -> DataFrame:
    """Build a subcategory name lookup, keeping the last input line for each id."""
    return build_lookup(subcategories, "subcategory_id", "subcategory_name")


def with_subcategory_name(
    products: DataFrame,
    lookup: DataFrame,
    on_missing: OnMissing = "fail",
    unmatched_dir: str | None = None,
) -> DataFrame:
    """Add ``subcategory_name`` to product rows, defaulting missing subcategory ids to 0.

    ``lookup`` has one row per subcategory. See ``join_lookup_name`` for how ``on_missing`` and ``unmatched_dir``
    are used.
    """
    keyed = fill_missing_key(products, "subcategory_id")
    return join_lookup_name(
        keyed, lookup, "subcategory_id", "subcategory_name", on_missing, unmatched_dir
    )


def count_descriptions(
    products: DataFrame, columns: Sequence[str] = DESCRIPTION_COLUMNS
) -> DataFrame:
    """Return the row count ``n`` for each distinct combination of product id and ``columns``."""
    return count_by_key(products, "product_id", *columns)


def get_first_descriptions(products: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each product's first description, ordered by ``columns``, and its row count ``n_product_rows``."""
    first_rows = summarize(
        products, ["product_id"], first=f"min(struct({quoted(*columns)}))", n="count(*)"
    )
    return first_rows.selectExpr("product_id", "first.*", "n AS n_product_rows")


def with_product_row_count(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``n_product_rows``, the number of catalogue rows with the same id; 0 for an unknown product."""
    counts = summarize(products, ["product_id"], n_product_rows="count(*)")
    return per_product.join(counts, "product_id", "left").fillna({"n_product_rows": 0})


def get_current_subcategories(products: DataFrame) -> DataFrame:
    """Return (product_id, subcategory_id) for products whose latest row has a subcategory."""
    versions = products.select("product_id", "modified_date", "subcategory_id")
    latest = greatest_per_key(
        versions, ["product_id"], ["modified_date", "subcategory_id"]
    )
    return latest.filter("subcategory_id > 0").drop("modified_date")


def add_subcategory_to_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the current ``subcategory_id`` (0 if missing) to order lines, handling skew on ``product_id``."""
    joined = balanced_join(
        order_lines, get_current_subcategories(products), ["product_id"], "left"
    )
    return fill_missing_key(joined, "subcategory_id")


def add_subcategory_to_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add the current ``subcategory_id`` (0 if missing) to per-product totals, which need no skew handling."""
    joined = totals.join(get_current_subcategories(products), "product_id", "left")
    return fill_missing_key(joined, "subcategory_id")


def find_duplicate_products(products: DataFrame) -> DataFrame:
    """Find duplicate product ids and count their distinct versions, names, numbers and subcategories.

    A single version means the rows are exact duplicates. Values are wrapped in structs so that distinct counts
    include nulls. Duplicate ids are identified first to limit the full-row comparison to those ids.
    """
    duplicate_ids = count_by_key(products, "product_id").filter("n > 1").drop("n")
    versions = count_by_key(
        balanced_join(products, duplicate_ids, ["product_id"], "inner"),
        *products.columns,
    )
    return summarize(
        versions,
        ["product_id"],
        n_rows="sum(n)",
        n_versions="count(*)",
        n_names="count(DISTINCT struct(product_name))",
        n_numbers="count(DISTINCT struct(product_number))",
        n_subcategories="count(DISTINCT struct(subcategory_id))",
    )


def build_product_history(products: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ``TRACKED_COLUMNS``, with ``version_no`` starting at 1 for each product.

    Each version covers [``valid_from``, ``valid_to``) and ends where the next starts; the last is open-ended.
    Undated rows are ignored, comparisons are null-safe, and reverting to an earlier state creates a new version.
    Products with very many versions are distributed across tasks.
    """
    changes = materialize(_find_state_changes(products), "state-changes")
    # Each change closes the previous version's validity period.
    boundaries = changes.selectExpr(
        "product_id", "1L AS version_no", "version", "version.modified_date AS valid_to"
    )
    closed = compute_running_totals(
        boundaries,
        ["product_id"],
        ["valid_to"],
        ["version_no"],
        ["version"],
        inclusive=False,
    )
    current = summarize(
        changes, ["product_id"], version_no="count(*)", version="max(version)"
    )
    periods = closed.filter("version IS NOT NULL").unionByName(
        current, allowMissingColumns=True
    )
    return periods.selectExpr(
        "product_id",
        "version_no",
        "version.modified_date AS valid_from",
        "valid_to",
        "version.state.*",
    )


def _find_state_changes(products: DataFrame) -> DataFrame:
    """Return (product_id, version) for each state change, where version is a (modified_date, state) struct."""
    dated = products.filter("modified_date IS NOT NULL")
    states = summarize(
        dated,
        ["product_id", "modified_date"],
        state=f"max(struct({quoted(*TRACKED_COLUMNS)}))",
    )
    version_expr = "struct(modified_date, state)"
    versions = materialize(states, "states").selectExpr(
        "*", f"{version_expr} AS previous"
    )
    with_previous = compute_running_totals(
        versions,
        ["product_id"],
        ["modified_date"],
        maxima=["previous"],
        inclusive=False,
    )
    return with_previous.filter("NOT state <=> previous.state").selectExpr(
        "product_id", f"{version_expr} AS version"
    )
