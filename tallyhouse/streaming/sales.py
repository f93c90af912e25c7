"""Streaming jobs that update sales totals as orders arrive."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.lookups import fill_missing_key
from tallyhouse.plans.catalog import (
    DESCRIPTION_COLUMNS,
    get_current_subcategories,
    get_first_descriptions,
)
from tallyhouse.plans.sales_report import (
    IS_REPORTED,
    TOTAL_AGGREGATES,
    cast_decimals_to_double,
    filter_dated_lines,
    compute_product_totals,
)
from tallyhouse.scratch import materialize
from tallyhouse.sinks.tables import AppendTable
from tallyhouse.sinks.upserts import TOMBSTONE_COLUMN, UpsertTable
from tallyhouse.sources.bad_lines import get_quarantine_table
from tallyhouse.sources.feeds import find_rejected_lines, parse_valid_rows
from tallyhouse.sources.layouts import ORDER_FEED
from tallyhouse.sources.lines import with_row_ids, with_split_metadata
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.runner import StreamJob, is_batch_committed


@dataclass(frozen=True, kw_only=True)
class ProductSalesStream(StreamJob):
    """Maintains the sales report from tab-separated order files and quarantines invalid lines.

    A product is deleted from the report when returns cancel out its sales. Its totals remain in the state store,
    so it is reinserted with the correct values when it sells again.

    Attributes:
        products: The product catalog, read once. A product's description is looked up whenever its totals change.
    """

    products: DataFrame

    def _start_queries(self) -> Iterator[StreamingQuery]:
        lines = with_split_metadata(self._reader().text(self.landing), self.landing)
        totals = compute_product_totals(parse_valid_rows(lines, ORDER_FEED)).drop(
            "n_lines"
        )
        yield self._start_upserts(totals, "report", self._report, self._describe)
        yield self._start_sink(lines, "quarantine", self._set_aside_bad_lines)

    def result(self) -> DataFrame:
        return self._report.read()

    @property
    def quarantine(self) -> AppendTable:
        """The table of rejected lines."""
        return get_quarantine_table(self.spark, f"{self.output}/quarantine")

    @property
    def _report(self) -> UpsertTable:
        schema = "product_id bigint, product_name string, product_number string, total_qty bigint, total_amount double"
        return UpsertTable(self.spark, f"{self.output}/report", schema, ("product_id",))

    @cached_property
    def _descriptions(self) -> DataFrame:
        return materialize(
            get_first_descriptions(self.products, DESCRIPTION_COLUMNS), "descriptions"
        )

    def _describe(self, totals: DataFrame) -> DataFrame:
        enriched = totals.join(self._descriptions, "product_id", "left")
        return cast_decimals_to_double(enriched).selectExpr(
            "product_id",
            *DESCRIPTION_COLUMNS,
            *TOTAL_AGGREGATES,
            f"NOT {IS_REPORTED} AS {TOMBSTONE_COLUMN}",
        )

    def _set_aside_bad_lines(self, lines: DataFrame, batch_id: int) -> None:
        self.quarantine.write(
            find_rejected_lines(with_row_ids(lines), ORDER_FEED), batch_id
        )


@dataclass(frozen=True, kw_only=True)
class WeeklySalesStream(StreamJob):
    """Maintains sales totals per subcategory and sliding window from ``order_details`` Parquet files.

    A window starts every midnight. Lateness is determined by each line's event and arrival times rather than a
    watermark, so the result does not depend on how lines are batched.

    Attributes:
        products: The product catalog, read once to look up each product's current subcategory.
        max_delay_days: Lines received more than this many days after the sale are routed to ``late_lines`` instead.
    """

    products: DataFrame
    window_days: int = 7
    max_delay_days: int = 30

    def _start_queries(self) -> Iterator[StreamingQuery]:
        lines = filter_dated_lines(
            self._reader().schema(SCHEMAS["order_details"]).parquet(self.landing)
        )
        is_late = (
            f"received_at > modified_date + INTERVAL {24 * self.max_delay_days:d} HOURS"
        )
        on_time_lines = lines.filter(f"NOT ({is_late})").selectExpr(
            "product_id", "date(modified_date) AS day", "order_qty", "line_total"
        )
        yield self._start_sink(on_time_lines, "windows", self._add)
        yield self._start_sink(
            lines.filter(is_late), "late_lines", self.late_lines.write
        )

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self._windows.read())

    @property
    def late_lines(self) -> AppendTable:
        """The table of late-arriving order lines excluded from the totals."""
        return AppendTable(
            self.spark, f"{self.output}/late_lines", SCHEMAS["order_details"]
        )

    @property
    def _windows(self) -> UpsertTable:
        schema = "window_start date, subcategory_id bigint, n_lines bigint, total_qty bigint, total_amount decimal(38,6)"
        return UpsertTable(
            self.spark,
            f"{self.output}/windows",
            schema,
            ("window_start", "subcategory_id"),
        )

    @cached_property
    def _subcategories(self) -> DataFrame:
        return materialize(get_current_subcategories(self.products), "subcategories")

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch to the window totals, pre-aggregating by day to avoid exploding every line into its windows."""
        if is_batch_committed(batch_id, self._windows):
            return
        enriched = balanced_join(lines, self._subcategories, ["product_id"], "left")
        daily_totals = summarize(
            fill_missing_key(enriched, "subcategory_id"),
            ["subcategory_id", "day"],
            n_lines="count(*)",
            **TOTAL_AGGREGATES,
        )
        sum_exprs = {
            column: f"sum({column})" for column in ("n_lines", *TOTAL_AGGREGATES)
        }
        windowed = daily_totals.selectExpr(
            "*", f"explode(sequence(0, {self.window_days - 1:d})) AS days_in"
        ).selectExpr("*", "date_sub(day, days_in) AS window_start")
        self._windows.add(
            summarize(windowed, ["window_start", "subcategory_id"], **sum_exprs),
            batch_id,
        )
