"""Streaming jobs for record-level tables: deduplicated order rows, current products and matched returns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import truncate_to_month
from tallyhouse.operators.aggregates import summarize
from tallyhouse.operators.joins import balanced_join
from tallyhouse.sinks.tables import AppendTable
from tallyhouse.sinks.upserts import UpsertTable
from tallyhouse.sources.layouts import ORDER_FEED
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.history import HistoryTable, collect_distinct_dates
from tallyhouse.streaming.runner import StreamJob


class DistinctOrderRowsStream(StreamJob):
    """Appends deduplicated order records from ``order_details`` Parquet files.

    Rows that differ only in ``received_at`` are duplicates and are dropped no matter how far apart they arrive.
    """

    def _start_queries(self) -> Iterator[StreamingQuery]:
        orders = (
            self._reader()
            .schema(SCHEMAS["order_details"])
            .parquet(self.landing)
            .drop("received_at")
        )
        yield self._start_sink(orders, "records", self._append)

    def result(self) -> DataFrame:
        return self._records.read()

    @property
    def _records(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.output}/records",
            ORDER_FEED.schema,
            dated_by="modified_date",
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        months = collect_distinct_dates(
            batch_df.selectExpr(f"{truncate_to_month('modified_date')} AS month")
        )
        _append_deduplicated(
            HistoryTable(self._records, "sales_order_detail_id"),
            batch_df,
            batch_id,
            months,
        )


class CurrentProductsStream(StreamJob):
    """Upserts the latest version of each product from ``products`` Parquet files, which may arrive out of order."""

    def _start_queries(self) -> Iterator[StreamingQuery]:
        latest_versions = summarize(
            self._reader().schema(SCHEMAS["products"]).parquet(self.landing),
            ["product_id"],
            version="max(struct(modified_date, subcategory_id, product_name, product_number, list_price))",
            n_received="count(*)",
        )
        current_products = latest_versions.selectExpr(
            "product_id", "version.*", "n_received"
        )
        yield self._start_upserts(current_products, "catalog", self._catalog)

    def result(self) -> DataFrame:
        return self._catalog.read()

    @property
    def _catalog(self) -> UpsertTable:
        schema = (
            "product_id bigint, product_name string, product_number string, subcategory_id bigint, "
            "list_price decimal(19,4), modified_date timestamp_ntz, n_received bigint"
        )
        return UpsertTable(
            self.spark, f"{self.output}/catalog", schema, ("product_id",)
        )


@dataclass(frozen=True, kw_only=True)
class ReturnMatchStream(StreamJob):
    """Matches returns to sales from ``order_details`` Parquet files, regardless of arrival order.

    A return matches every sale of the same order and product in the preceding ``return_days``. Sales and returns
    are stored in monthly partitions, and each batch is joined to its orders' rows in the months that could match.
    """

    return_days: int = 45

    def _start_queries(self) -> Iterator[StreamingQuery]:
        movements = (
            self._reader()
            .schema(SCHEMAS["order_details"])
            .parquet(self.landing)
            .filter(
                "order_qty != 0 AND product_id IS NOT NULL AND modified_date IS NOT NULL"
            )
            .selectExpr(
                "sales_order_id",
                "product_id",
                "sales_order_detail_id AS line_id",
                "modified_date",
                "if(order_qty < 0, -bigint(order_qty), NULL) AS returned_qty",
            )
        )
        yield self._start_sink(movements, "matches", self._match)

    def result(self) -> DataFrame:
        return self._matches.read()

    @property
    def _movements(self) -> AppendTable:
        schema = "sales_order_id bigint, product_id bigint, line_id bigint, modified_date timestamp_ntz, returned_qty bigint"
        return AppendTable(
            self.spark, f"{self.output}/movements", schema, dated_by="modified_date"
        )

    @property
    def _matches(self) -> AppendTable:
        schema = (
            "sale_id bigint, return_id bigint, product_id bigint, "
            "sold_at timestamp_ntz, returned_at timestamp_ntz, returned_qty bigint"
        )
        return AppendTable(
            self.spark, f"{self.output}/matches", schema, dated_by="returned_at"
        )

    def _match(self, movements: DataFrame, batch_id: int) -> None:
        max_offset = self.return_days // 28 + 1
        months = collect_distinct_dates(
            movements.selectExpr(f"{truncate_to_month('modified_date')} AS own")
            .distinct()
            .selectExpr(
                f"explode(transform(sequence({-max_offset}, {max_offset}), i -> add_months(own, i))) AS month"
            )
        )
        history = HistoryTable(self._movements, "sales_order_id")
        new_df = history.append(movements.distinct(), batch_id)
        prior_df = history.before(batch_id, months, new_df)
        new_sale_matches = self._pair(
            sold_in=new_df, returned_in=new_df.union(prior_df)
        )
        prior_sale_matches = self._pair(sold_in=prior_df, returned_in=new_df)
        _append_deduplicated(
            HistoryTable(self._matches, "return_id"),
            new_sale_matches.union(prior_sale_matches),
            batch_id,
            months,
        )

    def _pair(self, sold_in: DataFrame, returned_in: DataFrame) -> DataFrame:
        """Join the sales in ``sold_in`` to their matching returns in ``returned_in``.

        The range join uses time buckets the size of the return window, so a return is only compared with sales in
        its own bucket and the previous one, no matter how much time an order spans.
        """
        period_expr = (
            f"floor(unix_date(date(modified_date)) / {max(self.return_days, 1):d})"
        )
        join_keys = ["sales_order_id", "product_id"]
        sales = sold_in.filter("returned_qty IS NULL").selectExpr(
            *join_keys,
            f"{period_expr} AS period",
            "line_id AS sale_id",
            "modified_date AS sold_at",
        )
        returns = returned_in.filter("returned_qty IS NOT NULL").selectExpr(
            *join_keys,
            f"explode(array({period_expr}, {period_expr} - 1)) AS period",
            "line_id AS return_id",
            "modified_date AS returned_at",
            "returned_qty",
        )
        return (
            balanced_join(
                sales, returns, [*join_keys, "period"], "inner", many_to_many=True
            )
            .filter(
                f"returned_at BETWEEN sold_at AND sold_at + INTERVAL {24 * self.return_days:d} HOURS"
            )
            .select(
                "sale_id",
                "return_id",
                "product_id",
                "sold_at",
                "returned_at",
                "returned_qty",
            )
        )


def _append_deduplicated(
    history: HistoryTable, df: DataFrame, batch_id: int, months: Sequence[str | None]
) -> None:
    """Append the distinct rows of ``df`` that were not written by an earlier batch.

    Duplicates share a date and the history table's key, which is never null, so the lookup is pruned on both. A single
    aggregation deduplicates within the batch and against stored rows, treating nulls as equal.
    """
    prior_df = history.before(batch_id, months, df).withColumn("is_new", F.lit(False))
    combined_df = prior_df.unionByName(df.withColumn("is_new", F.lit(True)))
    deduplicated_df = summarize(combined_df, df.columns, is_new="bool_and(is_new)")
    history.append(deduplicated_df.filter("is_new").drop("is_new"), batch_id)
