"""Schemas and required fields of the tab-separated feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class FeedLayout:
    """The record layout of a headerless, unquoted, tab-separated feed.

    Attributes:
        feed: The feed name used in error messages and the quarantine table.
        fields: The name and SQL type of every field, in file order.
        required: Fields that must be present and parseable. Required strings may be empty and are kept as is.
        optional_keys: Fields that must be present, and either empty or parseable.
    """

    feed: str
    fields: Mapping[str, str]
    required: tuple[str, ...]
    optional_keys: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        unknown_fields = set(self.required + self.optional_keys) - set(self.fields)
        if unknown_fields:
            raise ValueError(f"{self.feed} has no fields {sorted(unknown_fields)}")

    @property
    def schema(self) -> str:
        """The feed schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )

    @property
    def min_fields(self) -> int:
        """The minimum number of fields in a valid line."""
        return 1 + max(
            map(self.position, self.required + self.optional_keys), default=0
        )

    @property
    def checked(self) -> list[str]:
        """The fields whose parse failure rejects a line, in file order. Excludes strings, which always parse."""
        expected_fields = self.required + self.optional_keys
        return [
            name
            for name, data_type in self.fields.items()
            if name in expected_fields and data_type != "string"
        ]

    def position(self, name: str) -> int:
        """Return the zero-based index of a field in the line."""
        return list(self.fields).index(name)

    def requiring_only(self, *names: str) -> FeedLayout:
        """Return a copy of this layout that requires only ``names`` and does not validate other fields."""
        return replace(self, required=names, optional_keys=())


ORDER_FEED = FeedLayout(
    feed="order_feed",
    fields={
        "sales_order_id": "bigint",
        "sales_order_detail_id": "bigint",
        "carrier_tracking_number": "string",
        "order_qty": "int",
        "product_id": "bigint",
        "special_offer_id": "bigint",
        "unit_price": "decimal(19,4)",
        "unit_price_discount": "decimal(19,4)",
        "line_total": "decimal(28,6)",
        "rowguid": "string",
        "modified_date": "timestamp_ntz",
    },
    required=("order_qty", "product_id", "line_total"),
)

PRODUCT_FEED = FeedLayout(
    feed="product_feed",
    fields={
        "product_id": "bigint",
        "product_name": "string",
        "product_number": "string",
        "make_flag": "boolean",
        "finished_goods_flag": "boolean",
        "color": "string",
        "safety_stock_level": "int",
        "reorder_point": "int",
        "standard_cost": "decimal(19,4)",
        "list_price": "decimal(19,4)",
        "product_size": "string",
        "size_unit_measure_code": "string",
        "weight_unit_measure_code": "string",
        "weight": "decimal(8,2)",
        "days_to_manufacture": "int",
        "product_line": "string",
        "product_class": "string",
        "product_style": "string",
        "subcategory_id": "bigint",
        "product_model_id": "bigint",
        "sell_start_date": "timestamp_ntz",
        "sell_end_date": "timestamp_ntz",
        "discontinued_date": "timestamp_ntz",
        "rowguid": "string",
        "modified_date": "timestamp_ntz",
    },
    required=("product_id", "product_name", "product_number"),
    optional_keys=("subcategory_id",),
)

SUBCATEGORY_FEED = FeedLayout(
    feed="subcategory_feed",
    fields={
        "subcategory_id": "bigint",
        "category_id": "bigint",
        "subcategory_name": "string",
        "rowguid": "string",
        "modified_date": "timestamp_ntz",
    },
    required=("subcategory_id", "subcategory_name"),
)
