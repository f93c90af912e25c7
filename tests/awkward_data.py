"""Generate a small data directory of edge cases. All data is synthetic, including the corrupt lines.

Values are drawn from short lists, so ties and duplicates are common. The data is skewed: one product, one order, one
folder and one word each account for about a third of their table, and some rows have dozens of exact duplicates.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa

from tallyhouse.sources.layouts import ORDER_FEED, PRODUCT_FEED, FeedLayout
from tallyhouse.sources.tables import SCHEMAS
from tests.building import make_feed_line

_HOT_PRODUCT = 7
_WORDS = "The THE other a,b Ab ab. é e\u0301 ～ 😀 x\vy n\u00a0b PN-1 pn-2 (PN-3) PN-1x <b>bold</b> xa 12345 -".split(
    " "
)
_SEPARATORS = [" "] * 8 + ["\t", "\f", "  ", "\n", "\r", "\r\n", "\n\r"]
_NAMES = ["Bolt", "bolt", " Nut ", 'a "b", c\\', "Écrou", "", None]
_SUBCATEGORY_LINES = [
    "id\tcategory\tname",
    "1\t1\tZ",
    "",
    "01\t1\tA",
    "2\t1\t",
    "3\t1",
    "0\t\tZero",
]
_BAD_FIELDS = [
    "",
    "NULL",
    "3.0",
    " 3",
    "+7",
    "007",
    "1.25E2",
    "12,50",
    "99999999999999999999",
    "2025-02-30",
]


def write_edge_case_tables(data_dir: Path, seed: int = 5) -> None:
    """Write edge-case data for every table to ``data_dir``."""
    rng = Random(seed)
    tables = {
        "order_details": _with_duplicates(
            rng, [_random_order_row(rng) for _ in range(700)]
        ),
        "products": _with_duplicates(
            rng, [_random_product_row(rng) for _ in range(70)]
        ),
        "subcategories": _subcategories(),
        "order_feed": _make_feed_rows(
            rng, ORDER_FEED, [_random_order_row(rng) for _ in range(250)]
        ),
        "product_feed": _make_feed_rows(
            rng, PRODUCT_FEED, [_random_product_row(rng) for _ in range(70)]
        ),
        "subcategory_feed": _make_numbered_rows("raw_line", _SUBCATEGORY_LINES),
        "text_files": [_random_text_file(rng, file_id) for file_id in range(-5, 70)],
        "documents": [_random_document(rng, doc_id) for doc_id in range(50)],
        "skip_patterns": [
            *_make_numbered_rows(
                "skip_regex",
                [r"\.", ",", "", "^x", "Ab", "the", "-$", ","],
                file_name="standard.txt",
            ),
            *_make_numbered_rows(
                "skip_regex",
                ["<[^>]*>", ",", "[0-9]{4,}", r"\bbold\b", r"\bxa\b"],
                file_name="markup.txt",
            ),
        ],
    }
    for table_name, rows in tables.items():
        write_table(data_dir, table_name, rows)


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet table to ``data_dir``. Columns missing from a row are null."""
    columns = [
        column.split(" ")
        for column in SCHEMAS[table_name]
        .replace("timestamp_ntz", "timestamp")
        .split(", ")
    ]
    string_arrays = {
        column: pa.array(
            [None if row.get(column) is None else str(row[column]) for row in rows],
            pa.string(),
        )
        for column, _ in columns
    }
    cast_exprs = ", ".join(
        f"CAST({column} AS {data_type}) AS {column}" for column, data_type in columns
    )
    connection = duckdb.connect()
    connection.register("texts", pa.table(string_arrays))
    connection.execute(
        f"COPY (SELECT {cast_exprs} FROM texts) TO '{data_dir / table_name}.parquet'"
    )


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2023, 10, 1) + timedelta(
        days=15 * rng.randrange(14), hours=rng.choice([0, 0, 0, 23])
    )


def _value_or_null(
    rng: Random, value: object, non_null_probability: float = 0.93
) -> object:
    return value if rng.random() < non_null_probability else None


def _random_product_id(rng: Random, ids: range) -> int:
    return rng.choice(
        [_HOT_PRODUCT, rng.choice(ids), rng.choice([*ids, 2**40, -(2**40)])]
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    hot_key_row = next(
        row
        for row in rows
        if row["product_id"] == _HOT_PRODUCT and row["modified_date"]
    )
    rows = rows + rng.sample(rows, len(rows) // 10) + [hot_key_row] * (len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_order_row(rng: Random) -> dict:
    sold_at = _random_timestamp(rng)
    return {
        "sales_order_id": rng.choice([1, rng.randrange(8), rng.randrange(90)]),
        "sales_order_detail_id": rng.randrange(500),
        "carrier_tracking_number": rng.choice(["T-1", None]),
        "order_qty": rng.choice(
            [1, 1, 1, 2, 2, 3, 5, 0, -1, -4, None] * 4 + [2**31 - 1, -(2**31)]
        ),
        "product_id": _value_or_null(rng, _random_product_id(rng, range(-2, 40))),
        "special_offer_id": rng.choice([1, 1, 2, None]),
        "unit_price": rng.choice(["1.5", "20.0001", "999.99", "0", None]),
        "unit_price_discount": rng.choice(["0", "0", "0.0525", "1", None]),
        "line_total": _value_or_null(
            rng,
            rng.choice(["1.5", "3", "-1.5", "0.000001", "1.505", "12345678.5", "0"]),
        ),
        "modified_date": _value_or_null(rng, sold_at),
        "received_at": sold_at
        + timedelta(hours=rng.choice([-30, 1, 1, 25, 49, 720, 721, 2000])),
    }


def _random_product_row(rng: Random) -> dict:
    return {
        "product_id": _random_product_id(rng, range(5, 50)),
        "product_name": rng.choice(_NAMES),
        "product_number": rng.choice(
            ["PN-1", "PN-1", "PN-2", "pn-3", " PN-3", "the", None]
        ),
        "standard_cost": rng.choice(["1.2345", "7", None]),
        "list_price": rng.choice(["2.5", "0", "-1", None]),
        "subcategory_id": rng.choice([1, 1, 2, 3, 4, 99, 0, -3, None]),
        "sell_start_date": _value_or_null(rng, _random_timestamp(rng), 0.8),
        "sell_end_date": _value_or_null(rng, _random_timestamp(rng), 0.6),
        "modified_date": _value_or_null(rng, _random_timestamp(rng), 0.8),
    }


def _subcategories() -> list[dict]:
    lines = [
        (1, 1, "Old"),
        (0, 9, "Zero"),
        (2, None, ' a, "b" '),
        (3, 2, "Gone"),
        (1, 2, "New"),
        (3, 1, None),
    ]
    columns = ("line_no", "subcategory_id", "category_id", "subcategory_name")
    return [
        dict(zip(columns, (line_no, *line)))
        for line_no, line in enumerate([*lines, (4, 2, "New")], start=1)
    ]


def _make_feed_rows(rng: Random, layout: FeedLayout, rows: list[dict]) -> list[dict]:
    lines = ["\t".join(layout.fields), "", "1\t2", "1\t2\t3"]
    for row in _with_duplicates(rng, rows):
        fields = {
            name: f"{value}.000" if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        if rng.random() < 0.4:
            fields[rng.choice([*layout.fields, *layout.checked * 4])] = rng.choice(
                _BAD_FIELDS
            )
        lines.append(make_feed_line(layout, **fields) + rng.choice(["", "", "\textra"]))
    rng.shuffle(lines)
    return [
        row
        for part in range(3)
        for row in _make_numbered_rows(
            "raw_line", lines[part::3], file_name=f"part{part}.tsv"
        )
    ]


def _make_numbered_rows(
    column: str, values: list[str], **extra_fields: str
) -> list[dict]:
    return [
        {"line_no": line_no, column: value, **extra_fields}
        for line_no, value in enumerate(values, start=1)
    ]


def _random_text(rng: Random) -> str | None:
    words = (
        rng.choice(["the", rng.choice(_WORDS), rng.choice(_WORDS)])
        for _ in range(rng.randrange(60))
    )
    text = "".join(word + rng.choice(_SEPARATORS) for word in words)
    return rng.choice(
        [text] * 4 + [text.rstrip("\r\n"), "the same text", None, "", " \r\n"]
    )


def _random_text_file(rng: Random, file_id: int) -> dict:
    modified_at = _random_timestamp(rng) + timedelta(days=rng.choice([0, 0, 0, 400]))
    return {
        "file_id": file_id,
        "folder": rng.choice(["news", "news", "News", "mail", "", "é"]),
        "file_name": f"{file_id}.txt",
        "modified_at": modified_at,
        "received_at": modified_at + timedelta(days=rng.choice([0, 0, 40])),
        "body": _random_text(rng),
    }


def _random_document(rng: Random, doc_id: int) -> dict:
    return {
        "doc_id": doc_id,
        "text": _random_text(rng),
        "source": rng.choice(["web", "Web", None]),
    }
