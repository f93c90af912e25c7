"""Test helpers for building small inputs and reading job output."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.layouts import ORDER_FEED, PRODUCT_FEED, FeedLayout
from tallyhouse.sources.tables import LINES_SCHEMA, SCHEMAS


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame using a DDL schema or a table name from ``SCHEMAS``. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_lines_df(spark: SparkSession, **files: list[str]) -> DataFrame:
    """Create a DataFrame of numbered lines, using each keyword as the file name."""
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return table(spark, LINES_SCHEMA, rows)


def make_feed_line(layout: FeedLayout, **fields: object) -> str:
    """Build a tab-separated line, leaving omitted or None fields empty."""
    return "\t".join(
        "" if fields.get(name) is None else str(fields[name]) for name in layout.fields
    )


def make_order_line(
    product_id: object, order_qty: object, line_total: object, **fields: object
) -> str:
    """Build an order feed line."""
    return make_feed_line(
        ORDER_FEED,
        product_id=product_id,
        order_qty=order_qty,
        line_total=line_total,
        **fields,
    )


def make_product_line(
    product_id: object, name: str, number: str, **fields: object
) -> str:
    """Build a product feed line."""
    return make_feed_line(
        PRODUCT_FEED,
        product_id=product_id,
        product_name=name,
        product_number=number,
        **fields,
    )


def write_lines(path: Path, lines: Iterable[str], end: str = "\n") -> str:
    """Write a UTF-8 file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of a directory's part files in file name order."""
    text = "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(Path(output_dir).glob("part-*"))
    )
    return text.split("\n")[:-1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
