"""Builders for small test inputs. All names and values are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import ACTIVITY, LINE_COLUMNS, ORDERS, Columns, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(8,2)": pa.decimal128(8, 2),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
TEXT_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}

DEFAULT_ORDER = {
    "date_time": "2024-01-03 12:00",
    "city_id": 1,
    "city_name": "Alder",
    "customer_id": 1,
    "first_name": "Ana",
    "last_name": "Ames",
    "item_id": 10,
    "item_name": "tea",
    "quantity": 1,
    "payment_amount": 10,
    "status": "shipped",
}
DEFAULT_EVENT = {
    "date_time": "2024-01-03 12:00",
    "customer_id": 1,
    "action_name": "view",
    "item_id": 10,
}


def make_arrow_table(columns: Columns, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Dates and timestamps may be ISO strings, and decimals any number."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.table(
        {
            name: pa.array(
                [_value(record.get(name), dtype) for record in records],
                ARROW_TYPES[dtype],
            )
            for name, dtype in columns.items()
        }
    )


def make_df(spark: SparkSession, columns: Columns, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def make_int_df(spark: SparkSession, column_names: str, rows) -> DataFrame:
    """Build a DataFrame of bigint columns from a space-separated string of column names."""
    return make_df(spark, dict.fromkeys(column_names.split(), "bigint"), rows)


def orders(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build an order feed with rows in the given file order. Each row only specifies overrides of the defaults."""
    return make_df(spark, ORDERS.delivered_columns, _fill_defaults(rows, DEFAULT_ORDER))


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(
        spark, ACTIVITY.delivered_columns, _fill_defaults(rows, DEFAULT_EVENT)
    )


def lines(spark: SparkSession, *deliveries: tuple[str, str]) -> DataFrame:
    """Build a DataFrame with one row per line from ``(path, content)`` deliveries, given in arrival order."""
    rows = [
        (delivery_id, path, line_no, text)
        for delivery_id, (path, content) in enumerate(deliveries, 1)
        for line_no, text in enumerate(content.split("\n"), 1)
    ]
    return make_df(spark, LINE_COLUMNS, rows)


def write_text(path: str | Path, text: str) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(text.encode())
    return str(path)


def _fill_defaults(rows, defaults: dict) -> list[dict]:
    return [
        {"id": row_id, "uniq_id": f"k{row_id}", **defaults, **row}
        for row_id, row in enumerate(rows, 1)
    ]


def _value(value, dtype: str):
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    return (
        TEXT_PARSERS[dtype](value)
        if isinstance(value, str) and dtype in TEXT_PARSERS
        else value
    )
