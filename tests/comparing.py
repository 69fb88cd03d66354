"""Helpers for comparing Spark results with expected rows and with reference SQL run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tillhouse.sources.snapshot import TABLES

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        _to_hashable(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows(df: DataFrame, expected) -> None:
    assert collect_rows(df) == Counter(_to_hashable(row) for row in expected)


def raw_rows(snapshot_dir: str | Path, table: str) -> pd.DataFrame:
    return pd.read_parquet(Path(snapshot_dir) / f"{table}.parquet")


def read_deduplicated_orders(snapshot_dir: str | Path) -> pd.DataFrame:
    """Read the snapshot's orders, deduplicated by business key, for brute-force checks in pandas."""
    return (
        raw_rows(snapshot_dir, "user_order_log")
        .sort_values("id")
        .drop_duplicates("uniq_id")
    )


def read_purchases(snapshot_dir: str | Path) -> pd.DataFrame:
    return (
        read_deduplicated_orders(snapshot_dir)
        .query("status == 'shipped'")
        .dropna(subset=["customer_id", "date_time"])
    )


def connect(snapshot_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(snapshot_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, snapshot_dir: str | Path) -> None:
    """Assert that column names, types and rows match the SQL result. Only doubles are compared with a tolerance."""
    with connect(snapshot_dir) as connection:
        expected_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected_rows = connection.execute(sql).fetchall()
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]

    float_mask = [dtype == "double" for _, dtype in df.dtypes]
    actual, expected = (
        [_split(row, float_mask) for row in rows]
        for rows in (df.collect(), expected_rows)
    )
    actual_keys, expected_keys = (
        Counter(key for key, _ in rows) for rows in (actual, expected)
    )
    surplus = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert (surplus[:5], missing[:5]) == (
        [],
        [],
    ), f"{len(surplus)} surplus and {len(missing)} missing rows"
    if any(float_mask):
        expected_floats = dict(expected)
        assert len(expected_floats) == len(expected)
        for key, values in actual:
            assert values == pytest.approx(
                expected_floats[key], rel=1e-9, abs=1e-9
            ), key


def _split(row, float_mask: list[bool]) -> tuple[tuple, tuple]:
    cells = list(zip(_to_hashable(row), float_mask))
    key = tuple(value is None if is_float else value for value, is_float in cells)
    return key, tuple(
        value for value, is_float in cells if is_float and value is not None
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
