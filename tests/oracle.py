"""Compare a Spark query's result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "earnings",
    "earnings_backup",
    "payroll_feed",
    "payroll_extract_text",
    "staff",
    "hr_status",
    "public_bodies",
    "staging_layout",
)


def data_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value.normalize()
    if isinstance(value, float) and value == int(value):
        return decimal.Decimal(int(value))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, root: str, sql: str) -> int:
    """Assert the DataFrame and the SQL return the same multiset of rows; return the row count."""
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(duckdb_rows(root, sql))
    if got != want:
        extra = list((got - want).items())[:5]
        lost = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} from Spark, {sum(want.values())} from SQL; "
            f"only in Spark {extra}; only in SQL {lost}"
        )
    return sum(got.values())
