"""Small payroll tables built inside tests; every value here is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tidemark.layouts import LAYOUTS

DECEMBER = dt.date(2026, 12, 1)
NOVEMBER = dt.date(2026, 11, 1)
STAGING = [
    (1, "earning_id", "bigint"),
    (2, "staff_no", "bigint"),
    (3, "pay_month", "date"),
    (4, "run_type", "int"),
    (5, "item_code", "string"),
    (6, "item_desc", "string"),
    (7, "entry_kind", "string"),
    (8, "amount", "decimal(18,2)"),
    (9, "body_code", "string"),
    (10, "extracted_at", "timestamp"),
]


def pay_item(key, staff=7, month=NOVEMBER, run=0, amount="10.00", at=dt.datetime(2026, 11, 5, 12, 0)):
    """One earnings (or extract) row; the last column is loaded_at or extracted_at."""
    value = None if amount is None else Decimal(amount)
    return (key, staff, month, run, "I01", "Base pay", "C", value, "PM01", at)


def staff_row(staff_id, staff_no, active=1, dismissal=None):
    return (
        staff_id, staff_no, f"Person {staff_id}", "PM01", "Clerk", dt.date(2020, 1, 1), active, dismissal,
        dt.datetime(2026, 1, 1),
    )


def hr_row(staff_no, date=None, status="TRM"):
    return (staff_no, status, date, "made up", dt.datetime(2026, 12, 2))


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(rows, LAYOUTS[name])


def write_tables(spark: SparkSession, root: str, **tables) -> str:
    """Write each ``name=rows`` as ``<root>/<name>.parquet`` with its declared layout."""
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    if "staging_layout" not in tables:
        table(spark, "staging_layout", STAGING).coalesce(1).write.parquet(f"{root}/staging_layout.parquet")
    return root


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
