"""Declared layouts of the payroll tables.

Types are declared, never inferred: a read or an append binds to these
schemas, and a file that disagrees is rejected rather than coerced.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Payroll run types carried by the HR extract and by earnings rows.
MONTHLY = 0
THIRTEENTH = 1
SUPPLEMENTARY = 2
RUN_TYPES = (MONTHLY, THIRTEENTH, SUPPLEMENTARY)
RUN_NAMES = {MONTHLY: "monthly", THIRTEENTH: "thirteenth", SUPPLEMENTARY: "supplementary"}

AMOUNT = T.DecimalType(18, 2)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


_PAY_ITEM = (
    ("earning_id", T.LongType()),
    ("staff_no", T.LongType()),
    ("pay_month", T.DateType()),
    ("run_type", T.IntegerType()),
    ("item_code", T.StringType()),
    ("item_desc", T.StringType()),
    ("entry_kind", T.StringType()),
    ("amount", AMOUNT),
    ("body_code", T.StringType()),
)

# Live earnings rows; the backup has the same columns in the same order.
EARNINGS = _fields(*_PAY_ITEM, ("loaded_at", T.TimestampType()))

# The HR payroll extract: as earnings, but the last column is when HR produced the row.
PAYROLL_FEED = _fields(*_PAY_ITEM, ("extracted_at", T.TimestampType()))

STAFF = _fields(
    ("staff_id", T.LongType()),
    ("staff_no", T.LongType()),
    ("full_name", T.StringType()),
    ("body_code", T.StringType()),
    ("position_title", T.StringType()),
    ("hire_date", T.DateType()),
    ("active", T.IntegerType()),
    ("dismissal_date", T.DateType()),
    ("updated_at", T.TimestampType()),
)

HR_STATUS = _fields(
    ("staff_no", T.LongType()),
    ("status_code", T.StringType()),
    ("termination_date", T.DateType()),
    ("reason", T.StringType()),
    ("recorded_at", T.TimestampType()),
)

PUBLIC_BODIES = _fields(
    ("body_code", T.StringType()),
    ("body_name", T.StringType()),
    ("body_kind", T.StringType()),
    ("portal_since", T.DateType()),
)

STAGING_LAYOUT = _fields(
    ("position", T.IntegerType()),
    ("column_name", T.StringType()),
    ("type_name", T.StringType()),
)

# One row per step a job ran: the rows-affected record of every load.
AUDIT = _fields(
    ("run_id", T.StringType()),
    ("job", T.StringType()),
    ("period", T.DateType()),
    ("step", T.StringType()),
    ("step_order", T.IntegerType()),
    ("status", T.StringType()),
    ("rows_affected", T.LongType()),
    ("recorded_at", T.TimestampType()),
)

# Rows of a text delivery that could not be loaded: the key as delivered, and the columns at fault.
QUARANTINE = _fields(
    ("pay_month", T.DateType()),
    ("earning_id_text", T.StringType()),
    ("bad_columns", T.ArrayType(T.StringType())),
)

# Layout of each table of a table set, by its name.
LAYOUTS: dict[str, T.StructType] = {
    "earnings": EARNINGS,
    "earnings_backup": EARNINGS,
    "payroll_feed": PAYROLL_FEED,
    "staff": STAFF,
    "hr_status": HR_STATUS,
    "public_bodies": PUBLIC_BODIES,
    "staging_layout": STAGING_LAYOUT,
}


def check_run_type(run_type: int) -> int:
    """Return ``run_type`` if the close knows it; otherwise raise ``ValueError``."""
    if run_type not in RUN_TYPES:
        raise ValueError(
            f"unknown run type {run_type!r}: expected 0 (monthly), 1 (13th salary) or 2 (supplementary)"
        )
    return int(run_type)
