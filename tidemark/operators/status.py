"""Termination dates from HR onto staff records.

``UPDATE staff SET dismissal_date = hr.termination_date FROM hr JOIN staff ON
staff.active = 1 AND staff.staff_no = hr.staff_no`` has no rule for a staff
number with several HR rows. Here HR is first reduced to one row per staff
number, carrying the greatest non-NULL date (NULL when all are NULL), so the
update is a plain left join and the staff table keeps its row count. A
matched NULL date clears an existing dismissal date: matching is tracked with
an explicit marker, never with ``coalesce``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAFF_KEY = "staff_no"


def status_by_staff(hr_status: DataFrame, key: str = STAFF_KEY, date: str = "termination_date") -> DataFrame:
    """One row per non-NULL staff number of HR status, with what the sync needs from it.

    Columns: the key; ``latest`` (greatest non-NULL date); ``hr_rows`` (rows,
    repeats included); ``distinct_dates`` (distinct dates, NULL counted once);
    ``has_null``; ``min_date``; ``max_date``.
    """
    d = F.col(date)
    return (
        hr_status.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(d).alias("latest"),
            F.count(F.lit(1)).alias("hr_rows"),
            F.count_distinct(d).alias("_dates"),
            F.bool_or(d.isNull()).alias("has_null"),
            F.min(d).alias("min_date"),
            F.max(d).alias("max_date"),
        )
        .withColumn("distinct_dates", F.col("_dates") + F.col("has_null").cast("bigint"))
        .drop("_dates")
    )


def match_status(staff: DataFrame, status: DataFrame, key: str = STAFF_KEY) -> DataFrame:
    """Staff rows with ``_matched``, ``_new_date`` and ``_hr_rows`` from the reduced HR status.

    A row is matched when ``active = 1`` and its staff number equals some HR
    staff number; NULL staff numbers never match.
    """
    hr = status.select(
        F.col(key).alias("_hr_key"),
        F.col("latest").alias("_latest"),
        F.col("hr_rows").alias("_hr_rows"),
    )
    joined = staff.join(hr, F.col(key) == F.col("_hr_key"), "left")
    matched = (F.col("active") == 1) & F.col("_hr_key").isNotNull()
    return joined.select(
        *staff.columns,
        matched.alias("_matched"),
        F.when(matched, F.col("_latest")).alias("_new_date"),
        F.when(matched, F.col("_hr_rows")).alias("_hr_rows"),
    )


def synced(matched: DataFrame, staff_columns: list[str], date: str = "dismissal_date") -> DataFrame:
    """The staff table after the sync, from ``match_status`` output; columns keep their order."""
    new = F.when(F.col("_matched"), F.col("_new_date")).otherwise(F.col(date))
    return matched.select(*[new.alias(c) if c == date else F.col(c) for c in staff_columns])


def change_kind(old: Column, new: Column) -> Column:
    """How a matched row's date changes: ``set``, ``overwrite``, ``clear`` or ``same``."""
    return (
        F.when(old.isNull() & new.isNotNull(), F.lit("set"))
        .when(old.isNotNull() & new.isNull(), F.lit("clear"))
        .when(old.isNotNull() & new.isNotNull() & (old != new), F.lit("overwrite"))
        .otherwise(F.lit("same"))
    )


def conflicts(staff: DataFrame, status: DataFrame, key: str = STAFF_KEY) -> DataFrame:
    """Staff numbers matched by an active row whose HR rows hold more than one distinct date."""
    active_keys = (
        staff.where((F.col("active") == 1) & F.col(key).isNotNull())
        .select(F.col(key).alias("_active_key"))
        .distinct()
    )
    return status.where(F.col("distinct_dates") > 1).join(
        active_keys, F.col(key) == F.col("_active_key"), "left_semi"
    )
