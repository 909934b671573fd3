"""Read-only reports on staff records and HR employment status.

They show what the termination sync will do before it runs: which rows it
may touch, which it matches, the date each would get, and the staff numbers
on which HR disagrees with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.layouts import HR_STATUS
from tidemark.operators.not_in import distinct_keys
from tidemark.operators.status import change_kind, conflicts, match_status, status_by_staff
from tidemark.sources.tables import TableSet, read_typed

KEY = "staff_no"


def _staff_and_status(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    tables = TableSet(root)
    return tables.read(spark, "staff"), tables.read(spark, "hr_status")


def active_staff(spark: SparkSession, root: str) -> DataFrame:
    """Staff records whose active flag equals 1: the rows the sync may update."""
    return TableSet(root).read(spark, "staff").where(F.col("active") == 1)


def active_staff_status_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Active staff records joined to HR status rows on staff number, one row per pair."""
    staff, hr = _staff_and_status(spark, root)
    active = staff.where(F.col("active") == 1).select("staff_id", KEY, "dismissal_date")
    hr = hr.select(F.col(KEY).alias("_hr_key"), "status_code", "termination_date", "recorded_at")
    return active.join(hr, F.col(KEY) == F.col("_hr_key"), "inner").drop("_hr_key")


def active_staff_without_status(spark: SparkSession, root: str) -> DataFrame:
    """Active staff records that HR status does not cover; the sync leaves them as they are."""
    staff, hr = _staff_and_status(spark, root)
    keys = distinct_keys(hr, KEY)
    return (
        staff.where(F.col("active") == 1)
        .join(keys, F.col(KEY) == keys["_key"], "left_anti")
        .select("staff_id", KEY, "dismissal_date")
    )


def hr_status_latest(spark: SparkSession, root: str) -> DataFrame:
    """HR status reduced to one row per staff number, with the date the sync would copy."""
    hr = TableSet(root).read(spark, "hr_status")
    return status_by_staff(hr).select(KEY, F.col("latest").alias("termination_date"), "hr_rows")


def hr_status_unknown_staff(spark: SparkSession, root: str) -> DataFrame:
    """Staff numbers HR knows but no staff record holds."""
    staff, hr = _staff_and_status(spark, root)
    keys = distinct_keys(staff, KEY)
    return (
        status_by_staff(hr)
        .join(keys, F.col(KEY) == keys["_key"], "left_anti")
        .select(KEY, "hr_rows", F.col("latest").alias("latest_termination_date"))
    )


def hr_status_read(spark: SparkSession, root: str) -> DataFrame:
    """The HR status export read with its declared layout; a file that differs fails the read."""
    return read_typed(spark, TableSet(root).path("hr_status"), HR_STATUS)


def staff_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Staff records by active flag and whether a dismissal date is set."""
    staff = TableSet(root).read(spark, "staff")
    return staff.groupBy(
        "active", F.col("dismissal_date").isNotNull().alias("has_dismissal_date")
    ).agg(F.count(F.lit(1)).alias("staff_rows"), F.count_distinct(KEY).alias("staff_numbers"))


def staff_repeated_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Staff numbers held by two or more staff records; the sync updates each of them alike."""
    staff = TableSet(root).read(spark, "staff")
    return (
        staff.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("staff_rows"),
            F.count_if(F.col("active") == 1).alias("active_rows"),
        )
        .where(F.col("staff_rows") >= 2)
    )


def _matched(spark: SparkSession, root: str) -> DataFrame:
    staff, hr = _staff_and_status(spark, root)
    return match_status(staff, status_by_staff(hr))


def termination_preview(spark: SparkSession, root: str) -> DataFrame:
    """Each staff row the sync would touch: its date before and after and the kind of change."""
    matched = _matched(spark, root).where(F.col("_matched"))
    old, new = F.col("dismissal_date"), F.col("_new_date")
    return matched.select(
        "staff_id",
        KEY,
        old.alias("old_date"),
        new.alias("new_date"),
        change_kind(old, new).alias("change"),
        F.col("_hr_rows").alias("hr_rows"),
    )


def termination_sync_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row: staff, active, matched, changed, set, overwritten, cleared and multi-match rows."""
    matched = _matched(spark, root)
    m = F.col("_matched")
    old, new = F.col("dismissal_date"), F.col("_new_date")
    kind = change_kind(old, new)
    return matched.agg(
        F.count(F.lit(1)).alias("staff_rows"),
        F.count_if(F.col("active") == 1).alias("active_rows"),
        F.count_if(m).alias("matched_rows"),
        F.count_if(m & ~old.eqNullSafe(new)).alias("changed_rows"),
        F.count_if(m & (kind == "set")).alias("set_rows"),
        F.count_if(m & (kind == "overwrite")).alias("overwritten_rows"),
        F.count_if(m & (kind == "clear")).alias("cleared_rows"),
        F.count_if(m & (F.col("_hr_rows") > 1)).alias("multi_match_rows"),
    )


def termination_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Matched staff numbers for which HR holds more than one distinct termination date."""
    staff, hr = _staff_and_status(spark, root)
    return conflicts(staff, status_by_staff(hr)).select(
        KEY, "hr_rows", "distinct_dates", "has_null", "min_date", "max_date"
    )
