"""The termination sync job: write the staff table with HR's termination dates applied.

Parquet files are immutable and Spark will not overwrite a table it is
reading, so the synced staff table is written whole as a new snapshot. The
rows-affected figure is the number of matched staff rows, changed or not,
counted while the snapshot is written.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.layouts import HR_STATUS, STAFF
from tidemark.operators.status import change_kind, conflicts, match_status, status_by_staff, synced
from tidemark.sources.tables import read_table, write_snapshot


class TerminationConflictError(ValueError):
    """HR gives matched staff numbers several different termination dates.

    ``path`` is the table of all these staff numbers, ``total`` their count.
    """

    def __init__(self, found: DataFrame, path: str):
        self.found = found
        self.path = path
        self.total = found.count()
        super().__init__(
            f"{self.total} matched staff numbers have conflicting termination dates in HR status;"
            f" all are listed in the table {path}; staff was left unchanged"
        )

    @property
    def staff_numbers(self) -> list[int]:
        """Every conflicting staff number, in order."""
        return [r.staff_no for r in self.found.orderBy("staff_no").collect()]


@dataclass
class SyncResult:
    rows: DataFrame
    matched: int
    path: str


def check_conflicts(staff: DataFrame, status: DataFrame, path: str) -> None:
    """Raise ``TerminationConflictError`` if any matched staff number has conflicting HR dates.

    All conflicting staff numbers are then written as the table at ``path``.
    """
    found = conflicts(staff, status).select("staff_no")
    if not found.isEmpty():
        raise TerminationConflictError(write_snapshot(found, path), path)


def termination_sync(
    spark: SparkSession,
    staff_path: str,
    hr_status_path: str,
    snapshot_path: str,
    on_conflict: str = "latest",
) -> SyncResult:
    """Apply HR termination dates to active, matched staff rows and write the new staff snapshot.

    ``on_conflict="latest"`` takes the greatest non-NULL date of a staff
    number's HR rows; ``"error"`` refuses to write anything when HR holds more
    than one distinct date (NULL counting as one) for a matched staff number.
    It then lists those staff numbers in a table named like the snapshot, with
    ``_conflicts`` added.
    """
    if on_conflict not in ("latest", "error"):
        raise ValueError(f"on_conflict must be 'latest' or 'error', not {on_conflict!r}")
    staff = read_table(spark, staff_path, STAFF)
    status = status_by_staff(read_table(spark, hr_status_path, HR_STATUS))
    if on_conflict == "error":
        check_conflicts(staff, status, f"{snapshot_path.rstrip('/')}_conflicts")
    observation = Observation(f"sync_{uuid.uuid4().hex}")
    matched = match_status(staff, status).observe(observation, F.count_if(F.col("_matched")).alias("matched"))
    rows = write_snapshot(synced(matched, staff.columns), snapshot_path)
    return SyncResult(rows, int(observation.get.get("matched", 0)), snapshot_path)


def snapshot_changes(spark: SparkSession, before_path: str, after_path: str) -> DataFrame:
    """Staff rows whose dismissal date differs between two snapshots of the staff table.

    Rows pair on ``staff_id``, the table's unique key. ``change`` is ``set``,
    ``overwrite`` or ``clear`` for a row in both, and ``added`` or ``removed``
    for a row only one snapshot holds. Both snapshots are shuffled once by key.
    """
    before = read_table(spark, before_path, STAFF).select(
        F.col("staff_id").alias("_before_id"), F.col("staff_no").alias("_before_no"), F.col("dismissal_date").alias("old_date")
    )
    after = read_table(spark, after_path, STAFF).select(
        F.col("staff_id").alias("_after_id"), F.col("staff_no").alias("_after_no"), F.col("dismissal_date").alias("new_date")
    )
    joined = before.join(after, F.col("_before_id") == F.col("_after_id"), "full")
    old, new = F.col("old_date"), F.col("new_date")
    change = (
        F.when(F.col("_after_id").isNull(), F.lit("removed"))
        .when(F.col("_before_id").isNull(), F.lit("added"))
        .otherwise(change_kind(old, new))
    )
    return joined.where(change != "same").select(
        F.coalesce("_before_id", "_after_id").alias("staff_id"),
        F.coalesce("_after_no", "_before_no").alias("staff_no"),
        old,
        new,
        change.alias("change"),
    )
