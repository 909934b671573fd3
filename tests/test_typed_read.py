"""Typed reads: a table whose files all match loads; one drifted file fails the read."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import hr_row, sorted_rows, table
from tidemark.layouts import HR_STATUS
from tidemark.sources.tables import read_typed


def test_matching_files_read_unchanged(spark, scratch):
    rows = [hr_row(1), hr_row(None), hr_row(1)]
    table(spark, "hr_status", rows).repartition(2).write.parquet(f"{scratch}/hr")
    assert sorted_rows(read_typed(spark, f"{scratch}/hr", HR_STATUS)) == sorted_rows(table(spark, "hr_status", rows))


@pytest.mark.parametrize(
    "drift",
    [
        "CAST(staff_no AS STRING) AS staff_no, status_code, termination_date, reason, recorded_at",
        "staff_no, status_code, termination_date, recorded_at",
        "staff_no, status_code, termination_date, reason, recorded_at, 'x' AS note",
        "status_code, staff_no, termination_date, reason, recorded_at",
    ],
    ids=["type changed", "column missing", "column added", "columns reordered"],
)
def test_one_drifted_file_fails_the_read(spark, scratch, drift):
    table(spark, "hr_status", [hr_row(1)]).write.parquet(f"{scratch}/hr")
    table(spark, "hr_status", [hr_row(2)]).selectExpr(*drift.split(", ")).write.parquet(f"{scratch}/hr/loads/late")
    with pytest.raises(ValueError, match="does not match its declared layout"):
        read_typed(spark, f"{scratch}/hr", HR_STATUS)


def test_files_from_another_writer_and_from_spark_read_together(spark, scratch):
    """A table first written by another tool, then appended to by Spark loads."""
    os.makedirs(f"{scratch}/hr")
    first = pa.table(
        {
            "staff_no": pa.array([5], pa.int64()),
            "status_code": pa.array(["TRM"]),
            "termination_date": pa.array([dt.date(2026, 1, 2)], pa.date32()),
            "reason": pa.array(["made up"]),
            "recorded_at": pa.array([dt.datetime(2026, 1, 3)], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(first, f"{scratch}/hr/part-0.parquet")
    table(spark, "hr_status", [hr_row(6)]).write.parquet(f"{scratch}/hr/loads/spark")
    assert read_typed(spark, f"{scratch}/hr", HR_STATUS).count() == 2
