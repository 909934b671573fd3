"""Only finished loads and snapshots belong to a table, and a resumed close obeys its column check."""

import datetime as dt
import os

import pytest

from tests.builders import DECEMBER, hr_row, pay_item, staff_row, table, write_tables
from tidemark.plans.close import MonthlyClose
from tidemark.plans.staff_reports import termination_sync_audit
from tidemark.plans.sync import TerminationConflictError, termination_sync
from tidemark.sources.files import write_once
from tidemark.sources.loads import Load, finished_loads, record_load
from tidemark.sources.tables import TableSet
from tidemark.streaming.status_stream import start_status_stream

AT = dt.datetime(2026, 12, 3, 12, 0)


def _tables(spark, root):
    return TableSet(
        write_tables(
            spark,
            root,
            earnings=[pay_item(1)],
            earnings_backup=[pay_item(1)],
            payroll_feed=[
                pay_item(5, month=DECEMBER, at=AT),
                pay_item(5, month=DECEMBER, amount="11.00", at=AT),
                pay_item(6, month=DECEMBER, run=2, at=AT),
            ],
            staff=[staff_row(1, 7), staff_row(2, 8)],
            hr_status=[hr_row(7, dt.date(2026, 11, 30))],
        )
    )


def test_loads_and_snapshots_count_without_sparks_marks(spark, scratch):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        tables = _tables(spark, scratch)
        MonthlyClose(spark, tables, DECEMBER, run_types=(0, 2)).run()
        assert not os.path.exists(f"{tables.current(spark, 'staff')}/_SUCCESS")
    finally:
        settings.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert sorted(r.earning_id for r in tables.read(spark, "earnings").collect()) == [1, 5, 5, 6]
    assert tables.current(spark, "staff") != tables.path("staff")


def test_a_second_writer_gets_an_error(spark, scratch):
    record_load(spark, scratch, Load("a", "a", 1))
    with pytest.raises(FileExistsError):
        write_once(spark, f"{scratch}/_load_records/000000000001.json", "{}")
    assert [load.name for load in finished_loads(spark, scratch)] == ["a"]


def test_the_synced_staff_table_is_current_after_a_close(spark, scratch):
    tables = _tables(spark, scratch)
    MonthlyClose(spark, tables, DECEMBER).run()
    assert {r.staff_no: r.dismissal_date for r in tables.read(spark, "staff").collect()} == {7: dt.date(2026, 11, 30), 8: None}
    assert termination_sync_audit(spark, scratch).first().changed_rows == 0
    # HR no longer lists the person; the next close keeps the date it set before.
    table(spark, "hr_status", [hr_row(8, dt.date(2026, 12, 9))]).write.parquet(f"{scratch}/later.parquet")
    later = TableSet(scratch, {"hr_status": f"{scratch}/later.parquet"})
    close = MonthlyClose(spark, later, DECEMBER)
    assert close.closed
    assert close.run(again=True).count() == 4
    assert {r.staff_no: r.dismissal_date for r in tables.read(spark, "staff").collect()} == {
        7: dt.date(2026, 11, 30), 8: dt.date(2026, 12, 9),
    }


def test_a_status_stream_without_rows_leaves_staff_as_it_was(spark, scratch):
    root = write_tables(spark, scratch, staff=[staff_row(1, 7)], hr_status=[])
    stream = start_status_stream(spark, f"{root}/staff.parquet", f"{root}/hr_status.parquet", f"{root}/out", f"{root}/checkpoint")
    stream.query.awaitTermination()
    assert [r.staff_no for r in stream.latest(spark).collect()] == [7]


def test_a_refused_sync_leaves_the_current_staff_table_alone(spark, scratch):
    tables = TableSet(write_tables(
        spark, scratch, staff=[staff_row(1, 7)],
        hr_status=[hr_row(7, dt.date(2026, 11, 30)), hr_row(7, dt.date(2026, 12, 1))],
    ))
    with pytest.raises(TerminationConflictError):
        termination_sync(spark, tables.path("staff"), tables.path("hr_status"), tables.new_snapshot("staff"), "error")
    assert tables.current(spark, "staff") == tables.path("staff")
