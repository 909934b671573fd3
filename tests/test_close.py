"""The monthly close: its audit, its preview, and a restart after a stop."""

import datetime as dt

from tests.builders import DECEMBER, NOVEMBER, hr_row, pay_item, staff_row, write_tables
from tidemark.layouts import EARNINGS
from tidemark.plans.close import MonthlyClose, catch_up_close
from tidemark.sources.tables import TableSet, read_table

AT = dt.datetime(2026, 12, 20, 9, 30)


def _tables(spark, root):
    return TableSet(
        write_tables(
            spark,
            root,
            earnings=[pay_item(1), pay_item(2), pay_item(3, month=DECEMBER), pay_item(None)],
            earnings_backup=[pay_item(1)],
            payroll_feed=[
                pay_item(3, month=DECEMBER, at=AT),
                pay_item(4, month=DECEMBER, at=AT),
                pay_item(4, month=DECEMBER, at=AT),
                pay_item(5, month=DECEMBER, run=2, at=AT),
                pay_item(6, month=DECEMBER, run=1, at=AT),
            ],
            staff=[staff_row(1, 7), staff_row(2, 8, dismissal=dt.date(2020, 1, 1)), staff_row(3, 9, active=0)],
            hr_status=[hr_row(7, dt.date(2026, 11, 30)), hr_row(8), hr_row(9, dt.date(2026, 1, 1))],
        )
    )


def _audit(df):
    return [(r.step, r.step_order, r.rows_affected) for r in df.orderBy("step_order").collect()]


def _months_behind(spark, root, **other):
    feed = [pay_item(3, month=NOVEMBER, at=AT), pay_item(4, month=NOVEMBER, run=1, at=AT), pay_item(5, month=DECEMBER, at=AT)]
    staff = [staff_row(1, 7), staff_row(2, 8)]
    return TableSet(
        write_tables(
            spark, root, earnings=[pay_item(1)], earnings_backup=[], payroll_feed=feed, staff=staff,
            hr_status=[hr_row(7, dt.date(2026, 11, 30)), hr_row(8)], **other,
        )
    )


def _by_month(df):
    found = {}
    for r in df.orderBy("pay_month", "step_order").collect():
        found.setdefault(r.pay_month, []).append(r.rows_affected)
    return found, [r.changed_rows for r in df.where("step = 'termination_sync'").orderBy("pay_month").collect()]


def test_each_close_of_a_catch_up_starts_from_the_last_one(spark, scratch):
    tables = _months_behind(spark, f"{scratch}/c")
    # December's backup copies what November imported, and only the first sync changes a date.
    assert _by_month(catch_up_close(spark, tables)) == ({NOVEMBER: [1, 1, 0, 1, 2], DECEMBER: [2, 1, 0, 0, 2]}, [1, 0])
    assert _by_month(catch_up_close(spark, tables)) == ({NOVEMBER: [0] * 5, DECEMBER: [0] * 5}, [0, 0])
    assert read_table(spark, tables.path("earnings"), EARNINGS).count() == 4


def test_a_stopped_catch_up_ends_like_a_whole_one(spark, scratch):
    tables = _months_behind(spark, f"{scratch}/s")
    MonthlyClose(spark, tables, NOVEMBER, (0, 2, 1)).run_step("backup")
    assert _by_month(catch_up_close(spark, tables))[0] == {NOVEMBER: [0, 1, 0, 1, 2], DECEMBER: [2, 1, 0, 0, 2]}


def test_a_blocked_catch_up_writes_only_the_first_backup(spark, scratch):
    wrong = [(1, "earning_id", "string")]
    tables = _months_behind(spark, f"{scratch}/b", staging_layout=wrong)
    assert _by_month(catch_up_close(spark, tables)) == ({NOVEMBER: [1, 0, 0, 0, 0], DECEMBER: [0] * 5}, [0, 0])
    assert read_table(spark, tables.path("earnings"), EARNINGS).count() == 1
