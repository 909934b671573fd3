"""Streams give the batch job's result whatever the batching, and survive a restart."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.classic.dataframe import DataFrame

from tests.builders import DECEMBER, STAGING, hr_row, pay_item, sorted_rows, staff_row, table, write_tables
from tidemark.layouts import STAFF, SUPPLEMENTARY
from tidemark.plans.backup import incremental_backup
from tidemark.plans.feed_reports import CLOSE_ORDER
from tidemark.plans.sync import termination_sync
from tidemark.sources.tables import read_table
from tidemark.streaming.backup_stream import start_backup_stream
from tidemark.streaming.feed_stream import LayoutCheckError, start_feed_stream
from tidemark.streaming.status_stream import start_status_stream

AT = dt.datetime(2026, 12, 20, 9, 30)


def _arrive(spark, folder, name, batches):
    """Write each batch of rows as its own file, in the order given."""
    for i, rows in enumerate(batches):
        table(spark, name, rows).coalesce(1).write.parquet(f"{folder}/arrival={i:03d}")


def _finish(stream):
    stream.query.awaitTermination()
    assert stream.query.exception() is None
    return stream


@pytest.mark.parametrize(
    "backup",
    [[], [pay_item(1), pay_item(None)], [pay_item(1), pay_item(9)]],
    ids=["empty backup", "backup with a NULL key", "plain backup"],
)
def test_backup_stream_equals_batch_backup(spark, scratch, backup):
    arrivals = [[pay_item(2), pay_item(None)], [pay_item(2), pay_item(1)], [pay_item(3), pay_item(9), pay_item(2)]]
    live_rows = [row for batch in arrivals for row in batch]
    batch_root = write_tables(spark, f"{scratch}/batch", earnings=live_rows, earnings_backup=backup)
    want = incremental_backup(spark, f"{batch_root}/earnings.parquet", f"{batch_root}/earnings_backup.parquet")

    stream_root = write_tables(spark, f"{scratch}/stream", earnings_backup=backup)
    incoming, checkpoint = f"{scratch}/incoming", f"{scratch}/checkpoint"
    backup_path = f"{stream_root}/earnings_backup.parquet"
    _arrive(spark, incoming, "earnings", arrivals[:2])
    _finish(start_backup_stream(spark, incoming, backup_path, checkpoint, max_files_per_trigger=1))
    # A stop, more rows, and a restart from the same checkpoint.
    _arrive(spark, f"{incoming}/later", "earnings", arrivals[2:])
    stream = _finish(start_backup_stream(spark, incoming, backup_path, checkpoint, max_files_per_trigger=1))
    assert sorted_rows(stream.appended(spark)) == sorted_rows(want.rows)


def test_backup_stream_holds_no_batch_in_memory(spark, scratch, monkeypatch):
    root = write_tables(spark, scratch, earnings_backup=[pay_item(1)])
    _arrive(spark, f"{scratch}/incoming", "earnings", [[pay_item(1), pay_item(2), pay_item(2), pay_item(None)]])
    cached = []
    persist = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    stream = _finish(start_backup_stream(spark, f"{scratch}/incoming", f"{root}/earnings_backup.parquet", f"{scratch}/checkpoint"))
    assert [r.earning_id for r in stream.appended(spark).collect()] == [2, 2]
    assert not cached


FEED = [
    [pay_item(20, month=DECEMBER, at=AT), pay_item(10, month=DECEMBER, at=AT)],
    [pay_item(20, month=DECEMBER, at=AT), pay_item(22, month=DECEMBER, amount="1.00", at=AT)],
    [
        pay_item(22, month=DECEMBER, amount="2.00", at=AT),
        pay_item(20, month=DECEMBER, run=SUPPLEMENTARY, at=AT),
        pay_item(30, month=DECEMBER, run=SUPPLEMENTARY, at=AT),
        pay_item(31, month=DECEMBER, run=3, at=AT),
    ],
]


def test_feed_stream_checks_layout_before_writing(spark, scratch):
    root = write_tables(spark, scratch, earnings=[pay_item(10)])
    drifted = table(spark, "staging_layout", [(p, "employee" if p == 2 else n, t) for p, n, t in STAGING])
    _arrive(spark, f"{scratch}/incoming", "payroll_feed", FEED[:1])
    with pytest.raises(LayoutCheckError):
        start_feed_stream(
            spark, f"{scratch}/incoming", f"{root}/earnings.parquet", drifted, f"{scratch}/checkpoint", DECEMBER,
            CLOSE_ORDER,
        )
    assert read_table(spark, f"{root}/earnings.parquet").count() == 1


def test_status_stream_final_state_equals_batch_sync(spark, scratch):
    staff = [staff_row(1, 7), staff_row(2, 8, dismissal=dt.date(2020, 1, 1)), staff_row(3, 9, active=0), staff_row(4, 7)]
    arrivals = [
        [hr_row(7, dt.date(2026, 11, 30)), hr_row(8, dt.date(2026, 6, 1))],
        [hr_row(8), hr_row(9, dt.date(2026, 2, 2)), hr_row(None, dt.date(2026, 2, 2))],
        [hr_row(7, dt.date(2026, 1, 1)), hr_row(8, dt.date(2026, 10, 1))],
    ]
    hr = [row for batch in arrivals for row in batch]
    root = write_tables(spark, scratch, staff=staff, hr_status=hr)
    want = termination_sync(spark, f"{root}/staff.parquet", f"{root}/hr_status.parquet", f"{scratch}/batch_out")
    incoming, checkpoint, snapshots = f"{scratch}/incoming", f"{scratch}/checkpoint", f"{scratch}/snapshots"
    # Arrivals in reverse order, with a restart between them.
    _arrive(spark, incoming, "hr_status", arrivals[::-1][:2])
    _finish(start_status_stream(spark, f"{root}/staff.parquet", incoming, snapshots, checkpoint, max_files_per_trigger=1))
    _arrive(spark, f"{incoming}/later", "hr_status", arrivals[::-1][2:])
    stream = _finish(
        start_status_stream(spark, f"{root}/staff.parquet", incoming, snapshots, checkpoint, max_files_per_trigger=1)
    )
    got = stream.latest(spark)
    assert got.columns == STAFF.names
    assert sorted_rows(got) == sorted_rows(want.rows)


def test_one_status_row_rewrites_one_bucket_of_staff(spark, scratch):
    staff = [staff_row(i, i) for i in range(1, 40)] + [staff_row(50, 5), staff_row(60, None)]
    root = write_tables(spark, scratch, staff=staff)
    incoming, snapshots = f"{scratch}/incoming", f"{scratch}/snapshots"
    first, later = dt.date(2026, 11, 30), dt.date(2026, 12, 9)
    for n, rows in enumerate([[hr_row(i, first) for i in range(1, 9)], [hr_row(5, later)]]):
        _arrive(spark, f"{incoming}/{n}", "hr_status", [rows])
        stream = _finish(start_status_stream(spark, f"{root}/staff.parquet", incoming, snapshots, f"{scratch}/checkpoint"))
    batches = sorted(Path(snapshots).glob("batch=*"))
    assert len(list(batches[-1].glob("bucket=*"))) == 1
    found = stream.latest(spark).collect()
    assert sorted(r.staff_id for r in found) == sorted(r[0] for r in staff)
    assert {r.staff_id: r.dismissal_date for r in found if r.dismissal_date} == {i: first for i in range(1, 9)} | {5: later, 50: later}


def _text_amount_rows(spark, keys_and_amounts):
    """Made-up December feed rows whose amount column is text."""
    rows = [pay_item(k, month=DECEMBER, at=AT) for k, _ in keys_and_amounts]
    amounts = spark.createDataFrame(list(keys_and_amounts), "earning_id bigint, amount string")
    return table(spark, "payroll_feed", rows).drop("amount").join(amounts, "earning_id").select(*STAGING_NAMES)


STAGING_NAMES = [name for _, name, _ in STAGING]


def test_feed_stream_converts_text_and_stops_on_a_bad_value(spark, scratch):
    root = write_tables(spark, scratch, earnings=[pay_item(1)])
    layout = table(spark, "staging_layout", STAGING)
    incoming, checkpoint = f"{scratch}/incoming", f"{scratch}/checkpoint"
    _text_amount_rows(spark, [(40, " 7.25 "), (41, "-1")]).coalesce(1).write.parquet(f"{incoming}/a")

    def start(**trigger):
        return start_feed_stream(
            spark, incoming, f"{root}/earnings.parquet", layout, checkpoint, DECEMBER, CLOSE_ORDER, **trigger
        )

    running = start(available_now=False, processing_time="1 second")
    running.query.processAllAvailable()
    assert sorted((r.earning_id, str(r.amount)) for r in running.appended(spark).collect()) == [(40, "7.25"), (41, "-1.00")]
    # A file arriving while the stream runs, with a value that does not convert, stops it.
    _text_amount_rows(spark, [(42, "n/a")]).coalesce(1).write.parquet(f"{incoming}/b")
    with pytest.raises(StreamingQueryException, match="do not convert"):
        running.query.awaitTermination(120)
    assert sorted(r.earning_id for r in running.appended(spark).collect()) == [40, 41]
    # A restart checks the files again and refuses before writing.
    with pytest.raises(LayoutCheckError):
        start()
