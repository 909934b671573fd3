"""The backup job: what it appends, reruns, bootstrap, and the monthly replay."""

import datetime as dt

from tests.builders import pay_item, sorted_rows, table, write_tables
from tidemark.layouts import EARNINGS
from tidemark.plans import backup as backup_plan
from tidemark.plans.backup import backup_monthly_replay, bootstrap_backup, incremental_backup
from tidemark.sources.tables import append_rows, bind_by_position, read_table


def test_backup_appends_missing_rows_then_nothing(spark, scratch):
    live = [pay_item(1), pay_item(2), pay_item(2), pay_item(5), pay_item(None), pay_item(3, amount="99.00")]
    backup = [pay_item(3), pay_item(4)]
    root = write_tables(spark, scratch, earnings=live, earnings_backup=backup)
    first = incremental_backup(spark, f"{root}/earnings.parquet", f"{root}/earnings_backup.parquet")
    assert first.count == 4
    assert sorted_rows(first.rows) == sorted([tuple(pay_item(k)) for k in (1, 2, 2, 5)], key=repr)
    after = read_table(spark, f"{root}/earnings_backup.parquet", EARNINGS)
    assert after.count() == 6
    # The edited row 3 keeps its old amount in the backup.
    assert {r.amount for r in after.where("earning_id = 3").collect()} == {pay_item(3)[7]}
    second = incremental_backup(spark, f"{root}/earnings.parquet", f"{root}/earnings_backup.parquet")
    assert second.count == 0 and second.rows.count() == 0


def test_next_backup_compares_only_later_loads_until_something_else_changes(spark, scratch, monkeypatch):
    root = write_tables(spark, scratch, earnings=[pay_item(1), pay_item(None)], earnings_backup=[pay_item(9)])
    live, backup = f"{root}/earnings.parquet", f"{root}/earnings_backup.parquet"
    compared = []
    search = backup_plan.not_in_by_keys

    def noted(left, *rest):
        compared.append(sorted(r.earning_id or 0 for r in left.collect()))
        return search(left, *rest)

    monkeypatch.setattr(backup_plan, "not_in_by_keys", noted)

    def run(*loaded):
        if loaded:
            append_rows(table(spark, "earnings", [pay_item(k) for k in loaded]), live, EARNINGS)
        return sorted(r.earning_id for r in incremental_backup(spark, live, backup).rows.collect())

    assert run(2) == [1, 2]
    assert run(3, 3, 1, None) == [3, 3]
    assert run() == []
    assert compared == [[0, 1, 2], [0, 1, 3, 3], []]
    # Rows that reach either table's own files by another way are found too.
    table(spark, "earnings", [pay_item(4)]).write.mode("append").parquet(live)
    assert run(5) == [4, 5]
    table(spark, "earnings", [pay_item(None)]).write.mode("append").parquet(backup)
    assert run(6) == []


def test_backup_with_null_key_copies_nothing(spark, scratch):
    root = write_tables(spark, scratch, earnings=[pay_item(1)], earnings_backup=[pay_item(None)])
    assert incremental_backup(spark, f"{root}/earnings.parquet", f"{root}/earnings_backup.parquet").count == 0


def test_bootstrap_copies_everything_then_null_keys_stop_later_runs(spark, scratch):
    root = write_tables(spark, scratch, earnings=[pay_item(1), pay_item(None), pay_item(1)])
    first = bootstrap_backup(spark, f"{root}/earnings.parquet", f"{root}/backup.parquet")
    assert first.count == 3
    append_rows(table(spark, "earnings", [pay_item(8)]), f"{root}/earnings.parquet", EARNINGS)
    assert incremental_backup(spark, f"{root}/earnings.parquet", f"{root}/backup.parquet").count == 0


def test_append_binds_columns_by_position(spark):
    swapped = table(spark, "earnings", [pay_item(1)]).withColumnRenamed("staff_no", "who")
    bound = bind_by_position(swapped, EARNINGS)
    assert bound.columns == EARNINGS.names
    assert bound.first().staff_no == 7


def test_monthly_replay_matches_month_by_month_backups(spark, scratch):
    def at(month, day=3):
        return dt.datetime(2026, month, day, 10, 0)

    rows = [
        pay_item(1, at=at(1)), pay_item(2, at=at(1)), pay_item(2, at=at(3)),
        pay_item(3, at=at(3)), pay_item(3, at=at(3)), pay_item(4, at=at(5, 31)),
    ]
    root = write_tables(spark, scratch, earnings=rows)
    replay = {r.load_month: (r.rows_added, r.backup_rows) for r in backup_monthly_replay(spark, root).collect()}
    # Brute force: one real backup per month over the rows loaded so far.
    backup = f"{scratch}/replay_backup.parquet"
    spark.createDataFrame([], EARNINGS).write.parquet(backup)
    total = 0
    for month in range(1, 6):
        live = f"{scratch}/live_{month}.parquet"
        end = dt.datetime(2026, month + 1, 1)
        spark.createDataFrame([r for r in rows if r[-1] < end], EARNINGS).write.parquet(live)
        added = incremental_backup(spark, live, backup).count
        total += added
        assert replay[dt.date(2026, month, 1)] == (added, total)
