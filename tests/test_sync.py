"""The termination sync: which rows change, how conflicts resolve, and what it never touches."""

import datetime as dt

import pytest

from tests.builders import hr_row, sorted_rows, staff_row, write_tables
from tidemark.layouts import STAFF
from tidemark.plans.sync import TerminationConflictError, snapshot_changes, termination_sync
from tidemark.sources.tables import exists, read_table

OLD = dt.date(2020, 5, 5)
D1 = dt.date(2026, 3, 1)
D2 = dt.date(2026, 9, 30)

STAFF_ROWS = [
    staff_row(1, 100, active=1, dismissal=None),  # set
    staff_row(2, 200, active=1, dismissal=OLD),  # cleared by an HR row without a date
    staff_row(3, 300, active=0, dismissal=None),  # inactive: untouched
    staff_row(4, 400, active=None, dismissal=OLD),  # NULL flag: untouched
    staff_row(5, 500, active=1, dismissal=OLD),  # no HR row: untouched
    staff_row(6, None, active=1, dismissal=OLD),  # NULL staff number never matches
    staff_row(7, 100, active=1, dismissal=OLD),  # second record of 100: updated alike
    staff_row(8, 800, active=1, dismissal=OLD),  # several HR rows: latest non-NULL date
]
HR_ROWS = [
    hr_row(100, D1), hr_row(100, D1),
    hr_row(200, None, "ACT"),
    hr_row(300, D2), hr_row(400, D2),
    hr_row(None, D2),
    hr_row(800, D1), hr_row(800, None, "ACT"), hr_row(800, D2),
    hr_row(999, D2),
]


def _sync(spark, root, out, on_conflict="latest"):
    return termination_sync(spark, f"{root}/staff.parquet", f"{root}/hr_status.parquet", out, on_conflict)


def test_sync_rules(spark, scratch):
    root = write_tables(spark, scratch, staff=STAFF_ROWS, hr_status=HR_ROWS)
    result = _sync(spark, root, f"{scratch}/out")
    dates = {r.staff_id: r.dismissal_date for r in result.rows.collect()}
    assert dates == {1: D1, 2: None, 3: None, 4: OLD, 5: OLD, 6: OLD, 7: D1, 8: D2}
    assert result.matched == 4  # staff 1, 2, 7 and 8, changed or not
    assert result.rows.count() == len(STAFF_ROWS)
    assert result.rows.columns == STAFF.names


def test_sync_is_idempotent(spark, scratch):
    root = write_tables(spark, scratch, staff=STAFF_ROWS, hr_status=HR_ROWS)
    once = _sync(spark, root, f"{scratch}/once")
    twice = termination_sync(spark, once.path, f"{root}/hr_status.parquet", f"{scratch}/twice")
    assert sorted_rows(once.rows) == sorted_rows(twice.rows)


def test_strict_sync_refuses_conflicts_and_writes_nothing(spark, scratch):
    root = write_tables(spark, scratch, staff=STAFF_ROWS, hr_status=HR_ROWS)
    with pytest.raises(TerminationConflictError) as refused:
        _sync(spark, root, f"{scratch}/strict", on_conflict="error")
    assert refused.value.staff_numbers == [800]
    assert not exists(spark, f"{scratch}/strict")


def test_strict_sync_lists_every_conflict(spark, scratch):
    numbers = list(range(1, 31))
    staff = [staff_row(n, n) for n in numbers]
    status = [hr_row(n, d) for n in numbers for d in (D1, D2)]
    root = write_tables(spark, scratch, staff=staff, hr_status=status)
    with pytest.raises(TerminationConflictError, match="30 matched") as refused:
        _sync(spark, root, f"{scratch}/strict", on_conflict="error")
    assert refused.value.staff_numbers == numbers
    assert spark.read.parquet(refused.value.path).count() == 30


def test_strict_sync_passes_without_conflicts(spark, scratch):
    root = write_tables(spark, scratch, staff=STAFF_ROWS[:2], hr_status=[hr_row(100, D1), hr_row(100, D1)])
    result = _sync(spark, root, f"{scratch}/strict", on_conflict="error")
    assert read_table(spark, result.path, STAFF).count() == 2


def test_snapshot_changes_lists_each_kind(spark, scratch):
    before = [staff_row(1, 100, dismissal=None), staff_row(2, 200, dismissal=OLD), staff_row(3, 300, dismissal=OLD),
              staff_row(4, 400, dismissal=D1), staff_row(5, 500, dismissal=OLD)]
    after = [staff_row(1, 100, dismissal=D1), staff_row(2, 200, dismissal=None), staff_row(3, 300, dismissal=D2),
             staff_row(4, 400, dismissal=D1), staff_row(6, 600, dismissal=None)]
    write_tables(spark, f"{scratch}/a", staff=before)
    write_tables(spark, f"{scratch}/b", staff=after)
    got = {r.staff_id: (r.old_date, r.new_date, r.change) for r in snapshot_changes(
        spark, f"{scratch}/a/staff.parquet", f"{scratch}/b/staff.parquet").collect()}
    assert got == {
        1: (None, D1, "set"), 2: (OLD, None, "clear"), 3: (OLD, D2, "overwrite"),
        5: (OLD, None, "removed"), 6: (None, None, "added"),
    }
