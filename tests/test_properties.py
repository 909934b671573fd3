"""Properties on random small tables: NULLs, repeats and shared keys drawn on purpose."""

import datetime as dt

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import hr_row, pay_item, staff_row, table
from tidemark.operators.not_in import not_in_by_keys
from tidemark.operators.status import match_status, status_by_staff, synced

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=8)
dates = st.one_of(st.none(), st.dates(dt.date(2025, 1, 1), dt.date(2025, 1, 5)))


@SETTINGS
@given(left=keys, right=keys)
def test_key_first_not_in_equals_sql_not_in(spark, left, right):
    con = duckdb.connect()
    con.execute("CREATE TABLE l (k BIGINT)")
    con.execute("CREATE TABLE r (k BIGINT)")
    for name, values in (("l", left), ("r", right)):
        if values:
            con.executemany(f"INSERT INTO {name} VALUES (?)", [(v,) for v in values])
    want = sorted((r[0] for r in con.execute("SELECT k FROM l WHERE k NOT IN (SELECT k FROM r)").fetchall()), key=repr)
    live = table(spark, "earnings", [pay_item(k) for k in left])
    backup = table(spark, "earnings_backup", [pay_item(k) for k in right])
    got = sorted((r.earning_id for r in not_in_by_keys(live, backup, "earning_id").collect()), key=repr)
    assert got == want


def _sync_by_hand(staff, hr):
    by_number = {}
    for number, _, date, _, _ in hr:
        if number is not None:
            by_number.setdefault(number, []).append(date)
    result = {}
    for row in staff:
        staff_id, number, active, old = row[0], row[1], row[6], row[7]
        if active == 1 and number in by_number:
            known = [d for d in by_number[number] if d is not None]
            result[staff_id] = max(known) if known else None
        else:
            result[staff_id] = old
    return result


@SETTINGS
@given(
    staff=st.lists(
        st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.sampled_from([1, 0, None]), dates), max_size=6
    ),
    hr=st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), dates), max_size=8),
)
def test_sync_equals_the_update_by_hand_and_is_idempotent(spark, staff, hr):
    staff_rows = [staff_row(i + 1, n, active=a, dismissal=d) for i, (n, a, d) in enumerate(staff)]
    hr_rows = [hr_row(n, d) for n, d in hr]
    staff_df, hr_df = table(spark, "staff", staff_rows), table(spark, "hr_status", hr_rows)
    status = status_by_staff(hr_df)
    once = synced(match_status(staff_df, status), staff_df.columns)
    got = {r.staff_id: r.dismissal_date for r in once.collect()}
    assert got == _sync_by_hand(staff_rows, hr_rows)
    twice = synced(match_status(once, status), staff_df.columns)
    assert {r.staff_id: r.dismissal_date for r in twice.collect()} == got
