"""The command line runs the jobs on a table folder."""

from tests.builders import DECEMBER, hr_row, pay_item, staff_row, write_tables
from tidemark.__main__ import main


def _root(spark, scratch):
    return write_tables(
        spark,
        scratch,
        earnings=[pay_item(1), pay_item(2)],
        earnings_backup=[pay_item(1)],
        payroll_feed=[pay_item(3, month=DECEMBER), pay_item(4, month=DECEMBER, run=2)],
        staff=[staff_row(1, 7)],
        hr_status=[hr_row(7)],
    )


def test_backup_import_and_sync_commands(spark, scratch, capsys):
    root = _root(spark, scratch)
    assert main(["backup", root], spark) == 0
    assert main(["import", root, "--runs", "0"], spark) == 0
    assert main(["sync", root, "--out", f"{scratch}/staff_next"], spark) == 0
    out = capsys.readouterr().out
    assert "backup: 1 rows appended" in out
    assert "import_monthly: 1 rows appended" in out
    assert "termination_sync: 1 matched staff rows" in out
