"""Every read-only report matches the SQL kept beside it, on the sf0.01 tables and on the odd ones."""

from pathlib import Path

import pytest

from tests.oracle import assert_same_rows, data_dir
from tidemark.plans import backup, backup_reports, close, earnings_reports, feed_reports, portal, staff_reports

MODULES = (backup, backup_reports, close, earnings_reports, feed_reports, portal, staff_reports)
PLANS = Path(backup_reports.__file__).parent


def _reports():
    found = {}
    for sql in sorted(PLANS.glob("*.sql")):
        for module in MODULES:
            fn = getattr(module, sql.stem, None)
            if callable(fn):
                found[sql.stem] = (fn, sql.read_text())
    return found


REPORTS = _reports()


def test_every_sql_file_has_its_report():
    assert sorted(REPORTS) == sorted(p.stem for p in PLANS.glob("*.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, name, scale):
    fn, sql = REPORTS[name]
    root = data_dir(scale)
    assert_same_rows(fn(spark, root), root, sql)
