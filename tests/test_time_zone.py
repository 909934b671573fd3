"""Calendar results do not depend on the session time zone."""

import pytest

from tests.oracle import assert_same_rows, data_dir
from tests.test_reports_sql import REPORTS
from tidemark.plans import earnings_reports, feed_reports
from tidemark.plans.backup import backup_monthly_replay

QUERIES = {
    "late_loaded_earnings": earnings_reports.late_loaded_earnings,
    "load_history_by_month": earnings_reports.load_history_by_month,
    "extract_quarantine": feed_reports.extract_quarantine,
    "backup_monthly_replay": backup_monthly_replay,
}


@pytest.fixture()
def far_from_utc(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_in_another_session_time_zone(far_from_utc, name):
    root = data_dir("sf0.01")
    assert_same_rows(QUERIES[name](far_from_utc, root), root, REPORTS[name][1])
