"""Staging a text delivery: what converts, what is quarantined, and a delivery that passes the check."""

import datetime as dt
from decimal import Decimal

from tests.builders import STAGING, pay_item, write_tables
from tidemark.plans.staging import stage_text_extract

TEXT_COLUMNS = [name for _, name, _ in STAGING]
# Made-up text rows, written the ways a delivery drifts.
GOOD = [
    (" 501", "000000007", "2026-12-01", "0", "I01", " Base pay ", "C", " 1234.56 ", "PM01", "2026-12-20 09:30:00"),
    ("502", "000000008", "2026-12-01", "2", "I02", "Bonus", "C", "-10.5", "PM01", "2026-12-20 09:30:00"),
    ("503", None, "2026-12-01", "1", "I03", "13th", "C", None, "PM01", "2026-12-20 09:30:00"),
]
BAD = [
    ("504", "9", "01/12/2026", "0", "I01", "Base pay", "C", "10.00", "PM01", "2026-12-20 09:30:00"),
    ("505", "9", "2026-12-01", "0", "I01", "Base pay", "C", "1.234,56", "PM01", "2026-12-20 09:30:00"),
    ("x506", "9", "2026-12-01", "0", "I01", "Base pay", "C", "n/a", "PM01", "2026-12-20 9:30"),
]


def _text_table(spark, root, rows, extra=False):
    columns = TEXT_COLUMNS + (["obs"] if extra else [])
    data = [row + ("made up",) if extra else row for row in rows]
    schema = ", ".join(f"`{c}` string" for c in columns)
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{root}/payroll_extract_text.parquet")


def test_staging_converts_and_quarantines(spark, scratch):
    root = write_tables(spark, f"{scratch}/t", earnings=[pay_item(1)])
    _text_table(spark, root, GOOD + BAD, extra=True)
    staged = stage_text_extract(spark, root, f"{scratch}/staging", f"{scratch}/quarantine")
    rows = {r.earning_id: r for r in staged.rows.collect()}
    assert sorted(rows) == [501, 502, 503]
    assert rows[501].staff_no == 7 and rows[501].amount == Decimal("1234.56")
    assert rows[501].item_desc == " Base pay "
    assert rows[503].staff_no is None and rows[503].amount is None
    assert rows[502].extracted_at == dt.datetime(2026, 12, 20, 9, 30)
    faults = {r.earning_id_text: r.bad_columns for r in staged.quarantine.collect()}
    assert faults == {
        "504": ["pay_month"],
        "505": ["amount"],
        "x506": ["earning_id", "amount", "extracted_at"],
    }
