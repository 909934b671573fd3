"""Import jobs: which feed rows load, in which run, and what a rerun or a failed check does."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.builders import DECEMBER, NOVEMBER, pay_item, sorted_rows, table, write_tables
from tidemark.layouts import  SUPPLEMENTARY, THIRTEENTH
from tidemark.operators.imports import select_run
from tidemark.sources.tables import TableSet

AT = dt.datetime(2026, 12, 20, 9, 30)

EARNINGS_ROWS = [pay_item(10, month=DECEMBER), pay_item(11, month=NOVEMBER)]
FEED_ROWS = [
    pay_item(20, month=DECEMBER, at=AT),
    pay_item(21, month=DECEMBER, at=AT), pay_item(21, month=DECEMBER, at=AT),  # sent twice
    pay_item(22, month=DECEMBER, amount="1.00", at=AT), pay_item(22, month=DECEMBER, amount="2.00", at=AT),
    pay_item(10, month=DECEMBER, at=AT),  # already loaded
    pay_item(30, month=DECEMBER, run=SUPPLEMENTARY, at=AT),
    pay_item(20, month=DECEMBER, run=SUPPLEMENTARY, at=AT),  # loaded by the monthly run first
    pay_item(40, month=DECEMBER, run=THIRTEENTH, staff=None, at=AT),
    pay_item(50, month=DECEMBER, run=3, at=AT),  # unknown run type
    pay_item(60, month=NOVEMBER, at=AT),  # late row of an earlier month
    pay_item(11, month=NOVEMBER, at=AT),  # late row already loaded
]


def _tables(spark, scratch, **extra):
    return TableSet(write_tables(spark, scratch, earnings=EARNINGS_ROWS, payroll_feed=FEED_ROWS, **extra))


def _keys(df):
    return sorted(r.earning_id for r in df.collect())


def test_unknown_run_type_is_an_error(spark):
    feed = table(spark, "payroll_feed", FEED_ROWS)
    with pytest.raises(ValueError):
        select_run(feed, DECEMBER, 3)
    assert sorted_rows(select_run(feed, DECEMBER, THIRTEENTH).select("earning_id")) == [(40,)]


def _text_amount_feed(spark, root, amounts):
    """A feed whose amount column arrives as text (made-up values)."""
    rows = [pay_item(70 + i, month=DECEMBER, amount="1.00", at=AT) for i in range(len(amounts))]
    feed = table(spark, "payroll_feed", rows).drop("amount")
    text = spark.createDataFrame([(70 + i, a) for i, a in enumerate(amounts)], "earning_id bigint, amount string")
    ordered = feed.join(text, "earning_id").select(
        "earning_id", "staff_no", "pay_month", "run_type", "item_code", "item_desc", "entry_kind", "amount", "body_code", "extracted_at"
    )
    ordered.coalesce(1).write.parquet(f"{root}/payroll_feed.parquet")
