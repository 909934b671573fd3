"""The staging column check and the strict text conversion rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import STAGING
from tidemark.functions.conversion import convert_text
from tidemark.operators.column_check import Column, check_columns

EXPECTED = [Column(p, n, t) for p, n, t in STAGING[:3]]


def _statuses(df):
    return [(row[0], row[5], row[6], row[7]) for row in check_columns(df, EXPECTED).rows]


def test_matching_columns_pass_and_names_ignore_case(spark):
    df = spark.createDataFrame([(1, 2, dt.date(2026, 12, 1))], "EARNING_ID bigint, Staff_No bigint, pay_month date")
    assert _statuses(df) == [(1, "ok", 0, False), (2, "ok", 0, False), (3, "ok", 0, False)]


def test_missing_extra_and_renamed_columns_block(spark):
    short = spark.createDataFrame([(1, 2)], "earning_id bigint, staff bigint")
    assert _statuses(short) == [(1, "ok", 0, False), (2, "name_mismatch", None, True), (3, "missing", None, True)]
    wide = spark.createDataFrame([(1, 2, dt.date(2026, 12, 1), "x")], "earning_id bigint, staff_no bigint, pay_month date, obs string")
    assert _statuses(wide)[-1] == (4, "extra", None, True)


def test_type_mismatch_blocks_only_with_unconvertible_values(spark):
    clean = spark.createDataFrame([(" 1", "0002", "2026-12-01"), (None, "3", None)], "a string, b string, c string")
    clean = clean.toDF("earning_id", "staff_no", "pay_month")
    assert _statuses(clean) == [(1, "type_mismatch", 0, False), (2, "type_mismatch", 0, False), (3, "type_mismatch", 0, False)]
    dirty = spark.createDataFrame([("1", "x", "01/12/2026")], "earning_id string, staff_no string, pay_month string")
    assert _statuses(dirty) == [(1, "type_mismatch", 0, False), (2, "type_mismatch", 1, True), (3, "type_mismatch", 1, True)]


@pytest.mark.parametrize(
    "text, type_name, value",
    [
        (" 42 ", "bigint", 42),
        ("000000123", "bigint", 123),
        ("-7", "int", -7),
        ("4.2", "int", None),
        ("", "bigint", None),
        ("99999999999", "int", None),
        ("1234.56", "decimal(18,2)", Decimal("1234.56")),
        (" 12.5 ", "decimal(18,2)", Decimal("12.50")),
        ("1.234,56", "decimal(18,2)", None),
        ("n/a", "decimal(18,2)", None),
        ("1.234", "decimal(18,2)", None),
        ("2026-12-01", "date", dt.date(2026, 12, 1)),
        ("01/12/2026", "date", None),
        ("2026-02-30", "date", None),
        ("2026-12-03 08:15:00", "timestamp", dt.datetime(2026, 12, 3, 8, 15)),
        ("2026-12-03T08:15:00", "timestamp", None),
        (" keep me ", "string", " keep me "),
    ],
)
def test_strict_conversion(spark, text, type_name, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(convert_text(F.col("t"), type_name).alias("v")).first().v == value


def test_two_swapped_columns_give_two_name_mismatches(spark):
    swapped = spark.createDataFrame([(2, 1, dt.date(2026, 12, 1))], "staff_no bigint, earning_id bigint, pay_month date")
    assert _statuses(swapped) == [(1, "name_mismatch", None, True), (2, "name_mismatch", None, True), (3, "ok", 0, False)]
