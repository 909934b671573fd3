"""NOT IN as a null-aware anti join: the three cases, repeats, and the plan at scale."""

import duckdb
import pytest

from tests.builders import pay_item, sorted_rows, table
from tidemark.operators.not_in import exists_in, not_exists, not_in, not_in_by_keys

CASES = {
    "empty right keeps every row, NULL keys too": ([1, 2, None, 2], []),
    "a NULL right key keeps nothing": ([1, 2, None], [5, None]),
    "plain: non-NULL keys the right lacks, repeats kept": ([1, 2, 2, 3, None, 4], [3, 9, 9]),
    "right covers everything": ([1, 2], [2, 1]),
    "left empty": ([], [1, None]),
}


def _sql_not_in(left, right):
    con = duckdb.connect()
    con.execute("CREATE TABLE l (k BIGINT)")
    con.execute("CREATE TABLE r (k BIGINT)")
    if left:
        con.executemany("INSERT INTO l VALUES (?)", [(k,) for k in left])
    if right:
        con.executemany("INSERT INTO r VALUES (?)", [(k,) for k in right])
    return sorted((row[0] for row in con.execute("SELECT k FROM l WHERE k NOT IN (SELECT k FROM r)").fetchall()), key=repr)


@pytest.mark.parametrize("case", sorted(CASES))
def test_not_in_matches_sql(spark, case):
    left, right = CASES[case]
    live = table(spark, "earnings", [pay_item(k) for k in left])
    backup = table(spark, "earnings_backup", [pay_item(k) for k in right])
    got = sorted((r.earning_id for r in not_in(live, backup, "earning_id").collect()), key=repr)
    assert got == _sql_not_in(left, right)


@pytest.mark.parametrize("limit", ["-1", "10MB"], ids=["shuffled rows", "broadcast keys"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_not_in_by_keys_matches_sql(spark, case, limit):
    left, right = CASES[case]
    live = table(spark, "earnings", [pay_item(k) for k in left])
    backup = table(spark, "earnings_backup", [pay_item(k) for k in right])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        result = not_in_by_keys(live, backup, "earning_id")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert result.columns == live.columns
    assert sorted((r.earning_id for r in result.collect()), key=repr) == _sql_not_in(left, right)


def test_not_in_keeps_columns_and_order(spark):
    live = table(spark, "earnings", [pay_item(1, amount=None), pay_item(2)])
    backup = table(spark, "earnings_backup", [pay_item(2)])
    result = not_in(live, backup, "earning_id")
    assert result.columns == live.columns
    assert sorted_rows(result) == [tuple(pay_item(1, amount=None))]


def test_not_exists_and_exists_treat_null_keys_as_unmatched(spark):
    live = table(spark, "earnings", [pay_item(1), pay_item(None), pay_item(3)])
    backup = table(spark, "earnings_backup", [pay_item(3), pay_item(None)])
    assert sorted((r.earning_id for r in not_exists(live, backup, "earning_id").collect()), key=repr) == [1, None]
    assert [r.earning_id for r in exists_in(live, backup, "earning_id").collect()] == [3]


def test_not_in_does_not_broadcast_the_right_side(spark, capsys):
    """A literal NOT IN would broadcast every backup key; this plan shuffles instead."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        live = spark.range(1000).selectExpr("id AS earning_id", "id % 7 AS staff_no")
        backup = spark.range(0, 2000, 2).selectExpr("id AS earning_id")
        result = not_in(live, backup, "earning_id")
        result.explain("formatted")
        plan = capsys.readouterr().out
        assert result.count() == 500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
