"""Selecting a payroll run from the HR extract and finding the rows to load.

A run is the extract's rows of one pay month and run type. Rows equal in all
columns count once; rows whose key already occurs in earnings are skipped;
distinct rows sharing a new key all load. When several runs load in one
close, a key loaded by an earlier run is skipped by a later one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.layouts import check_run_type
from tidemark.operators.not_in import not_exists

KEY = "earning_id"


def select_run(feed: DataFrame, pay_month: dt.date, run_type: int) -> DataFrame:
    """The extract's rows of one run, repeats kept; an unknown run type is an error."""
    rt = check_run_type(run_type)
    return feed.where((F.col("pay_month") == F.lit(pay_month)) & (F.col("run_type") == F.lit(rt)))


def key_bounds(df: DataFrame, key: str = KEY) -> tuple:
    """Smallest and greatest key of ``df`` (one tiny aggregate)."""
    row = df.agg(F.min(key), F.max(key)).first()
    return row[0], row[1]


def loaded_keys(earnings: DataFrame, candidates: DataFrame, key: str = KEY, bounds: tuple | None = None) -> DataFrame:
    """Distinct earnings keys that could match ``candidates``' keys.

    Earnings keys grow in load order, so the scan is bounded to the key range
    of the candidates with literal bounds, which reach the Parquet reader as
    pushed filters and skip row groups whose statistics lie outside it. Callers that
    know the range already pass it as ``bounds``.
    """
    low, high = bounds or key_bounds(candidates, key)
    keys = earnings.select(key).where(F.col(key).isNotNull())
    if low is None:
        return keys.where(F.lit(False)).distinct()
    return keys.where(F.col(key).between(F.lit(low), F.lit(high))).distinct()


def new_rows(run: DataFrame, loaded: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct rows of ``run`` whose key is not among ``loaded`` keys."""
    return not_exists(run.distinct(), loaded, key)


def planned_loads(
    feed: DataFrame, earnings: DataFrame, pay_month: dt.date, run_types: tuple[int, ...], key: str = KEY
) -> DataFrame:
    """The rows that ``run_types`` would append when they load in order, without writing.

    One search finds the rows whose key earnings lacks, for all runs at once. Of
    these, a key offered by several runs goes to the first of them; rows without
    a key always load.
    """
    for rt in run_types:
        check_run_type(rt)
    offered = feed.where((F.col("pay_month") == F.lit(pay_month)) & F.col("run_type").isin(*run_types))
    new = new_rows(offered, loaded_keys(earnings, offered, key), key)
    turn = F.array_position(F.array(*[F.lit(rt) for rt in run_types]), F.col("run_type"))
    # Each row without a key is a group of its own, so that they spread over all tasks.
    same_key = Window.partitionBy(key, F.when(F.col(key).isNull(), F.monotonically_increasing_id()))
    return (
        new.withColumn("_turn", turn)
        .withColumn("_first", F.min("_turn").over(same_key))
        .where(F.col("_turn") == F.col("_first"))
        .drop("_turn", "_first")
    )
