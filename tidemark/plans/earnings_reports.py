"""Read-only reports on the live earnings table: keys, repeats and load history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import utc_date, utc_month
from tidemark.layouts import EARNINGS
from tidemark.operators.compare import duplicate_keys, exact_duplicates
from tidemark.sources.tables import TableSet, read_typed

KEY = "earning_id"


def _earnings(spark: SparkSession, root: str) -> DataFrame:
    return TableSet(root).read(spark, "earnings")


def earnings_typed_read(spark: SparkSession, root: str) -> DataFrame:
    """Earnings read with its declared ten-column layout; a file that differs fails the read."""
    return read_typed(spark, TableSet(root).path("earnings"), EARNINGS)


def earnings_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys on more than one earnings row, telling exact repeats from differing rows."""
    return duplicate_keys(_earnings(spark, root), KEY)


def earnings_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Earnings rows that occur more than once, byte for byte, with their number of copies."""
    return exact_duplicates(_earnings(spark, root))


def earnings_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Earnings rows without a key; the NOT IN backup never copies them once the backup has a row."""
    return _earnings(spark, root).where(F.col(KEY).isNull())


def late_loaded_earnings(spark: SparkSession, root: str, months_late: int = 2) -> DataFrame:
    """Rows loaded on or after the first day of the ``months_late``-th month after their pay month (UTC)."""
    earnings = _earnings(spark, root)
    due = F.add_months(F.trunc(F.col("pay_month"), "month"), months_late)
    return earnings.where(utc_date(F.col("loaded_at")) >= due)


def load_history_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Earnings rows loaded per UTC calendar month and run type: the history of past imports."""
    earnings = _earnings(spark, root)
    return earnings.groupBy(utc_month(F.col("loaded_at")).alias("load_month"), "run_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(KEY).alias("distinct_keys"),
        F.count_distinct("pay_month").alias("pay_months"),
    )


def approx_distinct_staff_per_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct staff paid per pay month (HyperLogLog++, relative error ``rsd``), with exact row counts."""
    earnings = _earnings(spark, root)
    return earnings.groupBy("pay_month").agg(
        F.approx_count_distinct("staff_no", rsd).cast("double").alias("distinct_staff"),
        F.count(F.lit(1)).alias("rows"),
    )


def item_desc_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Item codes whose description is spelled more than one way, with the usual spelling.

    Spellings differ by case, accents or blanks. ``usual_desc`` is the most
    frequent spelling, the smallest text among equally frequent ones. Rows
    are first counted per code and spelling, which combines map-side.
    """
    per_spelling = _earnings(spark, root).groupBy("item_code", "item_desc").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("item_code")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("n").cast("bigint").alias("rows"),
            F.min(F.struct((-F.col("n")).alias("_rank"), F.col("item_desc").alias("_desc"))).alias("_usual"),
        )
        .where(F.col("spellings") > 1)
        .select("item_code", "spellings", "rows", F.col("_usual._desc").alias("usual_desc"))
    )
