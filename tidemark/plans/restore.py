"""A restore drill: earnings rebuilt from the backup and the HR extract alone, and what that would get wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.layouts import EARNINGS, RUN_TYPES
from tidemark.operators.not_in import not_exists
from tidemark.sources.tables import TableSet, write_snapshot

KEY = "earning_id"


def rebuilt_earnings(spark: SparkSession, tables: TableSet) -> DataFrame:
    """The backup's rows, and the extract's distinct rows of all known runs whose keys the backup lacks."""
    backup = tables.read(spark, "earnings_backup")
    feed = tables.read(spark, "payroll_feed").where(F.col("run_type").isin(*RUN_TYPES)).toDF(*EARNINGS.names)
    keys = backup.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    return backup.unionByName(not_exists(feed.distinct(), keys, KEY))


def earnings_restore_drill(spark: SparkSession, tables: TableSet | str, path: str | None = None) -> DataFrame:
    """Per pay month, what a recovery would lose, add or change; the rebuilt table is written to ``path``.

    Rows of both tables are compared by key over all months. The versions of a key are
    its distinct rows without ``loaded_at``, which a recovery can't know. Every row is
    shuffled once as a version and once, much reduced, by key. Only ``path`` is written,
    by default a new snapshot of ``earnings_rebuilt``.
    """
    tables = TableSet.of(tables)
    rebuilt = write_snapshot(rebuilt_earnings(spark, tables), path or tables.new_snapshot("earnings_rebuilt"))
    live = tables.read(spark, "earnings")
    both = live.withColumn("_live", F.lit(1)).unionByName(rebuilt.withColumn("_live", F.lit(0)))
    row = [c for c in EARNINGS.names if c != "loaded_at"]
    versions = both.groupBy(*row).agg(F.sum("_live").alias("live"), F.sum(1 - F.col("_live")).alias("rebuilt"))

    rows = versions.groupBy("pay_month").agg(F.sum("live").alias("live_rows"), F.sum("rebuilt").alias("rebuilt_rows"))
    held = lambda side: F.collect_set(F.when(F.col(side) > 0, F.col("pay_month")))
    keys = versions.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        held("live").alias("live_months"), held("rebuilt").alias("rebuilt_months"),
        F.max((F.col("live") > 0) != (F.col("rebuilt") > 0)).alias("differs"),
    )
    lost, extra = F.size("rebuilt_months") == 0, F.size("live_months") == 0
    fault = F.when(lost, F.lit("lost")).when(extra, F.lit("extra")).otherwise(F.lit("changed"))
    faults = (
        keys.where("differs")
        .select(fault.alias("fault"), F.explode(F.when(extra, F.col("rebuilt_months")).otherwise(F.col("live_months"))).alias("_month"))
        .groupBy("_month")
        .agg(*[F.count_if(F.col("fault") == f).alias(f"{f}_keys") for f in ("lost", "extra", "changed")])
    )
    counts = [F.coalesce(f"{f}_keys", F.lit(0)).cast("bigint").alias(f"{f}_keys") for f in ("lost", "extra", "changed")]
    return rows.join(faults, F.col("pay_month") == F.col("_month"), "left").select("pay_month", "live_rows", "rebuilt_rows", *counts)
