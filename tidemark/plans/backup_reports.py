"""Read-only reports on earnings and its append-only backup.

Each function takes a Spark session and the root of a table set and returns a
DataFrame; nothing is written. "Missing" always means SQL ``NOT IN`` on
``earning_id``, as the backup step applies it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.bloom import surely_absent
from tidemark.operators.compare import is_same, is_stale, key_comparison
from tidemark.operators.not_in import RIGHT_EMPTY, RIGHT_HAS_NULL, RIGHT_PLAIN, distinct_keys, not_exists_by_keys, not_in_by_keys, not_in_case, rows_with_keys
from tidemark.operators.sequence import exclusive_max, spread, with_previous
from tidemark.plans.period import close_month, previous_month
from tidemark.sources.tables import TableSet

KEY = "earning_id"

# Keys that share one filter of the approximate search, on average.
KEYS_PER_FILTER = 200_000


def _live_and_backup(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    tables = TableSet(root)
    return tables.read(spark, "earnings"), tables.read(spark, "earnings_backup")


def missing_rows(live: DataFrame, backup: DataFrame) -> DataFrame:
    """Earnings rows the backup lacks under ``NOT IN`` on the key; only key columns are shuffled."""
    return not_in_by_keys(live, backup, KEY)


def backup_missing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Earnings rows missing from the backup: what the next backup would copy."""
    return missing_rows(*_live_and_backup(spark, root))


def backup_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Highest key of earnings and of its backup beside the number of rows the backup lacks."""
    live, backup = _live_and_backup(spark, root)
    live_max = live.agg(F.max(KEY)).scalar()
    backup_max = backup.agg(F.max(KEY)).scalar()
    return missing_rows(live, backup).agg(
        live_max.alias("live_max_key"),
        backup_max.alias("backup_max_key"),
        F.count(F.lit(1)).alias("missing_rows"),
    )


def key_high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Highest earnings key and row count of earnings, its backup and the HR feed."""
    tables = TableSet(root)
    parts = [
        tables.read(spark, name).agg(
            F.lit(name).alias("table_name"),
            F.max(KEY).alias("max_key"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for name in ("earnings", "earnings_backup", "payroll_feed")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def backup_missing_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows missing from the backup per pay month, with their total amount."""
    return (
        backup_missing_rows(spark, root)
        .groupBy("pay_month")
        .agg(F.count(F.lit(1)).alias("missing_rows"), F.sum("amount").alias("missing_amount"))
    )


def backup_gaps_below_max(spark: SparkSession, root: str) -> DataFrame:
    """Missing rows at or below the backup's highest key: those a ``key > max`` shortcut would lose."""
    live, backup = _live_and_backup(spark, root)
    backup_max = backup.agg(F.max(KEY)).scalar()
    return missing_rows(live, backup).where(F.col(KEY) <= backup_max)


def backup_missing_previous_month(spark: SparkSession, root: str) -> DataFrame:
    """Missing rows of the month before the close: the month the backup step is meant to bring in."""
    month = previous_month(close_month(spark, TableSet(root)))
    return backup_missing_rows(spark, root).where(F.col("pay_month") == F.lit(month))


def backup_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Backup rows with a NULL key; while one exists the ``NOT IN`` backup copies nothing."""
    return TableSet(root).read(spark, "earnings_backup").where(F.col(KEY).isNull())


def backup_orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Backup rows whose key no longer exists in earnings (deleted from the live table).

    Orphans are few, so their keys are found first and only those rows read
    from the backup; the backup's rows are never shuffled whole.
    """
    live, backup = _live_and_backup(spark, root)
    return not_exists_by_keys(backup, live, KEY)


def backup_stale_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keys in both tables whose rows differ, because the live row changed after its backup."""
    live, backup = _live_and_backup(spark, root)
    return (
        key_comparison(live, backup, KEY, value="amount")
        .where(is_stale())
        .select(
            KEY,
            "live_rows",
            "backup_rows",
            F.col("live_value").alias("live_amount"),
            F.col("backup_value").alias("backup_amount"),
        )
    )


def backup_key_diff_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: rows missing from the backup, orphaned backup rows, stale keys and keys that agree."""
    live, backup = _live_and_backup(spark, root)
    case = not_in_case(backup.select(KEY), KEY)
    live_null_rows = live.where(F.col(KEY).isNull()).agg(F.count(F.lit(1))).scalar()
    per_key = key_comparison(live, backup, KEY)
    absent = F.col("backup_distinct") == 0
    plain_missing = F.coalesce(F.sum(F.when(absent, F.col("live_rows"))), F.lit(0))
    missing = (
        F.when(case == F.lit(RIGHT_HAS_NULL), F.lit(0))
        .when(case == F.lit(RIGHT_EMPTY), plain_missing + live_null_rows)
        .otherwise(plain_missing)
    )
    return per_key.agg(
        missing.cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.when(F.col("live_distinct") == 0, F.col("backup_rows"))), F.lit(0))
        .cast("bigint")
        .alias("orphan_rows"),
        F.count_if(is_stale()).alias("stale_keys"),
        F.count_if(is_same()).alias("same_keys"),
    )


def backup_missing_key_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Runs of neighbouring earnings keys that are all missing from the backup.

    The sequence is the distinct non-NULL keys of earnings; keys absent from
    earnings do not break a run. Each run reports its first and last key, its
    number of keys and its number of earnings rows.
    """
    live, backup = _live_and_backup(spark, root)
    case = not_in_case(backup.select(KEY), KEY)
    # Both sides are dealt out alike, by the larger one, so that no task holds more keys on a larger table.
    most = max(table.agg(F.count(KEY)).first()[0] for table in (live, backup))
    in_backup = distinct_keys(spread(backup.select(KEY).where(F.col(KEY).isNotNull()), KEY, most), KEY).withColumn("_in_backup", F.lit(True))
    keys = (
        spread(live.select(KEY).where(F.col(KEY).isNotNull()), KEY, most)
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("rows"))
        .join(in_backup, F.col(KEY) == in_backup["_key"], "left")
        .select(
            KEY,
            "rows",
            (
                (case == F.lit(RIGHT_EMPTY))
                | ((case == F.lit(RIGHT_PLAIN)) & F.col("_in_backup").isNull())
            ).alias("missing"),
        )
    )
    # A run is the missing keys that share the same closest non-missing key below them.
    barrier = F.when(~F.col("missing"), F.col(KEY))
    runs = exclusive_max(keys, KEY, barrier, "_barrier").where(F.col("missing"))
    return runs.groupBy("_barrier").agg(
        F.min(KEY).alias("first_key"),
        F.max(KEY).alias("last_key"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("rows").cast("bigint").alias("rows"),
    ).drop("_barrier")


def earnings_key_gaps(spark: SparkSession, root: str, min_jump: int = 1000) -> DataFrame:
    """Jumps of at least ``min_jump`` between neighbouring distinct earnings keys."""
    live = TableSet(root).read(spark, "earnings")
    keys = live.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    linked = with_previous(keys, KEY)
    jump = F.col(KEY) - F.col(f"prev_{KEY}")
    return linked.where(jump >= F.lit(min_jump)).select(
        (F.col(f"prev_{KEY}") + 1).alias("gap_start"),
        (F.col(KEY) - 1).alias("gap_end"),
        (jump - 1).alias("missing_keys"),
    )


def backup_missing_rows_approx(spark: SparkSession, root: str, fpp: float = 0.001) -> DataFrame:
    """Rows missing from the backup, found with a Bloom filter of the backup's keys.

    Every returned row is truly missing (a backed-up key always tests
    positive); a missing row is lost only when its key is a false positive,
    about ``fpp`` of them. The ``NOT IN`` rules for an empty backup and for a
    NULL backup key hold exactly. Keys meet in hash buckets, with one filter
    each; earnings rows are only shuffled if the missing keys are too many to broadcast.
    """
    live, backup = _live_and_backup(spark, root)
    stats = backup.agg(F.count(F.lit(1)).alias("rows"), F.count(KEY).alias("keys")).first()
    if stats.rows == 0:
        return live
    if stats.keys < stats.rows:
        return live.where(F.lit(False))
    buckets = 1 + max(stats.keys, live.agg(F.count(KEY)).first()[0]) // KEYS_PER_FILTER
    absent = surely_absent(distinct_keys(live, KEY), distinct_keys(backup, KEY), "_key", fpp, buckets)
    return rows_with_keys(live, absent, KEY)
