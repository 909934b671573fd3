"""Row-level comparison of a live table with its backup, and exact duplicates.

Rows compare on every column exactly (case, blanks and accents count) and two
NULLs are equal, which is how ``GROUP BY`` treats them. Both comparisons first
aggregate by the whole row, so repeats of one row collapse in the map-side
partial aggregate and a hot key spreads over many tasks, then aggregate by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` with ``copies``, its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows that occur two or more times, with their number of copies."""
    return row_copies(df).where(F.col("copies") >= 2)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys on two or more rows: ``row_count`` and ``distinct_rows`` (1 means exact repeats)."""
    per_row = row_copies(df.where(F.col(key).isNotNull()))
    return (
        per_row.groupBy(key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("row_count") >= 2)
    )


def key_comparison(live: DataFrame, backup: DataFrame, key: str, value: str | None = None) -> DataFrame:
    """Per non-NULL key of either table, how its rows in ``live`` and ``backup`` compare.

    ``backup`` binds to ``live``'s columns by position. Columns: the key,
    ``live_rows`` / ``backup_rows`` (rows, repeats included), ``live_distinct`` /
    ``backup_distinct`` (distinct rows), ``shared_distinct`` (distinct rows in
    both) and, when ``value`` is given, ``live_value`` / ``backup_value``: the
    value of the key's only distinct row in that table, else NULL.
    """
    cols = live.columns
    backup = backup.toDF(*cols)
    tagged = live.where(F.col(key).isNotNull()).select(
        *cols, F.lit(1).alias("_in_live"), F.lit(0).alias("_in_backup")
    ).unionByName(
        backup.where(F.col(key).isNotNull()).select(
            *cols, F.lit(0).alias("_in_live"), F.lit(1).alias("_in_backup")
        )
    )
    per_row = tagged.groupBy(*cols).agg(
        F.sum("_in_live").alias("_live_n"), F.sum("_in_backup").alias("_backup_n")
    )
    in_live = F.col("_live_n") > 0
    in_backup = F.col("_backup_n") > 0
    aggs = [
        F.sum("_live_n").cast("bigint").alias("live_rows"),
        F.sum("_backup_n").cast("bigint").alias("backup_rows"),
        F.count_if(in_live).alias("live_distinct"),
        F.count_if(in_backup).alias("backup_distinct"),
        F.count_if(in_live & in_backup).alias("shared_distinct"),
    ]
    if value is not None:
        aggs += [
            F.max(F.when(in_live, F.col(value))).alias("_live_value"),
            F.max(F.when(in_backup, F.col(value))).alias("_backup_value"),
        ]
    per_key = per_row.groupBy(key).agg(*aggs)
    if value is not None:
        per_key = per_key.withColumn(
            "live_value", F.when(F.col("live_distinct") == 1, F.col("_live_value"))
        ).withColumn("backup_value", F.when(F.col("backup_distinct") == 1, F.col("_backup_value")))
        per_key = per_key.drop("_live_value", "_backup_value")
    return per_key


def is_stale():
    """Key held by both tables whose sets of distinct rows differ (for ``key_comparison`` rows)."""
    both = (F.col("live_distinct") > 0) & (F.col("backup_distinct") > 0)
    same = (F.col("live_distinct") == F.col("shared_distinct")) & (
        F.col("backup_distinct") == F.col("shared_distinct")
    )
    return both & ~same


def is_same():
    """Key held by both tables with equal sets of distinct rows (for ``key_comparison`` rows)."""
    both = (F.col("live_distinct") > 0) & (F.col("backup_distinct") > 0)
    return both & (F.col("live_distinct") == F.col("shared_distinct")) & (
        F.col("backup_distinct") == F.col("shared_distinct")
    )
