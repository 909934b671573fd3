"""The backup step: append to the backup every live row whose key it lacks.

``INSERT INTO backup SELECT * FROM live WHERE key NOT IN (SELECT key FROM
backup)``. Key membership alone decides: there is no date filter and the
maxima play no part, so gaps below the backup's highest key are filled; edited
or deleted live rows leave the backup alone; repeated rows are copied once per
occurrence; a second run copies nothing. Columns bind by position.

After a backup, every live key is in it, so only rows loaded since can be
missing. Each run therefore records the files and loads it compared. The next
run takes just the later loads, unless anything compared then has been changed
or replaced: then it compares the whole tables again.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import utc_month
from tidemark.layouts import EARNINGS
from tidemark.operators.imports import key_bounds
from tidemark.operators.not_in import not_in_by_keys
from tidemark.sources.files import exists, file_versions
from tidemark.sources.loads import Load, finished_loads
from tidemark.sources.tables import Appended, TableSet, append_rows, create_table, read_table

KEY = "earning_id"


def _digest(files: list, live_loads: list[Load], backup_loads: list[Load]) -> str:
    """A short name for what a backup compared; it differs once a file or load among it is replaced."""
    parts = [files, [load.folder for load in live_loads], [load.folder for load in backup_loads]]
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()


def _backed_up_until(files: list, live_loads: list[Load], backup_loads: list[Load]) -> int | None:
    """The live table's last load that an earlier backup has compared, if what it compared is still as it was."""
    last = next((load for load in reversed(backup_loads) if load.compared), None)
    if last is None:
        return None
    then_live = [load for load in live_loads if load.number <= last.compared_until]
    then_backup = [load for load in backup_loads if load.number < last.number]
    return last.compared_until if _digest(files, then_live, then_backup) == last.compared else None


def incremental_backup(
    spark: SparkSession, live_path: str, backup_path: str, key: str = KEY, layout=EARNINGS
) -> Appended:
    """Append the live rows missing from the backup (SQL ``NOT IN`` on ``key``); return what was appended."""
    # Noted before the tables are read: a load that finishes in between is compared again next time.
    files = [key, *(file_versions(spark, f"{path.rstrip('/')}/*.parquet") for path in (live_path, backup_path))]
    live_loads, backup_loads = finished_loads(spark, live_path), finished_loads(spark, backup_path)
    compared = _digest(files, live_loads, backup_loads), max((load.number for load in live_loads), default=0)
    # Without loads, the live table is all files below its folder, which are not all noted.
    has_loads = exists(spark, f"{live_path.rstrip('/')}/loads")
    since = _backed_up_until(files, live_loads, backup_loads) if has_loads else None
    live = read_table(spark, live_path, layout, after=since)
    bounds = None if since is None else key_bounds(live, key)
    missing = not_in_by_keys(live, read_table(spark, backup_path, layout), key, bounds)
    return append_rows(missing, backup_path, layout, compared=compared)


def bootstrap_backup(spark: SparkSession, live_path: str, backup_path: str, layout=EARNINGS) -> Appended:
    """Create an empty backup with the live table's layout and run the first backup into it.

    With an empty backup ``NOT IN`` copies every row, NULL keys included; from
    then on those NULL keys make every later run copy nothing.
    """
    create_table(spark, backup_path, layout)
    return incremental_backup(spark, live_path, backup_path, layout=layout)


def backup_monthly_replay(spark: SparkSession, root: str) -> DataFrame:
    """What a monthly backup would have added each month, replayed from an empty backup.

    For each UTC calendar month from the first to the last load month, the
    backup step runs on the rows loaded before the month's end. Under ``NOT IN``
    the first run copies everything loaded in the first month, NULL keys
    included; if it copied a NULL key, every later run adds nothing. Otherwise
    a later month adds its rows with a non-NULL key first loaded that month,
    since every key loaded earlier is already in the backup. So the replay is
    computed in one pass of aggregations instead of one append per month.
    """
    earnings = TableSet(root).read(spark, "earnings").where(F.col("loaded_at").isNotNull())
    loads = earnings.select(KEY, utc_month(F.col("loaded_at")).alias("load_month"))
    span = loads.agg(F.min("load_month").alias("first"), F.max("load_month").alias("last"))
    first = span.select("first").scalar()
    null_in_first = loads.agg(
        F.count_if(F.col(KEY).isNull() & (F.col("load_month") == first)) > 0
    ).scalar()
    per_key_month = loads.where(F.col(KEY).isNotNull()).groupBy(KEY, "load_month").agg(
        F.count(F.lit(1)).alias("n")
    )
    first_loads = (
        per_key_month.groupBy(KEY)
        .agg(F.min(F.struct("load_month", "n")).alias("first_load"))
        .groupBy(F.col("first_load.load_month").alias("load_month"))
        .agg(F.sum("first_load.n").alias("new_key_rows"))
    )
    null_rows_first = loads.where(F.col(KEY).isNull() & (F.col("load_month") == first)).agg(
        F.count(F.lit(1))
    ).scalar()
    months = span.select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("load_month")
    )
    added = (
        F.when(F.col("load_month") == first, F.coalesce("new_key_rows", F.lit(0)) + null_rows_first)
        .when(null_in_first, F.lit(0))
        .otherwise(F.coalesce("new_key_rows", F.lit(0)))
        .cast("bigint")
    )
    per_month = months.join(first_loads, "load_month", "left").select("load_month", added.alias("rows_added"))
    # One row per calendar month of the load history: a small, bounded window.
    running = Window.orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        "load_month", "rows_added", F.sum("rows_added").over(running).cast("bigint").alias("backup_rows")
    )
