"""Keep the backup current while earnings rows arrive as a stream.

Each micro-batch of earnings rows is appended to the backup when its key is
``NOT IN`` the backup's keys as they stood when the stream began (see
``baseline``). Under that rule the rows appended once everything has arrived
are those one batch ``incremental_backup`` appends on the starting tables,
however the rows are split into micro-batches and in whatever order they come:

* backup empty at the start: every row, NULL keys included;
* backup holding a NULL key: nothing;
* otherwise: rows with a non-NULL key the backup lacked, repeats once per
  occurrence.

The starting keys also tell the ``NOT IN`` case. Each micro-batch writes its rows to a load folder
named by its batch id, replaced if the batch runs again, and the checkpoint
records which input files were consumed, so a restart after a stop neither
loses nor repeats a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.layouts import EARNINGS
from tidemark.operators.imports import key_bounds
from tidemark.operators.not_in import RIGHT_EMPTY, RIGHT_PLAIN, distinct_keys, not_in_case, rows_with_keys
from tidemark.sources.tables import append_rows, read_table
from tidemark.streaming.baseline import (
    batch_name,
    file_stream,
    record_start_keys,
    stream_loads,
    stream_tag,
    with_trigger,
)

KEY = "earning_id"


@dataclass
class BackupStream:
    query: StreamingQuery
    backup_path: str
    tag: str

    def appended(self, spark: SparkSession) -> DataFrame:
        """Every row this stream has appended to the backup so far."""
        return stream_loads(spark, self.backup_path, self.tag, EARNINGS)


def _start_case(spark: SparkSession, keys_path: str) -> int:
    """The ``NOT IN`` case of the backup as it stood when the stream began."""
    keys = read_table(spark, keys_path)
    return int(spark.range(1).select(not_in_case(keys, KEY).alias("case")).first().case)


def start_backup_stream(
    spark: SparkSession,
    live_path: str,
    backup_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> BackupStream:
    """Start appending arriving live rows to the backup; returns the running stream.

    ``live_path`` is read as a stream of Parquet files (subfolders included).
    With ``available_now`` the stream takes what has arrived, in micro-batches
    of at most ``max_files_per_trigger`` files, and stops; otherwise it runs
    every ``processing_time``.
    """
    keys_path = record_start_keys(spark, checkpoint, backup_path, EARNINGS, KEY)
    case = _start_case(spark, keys_path)
    tag = stream_tag(checkpoint)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if case != RIGHT_PLAIN:
            delta = batch if case == RIGHT_EMPTY else batch.where(F.lit(False))
            append_rows(delta, backup_path, EARNINGS, name=batch_name(tag, batch_id))
            return
        # Only keys are compared. The rows to append are then picked out of the files, so no batch is held in memory.
        start_keys = read_table(batch.sparkSession, keys_path).select(F.col(KEY).alias("_key"))  # recorded once each
        in_range = start_keys.where(F.col("_key").between(*map(F.lit, key_bounds(batch, KEY))))
        absent = distinct_keys(batch, KEY).join(in_range, "_key", "left_anti")
        append_rows(rows_with_keys(batch, absent, KEY), backup_path, EARNINGS, name=batch_name(tag, batch_id))

    writer = (
        file_stream(spark, live_path, EARNINGS, max_files_per_trigger)
        .writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/stream")
    )
    writer = with_trigger(writer, available_now, processing_time)
    return BackupStream(writer.start(), backup_path, tag)
