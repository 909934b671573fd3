"""Import the closing month's payroll runs while the HR extract arrives as a stream.

Before the first write, the extract's stored columns are checked against the
staging layout; a failing check stops the job before anything is written.
Values are converted to the staging types by the check's strict rules.
Each micro-batch then loads the rows of the month's runs that the batch
import would load:

* rows whose key earnings held when the stream began are skipped (they
  are kept with the checkpoint, see ``baseline``);
* an exact repeat of a row the stream already loaded, in this or an earlier
  micro-batch, is skipped, while distinct rows sharing a new key all load;
* when one new key is offered by several runs, the run loaded first in the
  close order (monthly, supplementary, 13th salary) wins, as it does when the
  runs load one after another.

So once every row has arrived, earnings holds the rows a batch import of the same
runs adds, whatever the order and batching of arrival. For that, the stream can take
rows back: if a key was loaded from a later run and an earlier run then offers it,
the micro-batch writes the loads concerned anew, without those rows, together with
its own. One entry in the table's record puts this load in place of the old ones, so
readers see all of the change or nothing. A micro-batch that runs again replaces its
own earlier attempt, and the checkpoint records the consumed files, so a restart
neither loses nor repeats a row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.layouts import EARNINGS, check_run_type
from tidemark.operators.column_check import CheckResult, check_columns, staging_columns
from tidemark.operators.imports import key_bounds, loaded_keys
from tidemark.operators.not_in import not_exists
from tidemark.plans.feed_reports import staging_conversion
from tidemark.sources.loads import Load
from tidemark.sources.tables import append_rows, read_table
from tidemark.streaming.baseline import (
    batch_name,
    file_stream,
    own_loads,
    read_loads,
    record_start_keys,
    stream_loads,
    stream_tag,
    with_trigger,
)

KEY = "earning_id"


class LayoutCheckError(ValueError):
    """The extract's columns do not fit the staging layout, so nothing was imported."""

    def __init__(self, check: CheckResult):
        self.check = check
        super().__init__(f"extract columns at positions {check.blocking_positions} do not fit the staging layout")


@dataclass
class FeedStream:
    query: StreamingQuery
    earnings_path: str
    tag: str
    check: CheckResult

    def appended(self, spark: SparkSession) -> DataFrame:
        """Every row this stream has loaded into earnings so far."""
        return stream_loads(spark, self.earnings_path, self.tag, EARNINGS)


def stream_batch_rows(
    batch: DataFrame,
    start_keys: DataFrame,
    already_loaded: DataFrame,
    pay_month: dt.date,
    run_order: tuple[int, ...],
) -> tuple[DataFrame, DataFrame]:
    """The rows of one micro-batch (earnings layout) to load, and the loaded rows to take back.

    ``already_loaded`` holds what earlier micro-batches of the stream loaded;
    only its rows sharing a key with the batch are compared.
    """
    columns = EARNINGS.names
    order = F.array(*[F.lit(rt) for rt in run_order])
    offered = batch.where((F.col("pay_month") == F.lit(pay_month)) & F.col("run_type").isin(*run_order))
    new = not_exists(offered.toDF(*columns).distinct(), loaded_keys(start_keys, offered, KEY), KEY)
    batch_keys = new.select(F.col(KEY).alias("_k")).distinct()
    earlier = already_loaded.join(batch_keys, F.col(KEY).eqNullSafe(F.col("_k")), "left_semi").select(
        *[F.col(c).alias(f"_e_{c}") for c in columns]
    )
    same_row = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_e_{c}")) for c in columns])
    fresh = new.join(earlier, same_row, "left_anti")
    first_run = (
        fresh.select(F.col(KEY).alias("_k"), F.array_position(order, F.col("run_type")).alias("_rank"))
        .unionByName(
            earlier.select(F.col(f"_e_{KEY}").alias("_k"), F.array_position(order, F.col("_e_run_type")).alias("_rank"))
        )
        .where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.min("_rank").alias("_first"))
    )

    def ranked(rows: DataFrame) -> DataFrame:
        rank = F.array_position(order, F.col("run_type"))
        return rows.join(first_run, F.col(KEY) == F.col("_k"), "left").withColumn("_late", F.coalesce(rank > F.col("_first"), F.lit(False)))

    late = ranked(earlier.toDF(*columns)).where("_late").select(*columns)
    return ranked(fresh).where("NOT _late").select(*columns), late


def without_rows(
    spark: SparkSession, earnings_path: str, loads: list[Load], late: DataFrame
) -> tuple[DataFrame | None, list[str]]:
    """The loads that hold any of the ``late`` rows, by folder, and all their other rows."""
    keys = late.select(F.col(KEY).alias("_k"), F.col("run_type").alias("_r")).distinct().persist()
    try:
        bounds = keys.agg(F.min("_k"), F.max("_k")).first()
        loads = [load for load in loads if load.may_hold(tuple(bounds))]
        if not loads:
            return None, []
        same = (F.col(KEY) == F.col("_k")) & (F.col("run_type") == F.col("_r"))
        rows = read_loads(spark, earnings_path, loads, EARNINGS)
        held = rows.select(KEY, "run_type", F.col("_metadata.file_path").alias("_file")).join(keys, same, "left_semi")
        files = {r[0].rsplit("/", 2)[1] for r in held.select("_file").distinct().collect()}
    finally:
        keys.unpersist()
    touched = [load for load in loads if load.folder in files]
    return read_loads(spark, earnings_path, touched, EARNINGS).join(keys, same, "left_anti"), [load.folder for load in touched]


def start_feed_stream(
    spark: SparkSession,
    feed_path: str,
    earnings_path: str,
    staging_layout: DataFrame,
    checkpoint: str,
    pay_month: dt.date,
    run_order: tuple[int, ...],
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> FeedStream:
    """Check the extract's layout, then start loading its arriving rows into earnings.

    Raises ``LayoutCheckError`` before anything is written when the check
    blocks. The stream reads the extract with its stored column types and
    binds them by position to earnings.
    """
    for rt in run_order:
        check_run_type(rt)
    stored = read_table(spark, feed_path)
    expected = staging_columns(staging_layout)
    check = check_columns(stored, expected)
    if check.blocks:
        raise LayoutCheckError(check)
    # Stored types that differ from the staging layout are converted by the strict rules; a
    # later file holding a value that does not convert stops the stream instead of loading NULL.
    converts = any(row[5] == "type_mismatch" for row in check.rows)
    keys_path = record_start_keys(spark, checkpoint, earnings_path, EARNINGS, KEY)
    tag = stream_tag(checkpoint)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The batch is read for its key range and again for the rows: keep it for both.
        kept = batch.persist()
        try:
            converted, _ = staging_conversion(kept, expected)
            if converts and converted.where(F.size("_bad_columns") > 0).limit(1).count():
                raise ValueError(f"micro-batch {batch_id} holds values that do not convert to the staging layout")
            name = batch_name(tag, batch_id)
            loads = own_loads(session, earnings_path, tag, without=name)
            ready = converted.drop("_bad_columns", "_first")
            bounds = key_bounds(ready, KEY)
            near = [load for load in loads if load.may_hold(bounds) or load.first_key is None]
            earlier = read_loads(session, earnings_path, near, EARNINGS)
            rows, late = stream_batch_rows(ready, read_table(session, keys_path), earlier, pay_month, run_order)
            others, replaced = without_rows(session, earnings_path, near, late)
            rows = rows if others is None else rows.unionByName(others)
            append_rows(rows, earnings_path, EARNINGS, name=name, replaces=replaced)
        finally:
            kept.unpersist()

    writer = (
        file_stream(spark, feed_path, stored.schema, max_files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/stream")
    )
    writer = with_trigger(writer, available_now, processing_time)
    return FeedStream(writer.start(), earnings_path, tag, check)
