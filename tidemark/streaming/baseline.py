"""The state a streaming job compares against: a table as it stood when the stream began.

A batch job compares its input with the target table once. A stream runs many
micro-batches and appends to the target between them, so comparing each batch
with the target as it is by then would let an early batch change what a later
one loads (a repeated key, or a NULL key under ``NOT IN``). Each stream
therefore writes the target's distinct keys to a table in its checkpoint folder
when it first starts, and every micro-batch compares with that table. It is
written once and read again after a restart, so the comparison never moves.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tidemark.sources.files import FINISHED, exists
from tidemark.sources.loads import Load, finished_loads
from tidemark.sources.tables import read_table, write_snapshot

START_KEYS = "start_keys"


def stream_tag(checkpoint: str) -> str:
    """A short name for a stream, fixed by its checkpoint folder, so a restart writes to the same places."""
    return "stream-" + hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def record_start_keys(spark: SparkSession, checkpoint: str, table_path: str, schema: T.StructType, key: str) -> str:
    """Where the distinct keys are, NULL included, that the table held when the stream first started."""
    path = f"{checkpoint.rstrip('/')}/{START_KEYS}"
    if not exists(spark, f"{path}/{FINISHED}"):
        table = read_table(spark, table_path, schema) if exists(spark, table_path) else spark.createDataFrame([], schema)
        write_snapshot(table.select(key).distinct(), path)
    return path


def batch_name(tag: str, batch_id: int) -> str:
    """The name of one micro-batch's load: the same on every attempt of that batch."""
    return f"{tag}-batch-{batch_id:012d}"


def own_loads(spark: SparkSession, target: str, tag: str, without: str | None = None) -> list[Load]:
    """The stream's loads that the table at ``target`` holds now; ``without`` leaves out one, and what it did."""
    return [load for load in finished_loads(spark, target, without) if load.name.startswith(f"{tag}-batch-")]


def read_loads(spark: SparkSession, target: str, loads: list[Load], schema: T.StructType) -> DataFrame:
    """The rows of some of a table's loads."""
    paths = [f"{target.rstrip('/')}/loads/{load.folder}" for load in loads]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def stream_loads(spark: SparkSession, target: str, tag: str, schema: T.StructType) -> DataFrame:
    """Every row of a stream that ``target`` holds, from the loads it wrote."""
    return read_loads(spark, target, own_loads(spark, target, tag), schema)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    """``path`` read as a stream of Parquet files, subfolders included, with a declared schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def with_trigger(writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> DataStreamWriter:
    """Take what has arrived and stop (``available_now``), or run every ``processing_time``."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")
