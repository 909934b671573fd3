"""Tables as folders of Parquet files.

A table is a path holding Parquet data: a single file, or a folder. Batch loads
never rewrite existing files; each load writes its rows into a new subfolder of
the table (``loads/<load id>``), so the rows a load added can be read back, and
counted, after the table has moved on.

A finished load is entered in the table's own record (see ``loads``). Readers take
only recorded loads, so a load that was interrupted halfway is not part of the
table, and its rerun starts from the same rows as the first attempt.

Snapshot tables (a staff table after an update) are written whole to a new
path; Parquet files are never updated in place. The newest finished snapshot
``<root>/<name>_snapshots/*.parquet`` is then the table's current state.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.layouts import LAYOUTS
from tidemark.sources.files import exists, finished_folders, mark_finished
from tidemark.sources.loads import KEY, MONTH, RECORDS, Load, finished_loads, outside, record_load, replaced_months


def table_frames(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None,
    keys: tuple[int | None, int | None] | None,
    after: int | None = None,
) -> list[DataFrame]:
    """What makes up the table at ``path``: its own files and its finished loads, without the months replaced since.

    With ``after``, only the loads that followed the one of that number.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    if not exists(spark, f"{path}/loads"):
        return [reader.parquet(path)]
    loads = finished_loads(spark, path)
    by_months: dict[frozenset[dt.date], list[str]] = {}
    if after is None and exists(spark, f"{path}/*.parquet"):
        by_months[replaced_months(loads)] = [f"{path}/*.parquet"]
    for load in loads:
        gone = replaced_months(loads, load.number)
        emptied = load.first_month in gone and load.first_month == load.last_month
        if after is not None and load.number <= after:
            continue
        if not emptied and (keys is None or load.may_hold(keys)):
            by_months.setdefault(gone, []).append(f"{path}/loads/{load.folder}")
    return [outside(reader.parquet(*paths), months) for months, paths in by_months.items()]


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    keys: tuple[int | None, int | None] | None = None,
    after: int | None = None,
) -> DataFrame:
    """Read a table with a declared schema (no inference) when one is given; unfinished loads are left out.

    With a range of ``keys``, loads that hold none of them are not opened. Rows with
    other keys can still be among the result. With ``after``, the result is what the
    loads after that number brought, for a table that has a record of loads.
    """
    frames = table_frames(spark, path.rstrip("/"), schema, keys, after)
    if not frames:
        return spark.createDataFrame([], schema or T.StructType([]))
    return reduce(DataFrame.unionByName, frames)


class TableSet:
    """The payroll tables of one portal database, stored as ``<root>/<name>.parquet``.

    ``locations`` places individual tables elsewhere, for instance a job that
    writes to earnings in one place while reading the HR extract from another.
    """

    def __init__(self, root: str, locations: dict[str, str] | None = None):
        self.root = root.rstrip("/")
        self.locations = dict(locations or {})

    @classmethod
    def of(cls, tables: "TableSet | str") -> "TableSet":
        return tables if isinstance(tables, TableSet) else cls(tables)

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.root}/{name}.parquet")

    def new_snapshot(self, name: str) -> str:
        """A path for the next snapshot of table ``name``; later ones sort after earlier ones."""
        taken = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/{name}_snapshots/{taken}-{new_load_id()[:8]}.parquet"

    def current(self, spark: SparkSession, name: str) -> str:
        """Where table ``name`` stands now: its newest finished snapshot, or the table itself without one."""
        snapshots = finished_folders(spark, f"{self.root}/{name}_snapshots/*.parquet")
        return snapshots[-1] if snapshots else self.path(name)

    def read(
        self, spark: SparkSession, name: str, *, declared: bool = True, keys: tuple[int | None, int | None] | None = None
    ) -> DataFrame:
        """Read the current table ``name`` with its declared layout, or as stored when it has none."""
        schema = LAYOUTS.get(name) if declared else None
        return read_table(spark, self.current(spark, name), schema, keys)


def spark_type_of_arrow(arrow_type, physical_type: str | None = None) -> str:
    """Spark SQL type name of a Parquet column, as Spark reads it.

    ``physical_type`` is the column's Parquet storage type: Spark writes its
    timestamps as INT96 by default, which pyarrow reports without a time zone
    but Spark reads as ``timestamp``.
    """
    import pyarrow as pa
    import pyarrow.types as pat

    if pat.is_int64(arrow_type):
        return "bigint"
    if pat.is_int32(arrow_type):
        return "int"
    if pat.is_int16(arrow_type):
        return "smallint"
    if pat.is_int8(arrow_type):
        return "tinyint"
    if pat.is_boolean(arrow_type):
        return "boolean"
    if pat.is_float64(arrow_type):
        return "double"
    if pat.is_float32(arrow_type):
        return "float"
    if pat.is_string(arrow_type) or pat.is_large_string(arrow_type):
        return "string"
    if pat.is_binary(arrow_type) or pat.is_large_binary(arrow_type):
        return "binary"
    if pat.is_date32(arrow_type) or pat.is_date64(arrow_type):
        return "date"
    if pat.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    if pat.is_timestamp(arrow_type):
        return "timestamp" if arrow_type.tz is not None or physical_type == "INT96" else "timestamp_ntz"
    if isinstance(arrow_type, pa.DataType):
        return str(arrow_type)
    return repr(arrow_type)


# Hadoop's names for S3, which pyarrow knows as s3://.
_S3_ALIASES = ("s3a://", "s3n://")


def _arrow_location(path: str):
    """The pyarrow file system and path of a file Spark listed."""
    from pyarrow import fs

    for alias in _S3_ALIASES:
        if path.startswith(alias):
            path = "s3://" + path[len(alias):]
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return None, path[len("file:") :] if path.startswith("file:") else path


def _footer_problems(expected: list[tuple[str, str]]):
    """Build a mapInPandas function that reports how each file's footer differs."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq

        for batch in batches:
            problems = []
            for path in batch["path"]:
                filesystem, local = _arrow_location(path)
                footer = pq.ParquetFile(local, filesystem=filesystem)
                stored = footer.schema
                physical = {stored.column(i).path: stored.column(i).physical_type for i in range(len(stored))}
                actual = [(f.name, spark_type_of_arrow(f.type, physical.get(f.name))) for f in footer.schema_arrow]
                problem = None
                if actual != expected:
                    problem = f"columns {actual} differ from the declared {expected}"
                problems.append(problem)
            yield pd.DataFrame({"path": batch["path"], "problem": problems})

    return check


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with its declared layout, failing if any file's columns or types differ.

    Every file footer is checked in a Spark job (one task per group of files),
    so a table of many files is verified in parallel; only the names of
    offending files reach the driver, and the error gives them all.

    Where loads are recorded, only those count. A table without such a record, for
    instance one that another tool wrote, is made up of all its files.
    """
    files = _typed_rows(spark, path).inputFiles()
    expected = [(f.name, f.dataType.simpleString()) for f in schema]
    listing = spark.createDataFrame([(f,) for f in files], "path string")
    slices = max(1, min(len(files), spark.sparkContext.defaultParallelism))
    bad = (
        listing.repartition(slices)
        .mapInPandas(_footer_problems(expected), "path string, problem string")
        .where(F.col("problem").isNotNull())
        .collect()
    )
    if bad:
        details = "; ".join(f"{row.path}: {row.problem}" for row in bad)
        raise ValueError(f"table {path} does not match its declared layout: {details}")
    return _typed_rows(spark, path, schema)


def _typed_rows(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    if exists(spark, f"{path.rstrip('/')}/{RECORDS}"):
        return read_table(spark, path, schema)
    reader = spark.read.option("recursiveFileLookup", "true")
    return (reader.schema(schema) if schema is not None else reader).parquet(path)


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df``'s columns the target's names and types by position, as ``INSERT ... SELECT *`` does."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"cannot bind {len(df.columns)} columns to a table of {len(schema.fields)} columns"
        )
    slots = [f"_c{i}" for i in range(len(df.columns))]
    return df.toDF(*slots).select(
        *[F.col(slot).cast(field.dataType).alias(field.name) for slot, field in zip(slots, schema.fields)]
    )


@dataclass
class Appended:
    """What one load added to a table: its rows (read back from the load's files) and their count."""

    rows: DataFrame
    count: int
    path: str


def new_load_id() -> str:
    return uuid.uuid4().hex


def append_rows(
    df: DataFrame,
    target: str,
    schema: T.StructType,
    *,
    name: str | None = None,
    replaces: list[str] | None = None,
    month: dt.date | None = None,
    compared: tuple[str, int] | None = None,
) -> Appended:
    """Append ``df`` to the table at ``target``, binding columns by position.

    The rows land in a new folder below ``<target>/loads`` and belong to the table
    once the load is in its record. Their count and ranges are taken from the write
    itself with an observation, not by evaluating ``df`` again.

    A load written again under the same ``name`` (a micro-batch run a second time
    after a failure) takes the place of its earlier attempt, so it lands exactly once.
    It also takes the place of the loads in ``replaces``, given by folder. With a
    ``month``, the rows are all that the table then holds of that pay month; without
    any row, the month stays as it was. ``compared`` is kept in the record (see ``Load``).
    """
    spark, target = df.sparkSession, target.rstrip("/")
    attempt = new_load_id()
    folder = f"{name}-{attempt[:8]}" if name else attempt
    measures = [F.count(F.lit(1)).alias("rows")]
    for column, kind in ((KEY, "key"), (MONTH, "month")):
        if column in schema.names:
            measures += [F.min(column).alias(f"first_{kind}"), F.max(column).alias(f"last_{kind}")]
    observation = Observation(f"append_{attempt}")
    bind_by_position(df, schema).observe(observation, *measures).write.parquet(f"{target}/loads/{folder}")
    found = {"rows": 0} | observation.get
    if found["rows"] or month is None:
        earlier = [load.folder for load in finished_loads(spark, target) if load.name == name] if name else []
        if compared:
            found |= {"compared": compared[0], "compared_until": compared[1]}
        record_load(spark, target, Load(name or folder, folder, replaces=(*earlier, *(replaces or ())), month=month, **found))
    spark.catalog.refreshByPath(target)
    path = f"{target}/loads/{folder}"
    return Appended(read_table(spark, path, schema), int(found["rows"]), path)


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """Create an empty table with ``schema`` at ``path``; fail if something is already there."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return path


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` whole as the table at ``path`` (a new snapshot) and return it read back.

    Writing the same snapshot again replaces it, so a rerun is harmless; the
    path must not be one the plan of ``df`` reads.
    """
    df.write.mode("overwrite").parquet(path)
    mark_finished(df.sparkSession, path)
    df.sparkSession.catalog.refreshByPath(path)
    return read_table(df.sparkSession, path, df.schema)
