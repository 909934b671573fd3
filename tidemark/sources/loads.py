"""The record of finished loads: which of a table's load folders count, and what they hold.

Each append writes its rows into a folder of its own, ``<table>/loads/<folder>``. When
all of them are there, one row about the load is added to the table's record,
``<table>/_load_records``, as a file that appears whole. Only recorded loads belong to
the table. A load that stopped before that is ignored, whatever marks Spark left.

A record can also say what its load stands for: earlier loads (a micro-batch written
again, or rows that a stream takes back), or a whole pay month. Readers then leave out
the old rows from the moment the record appears, so they see the old state or the new
one, never a mix. Nothing is rewritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import exists, matching_paths, write_once

RECORDS = "_load_records"
SCHEMA = (
    "number long, name string, folder string, rows long, first_key long, last_key long, "
    "first_month date, last_month date, replaces array<string>, month date, "
    "compared string, compared_until long"
)
#: The columns whose ranges a record keeps, where a table has them.
KEY = "earning_id"
MONTH = "pay_month"


@dataclass(frozen=True)
class Load:
    """One finished load. ``month`` is the pay month it replaces, ``replaces`` the folders of loads it stands for.

    The load of a backup also says what it was compared with: ``compared`` is a digest of the
    files and loads of both tables, ``compared_until`` the live table's last load among them.
    """

    name: str
    folder: str
    rows: int
    first_key: int | None = None
    last_key: int | None = None
    first_month: dt.date | None = None
    last_month: dt.date | None = None
    replaces: tuple[str, ...] = field(default=())
    month: dt.date | None = None
    compared: str | None = None
    compared_until: int | None = None
    number: int = 0

    def may_hold(self, keys: tuple[int | None, int | None]) -> bool:
        """Whether a key of the given range can be among the load's."""
        low, high = keys
        known = None not in (low, high, self.first_key, self.last_key)
        return known and self.first_key <= high and low <= self.last_key


def load_records(spark: SparkSession, table: str) -> DataFrame:
    """The record as a table, one row for each load ever finished."""
    folder = f"{table.rstrip('/')}/{RECORDS}"
    if not exists(spark, folder):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).json(folder)


def finished_loads(spark: SparkSession, table: str, without: str | None = None) -> list[Load]:
    """The loads that make up the table now, in order; ``without`` leaves out a load by name, and what it did."""
    rows = sorted(load_records(spark, table).collect(), key=lambda r: r.number)
    loads = [Load(**{**r.asDict(), "replaces": tuple(r.replaces or ())}) for r in rows if r.name != without]
    gone = {folder for load in loads for folder in load.replaces}
    return [load for load in loads if load.folder not in gone]


def record_load(spark: SparkSession, table: str, load: Load) -> None:
    """Add a load to the table. A second writer that takes the same turn gets an error."""
    folder = f"{table.rstrip('/')}/{RECORDS}"
    turns = [int(p.rsplit("/", 1)[1].removesuffix(".json")) for p in matching_paths(spark, f"{folder}/*.json")]
    number = max(turns, default=0) + 1
    fields = load.__dict__ | {"number": number}
    text = json.dumps({k: v.isoformat() if isinstance(v, dt.date) else v for k, v in fields.items()})
    write_once(spark, f"{folder}/{number:012d}.json", text + "\n")


def replaced_months(loads: list[Load], since: int = 0) -> frozenset[dt.date]:
    """The months that loads after number ``since`` replace."""
    return frozenset(load.month for load in loads if load.month and load.number > since)


def outside(rows: DataFrame, months: frozenset[dt.date]) -> DataFrame:
    """The rows of other months; those without a month stay."""
    month = F.col(MONTH)
    return rows.where(month.isNull() | ~month.isin(*sorted(months))) if months else rows
