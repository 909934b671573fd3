"""Checking an extract's columns against the staging layout before an import.

The comparison is by position. Status is the first that applies of
``missing`` (no actual column), ``extra`` (no expected column),
``name_mismatch`` (names differ, case ignored), ``type_mismatch`` and ``ok``.
For a type mismatch, ``uncastable_rows`` counts non-NULL values that do not
convert to the expected type under the strict conversion rules; every such
count comes from one aggregate pass over the extract. Only ``ok`` and a type
mismatch with no uncastable rows let the import run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.conversion import fails_conversion

REPORT = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("expected_name", T.StringType()),
        T.StructField("actual_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("uncastable_rows", T.LongType()),
        T.StructField("blocks", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Column:
    position: int
    name: str
    type_name: str


def staging_columns(layout: DataFrame) -> list[Column]:
    """The staging layout, in position order. It has one row per column, so it is collected."""
    rows = layout.select("position", "column_name", "type_name").orderBy("position").collect()
    return [Column(int(r.position), r.column_name, r.type_name.strip().lower()) for r in rows]


@dataclass
class CheckResult:
    report: DataFrame
    rows: list[tuple]

    @property
    def blocks(self) -> bool:
        return any(row[-1] for row in self.rows)

    @property
    def blocking_positions(self) -> list[int]:
        return [row[0] for row in self.rows if row[-1]]


def check_columns(extract: DataFrame, expected: list[Column]) -> CheckResult:
    """Compare ``extract`` with the expected layout; returns the per-position report."""
    spark: SparkSession = extract.sparkSession
    actual = [(f.name, f.dataType.simpleString()) for f in extract.schema.fields]
    width = max(len(actual), len(expected))
    plan = []
    for i in range(width):
        exp = expected[i] if i < len(expected) else None
        act = actual[i] if i < len(actual) else None
        if act is None:
            status = "missing"
        elif exp is None:
            status = "extra"
        elif act[0].lower() != exp.name.lower():
            status = "name_mismatch"
        elif act[1] != exp.type_name:
            status = "type_mismatch"
        else:
            status = "ok"
        plan.append((i + 1, exp, act, status))
    counted = [(pos, exp, act) for pos, exp, act, status in plan if status == "type_mismatch"]
    counts = {}
    if counted:
        slots = [f"_c{i}" for i in range(len(actual))]
        renamed = extract.toDF(*slots)
        row = renamed.agg(
            *[
                F.count_if(fails_conversion(F.col(slots[pos - 1]), act[1], exp.type_name)).alias(str(pos))
                for pos, exp, act in counted
            ]
        ).first()
        counts = {pos: int(row[str(pos)]) for pos, _, _ in counted}
    rows = []
    for pos, exp, act, status in plan:
        uncastable = counts.get(pos) if status == "type_mismatch" else (0 if status == "ok" else None)
        blocks = not (status == "ok" or (status == "type_mismatch" and uncastable == 0))
        rows.append(
            (
                pos,
                exp.name if exp else None,
                act[0] if act else None,
                exp.type_name if exp else None,
                act[1] if act else None,
                status,
                uncastable,
                blocks,
            )
        )
    return CheckResult(spark.createDataFrame(rows, REPORT), rows)
