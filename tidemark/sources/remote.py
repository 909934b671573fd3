"""Reading the employment-status view straight from the HR database over JDBC.

Spark's JDBC source reads a table or view in one task unless it is told how
to split it. Here the view is split into ``partitions`` ranges of staff
number: the bounds come from one ``min``/``max`` query the database answers
itself, and each task then reads its own range, so the read scales with the
executors instead of funnelling through one connection. Rows with a NULL
staff number fall into the first range (Spark's partition predicate for the
first range includes them), so nothing is lost. Filters and column choices
on the result are pushed down to the database.

The result has the declared HR status layout, with the database's column
names mapped by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.layouts import HR_STATUS

DEFAULT_PARTITIONS = 16


def _bounds(spark: SparkSession, url: str, view: str, column: str, properties: dict[str, str]) -> tuple:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {view}) bounds"
    row = spark.read.format("jdbc").options(url=url, dbtable=query, **properties).load().first()
    return row[0], row[1]


def jdbc_partition_options(lower, upper, partitions: int, column: str) -> dict[str, str]:
    """Options that split a JDBC read into ranges of ``column``; one range when the view is empty."""
    if lower is None or upper is None:
        return {}
    count = max(1, min(partitions, int(upper) - int(lower) + 1))
    return {
        "partitionColumn": column,
        "lowerBound": str(int(lower)),
        "upperBound": str(int(upper) + 1),
        "numPartitions": str(count),
    }


def read_hr_status_remote(
    spark: SparkSession,
    url: str,
    view: str,
    *,
    staff_column: str = "staff_no",
    partitions: int = DEFAULT_PARTITIONS,
    fetch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The HR status view at ``url`` read in ``partitions`` parallel ranges of staff number.

    ``properties`` carries the JDBC driver class, user and password options.
    """
    props = dict(properties or {})
    lower, upper = _bounds(spark, url, view, staff_column, props)
    options = {
        "url": url,
        "dbtable": view,
        "fetchsize": str(fetch_size),
        **jdbc_partition_options(lower, upper, partitions, staff_column),
        **props,
    }
    return as_hr_status(spark.read.format("jdbc").options(**options).load(), view)


def as_hr_status(raw: DataFrame, source: str = "the view") -> DataFrame:
    """``raw``'s columns bound by position to the HR status layout, names and types."""
    if len(raw.columns) != len(HR_STATUS.fields):
        raise ValueError(f"{source} has {len(raw.columns)} columns; the HR status layout has {len(HR_STATUS.fields)}")
    slots = [f"_c{i}" for i in range(len(raw.columns))]
    return raw.toDF(*slots).select(
        *[F.col(slot).cast(f.dataType).alias(f.name) for slot, f in zip(slots, HR_STATUS.fields)]
    )
