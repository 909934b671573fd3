"""Neighbours in a globally ordered integer column, without moving all rows to one task.

A window ordered over a whole table runs in a single task. Instead, rows are
grouped into buckets by the high bits of the order column (``key >> 16``), so
one window partition never holds more than 65,536 distinct keys, whatever the
data size or skew. What crosses a bucket boundary (the greatest value of all
earlier buckets) is computed the same way on the table of buckets, one row per
non-empty bucket, recursively, until at most 65,536 bucket values remain and a
plain window finishes the job. Keys are offset by their minimum, so the number
of levels follows the span of the keys actually present: one level for spans
up to 2**32, at most three for a 64-bit span.

Everything is a deterministic function of the key, so every branch of a plan
agrees on the buckets, and no sampling or driver round trip is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 16
#: Rows that a task sorts or groups at a time, on average at most.
ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, column: str, rows: int) -> DataFrame:
    """``df`` dealt out by ``column`` over enough tasks for its number of ``rows``.

    Up to what the session's own number of shuffle partitions can take, Spark deals it out itself.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(tasks, column) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def _exclusive_max(df: DataFrame, order_col: str, value: str, out: str, width: int, rows: int) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows with a smaller ``order_col`` (NULL for the first)."""
    before = Window.unboundedPreceding, -1
    if width <= _BITS:
        # At most 2**16 distinct order values remain: a bounded single window.
        window = Window.orderBy(order_col).rowsBetween(*before)
        return df.withColumn(out, F.max(value).over(window))
    bucket = f"_bucket{width}"
    tagged = spread(df.withColumn(bucket, F.shiftright(F.col(order_col), _BITS)), bucket, rows)
    inside = Window.partitionBy(bucket).orderBy(order_col).rowsBetween(*before)
    local = tagged.withColumn("_local", F.max(value).over(inside))
    per_bucket = tagged.groupBy(bucket).agg(F.max(value).alias("_bucket_max"))
    carried = _exclusive_max(per_bucket, bucket, "_bucket_max", "_carried", width - _BITS, min(rows, 1 << (width - _BITS)))
    joined = local.join(carried.select(bucket, "_carried"), bucket, "left")
    return joined.select(*df.columns, F.greatest("_local", "_carried").alias(out))


def span_bits(df: DataFrame, order_col: str) -> tuple[int, int, int]:
    """Smallest value of ``order_col``, the bits its span needs, and the number of rows (one small aggregate)."""
    low, high, rows = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    if low is None:
        return 0, 1, 0
    return int(low), max(1, int(high - low).bit_length()), rows


def exclusive_max(df: DataFrame, order_col: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` over rows with a smaller ``order_col`` (NULL for the first row).

    ``order_col`` must be an integer column, unique and non-NULL.
    """
    low, width, rows = span_bits(df, order_col)
    staged = df.withColumn("_order", F.col(order_col) - F.lit(low)).withColumn("_value", value)
    linked = _exclusive_max(staged, "_order", "_value", name, width, rows)
    return linked.drop("_order", "_value")


def with_previous(df: DataFrame, order_col: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``prev_<c>`` for ``order_col`` and each ``carry`` column: the values of the preceding row.

    ``order_col`` must be an integer column, unique and non-NULL. The first row
    gets NULLs. The preceding row is the greatest ``(order_col, carry...)`` struct
    among earlier rows, since the struct orders by its first field.
    """
    cols = (order_col, *carry)
    linked = exclusive_max(df, order_col, F.struct(*cols), "_prev_row")
    return linked.select(*df.columns, *[F.col("_prev_row")[c].alias(f"prev_{c}") for c in cols])


def with_running_max(df: DataFrame, order_col: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows up to and including this one.

    ``order_col`` must be an integer column, unique and non-NULL.
    """
    linked = exclusive_max(df.withColumn("_own", value), order_col, F.col("_own"), "_before")
    return linked.select(*df.columns, F.greatest("_own", "_before").alias(name))
