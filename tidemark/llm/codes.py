"""Compressing vectors to short codes, by exact integer k-means on parts of the vectors.

Every part is coded as the nearest entry of a codebook that learns from all vectors.
Most parts keep their entry from round to round, and a bound shows it without a scan:
when a part was last compared with all entries, its distance to the second nearest was
noted, with the round. Since then no entry has come nearer by more than its own net
displacement, the norm of the sum of its steps. That takes the codebooks of all rounds,
and is tighter than adding up the lengths of the steps. Only a part whose entry is not
surely nearer than this bound is compared with all entries again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import cut, read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Scaled components stay within this, so that all sums of squares fit 64 bits.
LARGEST = 1 << 24
#: Bounds are floating-point numbers; this much of a distance is left for their rounding.
SLACK = 1e-9

STATE = "x array<int>, code array<int>, bound array<double>, since array<int>, error long, cell int, sums array<long>"
TYPES = [pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.float64()), pa.list_(pa.int32()), pa.int64(), pa.int32(), pa.list_(pa.int64())]


def squared_distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered rows to all entries of a codebook."""
    largest = max(int(np.abs(x).max(initial=0)), int(np.abs(book).max(initial=0)))
    kind = np.float64 if 4 * largest**2 * x.shape[1] < 1 << 53 else np.int64  # floating point is exact below 2**53
    x, book = x.astype(kind), book.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ book.T) + (book * book).sum(axis=1)).astype(np.int64)


def displacement(history: list[np.ndarray], since: int) -> np.ndarray:
    """For each entry, the furthest that any other has moved since a round."""
    moved = np.sqrt(((history[-1] - history[since]).astype(float) ** 2).sum(axis=1))
    furthest = np.full(len(moved), moved.max())
    if len(moved) > 1:
        at = int(moved.argmax())
        furthest[at] = np.delete(moved, at).max()
    return furthest


def assign_part(
    x: np.ndarray, history: list[np.ndarray], code: np.ndarray, bound: np.ndarray, since: np.ndarray
) -> tuple[np.ndarray, int]:
    """Moves every row to its nearest entry, in place; returns the squared distances and the number of full scans.

    ``code`` is -1 for rows without an entry so far. ``bound`` is the distance to the
    second nearest entry in round ``since``.
    """
    book, now = history[-1], len(history) - 1
    own = ((x.astype(np.int64) - book[code]) ** 2).sum(axis=1)
    open_ = code < 0
    for t in np.unique(since[~open_]):
        rows = np.flatnonzero(~open_ & (since == t))
        furthest = displacement(history, t)
        open_[rows] = np.sqrt(own[rows]) * (1 + SLACK) + SLACK >= (bound[rows] - furthest[code[rows]]) * (1 - SLACK)
    rows = np.flatnonzero(open_)
    if len(rows):
        found = squared_distances(x[rows], book)
        best = found.argmin(axis=1)  # of equally near entries the first
        every = np.arange(len(rows))
        code[rows], own[rows], since[rows] = best, found[every, best], now
        found[every, best] = np.iinfo(np.int64).max
        bound[rows] = np.sqrt(found.min(axis=1)) if len(book) > 1 else np.inf
    return own, len(rows)


def _assign(history: list[np.ndarray], kept: int, learn: bool):
    """A pass over all vectors; while learning, each task adds the sums that make the next codebook."""
    parts, entries, width = history[0].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, schema = np.zeros((parts, entries, width + 1), np.int64), None
        for batch in batches:
            n, schema = len(batch), batch.schema
            if not n:
                continue
            x, code, bound, since = (batch.column(kept + i).flatten().to_numpy().reshape(n, parts, -1).copy() for i in range(4))
            error = np.zeros(n, np.int64)
            for p in range(parts):
                error += assign_part(x[:, p], [book[p] for book in history], code[:, p, 0], bound[:, p, 0], since[:, p, 0])[0]
                if learn:
                    np.add.at(sums[p], code[:, p, 0], np.c_[x[:, p], np.ones(n, np.int64)])
            every = np.arange(0, n * parts + 1, parts, dtype=np.int32)
            new = [pa.ListArray.from_arrays(every, pa.array(a.ravel())) for a in (code, bound, since)]
            columns = [*batch.columns[: kept + 1], *new, pa.array(error), *(pa.nulls(n, t) for t in TYPES[-2:])]
            yield pa.record_batch(columns, batch.schema.names)
        if learn and sums.any():
            cells = np.flatnonzero(sums[:, :, -1].ravel())
            found = pa.array(sums.reshape(-1, width + 1)[cells].tolist(), TYPES[-1])
            columns = [pa.nulls(len(cells), t) for t in [*(schema.field(i).type for i in range(kept)), *TYPES[:-2]]]
            yield pa.record_batch([*columns, pa.array(cells.astype(np.int32)), found], schema.names)

    return run


def compress_vectors(
    table: DataFrame,
    keep: list[str],
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    vector: str = "embedding",
    key: str = "vec_id",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: the columns of ``keep``, then (code, error).

    Components become whole numbers, ``floor(1024 * x)``. ``code`` holds the number
    of the nearest entry for each part, ``error`` the squared distances added up. The
    codebooks, an array by part, entry and component, start as the vectors of the
    smallest keys and move to the mean of their parts, rounded down, in each round.

    Left out are vectors that are null or empty, hold null or non-finite components,
    or are not as long as the first one kept. Components beyond 16,384 either way
    count as that. If the parts can't be equally long, zeros fill the last. Fewer
    vectors than ``entries`` make a smaller codebook; no vectors, no codes. Rows with
    equal keys or equal vectors are all coded.
    """
    spark = table.sparkSession
    x = table[vector]
    scaled = F.transform(x, lambda v: F.floor(F.least(F.greatest(v.cast("double") * SCALE, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("int"))
    good = F.coalesce(F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False)) & (F.size(x) > 0)
    kept = [table[c].alias(f"kept{i}") for i, c in enumerate(keep)]
    rows = table.where(good).select(*kept, table[key].alias("key"), scaled.alias("x"))

    first = [r.x for r in rows.orderBy(F.col("key").asc_nulls_last(), "x").select("x").limit(1).collect()]
    length = len(first[0]) if first else parts
    width = -(-length // parts)
    rows = rows.where(F.size("x") == length)
    start = [r.x + [0] * (parts * width - length) for r in rows.orderBy(F.col("key").asc_nulls_last(), "x").select("x").limit(entries).collect()]
    history = [np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)]
    fields = [f"kept{i}" for i in range(len(keep))]
    if not start:
        codes = rows.select(*fields, F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error"))
        return codes.toDF(*keep, "code", "error"), history[0]

    fill = lambda value, kind: F.array_repeat(F.lit(value).cast(kind), parts)
    padded = F.concat("x", F.array_repeat(F.lit(0), parts * width - length)) if parts * width > length else F.col("x")
    nothing = [F.lit(None).cast(t).alias(n) for n, t in (("error", "long"), ("cell", "int"), ("sums", "array<long>"))]
    state = rows.select(*fields, padded.alias("x"), fill(-1, "int").alias("code"), fill(0, "double").alias("bound"), fill(0, "int").alias("since"), *nothing)
    schema = ", ".join([*(f"{f} {state.schema[f].dataType.simpleString()}" for f in fields), STATE])
    for number in range(rounds + 1):
        state = cut(state.mapInArrow(_assign(history, len(keep), number < rounds), schema))
        if number < rounds:
            # One row per entry and component reaches the driver, however many vectors there are.
            sums = state.where("cell IS NOT NULL").select("cell", F.posexplode("sums")).groupBy("cell", "pos").agg(F.sum("col").alias("total"))
            total = np.zeros((parts * len(start), width + 1), np.int64)
            for r in sums.collect():
                total[r.cell, r.pos] = r.total
            total = total.reshape(parts, len(start), width + 1)
            used = total[:, :, -1:]
            history.append(np.where(used > 0, total[:, :, :-1] // np.maximum(used, 1), history[-1]))
            state = state.where("cell IS NULL")
    return state.select(*fields, "code", "error").toDF(*keep, "code", "error"), history[-1]


def codes_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's code and error, its label's error, and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, tables, "embeddings"), ["vec_id", "label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
