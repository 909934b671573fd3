"""What the text operators share: the corpus tables, folds, and how a job cuts its lineage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def whole_text(text: Column | str = "text") -> Column:
    """The text itself; a null text counts as an empty one."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document, from the checksum of its id written as text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, ``spark.checkpoint.dir``.

    Only a session without one, such as a local test, gets a folder of its own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = context.getConf().get("spark.checkpoint.dir")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder until nothing refers to them."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, held_out: int = 2, folds: int = 4
) -> DataFrame:
    """Texts and labels to learn from: (text, label), at most ``max_rows`` rows.

    Rows of the held-out fold are never among them. The sample follows the hash
    of the id, so it is the same in every run.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & (fold("doc_id", folds) != held_out))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")


#: Bits of a key filter for each key, and at most.
FILTER_BITS = 16
LARGEST_FILTER = 1 << 28


def key_filter(keys: DataFrame, hashes: Callable[..., np.ndarray]) -> np.ndarray:
    """A bit for each hash of a key in a table, of bounded size, to share with all tasks.

    ``hashes`` makes unsigned 64-bit hashes of the table's columns. The bits are set on
    the executors. Keys whose bit is unset (``may_hold``) are surely not in the table.
    """
    bits = min(LARGEST_FILTER, 1 << max(10, (keys.count() * FILTER_BITS).bit_length()))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(hashes(*(c.to_numpy(zero_copy_only=False) for c in batch.columns)) % np.uint64(bits)).astype(np.int64)
            yield pa.record_batch([pa.array(at >> 6), pa.array((np.uint64(1) << (at & 63).astype(np.uint64)).view(np.int64))], ["at", "bits"])

    parts = keys.mapInArrow(set_bits, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[parts["at"].to_numpy()] = parts["bits"].to_numpy()
    return table.view(np.uint8)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes % np.uint64(8 * len(table))).astype(np.int64)
    return (table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
