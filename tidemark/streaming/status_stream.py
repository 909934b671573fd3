"""Keep staff dismissal dates in line with HR while HR status rows arrive as a stream.

HR rows are reduced per staff number by a streaming aggregation: the greatest
non-NULL termination date and the number of rows. Spark keeps that reduction
in its state store, checkpointed with the stream, so a restart resumes it
without reading old rows again. Each micro-batch applies the staff numbers whose
reduction changed (update output mode) to the staff table as the micro-batches
before it left it.

The staff table is kept in buckets by staff number, and only buckets with a change
are written again. The current table is the newest version of each bucket; buckets
never written are read from the table that the stream started from.

Maximum and count do not depend on the order rows arrive in, so the latest state
equals the batch termination sync on every HR row received so far: matched active
rows take the greatest non-NULL date of their HR rows (NULL when all are NULL,
clearing a date), and every other row is unchanged. A batch run again after a
failure rewrites its own buckets with the same rows. Older versions are kept as the
table's history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.layouts import HR_STATUS, STAFF
from tidemark.operators.status import STAFF_KEY, match_status, synced
from tidemark.sources.files import finished_folders, mark_finished, matching_paths
from tidemark.sources.tables import read_table
from tidemark.streaming.baseline import file_stream, with_trigger

#: Parts of the staff table that are rewritten on their own.
BUCKETS = 256


@dataclass
class StatusStream:
    query: StreamingQuery
    snapshots_path: str
    staff_path: str

    def latest(self, spark: SparkSession) -> DataFrame:
        """The staff table as of the last finished micro-batch."""
        return latest_snapshot(spark, self.snapshots_path, self.staff_path)


def bucket_of(staff_no: Column) -> Column:
    """The bucket in which a staff number's rows are kept; those without a number share one."""
    return F.pmod(F.xxhash64(staff_no), F.lit(BUCKETS)).cast("int")


def current_buckets(spark: SparkSession, snapshots_path: str, before: int | None = None) -> dict[int, str]:
    """By bucket, the folder of its newest finished version; ``before`` looks back to an earlier micro-batch."""
    root, found = snapshots_path.rstrip("/"), {}
    finished = set(finished_folders(spark, f"{root}/batch=*"))
    for folder in matching_paths(spark, f"{root}/batch=*/bucket=*"):
        batch, _, bucket = folder.rpartition("/bucket=")
        if batch in finished and (before is None or int(batch.rpartition("batch=")[2]) < before):
            found[int(bucket)] = folder
    return found


def latest_snapshot(
    spark: SparkSession, snapshots_path: str, staff_path: str, only: list[int] | None = None, before: int | None = None
) -> DataFrame:
    """The staff table as the stream left it: each bucket's newest version, and the others as the stream found them.

    ``only`` reads some buckets, ``before`` the state before a micro-batch.
    """
    written = current_buckets(spark, snapshots_path, before)
    bucket = bucket_of(F.col(STAFF_KEY))
    rest = read_table(spark, staff_path, STAFF)
    rest = rest.where(~bucket.isin(*written)) if written else rest
    rest = rest if only is None else rest.where(bucket.isin(*only))
    paths = [path for number, path in written.items() if only is None or number in only]
    return rest.unionByName(spark.read.schema(STAFF).parquet(*paths)) if paths else rest


def reduce_status(status: DataFrame, key: str = STAFF_KEY, date: str = "termination_date") -> DataFrame:
    """HR status reduced per non-NULL staff number: ``latest`` date and ``hr_rows``; works on streams."""
    return (
        status.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(date).alias("latest"), F.count(F.lit(1)).alias("hr_rows"))
    )


def start_status_stream(
    spark: SparkSession,
    staff_path: str,
    hr_status_path: str,
    snapshots_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StatusStream:
    """Start applying arriving HR status rows to the staff table; returns the running stream.

    ``staff_path`` is only read. Staff rows are kept in buckets by staff number, and a
    micro-batch writes ``<snapshots_path>/batch=<id>`` with those buckets anew in which
    HR's dates changed, so its cost follows the rows that arrive.
    """

    def write_buckets(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        changed = changed.persist()
        try:
            numbers = [r[0] for r in changed.select(bucket_of(F.col(STAFF_KEY))).distinct().collect()]
            if not numbers:
                return
            staff = latest_snapshot(session, snapshots_path, staff_path, numbers, batch_id)
            rows = synced(match_status(staff, changed), staff.columns).withColumn("bucket", bucket_of(F.col(STAFF_KEY)))
            path = f"{snapshots_path.rstrip('/')}/batch={batch_id:012d}"
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
            mark_finished(session, path)
        finally:
            changed.unpersist()

    writer = (
        reduce_status(file_stream(spark, hr_status_path, HR_STATUS, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(write_buckets)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/stream")
    )
    writer = with_trigger(writer, available_now, processing_time)
    return StatusStream(writer.start(), snapshots_path, staff_path)
