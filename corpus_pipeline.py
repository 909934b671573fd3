"""From raw documents to token ids: the corpus pipeline, stage by stage.

Toxic documents go, lines that repeat earlier ones go, and of near-duplicate
documents one stays. The rest is mixed to the target weights of its sources and
encoded. Each stage gets the documents that the one before it returned.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import lines, mixing, pieces, simhash, toxicity
from tidemark.llm.corpus import read_table, shared_folder


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a toxic sentence go; null and empty texts stay."""
    return toxicity.drop_toxic(docs, read_table(spark, tables, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Lines that repeat earlier ones go; every document stays, if need be with an empty text."""
    return lines.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the smallest id stays."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents taken so that each source comes near its target; some go and some come twice."""
    return mixing.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The ids of each text, the bytes each came from, and the text they decode to.

    The columns are doc_id, ids, starts, ends and decoded. A null text counts as empty
    and has only the begin and end ids. A document that the mix took twice comes twice.
    """
    return pieces.encode_texts(docs, pieces.load_codec()).select("doc_id", "pieces.*")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents.

    What lies between two stages is written to the shared folder, and removed once the
    next stage is written. The last of these tables stays, as the result reads it.
    """
    docs = read_table(spark, tables, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    written = None
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        if written is not None:
            written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(written, True)
        written = hadoop.Path(path)
    return STAGES[-1][1](spark, docs, tables)
