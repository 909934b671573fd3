"""Staging the text delivery of the extract: convert what converts, quarantine the rest.

Columns bind by position to the staging layout; extra columns (free-text
remarks) are dropped. A row is staged when none of its values is non-NULL and
unconvertible; every other row goes to the quarantine with the staging names
of its failing columns, so nothing is silently lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.column_check import staging_columns
from tidemark.plans.feed_reports import staging_conversion
from tidemark.sources.tables import TableSet, read_table

QUARANTINE_SCHEMA = "earning_id_text string, bad_columns array<string>"


@dataclass
class Staged:
    rows: DataFrame
    quarantine: DataFrame


def stage_text_extract(
    spark: SparkSession, tables: TableSet | str, staging_path: str, quarantine_path: str
) -> Staged:
    """Write the converting rows of the text delivery to ``staging_path`` and the rest to ``quarantine_path``.

    The conversion runs once: it is written to the staging folder with a
    fault column, and both outputs are split from that file set.
    """
    tables = TableSet.of(tables)
    expected = staging_columns(tables.read(spark, "staging_layout"))
    text = tables.read(spark, "payroll_extract_text", declared=False)
    converted, _ = staging_conversion(text, expected)
    work = f"{staging_path.rstrip('/')}_converted"
    converted.write.mode("errorifexists").parquet(work)
    done = read_table(spark, work)
    good = done.where(F.size("_bad_columns") == 0).drop("_bad_columns", "_first")
    bad = done.where(F.size("_bad_columns") > 0).select(
        F.col("_first").cast("string").alias("earning_id_text"), F.col("_bad_columns").alias("bad_columns")
    )
    good.write.mode("errorifexists").parquet(staging_path)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return Staged(read_table(spark, staging_path), read_table(spark, quarantine_path))
