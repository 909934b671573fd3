"""Read-only reports on the HR payroll extract before it is imported.

They answer, for the month being closed, what each run offers, what is
repeated, what is already loaded and what an import would add, and whether the
extract's columns fit the staging layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.conversion import convert_value, fails_conversion
from tidemark.layouts import MONTHLY, RUN_TYPES, SUPPLEMENTARY, THIRTEENTH
from tidemark.operators.column_check import CheckResult, check_columns, staging_columns
from tidemark.operators.compare import exact_duplicates, row_copies
from tidemark.operators.imports import loaded_keys, planned_loads, select_run
from tidemark.operators.not_in import not_exists
from tidemark.plans.period import close_month
from tidemark.sources.tables import TableSet

KEY = "earning_id"
# Order in which a close loads the runs: monthly, supplementary, then 13th salary.
CLOSE_ORDER = (MONTHLY, SUPPLEMENTARY, THIRTEENTH)


def _run_types(spark: SparkSession) -> DataFrame:
    """The three run types the close knows, one row each."""
    return spark.createDataFrame([(rt,) for rt in RUN_TYPES], "run_type int")


def payroll_extract(spark: SparkSession, root: str, run_type: int = MONTHLY) -> DataFrame:
    """One run of the HR extract for the month being closed, as the import sees it."""
    tables = TableSet(root)
    return select_run(tables.read(spark, "payroll_feed"), close_month(spark, tables), run_type)


def payroll_extract_preview(spark: SparkSession, root: str) -> DataFrame:
    """The extract per pay month and run type: rows, keys, keys already loaded, total amount."""
    tables = TableSet(root)
    feed = tables.read(spark, "payroll_feed")
    loaded = loaded_keys(tables.read(spark, "earnings"), feed).select(
        F.col(KEY).alias("_loaded_key"), F.lit(True).alias("_loaded")
    )
    flagged = feed.join(loaded, F.col(KEY) == F.col("_loaded_key"), "left")
    return flagged.groupBy("pay_month", "run_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(KEY).alias("distinct_keys"),
        F.count_distinct(F.when(F.col("_loaded"), F.col(KEY))).alias("loaded_keys"),
        F.sum("amount").alias("total_amount"),
    )


def feed_unknown_run_type(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows whose run type is none of the three the close knows; no import loads them."""
    feed = TableSet(root).read(spark, "payroll_feed")
    rt = F.col("run_type")
    return feed.where(rt.isNull() | ~rt.isin(*RUN_TYPES))


def feed_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows the extract sent more than once, with their number of copies."""
    return exact_duplicates(TableSet(root).read(spark, "payroll_feed"))


def feed_unknown_staff(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the closing month's runs whose staff number is missing or held by no staff record."""
    tables = TableSet(root)
    feed = tables.read(spark, "payroll_feed")
    month = close_month(spark, tables)
    rows = feed.where((F.col("pay_month") == F.lit(month)) & F.col("run_type").isin(*RUN_TYPES))
    return not_exists(rows, tables.read(spark, "staff"), "staff_no")


def import_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run type, what an import of the closing month would do; each run counted alone."""
    tables = TableSet(root)
    feed = tables.read(spark, "payroll_feed")
    month = close_month(spark, tables)
    rows = feed.where((F.col("pay_month") == F.lit(month)) & F.col("run_type").isin(*RUN_TYPES))
    loaded = loaded_keys(tables.read(spark, "earnings"), rows).withColumn("_loaded", F.lit(True))
    per_row = row_copies(rows)
    flagged = per_row.join(loaded, per_row[KEY] == loaded[KEY], "left")
    stats = flagged.groupBy("run_type").agg(
        F.sum("copies").alias("feed_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("_loaded").isNotNull()).alias("loaded_rows"),
        F.count_if(F.col("_loaded").isNull()).alias("to_load"),
    )
    joined = _run_types(spark).join(stats, "run_type", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "run_type",
        F.coalesce(F.col("feed_rows").cast("bigint"), zero).alias("feed_rows"),
        F.coalesce((F.col("feed_rows") - F.col("_distinct")).cast("bigint"), zero).alias("repeated_rows"),
        F.coalesce(F.col("loaded_rows"), zero).alias("loaded_rows"),
        F.coalesce(F.col("to_load"), zero).alias("to_load"),
    )


def import_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per run type of the closing month: the extract's distinct rows and amount beside what earnings holds."""
    tables = TableSet(root)
    month = close_month(spark, tables)
    in_month = F.col("pay_month") == F.lit(month)
    feed = (
        tables.read(spark, "payroll_feed")
        .where(in_month & F.col("run_type").isin(*RUN_TYPES))
        .distinct()
        .groupBy("run_type")
        .agg(F.count(F.lit(1)).alias("feed_rows"), F.sum("amount").alias("feed_amount"))
    )
    earnings = (
        tables.read(spark, "earnings")
        .where(in_month & F.col("run_type").isin(*RUN_TYPES))
        .groupBy("run_type")
        .agg(F.count(F.lit(1)).alias("earnings_rows"), F.sum("amount").alias("earnings_amount"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        _run_types(spark)
        .join(feed, "run_type", "left")
        .join(earnings, "run_type", "left")
        .select(
            "run_type",
            F.coalesce("feed_rows", zero).alias("feed_rows"),
            "feed_amount",
            F.coalesce("earnings_rows", zero).alias("earnings_rows"),
            "earnings_amount",
        )
    )


def feed_check(spark: SparkSession, tables: TableSet) -> CheckResult:
    """The column check of the typed HR extract against the staging layout."""
    expected = staging_columns(tables.read(spark, "staging_layout"))
    return check_columns(tables.read(spark, "payroll_feed", declared=False), expected)


def checked_extract(spark: SparkSession, tables: TableSet) -> tuple[DataFrame | None, CheckResult]:
    """The HR extract as an import loads it, and its column check.

    The extract is read as stored and checked; when the check passes, its
    columns are converted by position to the staging names and types with
    the same strict rules the check applied (a no-op for columns that already
    have the staging type). When the check blocks there is nothing to load
    and the first value is None.
    """
    expected = staging_columns(tables.read(spark, "staging_layout"))
    stored = tables.read(spark, "payroll_feed", declared=False)
    check = check_columns(stored, expected)
    if check.blocks:
        return None, check
    converted, _ = staging_conversion(stored, expected)
    return converted.drop("_bad_columns", "_first"), check


def import_counts_by_body(spark: SparkSession, root: str) -> DataFrame:
    """Rows and amount the closing month's import of all runs would add, per public body and run type."""
    tables = TableSet(root)
    schema = "body_code string, run_type int, body_name string, rows bigint, amount decimal(28,2)"
    source, check = checked_extract(spark, tables)
    if check.blocks:
        return spark.createDataFrame([], schema)
    month = close_month(spark, tables)
    rows = planned_loads(source, tables.read(spark, "earnings"), month, CLOSE_ORDER)
    bodies = tables.read(spark, "public_bodies").select(
        F.col("body_code").alias("_body"), "body_name"
    )
    counted = rows.groupBy("body_code", "run_type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")
    )
    return counted.join(bodies, F.col("body_code") == F.col("_body"), "left").select(
        "body_code", "run_type", "body_name", "rows", "amount"
    )


def staging_column_check(spark: SparkSession, root: str) -> DataFrame:
    """Column check of the text delivery of the extract against the staging layout."""
    tables = TableSet(root)
    expected = staging_columns(tables.read(spark, "staging_layout"))
    text = tables.read(spark, "payroll_extract_text", declared=False)
    return check_columns(text, expected).report


def staging_column_check_feed(spark: SparkSession, root: str) -> DataFrame:
    """Column check of the typed HR extract against the staging layout."""
    return feed_check(spark, TableSet(root)).report


def staging_conversion(text: DataFrame, expected) -> tuple[DataFrame, F.Column]:
    """The first columns of ``text`` converted by position to the staging names and types.

    Returns the converted columns plus ``_bad_columns``: the staging names of
    the columns whose non-NULL value does not convert, in position order.
    """
    actual = [f.dataType.simpleString() for f in text.schema.fields]
    slots = [f"_c{i}" for i in range(len(actual))]
    renamed = text.toDF(*slots)
    converted = [
        convert_value(F.col(slots[i]), actual[i], col.type_name).alias(col.name)
        for i, col in enumerate(expected)
    ]
    failures = [
        F.when(fails_conversion(F.col(slots[i]), actual[i], col.type_name), F.lit(col.name))
        for i, col in enumerate(expected)
    ]
    bad = F.array_compact(F.array(*failures))
    return renamed.select(*converted, bad.alias("_bad_columns"), F.col(slots[0]).alias("_first")), bad


def extract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the text delivery that do not convert to the staging layout, with the failing columns."""
    tables = TableSet(root)
    expected = staging_columns(tables.read(spark, "staging_layout"))
    text = tables.read(spark, "payroll_extract_text", declared=False)
    converted, _ = staging_conversion(text, expected)
    return converted.where(F.size("_bad_columns") > 0).select(
        F.col("_first").cast("string").alias("earning_id_text"),
        F.col("_bad_columns").alias("bad_columns"),
    )


def converted_extract(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the text delivery that convert, in the staging layout (the staging table's content)."""
    tables = TableSet(root)
    expected = staging_columns(tables.read(spark, "staging_layout"))
    text = tables.read(spark, "payroll_extract_text", declared=False)
    converted, _ = staging_conversion(text, expected)
    return converted.where(F.size("_bad_columns") == 0).drop("_bad_columns", "_first")
