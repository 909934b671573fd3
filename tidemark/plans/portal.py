"""What the portal publishes from earnings, and checks on people's pay before it does.

Earnings rows equal in every column were loaded twice; everything here counts them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.calendar import utc_month
from tidemark.layouts import EARNINGS, MONTHLY
from tidemark.operators.imports import planned_loads
from tidemark.operators.status import match_status, status_by_staff, synced
from tidemark.plans.feed_reports import CLOSE_ORDER, checked_extract
from tidemark.plans.period import close_month
from tidemark.sources.tables import TableSet, write_snapshot

MONEY = "decimal(28,2)"
PAYSLIPS = "portal_payslips"


def _sum(amount: Column) -> Column:
    """A sum that is 0 when there is nothing to add."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def _paid(kind: str) -> Column:
    return F.when(F.col("entry_kind") == kind, F.col("amount"))


def portal_payslips(spark: SparkSession, root: str | TableSet) -> DataFrame:
    """Payslips per staff number, body and pay month: credits, deductions and net pay, all runs together.

    Names come from the body's latest staff record of that number. Pay is added up
    before it meets the staff table, so the collective staff number 1, with a tenth of
    all rows, joins as one row for each body and month.
    """
    tables = TableSet.of(root)
    keys = ["staff_no", "body_code", "pay_month"]
    slips = (
        tables.read(spark, "earnings")
        .distinct()
        .groupBy(*keys)
        .agg(_sum(_paid("C")).alias("credits"), _sum(_paid("D")).alias("deductions"), F.count(F.lit(1)).alias("items"))
    )
    people = (
        tables.read(spark, "staff")
        .groupBy(F.col("staff_no").alias("_no"), F.col("body_code").alias("_at"))
        .agg(F.max_by(F.struct("full_name", "position_title"), "staff_id").alias("_person"))
    )
    bodies = tables.read(spark, "public_bodies").select(F.col("body_code").alias("_body"), "body_name")
    named = slips.join(people, (F.col("staff_no") == F.col("_no")) & (F.col("body_code") == F.col("_at")), "left")
    return named.join(bodies, F.col("body_code") == F.col("_body"), "left").select(
        *keys, "body_name", "_person.full_name", "_person.position_title",
        "credits", "deductions", (F.col("credits") - F.col("deductions")).cast(MONEY).alias("net"), "items",
    )


def publish_payslips(spark: SparkSession, tables: TableSet | str) -> DataFrame:
    """Write the payslips as the portal's current payslip table; readers see the old one until it is whole."""
    tables = TableSet.of(tables)
    return write_snapshot(portal_payslips(spark, tables), tables.new_snapshot(PAYSLIPS))


def payroll_movement(spark: SparkSession, root: str) -> DataFrame:
    """Each body's monthly payroll against the month before: who joined, who left, how pay moved.

    The closing month counts as if its monthly run were already imported. Every staff
    member's months are compared in one window, whatever the number of months, and a
    month in which someone is missing is charged to the month after their last pay.
    """
    tables = TableSet(root)
    rows = tables.read(spark, "earnings")
    source, check = checked_extract(spark, tables)
    if not check.blocks:
        new = planned_loads(source, rows, close_month(spark, tables), (MONTHLY,))
        rows = rows.unionByName(new.toDF(*EARNINGS.names))
    month = F.trunc("pay_month", "month")
    monthly = rows.where(F.col("run_type") == MONTHLY).distinct().groupBy("body_code", month.alias("month"), "staff_no").agg(
        (_sum(_paid("C")) - _sum(_paid("D"))).cast(MONEY).alias("net")
    )
    first, last = (monthly.agg(f("month").alias("m")).scalar() for f in (F.min, F.max))

    own = Window.partitionBy("body_code", "staff_no").orderBy("month")
    before, after = F.add_months("month", -1), F.add_months("month", 1)
    known = F.col("staff_no").isNotNull()
    stayed = known & F.coalesce(F.lag("month").over(own) == before, F.lit(False))
    leaves = known & F.coalesce(F.lead("month").over(own) != after, F.lit(True))
    seen = monthly.select(
        "*", known.alias("paid"), (known & ~stayed).alias("joined"), leaves.alias("leaves"),
        F.when(stayed, F.col("net") - F.lag("net").over(own)).alias("change"),
    )
    one = lambda flag: F.col(flag).cast("long")
    now = F.struct("month", one("paid").alias("paid"), one("joined").alias("joined"), F.lit(0).cast("long").alias("gone"), "net", F.col("change").cast(MONEY).alias("change"))
    nothing = [F.lit(0).cast("long").alias(n) for n in ("paid", "joined")]
    no_money = [F.lit(None).cast(MONEY).alias(n) for n in ("net", "change")]
    then = F.struct(after.alias("month"), *nothing, F.lit(1).cast("long").alias("gone"), *no_money)
    counted = seen.select("body_code", F.explode(F.when(F.col("leaves"), F.array(now, then)).otherwise(F.array(now))).alias("m")).select("body_code", "m.*")
    every = (
        monthly.select("body_code").distinct()
        .select("body_code", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .select("body_code", "month", *nothing, F.lit(0).cast("long").alias("gone"), *no_money)
    )
    return (
        counted.unionByName(every)
        .where(F.col("month") <= last)
        .groupBy("body_code", "month")
        .agg(
            F.sum("paid").alias("paid_staff"), F.sum("joined").alias("joined"), F.sum("gone").alias("left_staff"),
            _sum(F.col("net")).alias("net"), _sum(F.col("change")).alias("same_staff_change"),
        )
    )


def pay_after_dismissal(spark: SparkSession, root: str) -> DataFrame:
    """Staff numbers still paid after the month in which their last employment ended.

    Dismissal dates are those of the staff table after a termination sync, which is
    worked out here without writing it. A number with any record that has no such date
    is still employed.
    """
    tables = TableSet(root)
    staff = tables.read(spark, "staff")
    after_sync = synced(match_status(staff, status_by_staff(tables.read(spark, "hr_status"))), staff.columns)
    gone = (
        after_sync.where(F.col("staff_no").isNotNull())
        .groupBy(F.col("staff_no").alias("_no"))
        .agg(F.max("dismissal_date").alias("dismissed_on"), F.count_if(F.col("dismissal_date").isNull()).alias("_open"))
        .where(F.col("_open") == 0)
    )
    late = F.trunc("pay_month", "month") > F.trunc("dismissed_on", "month")
    # The few rows concerned are picked first, so only they are compared for repeats.
    paid = tables.read(spark, "earnings").join(gone, (F.col("staff_no") == F.col("_no")) & late).distinct()
    return paid.groupBy("staff_no", "dismissed_on").agg(
        F.min("pay_month").alias("first_month"), F.max("pay_month").alias("last_month"),
        F.count_distinct("pay_month").alias("months"), F.count(F.lit(1)).alias("items"), _sum(_paid("C")).alias("credits"),
    )


def status_periods(hr_status: DataFrame) -> DataFrame:
    """The status HR had on record for each staff number, by month: (_no, status_code, _from, _until).

    A month takes the last status recorded by its end, the least code if several were
    recorded at that instant. It holds until the next month with a record, ``_until``,
    which is NULL for the latest one.
    """
    latest = F.min(F.struct((-F.unix_micros("recorded_at")).alias("at"), "status_code"))
    months = hr_status.where(F.col("staff_no").isNotNull()).groupBy(
        F.col("staff_no").alias("_no"), utc_month(F.col("recorded_at")).alias("_from")
    ).agg(latest["status_code"].alias("status_code"))
    return months.withColumn("_until", F.lead("_from").over(Window.partitionBy("_no").orderBy("_from")))


def personnel_spending_12_months(spark: SparkSession, root: str) -> DataFrame:
    """What each body paid staff of each status, per month and over the twelve months up to it.

    Credits are added up per staff number, body and month before they meet the status
    history, so a collective staff number joins as a few rows. Every pair of body and
    status has a row for every month from the first to the last with any pay.
    """
    tables = TableSet(root)
    earnings = tables.read(spark, "earnings")
    first, last = (earnings.agg(F.trunc(f("pay_month"), "month").alias("m")).scalar() for f in (F.min, F.max))
    pay = (
        earnings.distinct()
        .groupBy("staff_no", "body_code", F.trunc("pay_month", "month").alias("month"))
        .agg(_sum(_paid("C")).alias("spent"))
    )
    periods = status_periods(tables.read(spark, "hr_status"))
    held = (F.col("staff_no") == F.col("_no")) & (F.col("month") >= F.col("_from"))
    held &= F.col("_until").isNull() | (F.col("month") < F.col("_until"))
    groups = ["body_code", "status_code"]
    monthly = pay.join(periods, held, "left").groupBy(*groups, "month").agg(_sum(F.col("spent")).alias("spent"))
    # One row per group carries its months; those without pay are filled in from the range of all groups.
    by_group = monthly.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct("month", "spent"))).alias("_by_month"))
    every = by_group.select(*groups, "_by_month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    year = Window.partitionBy(*groups).orderBy("month").rowsBetween(-11, 0)
    return every.select(
        *groups, "month", F.coalesce(F.col("_by_month")[F.col("month")], F.lit(0)).cast(MONEY).alias("spent")
    ).withColumn("spent_12_months", F.sum("spent").over(year).cast(MONEY))


def import_unusual_pay(spark: SparkSession, root: str, factor: int = 3) -> DataFrame:
    """Pay of the closing month that is over ``factor`` times what someone usually gets for an item, or under that part of it.

    The closing month holds what earnings has of it and what an import of all runs would
    add. Usual pay is the median of the earlier months, the lower middle one if their
    number is even. Each person, body and item has one sum per month, so the list that the
    median is taken from is as long as the history has months, however many rows it has.
    """
    tables = TableSet(root)
    rows = tables.read(spark, "earnings")
    closing = close_month(spark, tables)
    source, check = checked_extract(spark, tables)
    if not check.blocks:
        rows = rows.unionByName(planned_loads(source, rows, closing, CLOSE_ORDER).toDF(*EARNINGS.names))
    keys = ["staff_no", "body_code", "item_code"]
    month = F.trunc("pay_month", "month")
    monthly = (
        rows.where(F.col("staff_no").isNotNull() & F.col("amount").isNotNull() & (month <= F.lit(closing)))
        .distinct()
        .groupBy(*keys, month.alias("month"))
        .agg(F.sum("amount").cast(MONEY).alias("pay"))
    )
    now = F.col("month") == F.lit(closing)
    past = F.sort_array(F.collect_list(F.when(~now, F.col("pay"))))
    found = monthly.groupBy(*keys).agg(F.max(F.when(now, F.col("pay"))).alias("amount"), past.alias("_past"))
    months = F.size("_past")
    return (
        found.where(F.col("amount").isNotNull() & (months > 0))
        .select(*keys, "amount", F.col("_past")[F.floor((months - 1) / 2).cast("int")].alias("usual_amount"), months.cast("long").alias("past_months"))
        .where("usual_amount > 0")
        .where((F.col("amount") > factor * F.col("usual_amount")) | (factor * F.col("amount") < F.col("usual_amount")))
    )
