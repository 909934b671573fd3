"""The monthly close: back up, check, import, sync terminations, and report.

Steps, in order: (1) append to the backup the earnings rows it lacks, seeing
earnings before this close's imports; (2) check the HR extract's columns;
(3) if the check passes, import each run type in the order given; (4) copy
termination dates onto staff as a new snapshot, which is the staff table from
then on. Each finished step is
recorded in the audit table. A close that stopped midway is simply run
again: steps already recorded as done for the month are skipped (reporting
0) unless asked for again, and every step is idempotent on its own, so no row is added twice and the
tables end as after one uninterrupted close. If the check blocks, the close
stops: later steps write nothing and report 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.layouts import MONTHLY, RUN_NAMES, SUPPLEMENTARY, check_run_type
from tidemark.operators.imports import planned_loads
from tidemark.operators.not_in import not_in
from tidemark.operators.status import match_status, status_by_staff
from tidemark.plans import audit
from tidemark.plans.backup import incremental_backup
from tidemark.plans.feed_reports import CLOSE_ORDER, checked_extract, feed_check
from tidemark.plans.imports import load_run
from tidemark.plans.period import close_month
from tidemark.plans.sync import snapshot_changes, termination_sync
from tidemark.sources.tables import TableSet, new_load_id

JOB = "monthly_close"
DEFAULT_RUNS = (MONTHLY, SUPPLEMENTARY)
AUDIT_SCHEMA = "step string, step_order int, rows_affected bigint"


class MonthlyClose:
    """One month's close of a table set; ``run()`` performs it, ``preview()`` only counts."""

    def __init__(
        self,
        spark: SparkSession,
        tables: TableSet | str,
        month: dt.date | None = None,
        run_types: tuple[int, ...] = DEFAULT_RUNS,
    ):
        for rt in run_types:
            check_run_type(rt)
        self.spark = spark
        self.tables = TableSet.of(tables)
        self.month = month or close_month(spark, self.tables)
        self.run_types = tuple(run_types)
        self.run_id = new_load_id()
        self.staff_snapshot = self.tables.new_snapshot("staff")  # where this close writes the synced staff table

    @property
    def steps(self) -> list[tuple[str, int]]:
        names = ["backup", *[f"import_{RUN_NAMES[rt]}" for rt in self.run_types], "termination_sync"]
        return [(name, i + 1) for i, name in enumerate(names)]

    @property
    def closed(self) -> bool:
        """Whether every step of this month's close is recorded as done."""
        return {step for step, _ in self.steps} <= audit.completed_steps(self.spark, self.tables, JOB, self.month)

    def _record(self, step: str, order: int, status: str, rows: int) -> None:
        audit.record(self.spark, self.tables, self.run_id, JOB, self.month, [(step, order, status, rows)])

    def backup(self) -> int:
        t = self.tables
        return incremental_backup(self.spark, t.path("earnings"), t.path("earnings_backup")).count

    def import_run(self, run_type: int) -> int:
        feed, check = checked_extract(self.spark, self.tables)
        if check.blocks:
            raise ValueError(f"the extract's columns at positions {check.blocking_positions} block the import")
        return load_run(self.spark, self.tables, feed, self.month, run_type).count

    def sync(self) -> int:
        t = self.tables
        return termination_sync(self.spark, t.current(self.spark, "staff"), t.path("hr_status"), self.staff_snapshot).matched

    def run_step(self, step: str) -> int:
        """Run one step and record it as done."""
        order = dict(self.steps)[step]
        if step == "backup":
            rows = self.backup()
        elif step == "termination_sync":
            rows = self.sync()
        else:
            run_type = next(rt for rt in self.run_types if step == f"import_{RUN_NAMES[rt]}")
            rows = self.import_run(run_type)
        self._record(step, order, "done", rows)
        return rows

    def run(self, again: bool = False) -> DataFrame:
        """Perform the close (resuming a stopped one) and return this run's audit.

        ``again`` runs every step even if it is recorded as done, for instance
        after HR has sent corrections for a month that is already closed. Rows
        already loaded are still skipped.
        """
        done = set() if again else audit.completed_steps(self.spark, self.tables, JOB, self.month)
        report: list[tuple[str, int, int]] = []
        blocked = None  # not known until the first step that needs the extract
        for step, order in self.steps:
            if step in done:
                report.append((step, order, 0))
                continue
            if step != "backup" and blocked is None:
                blocked = feed_check(self.spark, self.tables).blocks
            if blocked:
                self._record(step, order, "blocked", 0)
                report.append((step, order, 0))
                continue
            report.append((step, order, self.run_step(step)))
        return self.spark.createDataFrame(report, AUDIT_SCHEMA)

    def preview(self) -> DataFrame:
        """The rows each step would affect on the current tables; nothing is written."""
        spark, t = self.spark, self.tables
        earnings = t.read(spark, "earnings")

        def counted(df: DataFrame, step: str, order: int, n=None) -> DataFrame:
            value = F.count(F.lit(1)) if n is None else n
            return df.agg(F.lit(step).alias("step"), F.lit(order).alias("step_order"), value.cast("bigint").alias("rows_affected"))

        order = dict(self.steps)
        parts = [counted(not_in(earnings, t.read(spark, "earnings_backup"), "earning_id"), "backup", 1)]
        source, check = checked_extract(spark, t)
        blocked = check.blocks
        feed = source if source is not None else earnings.where(F.lit(False))
        to_load = planned_loads(feed, earnings, self.month, self.run_types).where(F.lit(not blocked))
        imports = [(f"import_{RUN_NAMES[rt]}", rt) for rt in self.run_types]
        per_run = to_load.agg(*[F.count_if(F.col("run_type") == rt).alias(step) for step, rt in imports])
        parts.append(
            per_run.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(step).alias("step"), F.lit(order[step]).alias("step_order"), F.col(step).alias("rows_affected"))
                            for step, _ in imports
                        ]
                    )
                )
            )
        )
        matched = match_status(t.read(spark, "staff"), status_by_staff(t.read(spark, "hr_status")))
        sync_rows = F.lit(0) if blocked else F.count_if(F.col("_matched"))
        parts.append(counted(matched, "termination_sync", order["termination_sync"], sync_rows))
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result


def close_preview(spark: SparkSession, root: str) -> DataFrame:
    """Rows each step of the default monthly close would affect, without writing anything."""
    return MonthlyClose(spark, root).preview()


def catch_up_close(
    spark: SparkSession,
    tables: TableSet | str,
    until: dt.date | None = None,
    run_types: tuple[int, ...] = CLOSE_ORDER,
) -> DataFrame:
    """Close every month the HR extract covers up to ``until``, oldest first, and return all audits.

    Each close starts from the tables the one before it left. ``changed_rows`` of the
    termination sync counts the staff rows whose dismissal date it changed. If the column
    check blocks the first close, the later months are not started and report 0. After a
    stop, a rerun skips the steps recorded as done.
    """
    tables = TableSet.of(tables)
    until = until or close_month(spark, tables)
    offered = tables.read(spark, "payroll_feed").where(F.col("pay_month") <= F.lit(until)).select("pay_month").distinct()
    report, blocked = [], False
    for month in sorted(r.pay_month for r in offered.collect()):  # a month is one row here, however many rows it has
        close = MonthlyClose(spark, tables, month, run_types)
        if blocked:
            report += [(month, step, order, 0, 0 if step == "termination_sync" else None) for step, order in close.steps]
            continue
        before = tables.current(spark, "staff")
        steps = [tuple(r) for r in close.run().collect()]
        blocked = not close.closed
        after = tables.current(spark, "staff")
        changed = snapshot_changes(spark, before, after).count() if after != before else 0
        report += [(month, *step, changed if step[0] == "termination_sync" else None) for step in steps]
    return spark.createDataFrame(report, f"pay_month date, {AUDIT_SCHEMA}, changed_rows bigint")
