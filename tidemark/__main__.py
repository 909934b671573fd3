"""Command line for the scheduled jobs: ``python -m tidemark <command> <tables folder> [options]``.

Runs under ``spark-submit`` as well; the Spark session comes from the
environment (master, checkpoint folder and other settings are not set here).

Commands:
  close    run (or resume) the monthly close and print its audit
  preview  print the rows each close step would affect, writing nothing
  backup   append to the backup the live rows it lacks
  import   import runs of the closing month
  sync     copy HR termination dates onto staff as a new snapshot
  report   show one read-only report by name
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from tidemark.layouts import RUN_NAMES
from tidemark.plans import audit, backup_reports, close, earnings_reports, feed_reports, staff_reports
from tidemark.plans.backup import incremental_backup
from tidemark.plans.close import DEFAULT_RUNS, MonthlyClose
from tidemark.plans.imports import import_runs
from tidemark.plans.sync import termination_sync
from tidemark.sources.tables import TableSet

REPORT_MODULES = (audit, backup_reports, earnings_reports, feed_reports, staff_reports)


def _runs(text: str) -> tuple[int, ...]:
    return tuple(int(part) for part in text.split(",") if part.strip())


def _reports() -> dict:
    found = {}
    for module in REPORT_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "root"):
                    found[name] = fn
    found["close_preview"] = close.close_preview
    return found


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("close", "preview", "backup", "import", "sync", "report"):
        cmd = sub.add_parser(name)
        cmd.add_argument("tables", help="folder holding <table>.parquet for each payroll table")
        if name in ("close", "preview", "import"):
            cmd.add_argument("--month", type=dt.date.fromisoformat, help="pay month YYYY-MM-01 (default: latest in the extract)")
            cmd.add_argument("--runs", type=_runs, default=DEFAULT_RUNS, help="run types in load order, e.g. 0,2,1")
        if name == "close":
            cmd.add_argument("--again", action="store_true", help="run the steps of a closed month once more")
        if name == "sync":
            cmd.add_argument("--out", help="folder for the synced staff table (default: a new snapshot, current from then on)")
            cmd.add_argument("--strict", action="store_true", help="refuse when HR dates conflict")
        if name == "report":
            cmd.add_argument("name", help="report name")
            cmd.add_argument("--rows", type=int, default=20, help="rows to show")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tidemark-{args.command}").getOrCreate()
    tables = TableSet(args.tables)
    if args.command in ("close", "preview"):
        job = MonthlyClose(spark, tables, args.month, args.runs)
        if args.command == "close" and not args.again and job.closed:
            print(f"close: {job.month} is already closed; nothing was done (--again runs its steps once more)")
            return 0
        (job.run(args.again) if args.command == "close" else job.preview()).orderBy("step_order").show(truncate=False)
    elif args.command == "backup":
        appended = incremental_backup(spark, tables.path("earnings"), tables.path("earnings_backup"))
        print(f"backup: {appended.count} rows appended to {appended.path}")
    elif args.command == "import":
        result = import_runs(spark, tables, args.runs, args.month)
        if result.blocked:
            result.check.report.show(truncate=False)
            print("import: blocked by the column check; nothing was written")
            return 1
        for run_type, count in result.counts.items():
            print(f"import_{RUN_NAMES[run_type]}: {count} rows appended")
    elif args.command == "sync":
        result = termination_sync(
            spark, tables.current(spark, "staff"), tables.path("hr_status"), args.out or tables.new_snapshot("staff"), "error" if args.strict else "latest"
        )
        print(f"termination_sync: {result.matched} matched staff rows; snapshot at {result.path}")
    else:
        reports = _reports()
        if args.name not in reports:
            print(f"unknown report {args.name!r}; known: {', '.join(sorted(reports))}", file=sys.stderr)
            return 2
        reports[args.name](spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
