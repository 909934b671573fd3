"""Calendar helpers that do not depend on the session time zone.

Timestamps are instants; the payroll calendar is kept in UTC. Converting
through epoch seconds gives the UTC calendar date whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(ts.cast("long") / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def month_start(value: str | dt.date) -> dt.date:
    """The first day of the month of ``value`` (an ISO date string or a date)."""
    day = dt.date.fromisoformat(value) if isinstance(value, str) else value
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """``day``'s month moved by ``months``, on the first of the month."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)
