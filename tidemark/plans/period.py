"""Which pay month a job closes.

A close is run for one pay month. Set it with the Spark conf
``spark.tidemark.closeMonth`` (``YYYY-MM-01``); when unset, the month being
closed is the latest pay month the HR payroll extract delivers, since HR
extracts a month's runs for its close.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import add_months, month_start
from tidemark.sources.tables import TableSet

CLOSE_MONTH_CONF = "spark.tidemark.closeMonth"


def close_month(spark: SparkSession, tables: TableSet, delivery: DataFrame | None = None) -> dt.date:
    """The pay month being closed for this table set; ``delivery`` stands in for its HR extract."""
    configured = spark.conf.get(CLOSE_MONTH_CONF, None)
    if configured:
        return month_start(configured)
    feed = tables.read(spark, "payroll_feed") if delivery is None else delivery
    latest = feed.agg(F.max("pay_month")).first()[0]
    if latest is None:
        raise ValueError(f"set {CLOSE_MONTH_CONF}: the payroll feed is empty")
    return month_start(latest)


def previous_month(day: dt.date) -> dt.date:
    return add_months(day, -1)
