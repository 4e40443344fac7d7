"""Calendar helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as ``date``."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def day_of_week_sunday0(c: str | Column) -> Column:
    """Day of the week with Sunday = 0 and Saturday = 6, as ``bigint``."""
    return (F.dayofweek(F.col(c) if isinstance(c, str) else c) - 1).cast("bigint")


def end_of_day(c: str | Column) -> Column:
    """The last representable instant of a day: 23:59:59.999999."""
    day = F.col(c) if isinstance(c, str) else c
    return (
        day.cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59.999999' HOUR TO SECOND")
    )


def date_spine(spark: SparkSession, start: str, end_exclusive: str) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end_exclusive``.

    ``spark.range`` generates the day numbers in parallel; nothing is built on
    the driver.
    """
    d0 = _dt.date.fromisoformat(start)
    d1 = _dt.date.fromisoformat(end_exclusive)
    days = max((d1 - d0).days, 0)
    return spark.range(days).select(
        F.date_add(F.lit(d0), F.col("id").cast("int")).alias("calendar_date")
    )


def days_between(start: str, end_inclusive: str) -> int:
    """Number of days in an inclusive calendar period."""
    d0 = _dt.date.fromisoformat(start)
    d1 = _dt.date.fromisoformat(end_inclusive)
    return (d1 - d0).days + 1
