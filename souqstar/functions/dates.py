"""Calendar expressions shared by the calendar dimension and the fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(col: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date (20240229 for 29 February 2024)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def calendar_columns(col: Column | str) -> list[Column]:
    """The calendar dimension's columns for a date column.

    Month and weekday names are full English names (``February``,
    ``Thursday``), independent of the JVM locale.
    """
    c = F.col(col) if isinstance(col, str) else col
    return [
        date_key(c).alias("date_key"),
        c.alias("date"),
        F.year(c).cast("smallint").alias("year"),
        F.quarter(c).cast("tinyint").alias("quarter"),
        F.month(c).cast("tinyint").alias("month"),
        F.date_format(c, "MMMM").alias("month_name"),
        F.dayofmonth(c).cast("tinyint").alias("day"),
        F.date_format(c, "EEEE").alias("day_name"),
    ]


def utc_month(col: Column | str) -> Column:
    """First day of a timestamp's month in UTC, whatever the session's time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int")), "month")
