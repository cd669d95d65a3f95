"""Calendar helpers: date keys, date parts, Sunday-based weeks and the date spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts) -> Column:
    """``YYYYMMDD`` as a bigint from a date or timestamp; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyyMMdd").cast("long")


def sunday_week(d) -> Column:
    """Week of the year 0-53 with weeks starting on Sunday (days before the first Sunday are week 0)."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def date_parts(d) -> dict[str, Column]:
    """Year, quarter, month, Sunday week, weekday (Sunday = 1) and day of year."""
    d = _col(d)
    return {
        "year_actual": F.year(d).cast("long"),
        "quarter_actual": F.quarter(d).cast("long"),
        "month_actual": F.month(d).cast("long"),
        "week_actual": sunday_week(d),
        "day_of_week": F.dayofweek(d).cast("long"),
        "day_of_year": F.dayofyear(d).cast("long"),
    }


def date_names(d) -> dict[str, Column]:
    """Month name, day name and ``YYYY-Qn`` quarter label."""
    d = _col(d)
    return {
        "month_name": F.date_format(d, "MMMM"),
        "day_name": F.date_format(d, "EEEE"),
        "quarter_name": F.concat(F.year(d).cast("string"), F.lit("-Q"),
                                 F.quarter(d).cast("string")),
    }


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
               name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` to ``end`` with ``end`` excluded."""
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    days = (end_d - start_d).days
    if days <= 0:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(days).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias(name))
