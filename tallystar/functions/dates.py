"""Date expressions and the dashboard's calendar dimension."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    make_date,
    unix_seconds,
    when,
)

# Inclusive date range of the calendar dimension. Note that 1970-01-01 is excluded.
CALENDAR_START = datetime.date(1970, 1, 2)
CALENDAR_END = datetime.date(2021, 12, 31)


def is_valid_date(year: str, month: str, day: str) -> Column:
    """Check whether the three columns form a valid Gregorian date in the years 1 to 9999."""
    is_leap_year = f"`{year}` % 4 = 0 AND (`{year}` % 100 != 0 OR `{year}` % 400 = 0)"
    return expr(
        f"""`{year}` >= 1 AND `{year}` <= 9999 AND `{month}` >= 1 AND `{month}` <= 12
        AND `{day}` >= 1 AND `{day}` <= CASE
            WHEN `{month}` = 2 THEN if({is_leap_year}, 29, 28)
            WHEN `{month}` IN (4, 6, 9, 11) THEN 30
            ELSE 31 END"""
    )


def make_date_or_null(year: str, month: str, day: str) -> Column:
    """Build a date from year, month and day columns, or return null if it is invalid.

    Unlike ``make_date``, this never raises in ANSI mode, so one bad report cannot fail a job.
    """
    return make_date(when(is_valid_date(year, month, day), col(year)), month, day)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def calendar_year(date: str = "date") -> Column:
    """Return the year, or null outside the calendar range. Avoids a calendar dimension join."""
    return when(col(date).between(CALENDAR_START, CALENDAR_END), F.year(date))


def calendar_attributes(date: str = "date") -> dict[str, Column]:
    """Return the year, month, day, weekday number (Sunday = 1) and English weekday name."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": dayofmonth(date),
        "weekday_num": dayofweek(date),
        "weekday_name": date_format(col(date).cast("timestamp_ntz"), "EEEE"),
    }
