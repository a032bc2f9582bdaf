"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone.

Spark's `date_trunc`, `unix_micros` and `timestampdiff` first convert to the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions operate on `timestamp_ntz` directly.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, hour, lit, trunc

from tallyhouse.config import MORNING_RUN_OFFSET

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def moment(value: date) -> Column:
    """Return a `timestamp_ntz` literal for a `datetime`, or for midnight of a `date`."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day_literal(day: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports any year, including those of sentinel dates in the data."""
    return expr(f"DATE '{day}'")


def day_of(timestamp_col: str) -> Column:
    """Return the date of a timestamp column. Filters on it are pushed down to the scan as timestamp ranges."""
    return col(timestamp_col).cast("date")


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def hour_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return day_of(timestamp_col).cast("timestamp_ntz") + hour(timestamp_col) * lit(HOUR)


def to_ticks(timestamp_col: str, unit: timedelta = MICROSECOND) -> Column:
    """Convert a timestamp column to whole units since 0001-01-01, so hours and days align with clock boundaries."""
    return call_function(
        "div", expr(f"{timestamp_col} - TIMESTAMP_NTZ '0001-01-01'"), lit(unit)
    )


def as_utc_instant(timestamp_col: str) -> Column:
    """Interpret a `timestamp_ntz` column as a UTC `timestamp`, the only type that watermarks accept."""
    return expr(
        f"timestamp_micros(({timestamp_col} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND)"
    )


def morning_run_of(day: str) -> Column:
    """Return the timestamp of the morning run that reconciles the given day."""
    return col(day).cast("timestamp_ntz") + lit(MORNING_RUN_OFFSET)


def within_days(day: Column, first_day: date | None, last_day: date | None) -> Column:
    """Check whether a date is in an inclusive range. A None bound is open-ended; a null date never matches."""
    in_range = day.isNotNull()
    if first_day is not None:
        in_range &= day >= day_literal(first_day)
    if last_day is not None:
        in_range &= day <= day_literal(last_day)
    return in_range
