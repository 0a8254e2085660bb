"""Date and time arithmetic on `timestamp_ntz` columns.

Spark's `date_trunc` and `timestamp_diff` first convert values to the session time zone, which shifts
timestamps around daylight saving time transitions. These functions are independent of the time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date part of the timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts the week."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the start of the hour."""
    return _midnight(truncate_to_day(timestamp)) + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def make_day_interval(days: int) -> Column:
    """Build an interval of the given number of 24-hour days."""
    return F.make_dt_interval(F.lit(days))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal, negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of 24-hour days from `start` to `end`."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def elapsed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def birthday(birth_date: ColumnOrName, age: Column | int) -> Column:
    """Return the timestamp at which a person turns `age`. In non-leap years, 29 February becomes 1 March."""
    month_start = truncate_to_month(birth_date)
    offset_in_month = as_column(birth_date) - _midnight(month_start)
    return _midnight(F.add_months(month_start, age * 12)) + offset_in_month


def age_at(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age in completed years at `as_of`, or null if it precedes `birth_date`."""
    birth_date = as_column(birth_date)
    as_of = as_column(as_of)
    years = F.year(as_of) - F.year(birth_date)
    return F.when(
        as_of >= birth_date, years - (as_of < birthday(birth_date, years)).cast("int")
    )


def _midnight(date: Column) -> Column:
    return date.cast("timestamp_ntz")
