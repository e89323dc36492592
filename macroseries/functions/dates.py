"""Date arithmetic. Results do not depend on the current time or the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from macroseries.functions.columns import ColumnOrName, as_column

DAYS_PER_LOOKBACK_YEAR = 365
# Friday to Monday: the longest expected gap between quotes.
WEEKEND_GAP_DAYS = 3


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a `timestamp_ntz` to the hour, avoiding the time zone conversion in `date_trunc`."""
    midnight = calendar_date(timestamp).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(timestamp), midnight)


def month_start(day: ColumnOrName) -> Column:
    """Truncate `day` to the first day of its month."""
    return F.trunc(day, "month")


def month_number(day: ColumnOrName) -> Column:
    """Return a month index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def calendar_parts(day: ColumnOrName) -> list[Column]:
    """Extract `year` and `month` columns from `day`."""
    return [
        F.year(day).cast("long").alias("year"),
        F.month(day).cast("long").alias("month"),
    ]


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`."""
    return F.datediff(end, start).cast("long")


def is_weekday(day: ColumnOrName) -> Column:
    """Return whether `day` falls on Monday through Friday."""
    return F.weekday(day) < 5


def lookback_start(as_of: date, years: ColumnOrName) -> Column:
    """Return the start date of a lookback of `years` ending on `as_of`. Leap days are not added."""
    return F.date_sub(F.lit(as_of), as_column(years) * DAYS_PER_LOOKBACK_YEAR)
