"""Date expressions. All timestamps are local and timezone-naive; the system clock is never read."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"


def current_month(as_of: date) -> date:
    """Return the first day of the month containing `as_of`."""
    return date(as_of.year, as_of.month, 1)


def closed_month(as_of: date) -> date:
    """Return the first day of the calendar month before `as_of`."""
    return current_month(current_month(as_of) - timedelta(days=1))


def local_timestamp_lit(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal, casting from a string to avoid time zone conversion."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return F.trunc(F.to_date(date_col), "month")


def month_label(date_col: Column) -> Column:
    """Format a date as `yyyy-MM` (e.g. `2025-06`), or return `undated` if it is null."""
    return F.coalesce(F.substring(date_col.cast("string"), 1, 7), F.lit(UNDATED))


def days_to_month_end(date_col: Column | str) -> Column:
    """Return the number of days left in the month (0 on the last day)."""
    return F.datediff(F.last_day(date_col), date_col)


def days_to_payday(date_col: Column | str, payday: int) -> Column:
    """Return the number of days until the next payday (0 on payday itself)."""
    day_diff = payday - F.dayofmonth(date_col)
    return day_diff + F.when(
        day_diff < 0, F.dayofmonth(F.last_day(date_col))
    ).otherwise(0)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between local timestamps (`datediff` counts date boundaries)."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")
