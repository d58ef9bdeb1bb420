"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    micros = f"unix_micros({timestamp_col})"
    width_micros = to_microseconds(width)
    return F.expr(f"({micros} - pmod({micros}, {width_micros})) div {width_micros}")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        time_bucket(timestamp_col, timedelta(days=1)).cast("int")
    )


def utc_month_index(timestamp_col: str) -> Column:
    """Return the number of whole UTC months from January 1970 to a timestamp."""
    date = utc_date(timestamp_col)
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month for an index from :func:`utc_month_index`."""
    return F.add_months(F.expr("DATE '1970-01-01'"), month_index)
