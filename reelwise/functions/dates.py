"""UTC date arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.functions.numbers import floor_div

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def is_in_date_range(ts: Column) -> Column:
    """Check whether epoch seconds fall within the years 1 to 9999."""
    return ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_day(ts: Column) -> Column:
    """Convert epoch seconds to whole days since 1970-01-01."""
    return floor_div(ts, DAY_SECONDS)


def utc_date(ts: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    return F.when(
        is_in_date_range(ts), F.date_from_unix_date(epoch_day(ts).cast("int"))
    )


def month_label(date: Column) -> Column:
    """Format a date as a year-month string, e.g. '2022-03'."""
    return F.substring(date.cast("string"), 1, 7)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to exact epoch seconds, including the fractional part."""
    return (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(20, 6)"
    )
