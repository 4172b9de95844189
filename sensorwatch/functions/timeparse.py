"""Strict parsing of the logger's ``dd MM yyyy HH:mm`` time text, and calendar fields.

Everything here is built-in Spark expressions, independent of the session time zone:
the text is read as UTC, and calendar fields are taken from the UTC instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit day, two-digit month, four-digit year, two-digit hour and minute, nothing else.
LOGGER_TIME_PATTERN = r"^[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def logger_time_shape_ok(text) -> Column:
    """True when the text has exactly the ``dd MM yyyy HH:mm`` shape (ASCII digits, single separators)."""
    return _c(text).rlike(LOGGER_TIME_PATTERN)


def parse_logger_time(text) -> Column:
    """UTC timestamp of ``dd MM yyyy HH:mm`` text; NULL for anything else or an impossible date.

    The text must have exactly the expected shape; it is then parsed with an explicit
    UTC offset, so the session time zone plays no part.
    """
    t = _c(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("dd MM yyyy HH:mm Z"))
    return F.when(logger_time_shape_ok(t), parsed)


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of a timestamp, counted in UTC."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    micros = F.unix_micros(_c(ts))
    return F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_day_of_week(ts) -> Column:
    """Day of week of a timestamp in UTC, Sunday 1 through Saturday 7."""
    return F.dayofweek(utc_date(ts))


def utc_month(ts) -> Column:
    """Month (1-12) of a timestamp in UTC."""
    return F.month(utc_date(ts))
