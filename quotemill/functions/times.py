"""Helpers for timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Spark's ``date_format``, ``date_trunc`` and ``unix_micros`` use the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of that time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, substring, when

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# How often a board is scraped and its dashboard refreshed.
RUN_PERIOD = timedelta(minutes=30)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def count_whole_units(duration: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals in a timestamp difference."""
    return call_function("div", duration, interval(unit))


def time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the Unix epoch."""
    epoch_micros = count_whole_units(timestamp - _epoch(), MICROSECOND)
    bucket_micros = lit(bucket_size // MICROSECOND)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def time_bucket_start(timestamp: Column, bucket_size: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``bucket_size``."""
    return _epoch() + interval(bucket_size) * time_bucket_index(timestamp, bucket_size)


def read_stamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a timestamp. Returns null for invalid input."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def stamp_text(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring(timestamp.cast("string"), 1, _TIMESTAMP_LENGTH)
