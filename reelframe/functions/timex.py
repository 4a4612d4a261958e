"""Time conversions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of Spark timestamps.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799

_NAIVE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def epoch_to_utc(seconds: Column) -> Column:
    """Epoch seconds to the UTC wall-clock time as ``timestamp_ntz``; out of range or null gives null."""
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ok = seconds.between(_MIN_EPOCH, _MAX_EPOCH)
    return F.when(ok, F.timestamp_add("SECOND", seconds, base))


def parse_naive_time(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text naming a real calendar time to ``timestamp_ntz``; else null."""
    return F.when(text.rlike(_NAIVE_TEXT) & (F.substring(text, 1, 4) != "0000"), text.try_cast("timestamp_ntz"))


def yyyymmdd_to_date(text: Column) -> Column:
    """``YYYYMMDD`` text to a date; anything else null."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def utc_date_of_epoch(seconds: Column) -> Column:
    """Calendar date, in UTC, of epoch seconds."""
    return F.to_date(epoch_to_utc(seconds))
