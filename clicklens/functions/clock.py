"""Epoch-millisecond arithmetic that does not depend on the session time zone.

UTC hours and dates are plain integer arithmetic on the epoch value. Other
zones go through ``convert_timezone`` on a ``TIMESTAMP_NTZ`` built from the
epoch, which is also independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Epoch ms of 10000-01-01T00:00:00Z; later values are outside Spark's date range.
_MAX_MS = 253_402_300_800_000
_MIN_MS = -62_135_596_800_000
_MS_PER_400_YEARS = 146_097 * MS_PER_DAY
# Epoch ms that a TIMESTAMP, 64 bits of microseconds, can hold.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(ms: Column) -> Column:
    return ms.between(_MIN_MS, _MAX_MS - 1)


def _clock_ntz(ms: Column) -> Column:
    """A TIMESTAMP_NTZ with the time of day, date and weekday in UTC of any epoch value.

    The calendar repeats every 400 years, so times outside the range of dates
    are read in a year that Spark can hold.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    near = F.when(_in_range(ms), ms).otherwise(F.pmod(ms, F.lit(_MS_PER_400_YEARS)) + _MS_PER_400_YEARS)
    return F.timestamp_add("MILLISECOND", near, epoch)


def hour_of_day(ts_ms: Column | str, tz: str = "UTC") -> Column:
    """Two-digit hour of day, ``'00'`` to ``'23'``, of epoch ms in zone ``tz``."""
    ms = _col(ts_ms)
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        hour = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR)
    else:
        hour = F.hour(F.convert_timezone(F.lit("UTC"), F.lit(tz), _clock_ntz(ms)))
    return F.lpad(hour.cast("string"), 2, "0")


def utc_date(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value.

    NULL outside the years 1 to 9999, which is all that DATE can hold. Reports
    by date keep such events in a row of their own without a date.
    """
    ms = _col(ts_ms)
    days = F.floor(ms / MS_PER_DAY).cast("int")
    return F.when(_in_range(ms), F.date_from_unix_date(days))


def utc_hour_start_ms(ts_ms: Column | str) -> Column:
    """Epoch milliseconds of the start of the UTC hour holding ``ts_ms``."""
    ms = _col(ts_ms)
    return ms - F.pmod(ms, F.lit(MS_PER_HOUR))


_DT = r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)"
_HR = r"(?:^|/)hr=([0-9]{2})(?:/|$)"


def arrival_date(path: Column | str) -> Column:
    """Date named by the ``dt=YYYY-MM-DD`` part of a file path, else NULL."""
    dt = F.regexp_extract(_col(path), _DT, 1)
    return F.try_to_date(F.nullif(dt, F.lit("")), "yyyy-MM-dd")


def arrival_hour_ms(path: Column | str) -> Column:
    """Epoch ms of the UTC hour named by the ``dt=`` and ``hr=`` path parts."""
    hours = F.nullif(F.regexp_extract(_col(path), _HR, 1), F.lit("")).cast("int")
    day_ms = F.unix_date(arrival_date(path)).cast("bigint") * F.lit(MS_PER_DAY)
    return F.when(hours.between(0, 23), day_ms + hours.cast("bigint") * F.lit(MS_PER_HOUR))


def ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP instant (zone-independent)."""
    return F.timestamp_millis(_col(ms))
