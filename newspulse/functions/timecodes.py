"""Time handling.

News tables code time as integers (``yyyyMMddHHmmss`` and ``yyyyMMdd``); bar
tables carry instants.  Everything downstream uses ``TIMESTAMP_NTZ`` holding
UTC wall time.  The conversions below use integer arithmetic and epoch
offsets, so they give the same answer whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digits(code: Column, div: int, mod: int) -> Column:
    return (F.floor(code / F.lit(div)) % F.lit(mod)).cast("int")


def compact_parts(code: Column):
    """Year, month, day, hour, minute, second of a ``yyyyMMddHHmmss`` integer."""
    c = code.cast("long")
    return (
        F.floor(c / F.lit(10**10)).cast("int"),
        _digits(c, 10**8, 100),
        _digits(c, 10**6, 100),
        _digits(c, 10**4, 100),
        _digits(c, 10**2, 100),
        _digits(c, 1, 100),
    )


def compact_datetime(code: Column) -> Column:
    """``yyyyMMddHHmmss`` integer to ``TIMESTAMP_NTZ``; NULL stays NULL.

    A malformed code raises under ANSI mode; use :func:`try_compact_datetime`
    where bad values are expected.
    """
    y, mo, d, h, mi, s = compact_parts(code)
    return F.make_timestamp_ntz(y, mo, d, h, mi, s)


def try_compact_datetime(code: Column) -> Column:
    """Lenient version: NULL unless the code has 14 digits and is a real time."""
    y, mo, d, h, mi, s = compact_parts(code)
    # Spark would carry second 60 over to the next minute.
    ok = code.between(F.lit(10**13), F.lit(10**14 - 1)) & (s < 60)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def compact_hour(code: Column) -> Column:
    """``yyyyMMddHHmmss`` integer floored to the hour, as ``TIMESTAMP_NTZ``."""
    y, mo, d, h, _, _ = compact_parts(code)
    return F.make_timestamp_ntz(y, mo, d, h, F.lit(0), F.lit(0))


def compact_day(code: Column) -> Column:
    """Date part of a ``yyyyMMddHHmmss`` integer."""
    y, mo, d, _, _, _ = compact_parts(code)
    return F.make_date(y, mo, d)


def try_compact_date(code: Column) -> Column:
    """``yyyyMMdd`` integer to DATE; NULL unless 8 digits and a real date."""
    c = code.cast("long")
    ok = c.between(F.lit(10**7), F.lit(10**8 - 1))
    return F.when(ok, F.try_to_date(c.cast("string"), "yyyyMMdd"))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_time(instant: Column) -> Column:
    """An instant (``TIMESTAMP``) as UTC wall time (``TIMESTAMP_NTZ``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def utc_hour(instant: Column) -> Column:
    """An instant floored to the UTC hour, as ``TIMESTAMP_NTZ``."""
    secs = F.floor(F.unix_seconds(instant) / F.lit(3600)) * F.lit(3600)
    return F.timestamp_add("SECOND", secs, _epoch())


def ntz_literal(value) -> Column:
    """A Python datetime as a ``TIMESTAMP_NTZ`` literal, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
