"""Safe casts from landed text to typed values.

Every cast returns null instead of failing, so a dirty record never stops a
load; the quality checks report the nulls afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# ISO 8601 date-time: date, 'T' or space, time with optional fraction, then an
# optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})?\z"

_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock(value: dt.datetime) -> Column:
    """A wall-clock time as a timestamp_ntz constant.

    Spark would read a Python datetime in the time zone of this process.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def greatest_time(df: DataFrame, column: str) -> Column | None:
    """The greatest value of a time column as a constant of its type; None when there is none."""
    if isinstance(df.schema[column].dataType, TimestampType):
        micros = df.agg(F.unix_micros(F.max(column))).first()[0]
        return None if micros is None else F.timestamp_micros(F.lit(micros))
    value = df.agg(F.max(column)).first()[0]
    return None if value is None else wall_clock(value)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_wall_clock(text: Column | str) -> Column:
    """Wall-clock timestamp (timestamp_ntz) of an ISO 8601 date-time.

    An offset or 'Z' is dropped, not applied.  Digits past microseconds are
    cut.  Anything that is not ISO 8601 (``2026``, ``05/08/2026``, epoch
    numbers, ``2026-05-08Tjunk``, impossible dates) gives null.
    """
    s = _col(text)
    wall = F.concat(
        F.regexp_extract(s, ISO_DATETIME, 1), F.lit(" "), F.regexp_extract(s, ISO_DATETIME, 2)
    )
    return F.when(s.rlike(ISO_DATETIME), wall.try_cast("timestamp_ntz"))


def iso_instant(text: Column | str) -> Column:
    """Instant (timestamp) of an ISO 8601 date-time; the offset is applied.

    A value without an offset is read as UTC.  The result does not depend on
    the session time zone because the offset is always written out before the
    cast.
    """
    s = _col(text)
    offset = F.regexp_extract(s, ISO_DATETIME, 3)
    normalised = F.concat(
        F.regexp_extract(s, ISO_DATETIME, 1),
        F.lit("T"),
        F.regexp_extract(s, ISO_DATETIME, 2),
        F.when(offset.isin("", "Z"), F.lit("+00:00")).otherwise(offset),
    )
    return F.when(s.rlike(ISO_DATETIME), normalised.try_cast("timestamp"))


def money(text: Column | str) -> Column:
    """decimal(10,2) of a numeric text, rounded half away from zero.

    Junk (``abc``, ``12,50``) and values needing more than eight integer
    digits give null.  Exponents are accepted.
    """
    return _col(text).try_cast("decimal(10,2)")


def whole_number(text: Column | str) -> Column:
    """bigint of a numeric text rounded half away from zero (``12.5`` -> 13)."""
    return _col(text).try_cast("decimal(38,0)").try_cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of an instant, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """UTC wall-clock time (timestamp_ntz) of an instant, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    seconds = (micros / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.when(
        micros.isNotNull(),
        F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds),
    )
