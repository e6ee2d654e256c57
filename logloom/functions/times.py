"""Time keys computed from epoch values, independent of the session time zone.

Days, hours and minutes are cut from UTC epoch microseconds, so the results do not
move when a cluster runs with another default zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_of_millis(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(86_400_000)).cast("int"))


def floor_ts(ts: Column | str, seconds: int) -> Column:
    """Timestamp cut down to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(_col(ts))
    width = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def floor_millis_ts(ms: Column | str, seconds: int) -> Column:
    """Epoch milliseconds cut to a multiple of ``seconds``, as a timestamp."""
    ms = _col(ms)
    width = F.lit(seconds * 1000)
    return F.timestamp_millis(ms - F.pmod(ms, width))


def month_key(day: Column | str) -> Column:
    """``yyyyMM`` of a date."""
    return F.date_format(_col(day), "yyyyMM")
