"""UTC time buckets computed from epoch microseconds.

Bucketing through ``unix_micros`` keeps the result independent of the session
time zone, so an "hour" is always a UTC clock hour.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _floor_to(ts: Column, step: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_minute(ts) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return _floor_to(F.col(ts) if isinstance(ts, str) else ts, _MICROS_PER_MINUTE)


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return _floor_to(F.col(ts) if isinstance(ts, str) else ts, _MICROS_PER_HOUR)


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int"))


def utc_hour_of_day(ts) -> Column:
    """UTC hour of the day (0-23) of ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (F.pmod(F.unix_micros(col), F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(float(_MICROS_PER_SECOND))
