"""Event-time expressions.

All of them work on epoch arithmetic, never on local-time strings, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds since the epoch of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z,
# the range of timestamps the jobs accept.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def event_time_from_ms(now) -> Column:
    """Epoch milliseconds (DOUBLE) to a TIMESTAMP truncated toward zero to the second.

    1702444272731 gives 2023-12-13 05:11:12 UTC and -1500 gives
    1969-12-31 23:59:59 UTC.  NULL, NaN, infinite and out-of-range inputs
    give NULL instead of failing the query.
    """
    return event_time_from_seconds(_col(now).cast("double") / 1000.0)


def event_time_from_seconds(now) -> Column:
    """Epoch seconds (DOUBLE) to a TIMESTAMP, truncated as by :func:`event_time_from_ms`."""
    seconds = _col(now)
    in_range = (seconds > MIN_EPOCH_SECOND - 1) & (seconds < MAX_EPOCH_SECOND + 1)
    return F.when(in_range, F.timestamp_seconds(seconds.try_cast("bigint")))


def floor_to(ts, step_us: int) -> Column:
    """Truncate a timestamp down to a multiple of ``step_us`` microseconds since the epoch."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def hour_start(ts) -> Column:
    """Start of the UTC hour [hour_start, hour_start + 1 hour) holding ``ts``."""
    return floor_to(ts, _HOUR_US)


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts`` (independent of the session time zone)."""
    us = F.unix_micros(_col(ts))
    days = ((us - F.pmod(us, F.lit(_DAY_US))) / F.lit(_DAY_US)).cast("int")
    return F.date_from_unix_date(days)
