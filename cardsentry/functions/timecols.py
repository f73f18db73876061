"""Time arithmetic on epoch microseconds.

All helpers work on the instant a timestamp denotes, so their results do not
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Start of the late-night band of the hour rule: 23:30:00.000 local time.
LATE_FROM_MICROS = (23 * 3600 + 30 * 60) * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(_col(ts))


def window_start_micros(ts: Column | str, period_ms: int | Column) -> Column:
    """Start, in epoch microseconds, of the half-open period of length
    ``period_ms`` aligned to the epoch that holds ``ts``."""
    period_us = (
        F.lit(int(period_ms) * MICROS_PER_MILLI)
        if isinstance(period_ms, int)
        else period_ms.cast("long") * F.lit(MICROS_PER_MILLI)
    )
    us = epoch_micros(ts)
    return us - F.pmod(us, period_us)


def window_start(ts: Column | str, period_ms: int | Column) -> Column:
    """``window_start_micros`` as a TIMESTAMP."""
    return F.timestamp_micros(window_start_micros(ts, period_ms))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_time_of_day_micros(ts: Column | str, tz: str | Column | None = None) -> Column:
    """Microseconds since local midnight of ``ts`` in zone ``tz`` (UTC when
    ``tz`` is None), following the zone's daylight-saving rules."""
    c = _col(ts)
    if tz is not None and not (isinstance(tz, str) and tz.upper() in ("UTC", "Z", "ETC/UTC")):
        zone = F.lit(tz) if isinstance(tz, str) else F.coalesce(tz, F.lit("UTC"))
        # from_utc_timestamp shifts the instant by the zone offset, so the
        # shifted instant read in UTC is the local wall-clock time.
        c = F.from_utc_timestamp(c, zone)
    return F.pmod(epoch_micros(c), F.lit(MICROS_PER_DAY))


def local_hour(ts: Column | str, tz: str | Column | None = None) -> Column:
    """Hour 0-23 of ``ts`` in zone ``tz`` (UTC by default)."""
    return F.floor(local_time_of_day_micros(ts, tz) / F.lit(3600 * MICROS_PER_SECOND)).cast("int")


def is_late_night(ts: Column | str, tz: str | Column | None = None) -> Column:
    """True when ``ts`` falls in 23:30:00.000-23:59:59.999 local time.  Null
    when ``ts`` is null."""
    return local_time_of_day_micros(ts, tz) >= F.lit(LATE_FROM_MICROS)
