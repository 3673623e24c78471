"""UTC time helpers that do not depend on the session time zone.

Event times are instants. Buckets, windows and text renderings are defined in
UTC, so every helper here works in epoch microseconds or parses text with an
explicit ``+0000`` offset instead of relying on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of event-time text: date, 'T' or blank, time of day,
# optionally fractional seconds.
_STAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_STAMP_SHAPE_FRACTION = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
)

_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}
_SPAN_UNITS = _MICROS | {"microsecond": 1, "millisecond": 1_000, "week": 7 * _MICROS["day"]}


def span_micros(span: str) -> int:
    """Microseconds in a time span such as ``5 minutes`` or ``1 hour 30 minutes``."""
    words = span.lower().removeprefix("interval ").split()
    return sum(int(n) * _SPAN_UNITS[unit.removesuffix("s")] for n, unit in zip(words[::2], words[1::2], strict=True))


def parse_utc(text: Column, allow_fraction: bool = False) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` (or with ``T``) as a UTC instant.

    Of fractional seconds, microseconds count; further digits are cut off.
    Anything else - impossible dates, epoch numbers, ``N/A``, blanks around
    the value - yields NULL; the expression never fails the job.
    """
    shape = _STAMP_SHAPE_FRACTION if allow_fraction else _STAMP_SHAPE
    normalized = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 15), F.lit("+0000"))
    parsed = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]Z"))
    return F.when(text.rlike(shape), parsed)


def floor_utc(ts: Column, unit: str) -> Column:
    """Truncate an instant to the start of its UTC second, minute, hour or day."""
    step = _MICROS[unit]
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_clock(ts: Column) -> Column:
    """An instant as UTC wall time without a zone.

    Counted from the epoch: a detour over the session zone would lose the hour
    that its daylight-saving change skips.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def utc_text(ts: Column) -> Column:
    """Render an instant as ``YYYY-MM-DD HH:MM:SS`` wall time in UTC."""
    return F.substring(utc_clock(ts).cast("string"), 1, 19)


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_clock(ts))


def utc_month(ts: Column) -> Column:
    """Month (1-12) of an instant in UTC."""
    return F.month(utc_clock(ts))


def utc_day(ts: Column) -> Column:
    """Day of month of an instant in UTC."""
    return F.dayofmonth(utc_clock(ts))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_clock(ts))
