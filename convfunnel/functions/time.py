"""Time helpers.

Run days are ``yyyyMMdd`` strings meaning midnight UTC of that day. All
interval arithmetic is done in epoch microseconds so that a day is always
exactly 24 hours, whatever the session time zone does with daylight saving.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def parse_day(day: str) -> datetime:
    """Midnight UTC of a ``yyyyMMdd`` run day; rejects anything else."""
    if not (isinstance(day, str) and len(day) == 8 and day.isascii() and day.isdigit()):
        raise ValueError(f"run day must be eight digits yyyyMMdd, got {day!r}")
    return datetime.strptime(day, "%Y%m%d").replace(tzinfo=UTC)


def format_day(value: date | datetime) -> str:
    """``yyyyMMdd`` text of a date."""
    return value.strftime("%Y%m%d")


def next_day(day: str, days: int = 1) -> str:
    """The run day ``days`` after ``day``."""
    return format_day(parse_day(day) + timedelta(days=days))


def day_range(first: str, last: str) -> list[str]:
    """Run days from ``first`` to ``last`` inclusive, in date order."""
    start, end = parse_day(first), parse_day(last)
    return [format_day(start + timedelta(days=i)) for i in range((end - start).days + 1)]


def utc_instant(value: datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    if value.tzinfo is None:
        raise ValueError("instants must carry a time zone")
    micros = (value - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def day_bounds(day: str, lookback: timedelta) -> tuple[Column, Column]:
    """Inclusive bounds ``[D - lookback, D]`` of the trailing window of run day ``D``."""
    end = parse_day(day)
    return utc_instant(end - lookback), utc_instant(end)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in microseconds."""
    return epoch_micros(later) - epoch_micros(earlier)


def shift_micros(ts: Column | str, delta: timedelta) -> Column:
    """``ts + delta`` computed on the microsecond count."""
    step = delta // timedelta(microseconds=1)
    return F.timestamp_micros(epoch_micros(ts) + F.lit(step))


def format_at_offset(ts: Column | str, offset_hours: int) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of ``ts`` at a fixed UTC offset, fraction dropped.

    Shifts the instant by the offset and formats the result, which is exact in
    a UTC session (``convfunnel.session.ensure_utc``).
    """
    return F.date_format(shift_micros(ts, timedelta(hours=offset_hours)), "yyyy-MM-dd HH:mm:ss")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours, microseconds included."""
    return micros_between(later, earlier).cast("double") / F.lit(3600.0 * _MICROS_PER_SECOND)
