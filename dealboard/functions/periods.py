"""Calendar periods as epoch bounds, for one period or for every row of a table.

A period is a local calendar day or month in a time zone. Its bounds are the
epoch seconds of its first second (00:00:00 of the first day) and of its last
second (23:59:59 of the last day); the last second is the period's *stamp* and
keys its facts. Days are never assumed to last 86,400 seconds: all conversions
go through the zone's rules, so daylight-saving days come out right.

Scalar helpers (``day_bounds`` and friends) serve jobs that build one period;
column helpers (``local_date``, ``stamp_of_date``) tag every booking with its
period, so that a whole date range is built in one grouped job.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass
from functools import lru_cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = "day"
MONTH = "month"
GRAINS = (DAY, MONTH)

SECONDS_PER_DAY = 86400


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def local_epoch(day: dt.date, hour: int, minute: int, second: int, zone: str) -> int:
    """Epoch second of a local wall-clock time in ``zone``.

    A wall-clock time that falls in a daylight-saving gap or overlap resolves to
    the offset in force before the transition, which is also how Spark's
    ``to_utc_timestamp`` resolves it, so scalar and column bounds agree.
    """
    local = dt.datetime(day.year, day.month, day.day, hour, minute, second, tzinfo=ZoneInfo(zone))
    return int(local.timestamp())


def day_bounds(day: dt.date | str, zone: str = "UTC") -> tuple[int, int]:
    """(first second, last second) of a local day."""
    d = as_date(day)
    return local_epoch(d, 0, 0, 0, zone), local_epoch(d + dt.timedelta(days=1), 0, 0, 0, zone) - 1


def month_first_day(day: dt.date | str) -> dt.date:
    d = as_date(day)
    return d.replace(day=1)


def month_last_day(day: dt.date | str) -> dt.date:
    d = as_date(day)
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def month_bounds(day: dt.date | str, zone: str = "UTC") -> tuple[int, int]:
    """(first second, last second) of the local month holding ``day``."""
    return (
        local_epoch(month_first_day(day), 0, 0, 0, zone),
        day_bounds(month_last_day(day), zone)[1],
    )


def period_bounds(day: dt.date | str, grain: str = DAY, zone: str = "UTC") -> tuple[int, int]:
    if grain == DAY:
        return day_bounds(day, zone)
    if grain == MONTH:
        return month_bounds(day, zone)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def stamp(day: dt.date | str, grain: str = DAY, zone: str = "UTC") -> int:
    """The period's last second, which keys its facts."""
    return period_bounds(day, grain, zone)[1]


def range_bounds(
    first: dt.date | str | None, last: dt.date | str | None, grain: str, zone: str
) -> tuple[int | None, int | None]:
    """Epoch seconds covering every period of ``grain`` that meets [first, last].

    ``None`` leaves that side open.
    """
    lo = period_bounds(first, grain, zone)[0] if first is not None else None
    hi = period_bounds(last, grain, zone)[1] if last is not None else None
    return lo, hi


def dates_between(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """Every date of a closed range, in order."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


@dataclass(frozen=True)
class OffsetTail:
    """From epoch second ``since`` on (always, when ``since`` is None) the zone keeps
    the UTC offset ``offset``; ``offset_before`` is the one in force just before."""

    since: int | None
    offset: int
    offset_before: int


def _offset_at(tz: ZoneInfo, instant: int) -> int:
    return int(dt.datetime.fromtimestamp(instant, tz).utcoffset().total_seconds())


_SCAN_FROM = int(dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc).timestamp())
_SCAN_TO = int(dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc).timestamp())
_NEVER = 1 << 60
_SCAN_STEP = 7 * SECONDS_PER_DAY


@lru_cache(maxsize=64)
def offset_tail(zone: str) -> OffsetTail:
    """The last span (up to 2100) over which ``zone`` keeps one UTC offset.

    Walks back from 2100 a week at a time and pins the last change to the
    second. A zone without changes since 1900 (UTC above all) gets ``since``
    None. The column helpers below use plain integer arithmetic inside the
    span and Spark's time-zone conversions only before it, so modern rows in a
    zone such as Asia/Ho_Chi_Minh never pay for a conversion.
    """
    tz = ZoneInfo(zone)
    off = _offset_at(tz, _SCAN_TO)
    t = _SCAN_TO
    while t - _SCAN_STEP >= _SCAN_FROM and _offset_at(tz, t - _SCAN_STEP) == off:
        t -= _SCAN_STEP
    if t - _SCAN_STEP < _SCAN_FROM:
        return OffsetTail(None, off, off)
    lo, hi = t - _SCAN_STEP, t
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if _offset_at(tz, mid) == off:
            hi = mid
        else:
            lo = mid
    if hi > _SCAN_TO - 2 * 366 * SECONDS_PER_DAY:
        # The clocks still change every year: no span is the last one.
        return OffsetTail(_NEVER, off, _offset_at(tz, lo))
    return OffsetTail(hi, off, _offset_at(tz, lo))


# ----------------------------------------------------------------------------
# Column expressions. All of them are independent of the session time zone.
# ----------------------------------------------------------------------------


def epoch_seconds(created_at: Column, millis: bool) -> Column:
    """Booking time as whole epoch seconds, rounding down (integer arithmetic)."""
    if millis:
        return (created_at - F.pmod(created_at, F.lit(1000))) / F.lit(1000)
    return created_at


def local_date(seconds: Column, zone: str) -> Column:
    """Local calendar date in ``zone`` of an epoch-seconds column.

    Inside the zone's last fixed-offset span this is integer arithmetic.
    Before it, ``from_utc_timestamp`` yields the instant whose UTC wall clock
    equals the zone's wall clock, so its UTC day number is the local date.
    """
    tail = offset_tail(zone)
    fast = seconds + F.lit(tail.offset)
    if tail.since is None:
        shifted = fast
    else:
        slow = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), F.lit(zone)))
        shifted = F.when(seconds >= F.lit(tail.since), fast).otherwise(slow)
    return F.date_from_unix_date(F.floor(shifted / F.lit(SECONDS_PER_DAY)).cast("int"))


def local_time_of_date(date_col: Column, seconds_into_day: int, zone: str) -> Column:
    """Epoch second of ``date_col`` at a wall-clock offset, interpreted in ``zone``."""
    wall_seconds = F.unix_date(date_col).cast("long") * F.lit(SECONDS_PER_DAY) + F.lit(seconds_into_day)
    tail = offset_tail(zone)
    fast = wall_seconds - F.lit(tail.offset)
    if tail.since is None:
        return fast
    slow = F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(wall_seconds), F.lit(zone)))
    # Wall times from this point on are unambiguous and use the tail offset.
    threshold = tail.since + max(tail.offset, tail.offset_before)
    return F.when(wall_seconds >= F.lit(threshold), fast).otherwise(slow)


def day_start_of_date(date_col: Column, zone: str) -> Column:
    return local_time_of_date(date_col, 0, zone)


def stamp_of_date(date_col: Column, grain: str, zone: str) -> Column:
    """The stamp of the period of ``grain`` holding each local date."""
    if grain == DAY:
        return day_start_of_date(F.date_add(date_col, 1), zone) - 1
    if grain == MONTH:
        return day_start_of_date(F.date_add(F.last_day(date_col), 1), zone) - 1
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def start_of_date(date_col: Column, grain: str, zone: str) -> Column:
    """First second of the period of ``grain`` holding each local date."""
    if grain == DAY:
        return day_start_of_date(date_col, zone)
    if grain == MONTH:
        return day_start_of_date(F.trunc(date_col, "month"), zone)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def counted_stamp(
    created_at: Column, millis: bool, grain: str, zone: str, include_last_second: bool = False
) -> Column:
    """Stamp of the period whose facts count a booking, or NULL if none does.

    A booking counts in the period whose local span holds its date when
    ``first second * unit <= created_at <= stamp * unit``. For millisecond
    bookings this leaves the last 999 ms of every period uncounted, unless
    ``include_last_second`` extends the upper bound to the end of that second.
    """
    unit = 1000 if millis else 1
    d = local_date(epoch_seconds(created_at, millis), zone)
    s = stamp_of_date(d, grain, zone)
    lo = start_of_date(d, grain, zone)
    upper = s * F.lit(unit) + F.lit(unit - 1 if include_last_second else 0)
    inside = (created_at >= lo * F.lit(unit)) & (created_at <= upper)
    return F.when(inside, s)
