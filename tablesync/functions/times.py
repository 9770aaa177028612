"""Epoch and calendar expressions in the business time zone.

Times are integer epochs (seconds or milliseconds).  The business zone is India Standard Time,
a fixed UTC+05:30 with no daylight saving, so local wall-clock values are computed by shifting
the epoch and rendering it as a ``TIMESTAMP_NTZ``.  None of these expressions depends on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# India Standard Time: UTC+05:30, no daylight saving.
IST_OFFSET_SECONDS = 19800
IST_OFFSET_TEXT = "+0530"
# The "beginning of time" watermark: 2015-01-01 00:00 India time, in epoch seconds.
BEGINNING_OF_TIME = 1420050600

_UNIT_MICROS = {"s": 1_000_000, "ms": 1_000, "us": 1}


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def local_wall_clock(epoch: Column, unit: str = "ms", offset_seconds: int = IST_OFFSET_SECONDS) -> Column:
    """The local wall-clock time of an epoch, as ``TIMESTAMP_NTZ``."""
    micros = epoch.cast("bigint") * F.lit(_UNIT_MICROS[unit]) + F.lit(offset_seconds * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def local_date(epoch: Column, unit: str = "ms", offset_seconds: int = IST_OFFSET_SECONDS) -> Column:
    """The local calendar date of an epoch."""
    return local_wall_clock(epoch, unit, offset_seconds).cast("date")


def local_text(epoch: Column, pattern: str = "yyyy-MM-dd HH:mm:ss", unit: str = "s",
               offset_seconds: int = IST_OFFSET_SECONDS) -> Column:
    """An epoch formatted as local time, e.g. ``yyyy-MM-dd HH:mm:ss`` or ``hh:mm:ss a``."""
    return F.date_format(local_wall_clock(epoch, unit, offset_seconds), pattern)


def local_text_to_epoch_ms(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss",
                           offset_text: str = IST_OFFSET_TEXT) -> Column:
    """Epoch milliseconds of local wall-clock text; null when the text is empty or does not parse."""
    stamped = F.concat(text, F.lit(" " + offset_text))
    return F.unix_millis(F.try_to_timestamp(stamped, F.lit(pattern + " Z")))


def scale_epoch(epoch: Column, from_unit: str, to_unit: str) -> Column:
    """Rescale an integer epoch, rounding down when the target unit is coarser."""
    a, b = _UNIT_MICROS[from_unit], _UNIT_MICROS[to_unit]
    if a >= b:
        return epoch * F.lit(a // b)
    return F.floor(epoch / F.lit(b // a)).cast("bigint")


def report_day(extracted_at_s: Column, lag_days: int = 1) -> Column:
    """The report day a nightly extract covers: its local date minus the feed lag."""
    return F.date_sub(local_date(extracted_at_s, unit="s"), lag_days)


def report_periods(day: Column, lag_days: int = 1) -> tuple[Column, Column, Column]:
    """The lagged ``yyyyMMdd`` day, and the current and previous ``yyyyMM`` months of the run date itself."""
    lagged = F.date_sub(day, lag_days)
    return (
        F.date_format(lagged, "yyyyMMdd"),
        F.date_format(day, "yyyyMM"),
        F.date_format(F.add_months(day, -1), "yyyyMM"),
    )


# Named reporting periods, as accepted by the ad-report loader.
PERIOD_NAMES = (
    "TODAY", "YESTERDAY", "LAST_7_DAYS", "LAST_14_DAYS", "LAST_WEEK", "LAST_BUSINESS_WEEK",
    "LAST_WEEK_SUN_SAT", "THIS_WEEK_SUN_TODAY", "THIS_WEEK_MON_TODAY", "THIS_MONTH", "LAST_MONTH",
    "ALL_TIME", "CUSTOM_DATE",
)


def normalise_period(name: str | None) -> str:
    """Upper-case a period name, reading ``-`` as ``_``; unknown names are refused."""
    key = (name or "YESTERDAY").strip().upper().replace("-", "_")
    if key not in PERIOD_NAMES:
        raise ValueError(f"unknown reporting period: {name!r}")
    return key


def period_bounds(name: str | None, as_of: dt.date, start: dt.date | None = None,
                  end: dt.date | None = None) -> tuple[dt.date | None, dt.date | None]:
    """Inclusive (first, last) dates of a named period relative to ``as_of``.

    ``LAST_n_DAYS`` ends yesterday, weeks run Monday to Sunday unless named otherwise, the
    business week is Monday to Friday, and ``ALL_TIME`` is unbounded.  ``CUSTOM_DATE`` takes
    ``start`` and ``end``, swapping them when reversed.
    """
    key = normalise_period(name)
    day = dt.timedelta(days=1)
    monday = as_of - dt.timedelta(days=as_of.weekday())
    sunday_start = as_of - dt.timedelta(days=(as_of.weekday() + 1) % 7)
    first_of_month = as_of.replace(day=1)
    if key == "TODAY":
        return as_of, as_of
    if key == "YESTERDAY":
        return as_of - day, as_of - day
    if key == "LAST_7_DAYS":
        return as_of - 7 * day, as_of - day
    if key == "LAST_14_DAYS":
        return as_of - 14 * day, as_of - day
    if key == "LAST_WEEK":
        return monday - 7 * day, monday - day
    if key == "LAST_BUSINESS_WEEK":
        return monday - 7 * day, monday - 3 * day
    if key == "LAST_WEEK_SUN_SAT":
        return sunday_start - 7 * day, sunday_start - day
    if key == "THIS_WEEK_SUN_TODAY":
        return sunday_start, as_of
    if key == "THIS_WEEK_MON_TODAY":
        return monday, as_of
    if key == "THIS_MONTH":
        return first_of_month, as_of
    if key == "LAST_MONTH":
        last = first_of_month - day
        return last.replace(day=1), last
    if key == "ALL_TIME":
        return None, None
    if start is None or end is None:
        raise ValueError("CUSTOM_DATE needs start and end")
    return (start, end) if start <= end else (end, start)


def ms_to_12h_clock(epoch_ms: Column) -> Column:
    """Local ``hh:mm:ss AM/PM`` text of epoch milliseconds; midnight is ``12:00:00 AM``."""
    return local_text(epoch_ms, "hh:mm:ss a", unit="ms")
