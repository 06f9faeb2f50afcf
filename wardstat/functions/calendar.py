"""Plan-time calendar arithmetic on Python dates.

Jobs take dates as arguments and fold them into the plan as literals, so the
filters they build reach the Parquet scan as pushed predicates.
"""

from __future__ import annotations

import datetime as dt
from calendar import monthrange

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str | None, default: dt.date | str | None = None) -> dt.date | None:
    """Parse an ISO date (a datetime keeps only its day); None falls back to ``default``."""
    if value is None:
        value = default
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def month_idx(year: int, month: int) -> int:
    return year * 12 + month - 1


def idx_of(day: dt.date) -> int:
    return month_idx(day.year, day.month)


def idx_first_day(idx: int) -> dt.date:
    return dt.date(idx // 12, idx % 12 + 1, 1)


def idx_last_day(idx: int) -> dt.date:
    y, m = idx // 12, idx % 12 + 1
    return dt.date(y, m, monthrange(y, m)[1])


def idx_label(idx: int) -> str:
    return f"{idx // 12:04d}-{idx % 12 + 1:02d}"


def parse_month(value: str | tuple[int, int] | dt.date) -> int:
    """Month index of 'YYYY-MM', (year, month) or a date."""
    if isinstance(value, tuple):
        return month_idx(*value)
    if isinstance(value, dt.date):
        return idx_of(value)
    y, m = str(value)[:7].split("-")
    return month_idx(int(y), int(m))


def is_month_end(day: dt.date) -> bool:
    return (day + dt.timedelta(days=1)).day == 1


def ts_lit(day: dt.date) -> Column:
    """Midnight UTC of a day as a timestamp literal, independent of the session time zone."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def date_lit(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def ts_in_days(ts: Column | str, first: dt.date, last: dt.date) -> Column:
    """Timestamp falls on a UTC day in [first, last]; written as a range so it pushes down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_lit(first)) & (c < ts_lit(last + dt.timedelta(days=1)))


def ts_in_month(ts: Column | str, idx: int) -> Column:
    return ts_in_days(ts, idx_first_day(idx), idx_last_day(idx))


def day_after(day: dt.date) -> Column:
    """The end of a UTC day, exclusive."""
    return ts_lit(day + dt.timedelta(days=1))
