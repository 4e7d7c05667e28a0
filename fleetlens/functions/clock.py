"""Clock and calendar helpers.

Operators never read the wall clock: the instant ``as_of`` standing for "now" is a
parameter, so that a result can be reproduced.  Look-backs have a lower bound
only -- readings dated after ``as_of`` (device clocks running ahead) still count.

Calendar values (dates, hours) are taken in UTC from the epoch value of the
timestamp, so they do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2025, 3, 3, tzinfo=timezone.utc)
DEFAULT_AS_OF_DATE = date(2025, 3, 3)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def to_instant(value: datetime | str | None) -> datetime:
    """A timezone-aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def to_day(value: date | str | None, default: date = DEFAULT_AS_OF_DATE) -> date:
    """A calendar date from a date, datetime or ISO text."""
    if value is None:
        return default
    if isinstance(value, datetime):
        return to_instant(value).date()
    if isinstance(value, str):
        return date.fromisoformat(value[:10])
    return value


def recent(df, as_of: datetime | str | None, **delta):
    """Rows of ``df`` with ``gps_time >= as_of - delta`` (no upper bound).

    When ``df`` carries the ``gps_date`` partition column of the analytic points
    table, the same bound is added on ``gps_date`` so that whole day folders are
    pruned before any file is opened."""
    bound = to_instant(as_of) - timedelta(**delta)
    rows = df.where(F.col("gps_time") >= F.lit(bound))
    if "gps_date" in df.columns:
        rows = rows.where(F.col("gps_date") >= F.lit(bound.date()))
    return rows


def days_before(as_of_date: date | str | None, days: int) -> Column:
    """Literal date ``as_of_date - days``."""
    return F.lit(to_day(as_of_date) - timedelta(days=days))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(c) / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference in seconds (double) between two timestamps."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / 1_000_000.0


def clamp(value: int, low: int, high: int) -> int:
    """Clamp an integer parameter into its allowed range."""
    return max(low, min(int(value), high))


def on_utc_days(ts: Column | str, first: date | str | None, last: date | str | None) -> Column:
    """``ts`` falls on a UTC day in [first, last] (a None end is open), written as an
    instant range so the bound reaches the Parquet scan."""
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if first is not None:
        start = datetime.combine(to_day(first), datetime.min.time(), tzinfo=timezone.utc)
        cond = cond & (c >= F.lit(start))
    if last is not None:
        end = datetime.combine(to_day(last) + timedelta(days=1), datetime.min.time(), tzinfo=timezone.utc)
        cond = cond & (c < F.lit(end))
    return cond


def within_days(df, first: date | str | None, last: date | str | None):
    """Rows of ``df`` with ``gps_time`` on a UTC day in [first, last]; the day folders of the
    analytic points table outside that range are pruned before any file is opened."""
    rows = df.where(on_utc_days("gps_time", first, last))
    if "gps_date" in df.columns:
        if first is not None:
            rows = rows.where(F.col("gps_date") >= F.lit(to_day(first)))
        if last is not None:
            rows = rows.where(F.col("gps_date") <= F.lit(to_day(last)))
    return rows
