"""Time handling.

Stored times are zone-less Moscow wall-clock time (TIMESTAMP_NTZ). A run
instant ``as_of`` is a UTC instant given as text or a naive ``datetime``.
Window bounds are computed once on the driver from ``as_of`` and enter plans
as NTZ literals, so Catalyst folds them and pushes them into the scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact in-transit text form of a payment time: yyyy-MM-ddTHH:mm:ss.SSS
TRANSIT_TEXT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

# Moscow wall clock is UTC + 3 hours; the daily jobs shift by this amount.
DEFAULT_OFFSET_HOURS = 3


def as_datetime(value: str | datetime) -> datetime:
    """Parse a run instant given as ISO text (``2026-07-15 04:30:00``) or datetime."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return datetime.fromisoformat(str(value).replace("T", " ")).replace(tzinfo=None)


def ntz(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, independent of the session zone."""
    text = as_datetime(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def ntz_from_millis(millis: Column) -> Column:
    """Milliseconds since 1970-01-01 on a zone-less clock as TIMESTAMP_NTZ."""
    day = F.lit(86_400_000)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        days=F.floor(millis / day).cast("int"), secs=(F.pmod(millis, day) / 1000).cast("decimal(18,6)"))


def date_lit(value: date | str) -> Column:
    return F.lit(str(value)).cast("date")


def parse_transit_time(text: Column) -> Column:
    """Read in-transit time text as TIMESTAMP_NTZ.

    Only the exact form yyyy-MM-ddTHH:mm:ss.SSS naming a real date and time is
    accepted; anything else (other layouts, impossible dates, blanks) is NULL.
    The regex guards the form, ``try_cast`` rejects impossible values.
    """
    return F.when(text.rlike(TRANSIT_TEXT_REGEX), text.try_cast("timestamp_ntz"))


def format_transit_time(ts: Column) -> Column:
    """Write a TIMESTAMP_NTZ in transit form, dropping digits below the millisecond.

    Built from extracted fields rather than ``date_format`` so that no session
    time zone (and no daylight-saving gap in it) can touch the value.
    """
    seconds = F.extract(F.lit("SECOND"), ts)
    millis = F.floor(seconds * 1000).cast("int") % 1000
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%04d-%02d-%02dT%02d:%02d:%02d.%03d",
            F.year(ts), F.month(ts), F.dayofmonth(ts),
            F.hour(ts), F.minute(ts), F.floor(seconds).cast("int"), millis,
        ),
    )


def local_run_time(as_of: str | datetime, offset_hours: int = DEFAULT_OFFSET_HOURS) -> datetime:
    """The run instant as Moscow wall-clock time."""
    return as_datetime(as_of) + timedelta(hours=offset_hours)


def trailing_day(as_of: str | datetime, offset_hours: int = DEFAULT_OFFSET_HOURS) -> tuple[datetime, datetime]:
    """Half-open trailing day ``[as_of + offset - 24h, as_of + offset)`` in wall-clock time."""
    hi = local_run_time(as_of, offset_hours)
    return hi - timedelta(days=1), hi


def in_window(col: Column, lo: datetime, hi: datetime) -> Column:
    """``lo <= col < hi`` with literal NTZ bounds (pushed down to Parquet)."""
    return (col >= ntz(lo)) & (col < ntz(hi))


def _micros_of_day(ts: Column) -> Column:
    seconds = F.extract(F.lit("SECOND"), ts)
    return ((F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(20,6)") + seconds) * 1_000_000


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` for NTZ columns.

    Built from calendar days and time of day, which are zone-less fields:
    ``timestamp_diff`` would pass the values through the session time zone
    and lose or gain an hour across a daylight-saving change.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return (days * 86_400_000_000 + (_micros_of_day(end) - _micros_of_day(start))).cast("long")
