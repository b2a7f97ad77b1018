"""Time columns. All event time is UTC; the session time zone is pinned to UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_literal(value) -> Column:
    """A timestamp literal from a ``datetime`` (naive means UTC) or ISO text."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def parse_instant(value) -> _dt.datetime:
    """A naive UTC ``datetime`` from a ``datetime`` or ISO-like text."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    text = str(value).strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    parsed = _dt.datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return parsed


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def hour_start(ts: Column) -> Column:
    """The instant at the start of the UTC hour of ``ts``."""
    return F.date_trunc("hour", ts)


def lake_dt(ts: Column) -> Column:
    """UTC day of ``ts`` as 'yyyy-MM-dd' text."""
    return F.date_format(ts, "yyyy-MM-dd")


def lake_hour(ts: Column) -> Column:
    """Two-digit UTC hour of ``ts`` as text."""
    return F.date_format(ts, "HH")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microseconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def whole_hours(since, until) -> tuple[_dt.datetime, _dt.datetime]:
    """The range ``[since, until)`` widened to the hours it touches."""
    lo, hi = parse_instant(since), parse_instant(until)
    floor = {"minute": 0, "second": 0, "microsecond": 0}
    return lo.replace(**floor), (hi + _dt.timedelta(hours=1, microseconds=-1)).replace(**floor)
