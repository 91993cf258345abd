"""Event-time expressions.

Event times arrive as epoch milliseconds (UTC). Every conversion here stays in
``TIMESTAMP_NTZ`` (a zone-less UTC wall clock) so that results never depend on
the session or machine time zone, and stays in built-in expressions so that it
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    """The zone-less epoch, 1970-01-01 00:00:00."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: str | Column, divisor: int) -> Column:
    """Integer division that drops the remainder toward zero (SQL ``div``)."""
    return F.call_function("div", _col(c), F.lit(divisor))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds of an epoch-millisecond value, milliseconds dropped."""
    return int_div(ts, 1000)


def start_time(ts: str | Column) -> Column:
    """Epoch milliseconds to a whole-second zone-less timestamp."""
    return F.timestamp_add("SECOND", epoch_seconds(ts), epoch())


def millis_time(ts: str | Column) -> Column:
    """Epoch milliseconds to a zone-less timestamp that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ts), epoch())


def start_text(ts: str | Column) -> Column:
    """Epoch milliseconds to ``YYYY-MM-DD HH:MM:SS`` text in UTC."""
    return start_time(ts).cast("string")


def event_date(ts: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return start_time(ts).cast("date")


def date_text(ts: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value as ``YYYY-MM-DD``."""
    return event_date(ts).cast("string")


def weekday_zero(t: str | Column) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(t)) - 1


def weekday_one(t: str | Column) -> Column:
    """Weekday with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(_col(t))


def calendar_columns(t: str | Column) -> dict[str, Column]:
    """Hour, day of month, ISO week, month and calendar year of a timestamp.

    The year is the calendar year, not the ISO year: 2018-12-31 is ISO week 1
    of calendar year 2018.
    """
    t = _col(t)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
    }


def hour_start(t: str | Column) -> Column:
    """A zone-less timestamp cut down to the start of its hour."""
    return F.date_trunc("hour", _col(t))
