"""Time buckets, labels and predicates as plain Spark column expressions.

All of them stay inside whole-stage code generation; none is a Python UDF.
Days, hours and buckets are UTC (the readers pin the session time zone).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_SECONDS = 15 * 60


def as_date(value) -> dt.date:
    """Accept ``date``, ``datetime`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value) -> dt.datetime:
    """Accept ``datetime``, ``date`` or ISO text (naive values are UTC)."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).replace("Z", "")).replace(tzinfo=None)


def ts_lit(value) -> Column:
    """A timestamp literal in UTC, foldable so that Parquet filters use it."""
    return F.lit(as_timestamp(value).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def in_days(time_col: str | Column, start, end) -> Column:
    """``time`` falls on a UTC day from ``start`` to ``end``, both included.

    Written as a half-open timestamp range so the predicate reaches the Parquet
    scan as ``time >= a AND time < b`` instead of a per-row date conversion.
    """
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    lo = as_date(start)
    hi = as_date(end) + dt.timedelta(days=1)
    return (col >= ts_lit(lo)) & (col < ts_lit(hi))


def up_to_day(time_col: str | Column, end) -> Column:
    """``time`` falls on or before the UTC day ``end``."""
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return col < ts_lit(as_date(end) + dt.timedelta(days=1))


def gender_label(col: str | Column = "gender") -> Column:
    """'female' for code 1, 'male' for anything else, NULL included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 1, F.lit("female")).otherwise(F.lit("male"))


def bucket_start(time_col: str | Column = "time", seconds: int = BUCKET_SECONDS) -> Column:
    """Start of the fixed UTC bucket (15 minutes by default) holding ``time``."""
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / seconds) * seconds)


def hour_start(time_col: str | Column = "time") -> Column:
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.date_trunc("hour", col)


def week_monday(date_col: str | Column) -> Column:
    """Monday of the ISO week holding the date."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(col, "week")


def iso_weekday(col: str | Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    c = F.col(col) if isinstance(col, str) else col
    return F.weekday(c) + 1


def is_view(col: str = "action") -> Column:
    """Only the exact lower-case values are views and likes."""
    return F.col(col) == "view"


def is_like(col: str = "action") -> Column:
    return F.col(col) == "like"


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))
