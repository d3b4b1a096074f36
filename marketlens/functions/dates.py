"""Date and time expressions on wall-clock timestamps (``timestamp_ntz``, no zone shift)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date


def date_lit(value: DateLike) -> Column:
    """A DATE literal from ``'yyyy-MM-dd'`` text or a ``date``."""
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def day_start(value: DateLike) -> Column:
    """Midnight at the start of a day, as a wall-clock timestamp."""
    return date_lit(value).cast("timestamp_ntz")


def in_period(col: Column | str, start: DateLike, end: DateLike, whole_end_day: bool = False) -> Column:
    """``start 00:00:00 <= col <= end 00:00:00``, the typed reading of ``BETWEEN 'start' AND 'end'``.

    With ``whole_end_day`` the range runs to the end of the last day instead (``col < end + 1 day``). The bounds are
    constants, so the comparison is pushed into the Parquet scan.
    """
    c = F.col(col) if isinstance(col, str) else col
    lower = c >= day_start(start)
    if whole_end_day:
        return lower & (c < F.date_add(date_lit(end), 1).cast("timestamp_ntz"))
    return lower & (c <= day_start(end))


def has_birthday(col: Column | str, as_of: DateLike | None = None) -> Column:
    """Same month and day as ``as_of`` (today when omitted). 29 February matches only 29 February."""
    c = F.col(col) if isinstance(col, str) else col
    ref = F.current_date() if as_of is None else date_lit(as_of)
    return (F.month(c) == F.month(ref)) & (F.dayofmonth(c) == F.dayofmonth(ref))


def year_month(col: Column | str) -> Column:
    """``yyyy-MM`` text of a timestamp or date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def day_of(col: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


def month_day_text(col: Column | str) -> tuple[Column, Column]:
    """Zero-padded month and day text of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MM"), F.date_format(c, "dd")
