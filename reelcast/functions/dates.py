"""Date parsing and calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, one- or two-digit month and day, nothing else (no blanks around).
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(text) -> Column:
    """Year-month-day text to a date; null for null text, text of another shape, or a day that
    does not exist (``2019-02-30``). ``2014-3-7`` and ``2014-03-07`` are the same day."""
    t = _col(text)
    return F.when(t.rlike(YMD_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def parse_status(text) -> Column:
    """'missing' for null text, 'ok' when :func:`parse_ymd` gives a date, else 'invalid'."""
    t = _col(text)
    return (F.when(t.isNull(), F.lit("missing"))
            .when(parse_ymd(t).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("invalid")))


def years_between(as_of: dt.date, date_col) -> Column:
    """Difference of calendar years: year(as_of) - year(date)."""
    return (F.lit(as_of.year) - F.year(_col(date_col))).cast("int")
