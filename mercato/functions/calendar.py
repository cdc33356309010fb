"""Calendar attributes of a date column: keys, labels and week numbers.

All of them are built-in, code-generated expressions, so deriving an attribute from a
date is cheaper than joining a calendar table to look it up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_MODES = ("monday", "first4", "iso")
# Other names for the same rules: 'sqlite' counts like %W, 'mysql' like WEEK(d, 1),
# 'tsql' like DATEPART(ISO_WEEK, d).
_MODE_ALIASES = {"sqlite": "monday", "mysql": "first4", "tsql": "iso"}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(d) -> Column:
    """The day as a ``yyyyMMdd`` integer, e.g. 20170801."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k) -> Column:
    """Inverse of :func:`date_key`."""
    k = _c(k)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100)


def quarter_label(d) -> Column:
    """'Q1' .. 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(_c(d)).cast("string"))


def month_name(d) -> Column:
    """Full English month name, e.g. 'September'."""
    return F.date_format(_c(d), "MMMM")


def weekday_name(d) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(_c(d), "EEEE")


def is_weekend(d) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_c(d)) >= 5


def yyyymm(d) -> Column:
    """Year and month as six digits, e.g. '201708'."""
    return F.date_format(_c(d), "yyyyMM")


def week_number(d, mode: str = "monday") -> Column:
    """Week of the year under one of three numbering rules.

    ``monday``: weeks start on Monday; days before the year's first Monday are week 0
    (0-53).  ``first4``: weeks start on Monday and week 1 is the first week with four
    or more days in the year; earlier days are week 0 and the count never rolls into
    the next year (0-53).  ``iso``: ISO 8601 weeks (1-53), which may belong to the
    neighbouring year.
    """
    d = _c(d)
    mode = _MODE_ALIASES.get(mode, mode)
    monday = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    if mode == "monday":
        return monday
    if mode == "first4":
        jan1 = F.weekday(F.trunc(d, "year"))
        return (monday + F.when(jan1.between(1, 3), 1).otherwise(0)).cast("int")
    if mode == "iso":
        return F.weekofyear(d).cast("int")
    raise ValueError(f"week mode must be one of {WEEK_MODES}, not {mode!r}")


def calendar_columns(d, week_mode: str = "monday") -> dict[str, Column]:
    """The date dimension's attributes of a date column, in table order."""
    d = _c(d)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": F.year(d).cast("int"),
        "quarter": quarter_label(d),
        "month": F.month(d).cast("int"),
        "month_name": month_name(d),
        "day": F.dayofmonth(d).cast("int"),
        "week_no": week_number(d, week_mode),
        "yyyymm": yyyymm(d),
        "mtd_flag": F.lit(True),
        "day_of_week": weekday_name(d),
        "is_weekend": is_weekend(d),
    }
