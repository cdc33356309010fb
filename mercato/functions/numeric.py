"""Exact ratios and percentages.

Money stays decimal: the quotient is computed in decimal arithmetic and rounded half
away from zero (Spark's ``round`` on decimals), and only the rounded value is cast to
double when a report publishes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _quotient(num: Column, den: Column, places: int) -> Column:
    """``num / den``, rounded once, half away from zero: whole-number division of cents, no cut-off digits."""
    n, d = ((x.cast("decimal(38,2)") * 100).cast("decimal(38,0)") for x in (num, den))
    twice = F.nullif(F.abs(d) * 2, F.lit(0))
    raised = F.abs(n) * (2 * 10**places) + F.abs(d)
    whole = F.try_divide(raised - F.try_mod(raised, twice), twice).cast("decimal(30,0)")
    return (whole * F.signum(n).cast("int") * F.signum(d).cast("int") / 10**places).cast(f"decimal(38,{places})")


def ratio(num, den, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero; null when ``den`` is 0 or null."""
    return _quotient(_c(num), _c(den), places)


def percent(num, den, places: int = 2) -> Column:
    """``num * 100 / den`` rounded half away from zero; null when ``den`` is 0 or null."""
    return _quotient(_c(num).cast("decimal(38,2)") * 100, _c(den), places)


def growth_percent(now, before, places: int = 2) -> Column:
    """``(now - before) * 100 / before`` rounded; null when ``before`` is 0 or null."""
    return percent(_c(now).cast("decimal(38,2)") - _c(before).cast("decimal(38,2)"), before, places)


def percent_text(x) -> Column:
    """A rounded percentage as text with exactly two decimals and '%', e.g. '-3.00%'."""
    x = _c(x)
    return F.concat(x.cast("decimal(38,2)").cast("string"), F.lit("%"))
