"""Calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def period_start(c: Column, unit: str) -> Column:
    """First day of the week (ISO, Monday), month, quarter or year, as a DATE."""
    if unit not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.trunc(c, unit)


def period_end(c: Column, unit: str) -> Column:
    """Last day of the period that contains ``c``: start + one unit - one day."""
    start = period_start(c, unit)
    if unit == "week":
        return F.date_add(start, 6)
    return F.last_day(F.add_months(start, _UNIT_MONTHS[unit] - 1))


def trailing_month_bounds(anchor: Column, months: int = 24) -> tuple[Column, Column]:
    """Month ends from ``months`` months before the anchor's month through the month before it.

    Returns (first day allowed, last day allowed): the day before the first of the anchor's month
    shifted back ``months`` months, and the day before the first of the anchor's month. The
    range holds ``months + 1`` month ends; the anchor's own month is never included.
    """
    if months < 0:
        raise ValueError("months must be >= 0")
    month_start = F.trunc(anchor, "month")
    lo = F.date_sub(F.add_months(month_start, -months), 1)
    hi = F.date_sub(month_start, 1)
    return lo, hi
