"""Periodic snapshots of interval facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.conform import OPEN_END
from chronomart.functions.dates import trailing_month_bounds


def activity_anchor(
    facts: DataFrame, start: str = "starts_at", end: str = "ends_at", name: str = "anchor_dt"
) -> DataFrame:
    """One row: the greatest start or end among closed facts (NULL when none is closed)."""
    closed = facts.where(F.col(end) != F.lit(OPEN_END))
    return closed.agg(F.greatest(F.max(start), F.max(end)).alias(name))


def snapshot_month_ends(
    anchor: DataFrame,
    months: int = 24,
    anchor_col: str = "anchor_dt",
) -> DataFrame:
    """Month ends from ``months`` months before the anchor's month to the month before.

    ``anchor`` is the one-row output of ``activity_anchor``. The dates are generated from it, so they
    reach back as far as the facts do.
    The result has at most ``months + 1`` rows, which bounds every broadcast of it.
    """
    lo, hi = trailing_month_bounds(F.col(anchor_col), months)
    every_month = F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("INTERVAL 1 MONTH"))
    return (
        anchor.where(F.col(anchor_col).isNotNull())
        .select(anchor_col, F.explode(every_month).alias("__month"))
        .select(F.last_day("__month").alias("snapshot_dt"), anchor_col)
    )


def expand_to_snapshots(
    facts: DataFrame,
    snapshot_dates: DataFrame,
    start: Column,
    end: Column,
    date_col: str = "snapshot_dt",
) -> DataFrame:
    """Repeat each fact for every snapshot date it covers, both bounds included.

    ``snapshot_dates`` is a bounded list of dates (one per snapshot), so it is broadcast and the
    facts are never shuffled for this step.
    """
    dates = snapshot_dates.select(date_col)
    return facts.join(
        F.broadcast(dates), (F.col(date_col) >= start) & (F.col(date_col) <= end)
    )


# Month ends marked in one column; a long has 63 bits besides its sign.
_MARKS = 60


def mark_live_months(facts: DataFrame, first: Column, start: Column, end: Column, months: int = 24) -> DataFrame:
    """Mark which of the ``months + 1`` month ends from ``first`` on each fact covers, both bounds included.

    The marks are bits in the columns ``live_marks(months)``, so ``bit_or`` unites those of several
    facts, and ``live_at`` reads them. A fact stays one row, however many month ends it covers.
    """

    def month(c: Column) -> Column:
        return F.year(c) * 12 + F.month(c)

    from_place = month(start) - month(first)
    to_place = month(end) - month(first) + F.when(end == F.last_day(end), 1).otherwise(0)

    def below(place: Column, name: str) -> Column:
        """The bits of all month ends before ``place`` that the column ``name`` has."""
        bits = F.least(F.greatest(place - int(name.removeprefix("live_")) * _MARKS, F.lit(0)), F.lit(_MARKS))
        return F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

    return facts.withColumns({
        name: below(F.greatest(to_place, from_place), name) - below(from_place, name) for name in live_marks(months)
    })


def live_marks(months: int) -> list[str]:
    return [f"live_{n}" for n in range(months // _MARKS + 1)]


def live_only_at(place: Column, months: int) -> dict[str, Column]:
    """The columns ``live_marks(months)`` of a row that is live at the month end number ``place`` alone."""
    return {
        name: F.when(
            F.floor(place / _MARKS) == n, F.call_function("shiftleft", F.lit(1).cast("long"), (place % _MARKS).cast("int"))
        ).otherwise(F.lit(0).cast("long"))
        for n, name in enumerate(live_marks(months))
    }


def live_at(place: int, marks: str = "live") -> Column:
    """Whether the month end number ``place`` (from 0) is marked."""
    return F.col(f"{marks}_{place // _MARKS}").bitwiseAND(F.lit(1 << place % _MARKS)) != 0


def count_distinct_known(c: str, unknown: int = -1) -> Column:
    """Exact distinct count that ignores the unknown member."""
    return F.countDistinct(F.nullif(F.col(c), F.lit(unknown)))


def conditional_sum(measure: str, cond: Column) -> Column:
    """Sum of ``measure`` over rows meeting ``cond``; NULL when no row qualifies."""
    return F.sum(F.when(cond, F.col(measure)))
