"""Conforming and flagging expressions used by the models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The validity end that marks a version as still valid.
OPEN_END = dt.date(9999, 12, 31)

# Plan names that all mean the free plan, and the name they are conformed to.
FREE_PLAN = "Free Premium"
FREE_PLAN_ALIASES = ("Freemium", "Trial", "Free Premium")

UNKNOWN = "Unknown"
NOT_APPLICABLE = "N/A"

# Package size bands over the subpage count: up to 500 is S, up to 5000 is M, above is L.
SIZE_BOUNDS = (500, 5000)
SIZE_LABELS = ("S", "M", "L")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_open(to: str | Column) -> Column:
    return _col(to) == F.lit(OPEN_END)


def conform_values(
    c: str | Column, aliases: Iterable[str], target: str, if_null: str | None = UNKNOWN
) -> Column:
    """Map exact (case- and space-sensitive) aliases to ``target``; NULL to ``if_null``."""
    c = _col(c)
    out = F.when(c.isin(list(aliases)), F.lit(target))
    if if_null is not None:
        out = out.when(c.isNull(), F.lit(if_null))
    return out.otherwise(c)


def conform_plan(c: str | Column) -> Column:
    return conform_values(c, FREE_PLAN_ALIASES, FREE_PLAN, UNKNOWN)


def impute_by_rule(
    c: str | Column, rules: Sequence[tuple[Column, str]], default: str
) -> Column:
    """Keep ``c`` when set; otherwise the value of the first matching rule, else ``default``."""
    fill = None
    for cond, value in rules:
        fill = F.when(cond, F.lit(value)) if fill is None else fill.when(cond, F.lit(value))
    fill = F.lit(default) if fill is None else fill.otherwise(F.lit(default))
    return F.coalesce(_col(c), fill)


def band(
    c: str | Column,
    bounds: Sequence[int] = SIZE_BOUNDS,
    labels: Sequence[str] = SIZE_LABELS,
) -> Column:
    """Label ``c`` by inclusive upper bounds; above the last bound gets the last label.

    NULL stays NULL (there is no ``otherwise``).
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("band needs one more label than bounds")
    c = _col(c)
    out = F.when(c <= F.lit(bounds[0]), F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        out = out.when(c <= F.lit(bound), F.lit(label))
    return out.when(c > F.lit(bounds[-1]), F.lit(labels[-1]))


def flag(cond: Column) -> Column:
    """A 0/1 integer flag; a NULL condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def ended_flag(is_current: str | Column, to: str | Column) -> Column:
    """1 for the current version when it is closed (the entity was canceled or deleted)."""
    return flag((_col(is_current) == 1) & (_col(to) != F.lit(OPEN_END)))


def ended_date(is_current: str | Column, to: str | Column) -> Column:
    """The closing date of a closed current version, else NULL."""
    return F.when((_col(is_current) == 1) & (_col(to) != F.lit(OPEN_END)), _col(to))


def open_end_to_null(c: str | Column) -> Column:
    return F.nullif(_col(c), F.lit(OPEN_END))


def fill_unknown(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs left by an outer join, keeping column order and types."""
    return df.select(
        *[
            F.coalesce(F.col(name), F.lit(defaults[name]).cast(df.schema[name].dataType)).alias(
                name
            )
            if name in defaults
            else F.col(name)
            for name in df.columns
        ]
    )


def audit_columns(df: DataFrame, build_ts: dt.datetime | None = None) -> DataFrame:
    """Append ``dw_created_at`` and ``dw_updated_at`` set to the build time.

    A ``build_ts`` without a time zone is in UTC, wherever the driver runs.
    """
    if build_ts is not None and build_ts.tzinfo is None:
        build_ts = build_ts.replace(tzinfo=dt.timezone.utc)
    ts = F.current_timestamp() if build_ts is None else F.lit(build_ts).cast("timestamp")
    return df.withColumn("dw_created_at", ts).withColumn("dw_updated_at", ts)
