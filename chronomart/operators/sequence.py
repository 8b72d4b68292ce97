"""Neighbouring rows within an entity, without a window per entity.

A window partitioned by the entity key runs each entity in one task, so one entity holding a large
share of the rows becomes one very long task. Here the rows are stored once in ranges of (key, order),
which split even a hot key. ``lag`` and ``lead`` find the neighbours within each range; only the first
and the last row of every range, a table of one row per range, are looked up across them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.session import cut_lineage

PLACE = "__place"
RANGE = "__range"
_RANGE_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` stored in order of ``keys`` (ascending, NULLs last), then ``order``.

    Adds the range of each row and its place; places ascend over all ranges.
    """
    by = [*(F.col(k).asc_nulls_last() for k in keys), *order]
    placed = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(PLACE, F.monotonically_increasing_id())
    return cut_lineage(placed).withColumn(RANGE, F.shiftright(PLACE, _RANGE_BITS))


def with_adjacent(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Add the rows before and after each row, whatever their keys: ``__before``, ``__after``.

    ``rows`` are those of ``in_order`` or some of them. Both columns are structs of ``values``, null
    at the ends of the table.
    """
    row = F.struct(*values)
    inside, across = Window.partitionBy(RANGE).orderBy(PLACE), Window.orderBy(RANGE)
    ends = rows.groupBy(RANGE).agg(F.min_by(row, PLACE).alias("first"), F.max_by(row, PLACE).alias("last")).select(
        RANGE, F.lag("last").over(across).alias("__last_before"), F.lead("first").over(across).alias("__first_after")
    )
    near = rows.withColumns({"__before": F.lag(row).over(inside), "__after": F.lead(row).over(inside)})
    return near.join(F.broadcast(ends), RANGE).withColumns({
        "__before": F.coalesce("__before", "__last_before"), "__after": F.coalesce("__after", "__first_after")
    }).drop("__last_before", "__first_after")


def same_key(side: str, keys: Sequence[str]) -> Column:
    """Whether the row in the struct ``side`` exists and has the same ``keys``; NULLs are equal."""
    same = F.col(side).isNotNull()
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(side)[k])
    return same


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    previous: bool = True,
    following: bool = False,
) -> DataFrame:
    """Add the previous and/or next row's ``values`` within the same key (NULL at the edges).

    Adds ``has_previous`` / ``has_next`` (booleans) so a real NULL value can be told apart from a
    missing neighbour.
    """
    near = with_adjacent(in_order(df, keys, order), [*keys, *(v for v in values if v not in keys)])
    added = []
    for wanted, side, name in ((previous, "__before", "previous"), (following, "__after", "next")):
        if wanted:
            same = same_key(side, keys)
            added += [F.when(same, F.col(side)[v]).alias(f"{name}_{v}") for v in values] + [same.alias(f"has_{name}")]
    return near.select(*df.columns, *added)
