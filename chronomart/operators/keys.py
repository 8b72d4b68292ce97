"""Gapless surrogate keys computed without funnelling rows through one task.

``row_number().over(Window.orderBy(...))`` numbers rows 1..N but moves every row into a single
partition. ``surrogate_key`` gives the same numbers with a range repartition on the order (which
splits even a hot leading value across tasks as long as the full order distinguishes its rows),
a sort inside each partition, and per-partition offsets taken from a tiny aggregate. The offsets
table has one row per partition, so broadcasting it is safe at any data size.

Range bounds come from sampling, and a sample depends on the order rows arrive in, which is not
fixed after a shuffle. The positioned rows are therefore stored once in the shared checkpoint
folder; the counts and the numbering both read that copy, so they always agree, and a lost
executor re-reads stored positions instead of recomputing different ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.session import cut_lineage

_POS = "__sk_pos"
_PART = "__sk_part"
_LOCAL = "__sk_local"
_COUNT = "__sk_count"
_OFFSET = "__sk_offset"
_LEAD = "__sk_lead"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def surrogate_key(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N in the global ``order`` (a list of sort expressions).

    Rows tied on the whole order get consecutive numbers in an unspecified order; pass an order
    that is total when the numbering must be reproducible.
    """
    # Without an explicit count, adaptive execution may merge adjacent range partitions, which
    # keeps the global order and avoids many tiny partitions for small inputs.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    positioned = cut_lineage(
        ranged
        .sortWithinPartitions(*order)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    positioned = positioned.withColumn(_PART, F.shiftright(F.col(_POS), _LOCAL_BITS)).withColumn(
        _LOCAL, F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    offsets = (
        positioned.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias(_COUNT))
        .select(
            _PART,
            F.coalesce(
                F.sum(_COUNT).over(
                    Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias(_OFFSET),
        )
    )
    return (
        positioned.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1)).cast("long"))
        .drop(_POS, _PART, _LOCAL, _OFFSET)
    )


def number_ranges(df: DataFrame, position: str, lead: str, name: str) -> DataFrame:
    """Add ``name`` = 1..N in the order of ``lead`` (NULLs last), then of ``position``.

    ``position`` was given by ``monotonically_increasing_id`` to rows sorted by ``lead`` first within each
    partition; rows of one position count once. So rows can stay in partitions made for another column, such
    as ranges of an id, and are still numbered by date. The broadcast table has one row per partition and value
    of ``lead``, which must therefore have few values, as dates do.
    """
    part = F.shiftright(F.col(position), _LOCAL_BITS)
    # The rows of one partition and value lie side by side.
    runs = df.groupBy(part.alias(_PART), F.col(lead).alias(_LEAD)).agg(
        F.min(position).alias(_POS), (F.max(position) - F.min(position) + 1).alias(_COUNT)
    )
    before = F.sum(_COUNT).over(
        Window.orderBy(F.col(_LEAD).asc_nulls_last(), _PART).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = runs.select(_PART, _LEAD, (F.coalesce(before, F.lit(0)) - F.col(_POS) + 1).alias(_OFFSET))
    return (
        df.join(F.broadcast(offsets), (part == F.col(_PART)) & F.col(lead).eqNullSafe(F.col(_LEAD)))
        .withColumn(name, F.col(position) + F.col(_OFFSET))
        .drop(_PART, _LEAD, _OFFSET)
    )


def first_seen_key(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    name: str,
    first_name: str = "first_seen",
) -> DataFrame:
    """One row per distinct ``keys`` with its earliest ``start`` and a key ordered by it.

    The key orders by the earliest start, then by the key columns (ascending, NULLs last).
    """
    firsts = df.groupBy(*keys).agg(F.min(start).alias(first_name))
    order = [F.col(first_name).asc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
    return surrogate_key(firsts, order, name)


def junk_dimension(
    df: DataFrame,
    attrs: Sequence[str],
    start: str,
    name: str,
    order_after_first: Sequence[Column] | None = None,
) -> DataFrame:
    """Distinct combinations of ``attrs`` numbered by first appearance.

    NULL attribute values form their own combination. Ties on the first appearance are broken by
    ``order_after_first`` (default: the attributes in order, ascending, NULLs last).
    """
    combos = df.groupBy(*attrs).agg(F.min(start).alias("__first_seen"))
    tail = list(order_after_first) if order_after_first else [
        F.col(a).asc_nulls_last() for a in attrs
    ]
    keyed = surrogate_key(combos, [F.col("__first_seen").asc_nulls_last(), *tail], name)
    return keyed.drop("__first_seen")
