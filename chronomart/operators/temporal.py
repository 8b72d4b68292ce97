"""Operators over versioned (valid-from / valid-to) relations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapse_history(
    df: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str],
    start: str = "dw_valid_from",
    end: str = "dw_valid_to",
) -> DataFrame:
    """One row per distinct state (keys + attributes) with its earliest start and latest end.

    Adjacency is ignored on purpose: states A, B, A give one A row spanning B, and gaps inside a
    state are filled. NULL attribute values group together. Runs as a partial + final hash
    aggregate, so a hot key is pre-aggregated on the map side.
    """
    return df.groupBy(*keys, *attrs).agg(F.min(start).alias(start), F.max(end).alias(end))


def entity_lifespan(
    df: DataFrame,
    keys: Sequence[str],
    start: str = "dw_valid_from",
    end: str = "dw_valid_to",
    first_name: str = "first_dt",
    last_name: str = "last_dt",
) -> DataFrame:
    """First start and last end of each entity."""
    return df.groupBy(*keys).agg(F.min(start).alias(first_name), F.max(end).alias(last_name))


def flag_preferred(
    df: DataFrame,
    partition_cols: Sequence[str],
    preference: Sequence[Column],
    row_id_cols: Sequence[str],
    name: str,
) -> DataFrame:
    """Flag (1/0) exactly one row per partition: the one with the greatest ``preference``.

    ``preference`` is compared field by field (larger wins); ``row_id_cols`` must identify a row
    within its partition. Instead of a window over each partition (which puts a hot partition in
    one task) this takes an arg-max with a map-side combined aggregate and joins the winners back
    on the row identity, which is unique and so cannot be skewed.
    """
    winners = (
        df.groupBy(*partition_cols)
        .agg(F.max(F.struct(*preference, *[F.col(c).alias(f"__id_{c}") for c in row_id_cols]))
             .alias("__best"))
        .select(
            *[F.col(c).alias(f"__part_{c}") for c in partition_cols],
            *[F.col(f"__best.__id_{c}").alias(f"__win_{c}") for c in row_id_cols],
            F.lit(1).alias("__winner"),
        )
    )
    cond = [F.col(c).eqNullSafe(F.col(f"__part_{c}")) for c in partition_cols] + [
        F.col(c).eqNullSafe(F.col(f"__win_{c}")) for c in row_id_cols
    ]
    joined = df.join(winners, cond, "left")
    return joined.select(
        *[F.col(c) for c in df.columns], F.coalesce(F.col("__winner"), F.lit(0)).alias(name)
    )


def latest_with_ties(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the greatest value of their ``key``; ties are kept.

    The per-key maximum comes from a partial aggregate; joining back on (key, value) spreads a key
    with many distinct values over many tasks.
    """
    latest = df.groupBy(F.col(key).alias("__latest_key")).agg(
        F.max(order_col).alias("__latest")
    )
    return df.join(
        latest,
        (F.col(key) == F.col("__latest_key")) & (F.col(order_col) == F.col("__latest")),
        "left_semi",
    )


def join_starts_within(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_start: Column,
    left_end: Column,
    right_start: Column,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``on`` where the right row starts inside the left interval.

    ``left_start <= right_start < left_end``. This is not an overlap test: a right row that
    began before the left interval does not match even if it is still valid.
    """
    cond = [left[l] == right[r] for l, r in on]
    cond.append(right_start >= left_start)
    cond.append(right_start < left_end)
    return left.join(right, cond, how)


def join_point_in_time(
    left: DataFrame,
    history: DataFrame,
    on: Sequence[tuple[str, str]],
    at: Column,
    hist_start: Column,
    hist_end: Column,
    how: str = "left",
) -> DataFrame:
    """Join each left row to every history version valid at ``at`` (start <= at < end).

    Every matching version is returned; this is not a nearest-match as-of join.
    """
    cond = [left[l] == history[r] for l, r in on]
    cond.append(at >= hist_start)
    cond.append(at < hist_end)
    return left.join(history, cond, how)


def valid_at(df: DataFrame, at: Column, start: str, end: str) -> DataFrame:
    """Versions valid at ``at``: start inclusive, end exclusive."""
    return df.where((F.col(start) <= at) & (at < F.col(end)))
