"""Data-quality profiling of versioned sources, as distributed aggregates.

Every operator is a shuffle-based aggregate or a neighbour lookup within ranges of rows; none
collects rows to the driver or runs a per-entity window, so a single hot key cannot stall a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronomart.functions.conform import OPEN_END
from chronomart.operators.sequence import PLACE, RANGE, in_order, same_key, with_adjacent, with_neighbours
from chronomart.session import cut_lineage

_N = "__rows"


def row_multiplicity(df: DataFrame) -> DataFrame:
    """Distinct whole rows (NULLs equal to NULLs) with how often each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_N))


def load_summary(df: DataFrame, key: str, start: str = "dw_valid_from", end: str = "dw_valid_to") -> DataFrame:
    """One row: row count, distinct keys, null keys, inverted and open versions, repeated rows."""
    counted = row_multiplicity(df)
    n = F.col(_N)
    return counted.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("row_count"),
        F.countDistinct(key).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), n)), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum(F.when(F.col(start) > F.col(end), n)), F.lit(0)).cast("long").alias("inverted_rows"),
        F.coalesce(F.sum(F.when(F.col(end) == F.lit(OPEN_END), n)), F.lit(0)).cast("long").alias("open_rows"),
        (F.coalesce(F.sum(n), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


def key_repeats(df: DataFrame, key: str) -> DataFrame:
    """Key values carried by two or more rows, with their row and distinct-row counts."""
    counted = row_multiplicity(df).where(F.col(key).isNotNull())
    return (
        counted.groupBy(key)
        .agg(F.sum(_N).cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .withColumnRenamed(key, "key_value")
    )


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values, and min / max written as text.

    Each column is profiled from its own value-frequency aggregate: the Parquet scan reads that one
    column, the map side combines repeated values, and only distinct values are shuffled. (Several
    exact distinct counts in one aggregate would instead copy every row once per column.)
    """
    profiles = []
    for f in df.schema.fields:
        c = F.col(f.name)
        freq = df.select(c).groupBy(c).agg(F.count(F.lit(1)).alias(_N))
        profiles.append(
            freq.agg(
                F.sum(_N).cast("long").alias("row_count"),
                F.coalesce(F.sum(F.when(c.isNull(), F.col(_N))), F.lit(0)).cast("long").alias("null_count"),
                F.count(c).cast("long").alias("distinct_count"),
                _as_text(F.min(c), f.dataType).alias("min_value"),
                _as_text(F.max(c), f.dataType).alias("max_value"),
            ).select(F.lit(f.name).alias("column_name"), "*")
        )
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out.select(
        "column_name",
        F.coalesce(F.col("row_count"), F.lit(0).cast("long")).alias("row_count"),
        "null_count",
        "distinct_count",
        "min_value",
        "max_value",
    )


def version_steps(
    df: DataFrame, key: str, start: str = "dw_valid_from", end: str = "dw_valid_to"
) -> DataFrame:
    """Each version (exact repeats removed, NULL keys left out) with its key's previous end.

    Versions are ordered by start, then end, within the key.
    """
    versions = df.dropDuplicates().where(F.col(key).isNotNull())
    # The remaining columns only break ties (tied versions share their end), which makes the order
    # total so that range partitioning can split any large group of versions.
    rest = [F.col(c).asc_nulls_last() for c in versions.columns if c not in (key, start, end)]
    return with_neighbours(
        versions,
        [key],
        [F.col(start).asc_nulls_last(), F.col(end).asc_nulls_last(), *rest],
        [end],
    )


def continuity_summary(
    df: DataFrame, key: str, start: str = "dw_valid_from", end: str = "dw_valid_to"
) -> DataFrame:
    """One row: keys, versions, and how many versions continue, leave a gap or overlap."""
    steps = version_steps(df, key, start, end)
    prev = F.col(f"previous_{end}")
    follows = F.col("has_previous")
    agg = steps.agg(
        F.countDistinct(key).alias("keys_count"),
        F.count(F.lit(1)).alias("versions_count"),
        F.count(F.when(follows & (F.col(start) == prev), 1)).alias("contiguous"),
        F.count(F.when(follows & (F.col(start) > prev), 1)).alias("gaps"),
        F.count(F.when(follows & (F.col(start) < prev), 1)).alias("overlaps"),
    )
    compared = F.col("contiguous") + F.col("gaps") + F.col("overlaps")
    return agg.withColumn(
        "contiguous_share", F.when(compared > 0, F.col("contiguous").cast("double") / compared)
    )


def version_breaks(
    df: DataFrame, key: str, start: str = "dw_valid_from", end: str = "dw_valid_to"
) -> DataFrame:
    """Versions that do not start where the key's previous version ended."""
    steps = version_steps(df, key, start, end)
    prev = F.col(f"previous_{end}")
    return steps.where(F.col("has_previous") & (F.col(start) != prev)).select(
        F.col(key).alias("key_value"),
        prev.alias("previous_valid_to"),
        F.col(start).alias("dw_valid_from"),
        F.col(end).alias("dw_valid_to"),
        F.when(F.col(start) > prev, F.lit("gap")).otherwise(F.lit("overlap")).alias("kind"),
        F.datediff(F.col(start), prev).cast("long").alias("days"),
    )


def value_decreases(
    df: DataFrame, key: str, order: Sequence[Column], value: str
) -> DataFrame:
    """Rows whose ``value`` is lower than the previous row's within the key (NULLs never count)."""
    stepped = with_neighbours(df, [key], order, [value])
    prev = F.col(f"previous_{value}")
    return stepped.where(
        F.col("has_previous") & prev.isNotNull() & F.col(value).isNotNull() & (F.col(value) < prev)
    )


def value_changes(df: DataFrame, key: str, order: Sequence[Column], value: str, extra: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` differs (NULL-safely) from the previous row's within the key."""
    stepped = with_neighbours(df, [key], order, [value, *extra])
    return stepped.where(
        F.col("has_previous") & ~F.col(value).eqNullSafe(F.col(f"previous_{value}"))
    )


def runs(
    df: DataFrame, key: str, order: Sequence[Column], value: str, start: str, end: str
) -> DataFrame:
    """Merge consecutive rows of a key with equal ``value`` into runs.

    Returns one row per run: key, value, the first row's ``start`` as ``run_start``, the last row's
    ``end`` as ``run_end``, and the values of the key's runs before and after (``previous_`` and
    ``next_``, NULL if there is none).
    """
    rows = in_order(df, [key], order).select(key, value, start, end, PLACE, RANGE)
    last_end = rows.agg(F.max_by(end, PLACE)).first()[0]
    stepped = with_adjacent(rows, [key, value, end])
    goes_on = same_key("__before", [key, value])
    # A run ends with the row before the start of the next run, whichever key that belongs to.
    starts = cut_lineage(stepped.where(~goes_on).select(
        key, value, F.col(start).alias("run_start"), F.col("__before")[end].alias("end_before"), PLACE, RANGE
    ))
    run_end = F.when(F.col("__after").isNull(), F.lit(last_end)).otherwise(F.col("__after")["end_before"])
    return with_adjacent(starts, [key, value, "end_before"]).select(
        key, value, "run_start", run_end.alias("run_end"),
        F.when(same_key("__before", [key]), F.col("__before")[value]).alias(f"previous_{value}"),
        F.when(same_key("__after", [key]), F.col("__after")[value]).alias(f"next_{value}"),
    )
