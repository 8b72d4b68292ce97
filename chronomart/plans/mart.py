"""Mart models: dimension, bridge and fact tables, and the month-end snapshot cube."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.conform import UNKNOWN, audit_columns, fill_unknown
from chronomart.operators.keys import junk_dimension
from chronomart.operators.snapshots import (
    activity_anchor,
    expand_to_snapshots,
    live_at,
    live_marks,
    mark_live_months,
    snapshot_month_ends,
)
from chronomart.session import cut_lineage

UNKNOWN_KEY = -1


def dim_customers_history(customers_history: DataFrame, build_ts: dt.datetime | None = None) -> DataFrame:
    """Customer history dimension: every customer version with dates, flags and audit times."""
    return audit_columns(
        customers_history.select(
            "customer_history_sk",
            "customer_sk",
            "customer_id",
            "customer_country_name",
            "customer_plan",
            "customer_payment_type",
            "is_current",
            "is_canceled",
            F.col("customer_created_ts").cast("date").alias("customer_created_dt"),
            "customer_canceled_dt",
            F.col("dw_valid_from").alias("starts_at"),
            F.col("dw_valid_to").alias("ends_at"),
        ),
        build_ts,
    )


def dim_customers_domain_groups_history_bridge(
    history_bridge: DataFrame, build_ts: dt.datetime | None = None
) -> DataFrame:
    """History bridge between customer versions and (customer, group) pairs."""
    return audit_columns(
        history_bridge.select(
            "customers_domain_groups_history_sk",
            "customer_history_sk",
            "domain_group_history_sk",
            "is_current",
            "is_deleted",
            "domain_group_deleted_dt",
            F.col("dw_valid_from").alias("starts_at"),
            F.col("dw_valid_to").alias("ends_at"),
        ),
        build_ts,
    )


def dim_customers_domain_groups_bridge(
    bridge: DataFrame, build_ts: dt.datetime | None = None
) -> DataFrame:
    """Current bridge between customers and domain groups."""
    return audit_columns(
        bridge.select("customers_domain_groups_sk", "customer_sk", "domain_group_sk", "is_deleted"),
        build_ts,
    )


def dim_product_specs(domains: DataFrame, build_ts: dt.datetime | None = None) -> DataFrame:
    """Observed (package size, temporary flag) combinations, numbered by first appearance.

    Ties on the first appearance go by the flag, then the size as text (NULLs last).
    """
    specs = junk_dimension(
        domains,
        ["domain_package_size", "is_temp_domains"],
        "dw_valid_from",
        "product_specs_sk",
        order_after_first=[
            F.col("is_temp_domains").asc_nulls_last(),
            F.col("domain_package_size").asc_nulls_last(),
        ],
    )
    return audit_columns(
        specs.select("product_specs_sk", "domain_package_size", "is_temp_domains"), build_ts
    )


def fact_domains(
    domains: DataFrame, product_specs: DataFrame, build_ts: dt.datetime | None = None
) -> DataFrame:
    """Interval fact of domain states with the spec key; unattributed states get link key -1.

    A NULL size matches no spec (plain equality), so its spec key stays NULL. The spec table holds
    one row per observed (size, flag) pair, a handful of rows, so it is broadcast.
    """
    specs = F.broadcast(
        product_specs.select(
            F.col("product_specs_sk"),
            F.col("domain_package_size").alias("__size"),
            F.col("is_temp_domains").alias("__temp"),
        )
    )
    joined = domains.join(
        specs,
        (domains["domain_package_size"] == specs["__size"])
        & (domains["is_temp_domains"] == specs["__temp"]),
        "left",
    )
    return audit_columns(
        joined.select(
            "domain_history_sk",
            F.coalesce(F.col("domain_group_history_sk"), F.lit(UNKNOWN_KEY).cast("long")).alias(
                "domain_group_history_sk"
            ),
            "domain_sk",
            "domain_group_sk",
            "product_specs_sk",
            "is_current",
            "is_deleted",
            "full_subpage_count",
            "domain_deleted_dt",
            F.col("dw_valid_from").alias("starts_at"),
            F.col("dw_valid_to").alias("ends_at"),
        ),
        build_ts,
    )


def dim_customers(
    customers: DataFrame,
    bridge: DataFrame,
    facts: DataFrame,
    build_ts: dt.datetime | None = None,
) -> DataFrame:
    """Current customers with the all-time largest subpage count over their current groups.

    The maximum is taken per group first (a map-side combined aggregate over the facts), so only
    one row per group reaches the bridge join.
    """
    per_group = facts.groupBy("domain_group_sk").agg(
        F.max("full_subpage_count").alias("__group_max")
    )
    per_customer = (
        bridge.select("customer_sk", "domain_group_sk")
        .join(per_group, "domain_group_sk")
        .groupBy("customer_sk")
        .agg(F.max("__group_max").alias("__largest"))
    )
    joined = customers.join(per_customer, "customer_sk", "left")
    return audit_columns(
        joined.select(
            "customer_sk",
            "customer_id",
            "customer_country_name",
            "customer_plan",
            "customer_payment_type",
            F.coalesce(F.col("__largest"), F.lit(0).cast("long")).alias("largest_subpage_count"),
            F.col("customer_created_ts").cast("date").alias("customer_created_dt"),
            "customer_canceled_dt",
        ),
        build_ts,
    )


CUBE_COLUMNS = [
    "snapshot_sk",
    "customer_history_sk",
    "customer_sk",
    "domain_package_size",
    "is_temp_domains",
    "customer_country_name",
    "customer_plan",
    "customer_payment_type",
    "unique_domains_count",
    "full_subpage_total_count",
    "snapshot_dt",
]


def snapshot_dates(facts: DataFrame, months: int = 24) -> DataFrame:
    """Month ends the cube reports on, anchored on the latest activity of closed facts."""
    return snapshot_month_ends(activity_anchor(facts), months)


def with_places(dates: DataFrame, months: int = 24) -> DataFrame:
    """The month ends of ``snapshot_dates`` with their number ``__place``, from 0."""
    ago = F.months_between(F.trunc("anchor_dt", "month"), F.trunc("snapshot_dt", "month")).cast("int")
    return dates.select("snapshot_dt", (F.lit(months + 1) - ago).alias("__place"))


def linked_facts(facts: DataFrame, history_bridge: DataFrame, dates: DataFrame, months: int = 24) -> DataFrame:
    """Facts live at any of the month ends ``dates``, once for every customer version linked to them.

    ``customer_history_sk`` is null for unattributed facts. The month ends are marked in each row
    (see ``mark_live_months``), as repeating the rows for them would multiply all later work.
    """
    fact_cols = ["domain_group_history_sk", "domain_sk", "product_specs_sk", "full_subpage_count", "starts_at", "ends_at"]
    # Facts that end before the first month end or start after the last never reach the joins.
    span = dates.agg(F.min("snapshot_dt").alias("__first"), F.max("snapshot_dt").alias("__last"))
    live = facts.join(
        F.broadcast(span), (F.col("ends_at") >= F.col("__first")) & (F.col("starts_at") <= F.col("__last"))
    ).select(*fact_cols, "__first")
    marked = mark_live_months(live, F.col("__first"), F.col("starts_at"), F.col("ends_at"), months)
    f = marked.where(reduce(or_, [F.col(c) != 0 for c in live_marks(months)])).drop("__first")
    links = history_bridge.select("domain_group_history_sk", "customer_history_sk")
    attributed = f.where(F.col("domain_group_history_sk") != F.lit(UNKNOWN_KEY)).join(
        links, "domain_group_history_sk", "left"
    )
    unattributed = f.where(
        F.col("domain_group_history_sk").isNull()
        | (F.col("domain_group_history_sk") == F.lit(UNKNOWN_KEY))
    ).withColumn("customer_history_sk", F.lit(None).cast("long"))
    return attributed.unionByName(unattributed)


# The rows of so many customer versions (as a power of two) are numbered together by ``_number_by_month``.
_BLOCK_BITS = 14
# Rows without a customer version come last.
_LAST_BLOCK = 1 << 62


def _number_by_month(rows: DataFrame, dates: DataFrame, months: int) -> DataFrame:
    """Repeat ``rows`` for the month ends at which they have domains, numbered by month end, then customer version.

    Rows of one version go by size and flag. ``snapshot_sk`` counts the rows of earlier month ends, then those
    of earlier blocks of versions, then those before it in its own block. So only the rows themselves are
    sorted, not their repetitions, and version keys tell the block without sorting all rows.
    """
    present = [F.when(F.get("domains", F.lit(place)) > 0, 1) for place in range(months + 1)]
    order = [F.col(c).asc_nulls_last() for c in ("customer_history_sk", "domain_package_size", "is_temp_domains")]
    up_to_here = Window.partitionBy("__block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    block = F.coalesce(F.shiftright("customer_history_sk", _BLOCK_BITS), F.lit(_LAST_BLOCK))
    # Stored, as both the sizes of the blocks and the numbered rows are made from them.
    blocks = cut_lineage(rows.withColumn("__block", block))
    ranked = _spread(blocks, "__block").withColumn("__ranks", F.array(*[F.count(p).over(up_to_here) for p in present]))
    # One row per block and month end.
    sizes = blocks.groupBy("__block").agg(F.array(*[F.count(p) for p in present]).alias("__sizes")).select(
        "__block", F.posexplode("__sizes").alias("__place", "__size")
    )
    before = F.sum("__size").over(Window.orderBy("__place", "__block").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("__block", "__place", F.coalesce(before, F.lit(0)).alias("__before")).join(
        F.broadcast(with_places(dates, months)), "__place"
    )
    return (
        expand_to_snapshots(ranked, dates, F.col("starts_at"), F.col("ends_at"))
        .join(F.broadcast(starts), ["__block", "snapshot_dt"])
        .where(F.get("domains", F.col("__place")) > 0)
        .withColumn("snapshot_sk", F.col("__before") + F.get("__ranks", F.col("__place")))
        .withColumn("unique_domains_count", F.get("domains", F.col("__place")))
        .withColumn("full_subpage_total_count", F.get("subpages", F.col("__place")))
    )


def _spread(rows: DataFrame, key: str) -> DataFrame:
    """Deal ``rows`` by ``key`` over all shuffle partitions.

    Rows with figures of every month end compress to a tenth. Partitions merged by their compressed size
    would be too large for memory.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


# Parts into which the domains of one customer version are dealt, as a few versions have very many.
_SLICES = 64


def cube_customers_snapshots(
    facts: DataFrame,
    history_bridge: DataFrame,
    customers_history: DataFrame,
    product_specs: DataFrame,
    months: int = 24,
) -> DataFrame:
    """Month-end snapshot cube: live domains and subpage totals per customer version and spec.

    A fact is live at a month end when it starts on or before it and ends on or after it. Each
    fact joins every history-bridge row of its link key (no time test), so a domain counts once
    per linked customer version. Unattributed facts are grouped under key -1 and ``Unknown``.

    Plan: facts join only the (link key -> customer version key) map, facts with key -1 skip the
    join entirely (so the unknown member is never a hot join key). Facts stay narrow until they are summed
    up: one row per customer version and spec holds the figures of all month ends side by side. Customer
    attributes and spec labels are joined to it, and only the finished rows are repeated for the month ends.
    """
    dates = snapshot_dates(facts, months)
    places = range(months + 1)
    keys = ["customer_history_sk", "product_specs_sk"]
    sliced = linked_facts(facts, history_bridge, dates, months).withColumn(
        "__slice", F.pmod(F.xxhash64("domain_sk"), F.lit(_SLICES))
    ).repartition(*keys, "__slice")
    # A domain counts once at a month end, even if several of its facts are live then.
    earlier = Window.partitionBy(*keys, "__slice", "domain_sk").orderBy("starts_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counted = sliced.withColumns({
        c.replace("live", "new"): F.col(c).bitwiseAND(F.bitwise_not(F.coalesce(F.bit_or(c).over(earlier), F.lit(0))))
        for c in live_marks(months)
    })
    span = [F.min("starts_at").alias("starts_at"), F.max("ends_at").alias("ends_at")]
    per_slice = counted.groupBy(*keys, "__slice").agg(
        *span,
        *[F.count(F.when(live_at(n, "new"), 1)).alias(f"domains_{n}") for n in places],
        *[F.sum(F.when(live_at(n), F.col("full_subpage_count"))).alias(f"subpages_{n}") for n in places],
    )
    grouped = _spread(per_slice, "customer_history_sk").groupBy(*keys).agg(
        *span,
        F.array(*[F.sum(f"domains_{n}") for n in places]).alias("domains"),
        F.array(*[F.sum(f"subpages_{n}") for n in places]).alias("subpages"),
    )
    customers = customers_history.select(
        "customer_history_sk",
        "customer_sk",
        "customer_country_name",
        "customer_plan",
        "customer_payment_type",
    )
    specs = F.broadcast(product_specs.select("product_specs_sk", "domain_package_size", "is_temp_domains"))
    described = grouped.join(customers, "customer_history_sk", "left").join(
        specs, "product_specs_sk", "left"
    )
    numbered = _number_by_month(
        described,
        dates,
        months,
    )
    filled = fill_unknown(
        numbered.select(*CUBE_COLUMNS),
        {
            "customer_history_sk": UNKNOWN_KEY,
            "customer_sk": UNKNOWN_KEY,
            "customer_country_name": UNKNOWN,
            "customer_plan": UNKNOWN,
            "customer_payment_type": UNKNOWN,
        },
    )
    return filled
