"""Intermediary models: keyed customer history, ownership bridges and attributed domain states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.conform import band, ended_date, ended_flag, flag, open_end_to_null
from chronomart.functions.intervals import intersect_end, intersect_start
from chronomart.operators.keys import number_ranges, surrogate_key
from chronomart.operators.temporal import (
    collapse_history,
    join_point_in_time,
    join_starts_within,
    latest_with_ties,
)
from chronomart.plans.staging import with_profile_texts
from chronomart.session import cut_lineage


def _asc(*names: str):
    return [F.col(n).asc_nulls_last() for n in names]


def int_customers_history(created: DataFrame, profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """Customer versions with customer and version keys and lifecycle flags.

    Customers are numbered before the join with their profiles (by first start, creation time and
    id), so a member without a profile leaves its number unused; profiles without a membership are
    dropped. ``profiles`` are the states of ``staging.profile_states``. Versions are numbered by
    start, customer key and id, then end, raw country code, plan and raw payment type. Each
    customer's version with the latest end (ties: highest version key) is current; a current
    version that is closed marks the customer canceled on its end date.
    """
    customers = surrogate_key(
        created, _asc("dw_valid_from", "customer_created_ts", "customer_id"), "customer_sk"
    ).select("customer_id", "customer_sk", "customer_created_ts")
    # Among the versions of one customer, those with a higher key come later in this order. They are few,
    # and the join has brought them together, so that the flag moves no rows.
    within = ["dw_valid_from", "address_country_code", "customer_plan", "customer_payment_type"]
    latest_first = Window.partitionBy("customer_id").orderBy(
        F.col("dw_valid_to").desc_nulls_last(), *[F.col(c).desc_nulls_first() for c in within]
    )
    versions = profiles.join(customers, "customer_id", "inner").withColumn(
        "is_current", F.when(F.row_number().over(latest_first) == 1, 1).otherwise(0)
    )
    keyed = surrogate_key(
        versions,
        _asc(
            "dw_valid_from",
            "customer_sk",
            "customer_id",
            "dw_valid_to",
            "address_country_code",
            "customer_plan",
            "customer_payment_type",
        ),
        "customer_history_sk",
    )
    return with_profile_texts(keyed, countries).select(
        "customer_history_sk",
        "customer_sk",
        "customer_id",
        "customer_country_name",
        "customer_plan",
        "customer_payment_type",
        "is_current",
        ended_flag("is_current", "dw_valid_to").alias("is_canceled"),
        ended_date("is_current", "dw_valid_to").alias("customer_canceled_dt"),
        "customer_created_ts",
        "dw_valid_from",
        "dw_valid_to",
    )


def int_customers(customers_history: DataFrame) -> DataFrame:
    """Current state of each customer: every version ending last, ties kept."""
    latest = latest_with_ties(customers_history, "customer_id", "dw_valid_to")
    return latest.select(
        "customer_sk",
        "customer_id",
        "customer_country_name",
        "customer_plan",
        "customer_payment_type",
        "customer_created_ts",
        open_end_to_null("dw_valid_to").alias("customer_canceled_dt"),
    )


def domain_group_keys(group_spans: DataFrame) -> DataFrame:
    """Group key ordered by the group's first domain start, with the group's span."""
    return surrogate_key(group_spans, _asc("first_dt", "domain_group_id"), "domain_group_sk")


def int_customers_domain_groups_history_bridge(
    ownership: DataFrame, group_keys: DataFrame, customers_history: DataFrame
) -> DataFrame:
    """Link each ownership to the customer versions and group span that start inside it.

    A customer version matches when it starts within the ownership (start inclusive, end
    exclusive); the group matches when its first domain starts within it. The link is valid over
    the intersection of the three intervals, which may be inverted. Pairs (group, customer) get a
    key by their earliest link start; one link per pair is current (latest end, then highest
    version key), and a closed current link marks the group deleted for that customer.
    """
    o = ownership.select(
        "domain_group_id",
        F.col("customer_id").alias("o_customer_id"),
        F.col("dw_valid_from").alias("o_from"),
        F.col("dw_valid_to").alias("o_to"),
    )
    h = customers_history.select(
        "customer_id",
        "customer_history_sk",
        "customer_sk",
        F.col("dw_valid_from").alias("h_from"),
        F.col("dw_valid_to").alias("h_to"),
    )
    g = group_keys.select(
        F.col("domain_group_id").alias("g_group_id"), "domain_group_sk", "first_dt", "last_dt"
    )
    # The group comes first: it matches once at most, and an ownership without it needs no customer.
    og = join_starts_within(
        o, g, [("domain_group_id", "g_group_id")], o["o_from"], o["o_to"], g["first_dt"]
    )
    ogh = join_starts_within(
        og, h, [("o_customer_id", "customer_id")], og["o_from"], og["o_to"], h["h_from"]
    )
    linked = ogh.select(
        "customer_history_sk",
        "customer_sk",
        "domain_group_sk",
        "customer_id",
        "domain_group_id",
        intersect_start(F.col("o_from"), F.col("h_from"), F.col("first_dt")).alias("dw_valid_from"),
        intersect_end(F.col("o_to"), F.col("h_to"), F.col("last_dt")).alias("dw_valid_to"),
    )
    # Stored, as both the pair keys and the numbered links are made from them.
    links = cut_lineage(linked)
    # One aggregate per (group, customer) pair gives its first link start (for the pair key) and
    # its current link: latest end, then highest customer version key.
    per_pair = links.groupBy("domain_group_id", "customer_id").agg(
        F.min("dw_valid_from").alias("first_seen"),
        F.max(F.struct("dw_valid_to", "customer_history_sk")).alias("current_link"),
    )
    pair_keys = surrogate_key(
        per_pair, _asc("first_seen", "domain_group_id", "customer_id"), "domain_group_history_sk"
    ).drop("first_seen")
    keyed = links.join(pair_keys, ["domain_group_id", "customer_id"])
    flagged = keyed.withColumn(
        "is_current",
        F.when(
            F.col("customer_history_sk") == F.col("current_link")["customer_history_sk"], 1
        ).otherwise(0),
    ).drop("current_link")
    numbered = surrogate_key(
        flagged,
        _asc("dw_valid_from", "customer_id", "domain_group_id", "customer_history_sk"),
        "customers_domain_groups_history_sk",
    )
    return numbered.select(
        "customers_domain_groups_history_sk",
        "customer_history_sk",
        "domain_group_history_sk",
        "customer_sk",
        "domain_group_sk",
        "customer_id",
        "domain_group_id",
        "is_current",
        ended_flag("is_current", "dw_valid_to").alias("is_deleted"),
        ended_date("is_current", "dw_valid_to").alias("domain_group_deleted_dt"),
        "dw_valid_from",
        "dw_valid_to",
    )


def int_customers_domain_groups_bridge(history_bridge: DataFrame) -> DataFrame:
    """The current link of each (group, customer) pair, deleted ones included, renumbered."""
    current = history_bridge.where(F.col("is_current") == 1)
    numbered = surrogate_key(
        current, _asc("dw_valid_from", "customer_id", "domain_group_id"), "customers_domain_groups_sk"
    )
    return numbered.select(
        "customers_domain_groups_sk",
        "customer_sk",
        "domain_group_sk",
        "customer_id",
        "domain_group_id",
        "is_deleted",
        "domain_group_deleted_dt",
    )


# Rows of a domain group that are kept together; larger groups are dealt out by domain.
_GROUP_ROWS = 1_000_000


def int_domains(
    domain_rows: DataFrame, group_keys: DataFrame, history_bridge: DataFrame, group_rows: int = _GROUP_ROWS
) -> DataFrame:
    """Domain states with keys, package size and flags, attributed to an ownership link.

    ``domain_rows`` are domain versions or the states collapsed from them. Each state joins every link
    of its group that is valid at the state's start and is clipped to that link; a state without such a
    link keeps its own interval and no link key. The state with the latest end of each domain is current
    (on each of its rows) and, when closed, deleted. The flags read the state's own end, not the clipped
    one.

    Rows are moved twice. By group, they are collapsed and joined with the group and its links; groups of more
    than ``group_rows`` rows are dealt out by domain. By ranges of domains, they are flagged, and domains and
    rows are numbered.
    """
    large = cut_lineage(
        domain_rows.groupBy("domain_group_id").count().where(F.col("count") > group_rows)
        .select("domain_group_id", F.ceil(F.col("count") / group_rows).alias("__parts"))
    )

    def with_part(rows: DataFrame, part: Column) -> DataFrame:
        return rows.join(F.broadcast(large), "domain_group_id", "left").withColumn("__part", part).drop("__parts")

    one_part = F.coalesce(F.pmod(F.xxhash64("domain_id"), F.col("__parts")), F.lit(0))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("__parts"), F.lit(1)) - 1))
    d = collapse_history(
        with_part(domain_rows, one_part).repartition("domain_group_id", "__part"),
        ["domain_id"],
        ["domain_group_id", "__part", "is_temp_domains", "full_subpage_count"],
    )
    groups = with_part(group_keys.select("domain_group_id", "domain_group_sk"), every_part)
    keyed = d.join(groups, ["domain_group_id", "__part"], "left").withColumnsRenamed(
        {"dw_valid_from": "d_from", "dw_valid_to": "d_to"}
    )
    b = with_part(
        history_bridge.select("domain_group_id", "domain_group_history_sk", "dw_valid_from", "dw_valid_to"), every_part
    ).toDF("b_group_id", "domain_group_history_sk", "b_from", "b_to", "b_part")
    attributed = join_point_in_time(
        keyed, b, [("domain_group_id", "b_group_id"), ("__part", "b_part")], keyed["d_from"], b["b_from"], b["b_to"]
    ).select(
        "domain_id",
        "domain_group_id",
        "domain_group_sk",
        "domain_group_history_sk",
        "is_temp_domains",
        "full_subpage_count",
        # The state's own start, as a link valid then has started before.
        intersect_start(F.col("d_from"), F.col("b_from")).alias("dw_valid_from"),
        intersect_end(F.col("d_to"), F.col("b_to")).alias("dw_valid_to"),
        "d_to",
    )

    def preference(s: Column) -> Column:
        """Latest end, then latest start, then smallest group, flag and count (NULLs last)."""
        count = s["full_subpage_count"]
        keys = [s["d_to"], s["dw_valid_from"], -s["domain_group_id"], -s["is_temp_domains"], count.isNotNull(), -count]
        return F.struct(*[k.alias(f"k{n}") for n, k in enumerate(keys)])

    state = F.struct(
        "domain_group_id",
        "domain_group_sk",
        "domain_group_history_sk",
        "is_temp_domains",
        "full_subpage_count",
        "dw_valid_from",
        "dw_valid_to",
        "d_to",
    )
    domains = (
        attributed.repartitionByRange("domain_id")
        .groupBy("domain_id").agg(F.collect_list(state).alias("states"))
        .withColumn("first_seen", F.array_min("states.dw_valid_from"))
        .withColumn("latest", F.array_max(F.transform("states", preference)))
        .sortWithinPartitions(*_asc("first_seen", "domain_id"))
        .withColumn("__domain", F.monotonically_increasing_id())
    )
    is_current = (
        (preference(F.col("state")) == F.col("latest"))
        & F.col("state.domain_group_id").isNotNull()
        & F.col("state.is_temp_domains").isNotNull()
    )
    rows = (
        domains.withColumn("state", F.explode("states"))
        .select("domain_id", "first_seen", "__domain", flag(is_current).alias("is_current"), "state.*")
        .withColumn("domain_deleted_dt", ended_date("is_current", "d_to"))
        .drop("d_to")
    )
    order = [
        "dw_valid_from",
        "domain_id",
        "dw_valid_to",
        "domain_group_id",
        "is_temp_domains",
        "full_subpage_count",
        "domain_group_history_sk",
    ]
    positioned = cut_lineage(rows.sortWithinPartitions(*_asc(*order)).withColumn("__row", F.monotonically_increasing_id()))
    numbered = number_ranges(
        number_ranges(positioned, "__domain", "first_seen", "domain_sk"), "__row", "dw_valid_from", "domain_history_sk"
    )
    return numbered.select(
        "domain_history_sk",
        "domain_group_history_sk",
        "domain_sk",
        "domain_group_sk",
        "domain_id",
        "domain_group_id",
        "is_temp_domains",
        "is_current",
        F.when(F.col("domain_deleted_dt").isNotNull(), 1).otherwise(0).alias("is_deleted"),
        band("full_subpage_count").alias("domain_package_size"),
        "full_subpage_count",
        "domain_deleted_dt",
        "dw_valid_from",
        "dw_valid_to",
    )
