"""Profiling jobs over the four raw sources: loads, keys, completeness, continuity and defects.

These measure what the star schema has to cope with: keys that are not unique, histories with
gaps and overlaps, creation times that change, subpage counts that fall or spike, ownership that
moves between customers, and ids missing on one side of a relationship.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.conform import OPEN_END
from chronomart.operators import profiling as prof
from chronomart.operators.sequence import with_neighbours
from chronomart.plans import staging
from chronomart.sources.reader import SOURCE_NAMES, read_source, read_sources
from chronomart.sources.schemas import BUSINESS_KEYS
from chronomart.sources.static import dim_countries


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read each source with its declared schema (failing on a mismatch) and summarise its load."""
    frames = []
    for name in SOURCE_NAMES:
        df = read_source(spark, source_dir, name)
        frames.append(
            prof.load_summary(df, BUSINESS_KEYS[name]).select(
                F.lit(name).alias("source_name"), "*"
            )
        )
    return _union(frames)


def source_key_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business key values that occur in more than one row of their source."""
    return _union(
        [
            prof.key_repeats(read_source(spark, source_dir, name), BUSINESS_KEYS[name]).select(
                F.lit(name).alias("source_name"), "key_value", "row_count", "distinct_rows"
            )
            for name in SOURCE_NAMES
        ]
    )


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completeness, cardinality and range of every column of every source."""
    return _union(
        [
            prof.column_profile(read_source(spark, source_dir, name)).select(
                F.lit(name).alias("source_name"), "*"
            )
            for name in SOURCE_NAMES
        ]
    )


def version_continuity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source, versions that continue, leave a gap or overlap their key's previous version."""
    return _union(
        [
            prof.continuity_summary(read_source(spark, source_dir, name), BUSINESS_KEYS[name]).select(
                F.lit(name).alias("source_name"), "*"
            )
            for name in SOURCE_NAMES
        ]
    )


def version_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version that does not start where its key's previous version ended."""
    return _union(
        [
            prof.version_breaks(read_source(spark, source_dir, name), BUSINESS_KEYS[name]).select(
                F.lit(name).alias("source_name"), "*"
            )
            for name in SOURCE_NAMES
        ]
    )


def membership_create_time_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose membership rows carry several creation times.

    A later row is sequential when its creation time is midnight of the previous row's end (the
    usual pattern of a versioned account row), otherwise other.
    """
    m = read_source(spark, source_dir, "aspnet_membership").dropDuplicates()
    stepped = with_neighbours(
        m,
        ["user_id"],
        [
            F.col("dw_valid_from").asc_nulls_last(),
            F.col("dw_valid_to").asc_nulls_last(),
            F.col("user_create_time").asc_nulls_first(),
        ],
        ["dw_valid_to"],
    )
    midnight = F.col("previous_dw_valid_to").cast("timestamp_ntz")
    sequential = F.col("has_previous") & (F.col("user_create_time") == midnight)
    per_user = stepped.groupBy("user_id").agg(
        F.countDistinct("user_create_time").alias("create_times"),
        F.min("user_create_time").alias("first_create_ts"),
        F.count(F.when(sequential, 1)).alias("sequential_rows"),
        F.count(F.when(F.col("has_previous") & F.coalesce(~sequential, F.lit(True)), 1)).alias(
            "other_rows"
        ),
    )
    return per_user.where(F.col("create_times") >= 2)


def churned_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with no open version in membership or profile, and whether both close the same day."""

    def ends(name: str, alias: str) -> DataFrame:
        return (
            read_source(spark, source_dir, name)
            .groupBy("user_id")
            .agg(F.max("dw_valid_to").alias("__last"))
            .select(
                "user_id",
                F.nullif(F.col("__last"), F.lit(OPEN_END)).alias(alias),
                F.lit(1).alias(f"in_{alias.split('_')[0]}"),
            )
        )

    joined = ends("aspnet_membership", "membership_end_dt").join(
        ends("aspnet_profile", "profile_end_dt"), "user_id", "full"
    )
    m, p = F.col("membership_end_dt"), F.col("profile_end_dt")
    return joined.where(m.isNotNull() | p.isNotNull()).select(
        "user_id",
        m.alias("membership_end_dt"),
        p.alias("profile_end_dt"),
        F.coalesce(F.col("in_membership"), F.lit(0)).alias("in_membership"),
        F.coalesce(F.col("in_profile"), F.lit(0)).alias("in_profile"),
        F.when(m.isNotNull() & p.isNotNull() & (m == p), 1).otherwise(0).alias("same_day"),
    )


def _first_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    return (
        read_source(spark, source_dir, "aspnet_membership")
        .groupBy("user_id")
        .agg(F.min("user_create_time").alias("first_ts"))
        .where(F.col("first_ts").isNotNull())
    )


def signups_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customers per calendar year of their earliest account creation time."""
    return (
        _first_signups(spark, source_dir)
        .groupBy(F.year("first_ts").alias("signup_year"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def signups_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customers per calendar month of their earliest account creation time."""
    return (
        _first_signups(spark, source_dir)
        .groupBy(F.trunc(F.col("first_ts").cast("date"), "month").alias("month_start_dt"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def membership_profile_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users present in only one of membership and profile, with their row count there."""

    def side(name: str, label: str) -> DataFrame:
        return (
            read_source(spark, source_dir, name)
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias(f"{label}_rows"))
        )

    joined = side("aspnet_membership", "m").join(side("aspnet_profile", "p"), "user_id", "full")
    only_m = F.col("p_rows").isNull()
    return joined.where(F.col("m_rows").isNull() | only_m).select(
        "user_id",
        F.when(only_m, F.lit("membership_only")).otherwise(F.lit("profile_only")).alias("side"),
        F.coalesce(F.col("m_rows"), F.col("p_rows")).alias("rows"),
    )


def group_ownership_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups with domains but no ownership, ownership but no domains, and unknown owners."""
    src = read_sources(spark, source_dir)
    dv_groups = src.domain_versions.groupBy("domain_group_id").agg(F.count(F.lit(1)).alias("rows"))
    dg_groups = src.domain_group.groupBy("domain_group_id").agg(F.count(F.lit(1)).alias("rows"))
    owners = (
        src.domain_group.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    users = src.membership.select("user_id").unionByName(src.profile.select("user_id"))
    without_owner = dv_groups.join(dg_groups.select("domain_group_id"), "domain_group_id", "left_anti")
    without_domain = dg_groups.join(dv_groups.select("domain_group_id"), "domain_group_id", "left_anti")
    unknown = owners.join(users, owners["customer_id"] == users["user_id"], "left_anti")
    return (
        without_owner.select(F.lit("group_without_owner").alias("kind"),
                             F.col("domain_group_id").alias("id_value"), "rows")
        .unionByName(without_domain.select(F.lit("group_without_domain").alias("kind"),
                                           F.col("domain_group_id").alias("id_value"), "rows"))
        .unionByName(unknown.select(F.lit("unknown_owner").alias("kind"),
                                    F.col("customer_id").alias("id_value"), "rows"))
    )


def payment_completeness_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of profile rows without a payment type, per raw plan value."""
    p = read_source(spark, source_dir, "aspnet_profile")
    agg = p.groupBy("customer_plan").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("customer_payment_type").isNull(), 1)).alias("null_payment_rows"),
    )
    return agg.withColumn(
        "null_payment_share", F.col("null_payment_rows").cast("double") / F.col("rows")
    )


def country_code_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw country codes with their frequency and whether the country table knows them exactly."""
    p = read_source(spark, source_dir, "aspnet_profile")
    codes = p.groupBy("address_country_code").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users")
    )
    known = F.broadcast(
        dim_countries(spark).select(F.col("country_iso_code_2_digits").alias("__code"))
    )
    return codes.join(known, codes["address_country_code"] == known["__code"], "left").select(
        "address_country_code",
        "rows",
        "users",
        F.when(F.col("__code").isNotNull(), 1).otherwise(0).alias("matched"),
    )


def subpage_count_decreases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domain versions whose subpage count fell below the previous version's."""
    dv = read_source(spark, source_dir, "domain_versions").dropDuplicates()
    found = prof.value_decreases(
        dv,
        "domain_id",
        [
            F.col("dw_valid_from").asc_nulls_last(),
            F.col("dw_valid_to").asc_nulls_last(),
            F.col("full_subpage_count").asc_nulls_first(),
            F.col("domain_group_id").asc_nulls_last(),
            F.col("is_temp_domains").asc_nulls_last(),
        ],
        "full_subpage_count",
    )
    prev = F.col("previous_full_subpage_count")
    return found.select(
        "domain_id",
        "dw_valid_from",
        prev.alias("previous_count"),
        "full_subpage_count",
        (prev - F.col("full_subpage_count")).alias("drop"),
    )


def subpage_count_spikes(spark: SparkSession, source_dir: str, factor: float = 10.0) -> DataFrame:
    """Runs of a domain's subpage count far above both the run before and the run after."""
    dv = (
        read_source(spark, source_dir, "domain_versions")
        .dropDuplicates()
        .where(F.col("full_subpage_count").isNotNull())
    )
    merged = prof.runs(
        dv,
        "domain_id",
        [
            F.col("dw_valid_from").asc_nulls_last(),
            F.col("dw_valid_to").asc_nulls_last(),
            F.col("full_subpage_count").asc_nulls_last(),
            F.col("domain_group_id").asc_nulls_last(),
            F.col("is_temp_domains").asc_nulls_last(),
        ],
        "full_subpage_count",
        "dw_valid_from",
        "dw_valid_to",
    ).withColumnsRenamed({"previous_full_subpage_count": "previous_count", "next_full_subpage_count": "next_count"})

    spike = F.col("full_subpage_count")
    # Without a run before or after, the count is NULL and no spike is reported.
    return merged.where(
        (spike > F.lit(factor) * F.col("previous_count")) & (spike > F.lit(factor) * F.col("next_count"))
    ).select(
        "domain_id",
        F.col("run_start").alias("run_start_dt"),
        F.col("run_end").alias("run_end_dt"),
        spike.alias("spike_count"),
        "previous_count",
        "next_count",
    )


def domain_group_dependency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domains linked to more than one domain group."""
    dv = read_source(spark, source_dir, "domain_versions")
    per_domain = dv.groupBy("domain_id").agg(
        F.countDistinct("domain_group_id").alias("group_count"),
        F.min(F.struct("dw_valid_from", "domain_group_id")).getField("domain_group_id").alias(
            "first_group_id"
        ),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_domain.where(F.col("group_count") >= 2)


def groups_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domain groups each customer has ever owned and owns now."""
    dg = read_source(spark, source_dir, "domain_group").where(F.col("customer_id").isNotNull())
    return dg.groupBy("customer_id").agg(
        F.countDistinct("domain_group_id").alias("groups_ever"),
        F.countDistinct(F.when(F.col("dw_valid_to") == F.lit(OPEN_END), F.col("domain_group_id"))).alias(
            "groups_open"
        ),
        F.min("dw_valid_from").alias("first_owned_dt"),
    )


def group_owner_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change of owner of a domain group, with the gap (or overlap) in days."""
    dg = read_source(spark, source_dir, "domain_group").dropDuplicates()
    changed = prof.value_changes(
        dg,
        "domain_group_id",
        [
            F.col("dw_valid_from").asc_nulls_last(),
            F.col("dw_valid_to").asc_nulls_last(),
            F.col("customer_id").asc_nulls_first(),
        ],
        "customer_id",
        extra=["dw_valid_to"],
    )
    return changed.select(
        "domain_group_id",
        F.col("previous_customer_id"),
        "customer_id",
        F.col("dw_valid_from").alias("change_dt"),
        F.datediff("dw_valid_from", "previous_dw_valid_to").cast("long").alias("gap_days"),
    )


def domain_lifespans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per domain: first start, last end, number of collapsed states, groups, deletion, temporary."""
    h = staging.stg_domains_history(read_source(spark, source_dir, "domain_versions"))
    return h.groupBy("domain_id").agg(
        F.min("dw_valid_from").alias("first_dt"),
        F.max("dw_valid_to").alias("last_dt"),
        F.count(F.lit(1)).alias("states"),
        F.countDistinct("domain_group_id").alias("groups"),
        F.when(F.max("dw_valid_to") != F.lit(OPEN_END), 1).otherwise(0).alias("is_deleted"),
        F.when(F.max(F.when(F.col("is_temp_domains") == 1, 1).otherwise(0)) == 1, 1)
        .otherwise(0)
        .alias("ever_temporary"),
    )
