"""Single-operator jobs over the sources: each applies one building block of the models to the
real tables, so the block can be run, timed and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.conform import OPEN_END, band, conform_plan, impute_by_rule
from chronomart.functions.conform import FREE_PLAN, NOT_APPLICABLE, UNKNOWN
from chronomart.operators.keys import first_seen_key, surrogate_key
from chronomart.operators.snapshots import activity_anchor, expand_to_snapshots
from chronomart.operators.temporal import flag_preferred
from chronomart.plans import mart, staging
from chronomart.plans.build import default_root
from chronomart.plans.models import star_schema
from chronomart.sources.reader import read_source
from chronomart.sources.sinks import TableStore, publish_view
from chronomart.sources.static import date_spine


def scan_domain_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The domain versions read with their declared schema, every row kept."""
    return read_source(spark, source_dir, "domain_versions")


def calendar_for_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day from the first domain version start to the latest closed version end."""
    dv = read_source(spark, source_dir, "domain_versions")
    bounds = dv.agg(
        F.min("dw_valid_from").alias("lo"),
        F.max(F.when(F.col("dw_valid_to") != F.lit(OPEN_END), F.col("dw_valid_to"))).alias("hi"),
    ).first()
    if bounds.lo is None or bounds.hi is None or bounds.hi < bounds.lo:
        return date_spine(spark, OPEN_END, 0)
    return date_spine(spark, bounds.lo, (bounds.hi - bounds.lo).days + 1)


def publish_history_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the collapsed domain history as a session view and read it back by name."""
    publish_view(staging.stg_domains_history(read_source(spark, source_dir, "domain_versions")),
                 "stg_domains_history")
    return spark.table("stg_domains_history")


def publish_history_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the collapsed domain history as a new atomic table version and read it back."""
    store = TableStore(spark, f"{default_root(spark, source_dir)}/published")
    return store.write(
        "stg_domains_history",
        staging.stg_domains_history(read_source(spark, source_dir, "domain_versions")),
    )


def current_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions flagged current."""
    return star_schema(spark, source_dir).int_customers_history.where(F.col("is_current") == 1)


def closed_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domain facts whose validity has ended."""
    return star_schema(spark, source_dir).fact_domains.where(F.col("ends_at") != F.lit(OPEN_END))


def plan_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw plan value with the conformed plan it maps to and its number of profile rows."""
    p = read_source(spark, source_dir, "aspnet_profile")
    return p.groupBy("customer_plan").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("customer_plan").alias("raw_plan"),
        conform_plan("customer_plan").alias("customer_plan"),
        "rows",
    )


def payment_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment types after filling gaps by plan, with the number of profile rows of each."""
    p = read_source(spark, source_dir, "aspnet_profile").select(
        conform_plan("customer_plan").alias("customer_plan"), "customer_payment_type"
    )
    filled = impute_by_rule(
        "customer_payment_type", [(F.col("customer_plan") == F.lit(FREE_PLAN), NOT_APPLICABLE)], UNKNOWN
    )
    return p.groupBy("customer_plan", filled.alias("customer_payment_type")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def package_size_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domain versions per package size band (NULL for an unknown subpage count)."""
    dv = read_source(spark, source_dir, "domain_versions")
    return dv.groupBy(band("full_subpage_count").alias("domain_package_size")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("full_subpage_count").alias("min_count"),
        F.max("full_subpage_count").alias("max_count"),
    )


def live_facts_at_month_ends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each domain fact repeated for every snapshot month end it covers (both bounds included)."""
    star = star_schema(spark, source_dir)
    facts = star.fact_domains
    dates = mart.snapshot_dates(facts)
    return expand_to_snapshots(
        facts.select("domain_history_sk", "domain_sk", "domain_group_history_sk", "starts_at", "ends_at"),
        dates,
        F.col("starts_at"),
        F.col("ends_at"),
    )


def facts_through_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each domain fact with every customer version linked to its ownership pair (no time test)."""
    star = star_schema(spark, source_dir)
    links = star.dim_customers_domain_groups_history_bridge.select(
        "domain_group_history_sk", "customer_history_sk"
    )
    return star.fact_domains.select("domain_history_sk", "domain_group_history_sk").join(
        links, "domain_group_history_sk", "left"
    )


def domain_group_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """First start and last end of each domain group over its domains' collapsed states."""
    history = staging.stg_domains_history(read_source(spark, source_dir, "domain_versions"))
    return staging.domain_group_spans(history)


def closed_activity_anchor(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest start or end among closed domain facts: the anchor of the snapshot window."""
    return activity_anchor(star_schema(spark, source_dir).fact_domains)


def customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members numbered 1..N by first start, creation time and id."""
    created = staging.stg_customers_created(read_source(spark, source_dir, "aspnet_membership"))
    return surrogate_key(
        created,
        [F.col(c).asc_nulls_last() for c in ("dw_valid_from", "customer_created_ts", "customer_id")],
        "customer_sk",
    )


def domain_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domains numbered by the first start of their collapsed states, then by id."""
    history = staging.stg_domains_history(read_source(spark, source_dir, "domain_versions"))
    return first_seen_key(history, ["domain_id"], "dw_valid_from", "domain_sk", first_name="first_dt")


def current_domain_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapsed domain states with a flag on each domain's latest-ending state."""
    history = staging.stg_domains_history(read_source(spark, source_dir, "domain_versions"))
    count = F.col("full_subpage_count")
    return flag_preferred(
        history,
        ["domain_id"],
        [F.col("dw_valid_to"), F.col("dw_valid_from"), -F.col("domain_group_id"),
         -F.col("is_temp_domains"), count.isNotNull(), -count],
        ["domain_group_id", "is_temp_domains", "full_subpage_count"],
        "is_current",
    )
