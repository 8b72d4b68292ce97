"""Analyses over the star schema: snapshot dates, as-of lookups, cube slices and mart checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronomart.functions.conform import FREE_PLAN, OPEN_END, band
from chronomart.functions.dates import trailing_month_bounds
from chronomart.operators.sequence import with_neighbours
from chronomart.operators.snapshots import activity_anchor
from chronomart.operators.temporal import join_starts_within, valid_at
from chronomart.plans import mart, semantic, staging
from chronomart.plans.models import star_schema
from chronomart.plans.star import StarSchema
from chronomart.session import stores_result
from chronomart.sources.reader import Sources, read_source, read_sources
from chronomart.sources.static import dim_countries

# Default reference date of the as-of lookups when none is given.
DEFAULT_AS_OF = dt.date(2024, 1, 1)
# Default number of trailing months of the windowed metrics when none is given.
DEFAULT_WINDOW_MONTHS = 12


def snapshot_month_ends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month ends the snapshot cube reports on, with the anchor date they derive from."""
    star = star_schema(spark, source_dir)
    return mart.snapshot_dates(star.fact_domains)


def month_ends_between(anchor: DataFrame, months: int, anchor_col: str = "anchor_dt") -> DataFrame:
    """``months + 1`` month ends before the anchor's month, generated without a calendar."""
    lo, hi = trailing_month_bounds(F.col(anchor_col), months)
    return (
        anchor.where(F.col(anchor_col).isNotNull())
        .select(
            F.explode(
                F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"),
                           F.expr("INTERVAL 1 MONTH"))
            ).alias("__month")
        )
        .select(F.last_day("__month").alias("snapshot_dt"))
    )


def live_domains_by_size_unattributed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-temporary domains live at each of the 25 month ends by size, from domain history alone.

    No ownership is involved, so the figures can be produced (and checked) before the customer
    side of the build. A domain with two live states of different sizes counts in both.
    """
    history = staging.stg_domains_history(read_source(spark, source_dir, "domain_versions"))
    anchor = activity_anchor(history, "dw_valid_from", "dw_valid_to")
    dates = month_ends_between(anchor, 24)
    sized = history.where(F.col("is_temp_domains") == 0).select(
        "domain_id", band("full_subpage_count").alias("domain_package_size"), "dw_valid_from",
        "dw_valid_to",
    ).where(F.col("domain_package_size").isNotNull())
    live = sized.join(
        F.broadcast(dates),
        (F.col("snapshot_dt") >= F.col("dw_valid_from")) & (F.col("snapshot_dt") <= F.col("dw_valid_to")),
    )
    return live.groupBy("snapshot_dt", "domain_package_size").agg(
        F.countDistinct("domain_id").alias("live_domains_count")
    )


def sources_as_of(sources: Sources, as_of: dt.date) -> Sources:
    """The sources as they stood on ``as_of``: later versions unknown, later ends still open."""

    def known(rows: DataFrame) -> DataFrame:
        end = F.when(F.col("dw_valid_to") > F.lit(as_of), F.lit(OPEN_END).cast("date")).otherwise(F.col("dw_valid_to"))
        return rows.where(F.col("dw_valid_from") <= F.lit(as_of)).withColumn("dw_valid_to", end)

    return Sources(known(sources.membership), known(sources.profile), known(sources.domain_group),
                   known(sources.domain_versions))


def metrics_restatement(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly metrics as computed on ``as_of`` beside today's, for the months that both report.

    Backdated versions and late closings change figures that were reported before; this shows by
    how much.
    """
    sources = read_sources(spark, source_dir)

    @stores_result
    def metrics(of: Sources, when: str) -> DataFrame:
        return StarSchema(spark, of).snapshot_metrics_last_24m.select(
            "snapshot_dt", F.col("unique_customers_count").alias(f"customers_{when}"),
            F.col("unique_domains_count").alias(f"domains_{when}"),
        )

    both = metrics(sources_as_of(sources, as_of), "then").join(metrics(sources, "now"), "snapshot_dt")
    return both.select("snapshot_dt", "customers_then", "customers_now", "domains_then", "domains_now",
                       (F.col("domains_now") - F.col("domains_then")).alias("domains_change"))


def customer_profile_as_of(spark: SparkSession, source_dir: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's profile version(s) valid on ``as_of`` (start inclusive, end exclusive)."""
    history = star_schema(spark, source_dir).dim_customers_history
    return valid_at(history, F.lit(as_of), "starts_at", "ends_at").select(
        "customer_id",
        "customer_sk",
        "customer_country_name",
        "customer_plan",
        "customer_payment_type",
        "starts_at",
        "ends_at",
        F.lit(as_of).alias("as_of_dt"),
    )


def domain_state_as_of(spark: SparkSession, source_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each domain's collapsed state(s) valid on ``as_of``, with the package size."""
    history = staging.stg_domains_history(read_source(spark, source_dir, "domain_versions"))
    return valid_at(history, F.lit(as_of), "dw_valid_from", "dw_valid_to").select(
        "domain_id",
        "domain_group_id",
        "is_temp_domains",
        "full_subpage_count",
        band("full_subpage_count").alias("domain_package_size"),
        "dw_valid_from",
        "dw_valid_to",
        F.lit(as_of).alias("as_of_dt"),
    )


@stores_result
def cube_metrics_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known customers and non-temporary domains per month end and customer country."""
    cube = star_schema(spark, source_dir).cube_customers_snapshots_last_24m
    return semantic.cube_metrics_by(cube, ["customer_country_name"])


@stores_result
def cube_metrics_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known customers and non-temporary domains per month end, plan and payment type."""
    cube = star_schema(spark, source_dir).cube_customers_snapshots_last_24m
    return semantic.cube_metrics_by(cube, ["customer_plan", "customer_payment_type"])


def snapshot_metrics_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact customers and domains per month end in total, per country, per plan and per both."""
    star = star_schema(spark, source_dir)
    dates = mart.snapshot_dates(star.fact_domains)
    live = mart.linked_facts(star.fact_domains, star.dim_customers_domain_groups_history_bridge, dates)
    return semantic.metrics_rollup(live, star.dim_customers_history, star.dim_product_specs, mart.with_places(dates))


@stores_result
def attribution_coverage_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month end, live domain counts attributed to a known customer and not."""
    cube = star_schema(spark, source_dir).cube_customers_snapshots_last_24m
    return semantic.attribution_coverage(cube)


@stores_result
def snapshot_metrics_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly metrics with the distinct customer count estimated by a sketch."""
    cube = star_schema(spark, source_dir).cube_customers_snapshots_last_24m
    return semantic.snapshot_metrics_approx(cube)


@stores_result
def snapshot_metrics_window(spark: SparkSession, source_dir: str,
                            months: int = DEFAULT_WINDOW_MONTHS) -> DataFrame:
    """Monthly metrics over ``months`` trailing months (``months + 1`` month ends)."""
    cube = star_schema(spark, source_dir, months=months).cube_customers_snapshots_last_24m
    return semantic.snapshot_metrics(cube)


def customer_cancellations_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers canceled per calendar month of their cancellation date."""
    history = star_schema(spark, source_dir).dim_customers_history
    return (
        history.where(F.col("is_canceled") == 1)
        .groupBy(F.trunc("customer_canceled_dt", "month").alias("month_start_dt"))
        .agg(F.countDistinct("customer_id").alias("canceled_customers"))
    )


def temp_domain_plan_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temporary domain states whose owner, at the state's start, is not on the free plan."""
    src = read_sources(spark, source_dir)
    temp = staging.stg_domains_history(src.domain_versions).where(F.col("is_temp_domains") == 1)
    d = temp.select("domain_id", "domain_group_id", F.col("dw_valid_from").alias("d_from"))
    o = staging.stg_customers_domain_groups_bridge(src.domain_group).select(
        F.col("domain_group_id").alias("o_group_id"),
        F.col("customer_id").alias("o_customer_id"),
        F.col("dw_valid_from").alias("o_from"),
        F.col("dw_valid_to").alias("o_to"),
    )
    p = staging.stg_customer_profiles_history(src.profile, dim_countries(spark)).select(
        F.col("customer_id").alias("p_customer_id"),
        "customer_plan",
        F.col("dw_valid_from").alias("p_from"),
        F.col("dw_valid_to").alias("p_to"),
    )
    owned = join_starts_within(
        o, d, [("o_group_id", "domain_group_id")], F.col("o_from"), F.col("o_to"), F.col("d_from")
    )
    planned = join_starts_within(
        p, owned, [("p_customer_id", "o_customer_id")], F.col("p_from"), F.col("p_to"),
        F.col("d_from"),
    )
    return planned.where(F.col("customer_plan") != F.lit(FREE_PLAN)).select(
        "domain_id",
        "domain_group_id",
        F.col("d_from").alias("dw_valid_from"),
        F.col("o_customer_id").alias("customer_id"),
        "customer_plan",
    )


INTEGRITY_SCHEMA = T.StructType(
    [T.StructField("check_name", T.StringType(), False), T.StructField("violations", T.LongType(), False)]
)


def mart_checks(
    customers_history: DataFrame,
    bridge: DataFrame,
    facts: DataFrame,
    cube: DataFrame,
    metrics: DataFrame,
) -> DataFrame:
    """Count violations of the laws the mart tables keep; 0 everywhere on a sound build."""

    def gapless(df: DataFrame, key: str, name: str) -> DataFrame:
        # The row count is one number; the distinct keys inside 1..N are counted by Spark.
        n = df.count()
        in_range = df.where((F.col(key) >= 1) & (F.col(key) <= F.lit(n))).agg(
            F.countDistinct(key).alias("d")
        )
        return in_range.select(
            F.lit(name).alias("check_name"), (F.lit(n) - F.col("d")).cast("long").alias("violations")
        )

    one_current = (
        customers_history.groupBy("customer_id")
        .agg(F.sum(F.when(F.col("is_current") == 1, 1).otherwise(0)).alias("c"))
        .agg(F.count(F.when(F.col("c") != 1, 1)).cast("long").alias("violations"))
        .select(F.lit("one_current_per_customer").alias("check_name"), "violations")
    )
    pair_unique = (
        bridge.groupBy("customer_sk", "domain_group_sk")
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit("bridge_pair_unique").alias("check_name"), "violations")
    )
    spec_key = facts.agg(
        F.count(F.when(F.col("product_specs_sk").isNull() & F.col("full_subpage_count").isNotNull(), 1))
        .cast("long")
        .alias("violations")
    ).select(F.lit("fact_spec_key").alias("check_name"), "violations")
    unsized_dates = cube.where(F.col("domain_package_size").isNull()).select("snapshot_dt").distinct()
    total = F.coalesce(F.col("unique_domains_count"), F.lit(0))
    parts = (
        F.coalesce(F.col("unique_domains_s_package_count"), F.lit(0))
        + F.coalesce(F.col("unique_domains_m_package_count"), F.lit(0))
        + F.coalesce(F.col("unique_domains_l_package_count"), F.lit(0))
    )
    sizes_add_up = (
        metrics.join(unsized_dates, "snapshot_dt", "left_anti")
        .agg(F.count(F.when(total != parts, 1)).cast("long").alias("violations"))
        .select(F.lit("metric_sizes_add_up").alias("check_name"), "violations")
    )
    return (
        gapless(customers_history, "customer_history_sk", "customer_history_sk_gapless")
        .unionByName(one_current)
        .unionByName(pair_unique)
        .unionByName(spec_key)
        .unionByName(gapless(facts, "domain_history_sk", "domain_history_sk_gapless"))
        .unionByName(sizes_add_up)
    )


def mart_integrity_checks(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the full build of ``source_dir`` and check the tables and views it published."""
    from chronomart.plans.build import default_root, run_full_build

    root = root or default_root(spark, source_dir)
    build = run_full_build(spark, read_sources(spark, source_dir), root)
    star = build.star
    return mart_checks(
        star.dim_customers_history,
        star.dim_customers_domain_groups_bridge,
        star.fact_domains,
        star.cube_customers_snapshots_last_24m,
        star.snapshot_metrics_last_24m,
    )



def customer_plan_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan changes between consecutive versions of a customer, per month of the change.

    Versions of a customer are ordered by start, then version key; a change is a version whose
    plan differs from the previous version's. One row per (month of the new version's start,
    previous plan, new plan) with the number of changes and of distinct customers.
    """
    history = star_schema(spark, source_dir).dim_customers_history
    stepped = with_neighbours(
        history.select("customer_id", "customer_history_sk", "customer_plan", "starts_at"),
        ["customer_id"],
        [F.col("starts_at").asc_nulls_last(), F.col("customer_history_sk").asc_nulls_last()],
        ["customer_plan"],
    )
    changes = stepped.where(
        F.col("has_previous") & ~F.col("customer_plan").eqNullSafe(F.col("previous_customer_plan"))
    )
    return changes.groupBy(
        F.trunc("starts_at", "month").alias("month_start_dt"),
        F.col("previous_customer_plan").alias("from_plan"),
        F.col("customer_plan").alias("to_plan"),
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("customer_id").alias("customers"),
    )


def domains_deleted_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domains whose current state closed, per month of the closing date, split by temporary flag."""
    history = staging.stg_domains_history(read_source(spark, source_dir, "domain_versions"))
    last = history.groupBy("domain_id").agg(
        F.max("dw_valid_to").alias("last_dt"),
        F.max(F.when(F.col("is_temp_domains") == 1, 1).otherwise(0)).alias("ever_temporary"),
    )
    return (
        last.where(F.col("last_dt") != F.lit(OPEN_END))
        .groupBy(F.trunc("last_dt", "month").alias("month_start_dt"), "ever_temporary")
        .agg(F.count(F.lit(1)).alias("deleted_domains"))
    )


def customer_version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each customer version after the first, which attributes differ from the previous one.

    Versions of a customer are ordered by start, then version key. Flags are 1 when the plan,
    payment type or country name differs (NULL-safely) from the previous version.
    """
    history = star_schema(spark, source_dir).dim_customers_history
    attrs = ["customer_plan", "customer_payment_type", "customer_country_name"]
    stepped = with_neighbours(
        history.select("customer_id", "customer_history_sk", "starts_at", *attrs),
        ["customer_id"],
        [F.col("starts_at").asc_nulls_last(), F.col("customer_history_sk").asc_nulls_last()],
        attrs,
    )

    def changed(c: str):
        return F.when(F.col(c).eqNullSafe(F.col(f"previous_{c}")), 0).otherwise(1)

    return stepped.where(F.col("has_previous")).select(
        "customer_id",
        "customer_history_sk",
        "starts_at",
        changed("customer_plan").alias("plan_changed"),
        changed("customer_payment_type").alias("payment_changed"),
        changed("customer_country_name").alias("country_changed"),
    )
