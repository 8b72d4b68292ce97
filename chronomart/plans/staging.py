"""Staging models: light conforming and history collapse of each source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.conform import FREE_PLAN, NOT_APPLICABLE, UNKNOWN, conform_plan, impute_by_rule
from chronomart.operators.temporal import collapse_history, entity_lifespan


def stg_customers_created(membership: DataFrame) -> DataFrame:
    """One row per membership user: earliest creation time, earliest start, latest end.

    Users carry several creation times when their account row was versioned; only the first
    one matters for the customer dimension.
    """
    return membership.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.min("user_create_time").alias("customer_created_ts"),
        F.min("dw_valid_from").alias("dw_valid_from"),
        F.max("dw_valid_to").alias("dw_valid_to"),
    )


def stg_customer_profiles_history(profile: DataFrame, countries: DataFrame) -> DataFrame:
    """Customer profile states over time (see ``profile_states``), with countries named and payment types filled."""
    return with_profile_texts(profile_states(profile), countries).select(*PROFILE_COLUMNS)


PROFILE_COLUMNS = [
    "customer_id",
    "customer_country_name",
    "customer_plan",
    "customer_payment_type",
    "dw_valid_from",
    "dw_valid_to",
]


def profile_states(profile: DataFrame) -> DataFrame:
    """Customer profile states over time, with the raw code and payment type.

    The plan is conformed first (all free-plan spellings become one name), then each distinct
    (customer, raw country code, plan, raw payment type) state is collapsed to its earliest start
    and latest end. These four identify a state, which gives version numbering a total order.
    """
    conformed = profile.select(
        F.col("user_id").alias("customer_id"),
        "address_country_code",
        conform_plan("customer_plan").alias("customer_plan"),
        "customer_payment_type",
        "dw_valid_from",
        "dw_valid_to",
    )
    return collapse_history(
        conformed,
        ["customer_id"],
        ["address_country_code", "customer_plan", "customer_payment_type"],
    )


def with_profile_texts(states: DataFrame, countries: DataFrame) -> DataFrame:
    """Replace the raw code and payment type of ``profile_states`` by a country name and a filled payment type.

    The country is named by exact code match, else ``Unknown``; a missing payment type is ``N/A`` on the
    free plan, else ``Unknown``. Naming after the collapse keeps codes that share a name (or are unmapped)
    as separate states. Rows stay where they are, so this is best done after they have been numbered.
    """
    # The country list is a fixed ISO table of a few hundred rows: safe to broadcast.
    names = F.broadcast(
        countries.select(
            F.col("country_iso_code_2_digits").alias("__code"),
            F.col("country_name").alias("__name"),
        )
    )
    named = states.join(names, states["address_country_code"] == names["__code"], "left")
    payment = impute_by_rule(
        "customer_payment_type",
        [(F.col("customer_plan") == F.lit(FREE_PLAN), NOT_APPLICABLE)],
        UNKNOWN,
    )
    return named.withColumns({
        "customer_country_name": F.coalesce(F.col("__name"), F.lit(UNKNOWN)),
        "customer_payment_type": payment,
    }).drop("address_country_code", "__code", "__name")


def stg_customers_domain_groups_bridge(domain_group: DataFrame) -> DataFrame:
    """One row per (group, owning customer) with the earliest start and latest end."""
    return collapse_history(domain_group, ["domain_group_id", "customer_id"], []).select(
        "domain_group_id", "customer_id", "dw_valid_from", "dw_valid_to"
    )


def stg_domains_history(domain_versions: DataFrame) -> DataFrame:
    """One row per distinct domain state with its earliest start and latest end."""
    return collapse_history(
        domain_versions,
        ["domain_id"],
        ["domain_group_id", "is_temp_domains", "full_subpage_count"],
    )


def domain_group_spans(domains_history: DataFrame) -> DataFrame:
    """First start and last end of each domain group over its domains' states."""
    return entity_lifespan(domains_history, ["domain_group_id"], first_name="first_dt", last_name="last_dt")
