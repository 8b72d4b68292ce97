"""Metrics over the snapshot cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.conform import UNKNOWN
from chronomart.operators.snapshots import conditional_sum, count_distinct_known, live_at, live_marks, live_only_at
from chronomart.plans.mart import UNKNOWN_KEY

def _non_temporary():
    return F.col("is_temp_domains") == 0


def snapshot_metrics(cube: DataFrame) -> DataFrame:
    """Per month end: distinct known customers, and non-temporary domains in total and by size.

    Domain figures add the cube's distinct counts, so a domain linked to several customer versions
    counts once per version. Each sum is NULL when no cube row qualifies.
    """
    size = F.col("domain_package_size")
    return cube.groupBy("snapshot_dt").agg(
        count_distinct_known("customer_sk").alias("unique_customers_count"),
        conditional_sum("unique_domains_count", _non_temporary()).alias("unique_domains_count"),
        conditional_sum("unique_domains_count", _non_temporary() & (size == "S")).alias(
            "unique_domains_s_package_count"
        ),
        conditional_sum("unique_domains_count", _non_temporary() & (size == "M")).alias(
            "unique_domains_m_package_count"
        ),
        conditional_sum("unique_domains_count", _non_temporary() & (size == "L")).alias(
            "unique_domains_l_package_count"
        ),
    )


def snapshot_metrics_approx(cube: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """As ``snapshot_metrics`` with the customer count estimated by HyperLogLog++.

    The estimate has relative standard deviation ``relative_sd``, and it needs no exchange of
    distinct values: each task keeps a fixed-size sketch.
    """
    size = F.col("domain_package_size")
    return cube.groupBy("snapshot_dt").agg(
        F.approx_count_distinct(F.nullif(F.col("customer_sk"), F.lit(-1)), relative_sd).alias(
            "unique_customers_count"
        ),
        conditional_sum("unique_domains_count", _non_temporary()).alias("unique_domains_count"),
        conditional_sum("unique_domains_count", _non_temporary() & (size == "S")).alias(
            "unique_domains_s_package_count"
        ),
        conditional_sum("unique_domains_count", _non_temporary() & (size == "M")).alias(
            "unique_domains_m_package_count"
        ),
        conditional_sum("unique_domains_count", _non_temporary() & (size == "L")).alias(
            "unique_domains_l_package_count"
        ),
    )


def cube_metrics_by(cube: DataFrame, dims: list[str]) -> DataFrame:
    """Known customers and non-temporary domains and subpages per month end and ``dims``."""
    return cube.groupBy("snapshot_dt", *dims).agg(
        count_distinct_known("customer_sk").alias("customers_count"),
        conditional_sum("unique_domains_count", _non_temporary()).alias("domains_count"),
        conditional_sum("full_subpage_total_count", _non_temporary()).alias("subpages_total"),
    )


def metrics_rollup(
    live: DataFrame, customers_history: DataFrame, product_specs: DataFrame, places: DataFrame | None = None, months: int = 24
) -> DataFrame:
    """Exact customers and domains per month end: in total, per country, per plan and per both.

    ``live`` has linked facts with the ``months + 1`` month ends ``places`` marked in them (see ``mart.linked_facts``
    and ``mart.with_places``); without ``places``, it has one row per fact and month end ``snapshot_dt``.
    The cube counts a domain once for each customer version and size, so its counts can't be added up. Here
    each customer and each domain has one row for every country and plan that it appears under, with all its
    month ends marked, and adds one to every row that it belongs to. Columns that a row is not split by are null.
    """
    if places is None:
        # One row per month end.
        ends = live.select("snapshot_dt").distinct()
        places = ends.select("snapshot_dt", (F.row_number().over(Window.orderBy("snapshot_dt")) - 1).alias("__place"))
        months = max(ends.count() - 1, 0)
        live = live.join(F.broadcast(places), "snapshot_dt").withColumns(live_only_at(F.col("__place"), months))
    marks = live_marks(months)
    texts = [F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("customer_country_name", "customer_plan")]
    customers = customers_history.select("customer_history_sk", "customer_sk", "customer_country_name", "customer_plan")
    specs = F.broadcast(product_specs.select("product_specs_sk", "is_temp_domains"))
    known = F.when(F.col("customer_sk") != UNKNOWN_KEY, F.col("customer_sk"))
    counted = F.when(_non_temporary(), F.col("domain_sk"))
    # A row without a key only tells that its country and plan are present.
    kinds = [F.struct(F.lit(kind).alias("kind"), key.cast("long").alias("key")) for kind, key in (("customer", known), ("domain", counted))]
    united = [F.bit_or(c).alias(c) for c in marks]
    members = (
        live.join(specs, "product_specs_sk", "left").join(customers, "customer_history_sk", "left")
        .select(*texts, *marks, F.explode(F.array(*kinds)).alias("member"))
        .groupBy("member.kind", "member.key", "customer_country_name", "customer_plan").agg(*united)
    )
    country, plan, every = F.col("customer_country_name"), F.col("customer_plan"), F.lit(None).cast("string")
    split = [
        F.struct(c.alias("customer_country_name"), p.alias("customer_plan"))
        for c, p in ((every, every), (country, every), (every, plan), (country, plan))
    ]
    # All rows of a customer or domain are in one place, so its rows for several places are united there.
    rows = (
        members.repartition("kind", "key").select("kind", "key", *marks, F.explode(F.array(*split)).alias("place"))
        .groupBy("kind", "key", "place.customer_country_name", "place.customer_plan").agg(*united)
    )

    def count(kind: str) -> Column:
        has_key = (F.col("kind") == kind) & F.col("key").isNotNull()
        return F.array(*[F.count(F.when(has_key & live_at(n), 1)) for n in range(months + 1)])

    totals = rows.groupBy("customer_country_name", "customer_plan").agg(
        count("customer").alias("customers"), count("domain").alias("domains"), *united
    )
    present = F.array(*[live_at(n) for n in range(months + 1)])
    return totals.withColumn("present", present).join(F.broadcast(places), F.get("present", F.col("__place"))).select(
        "snapshot_dt", "customer_country_name", "customer_plan",
        F.get("customers", F.col("__place")).alias("customers_count"), F.get("domains", F.col("__place")).alias("domains_count"),
    )


def attribution_coverage(cube: DataFrame) -> DataFrame:
    """Per month end, live domain counts attributed to a known customer versus not."""
    known = F.col("customer_sk") != -1
    agg = cube.groupBy("snapshot_dt").agg(
        F.coalesce(F.sum(F.when(known, F.col("unique_domains_count"))), F.lit(0)).cast("long").alias(
            "attributed_domains"
        ),
        F.coalesce(F.sum(F.when(~known, F.col("unique_domains_count"))), F.lit(0)).cast("long").alias(
            "unattributed_domains"
        ),
    )
    total = F.col("attributed_domains") + F.col("unattributed_domains")
    return agg.withColumn(
        "unattributed_share",
        F.when(total > 0, F.col("unattributed_domains").cast("double") / total),
    )
