"""How customers and domains develop: retention, conversion to paid plans, movement between sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.functions.conform import FREE_PLAN, OPEN_END, UNKNOWN, band
from chronomart.plans.models import star_schema
from chronomart.sources.reader import read_source

NO_SIZE = "unsized"
NOT_LIVE = "none"


def month_number(date: Column) -> Column:
    """Months since year 0, so that months can be counted and compared."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def latest_known(start: str, end: str) -> Column:
    """Aggregate: the latest date in either column other than the open end."""
    dates = [F.max(F.nullif(F.col(c), F.lit(OPEN_END))) for c in (start, end)]
    return F.greatest(*dates)


def conversion(versions: DataFrame) -> DataFrame:
    """How many customers start on the free plan and how many of them move to a paid one later.

    ``versions`` is the customer history. A customer is a free starter if a free version and no paid
    one starts on its first day, and converts when its first paid version starts; a later return to
    the free plan changes nothing. An unknown plan is neither. One row per month of first days.
    """
    plan = F.col("customer_plan")
    paid = ~plan.isin(FREE_PLAN, UNKNOWN)
    customers = versions.groupBy("customer_id").agg(
        F.min("starts_at").alias("first_dt"),
        F.min(F.when(plan == FREE_PLAN, F.col("starts_at"))).alias("free_dt"),
        F.min(F.when(paid, F.col("starts_at"))).alias("paid_dt"),
    )
    starters = customers.where((F.col("free_dt") == F.col("first_dt")) & F.coalesce(F.col("paid_dt") > F.col("first_dt"), F.lit(True)))
    # The exact median counts each number of days once, so its state is bounded by the calendar.
    return starters.groupBy(F.trunc("first_dt", "month").alias("start_month_dt")).agg(
        F.count("*").alias("free_starters"),
        F.count("paid_dt").alias("converted"),
        (F.count("paid_dt") / F.count("*")).alias("conversion_share"),
        F.percentile(F.datediff("paid_dt", "first_dt"), F.lit(0.5)).alias("median_days"),
    )


def retention(versions: DataFrame) -> DataFrame:
    """Of the customers created in each month, how many are left after each following month.

    ``versions`` is the customer history. A customer leaves on the cancellation date of its current
    version and is retained in every month whose last day lies before. Months are reported until the one
    before the latest date in the history. Customers without a creation date are left out.

    Each customer is counted once, in the month in which it leaves. What is left after a month are the
    customers that leave later or never: sums of these counts from the end.
    """
    customers = versions.groupBy("customer_id").agg(
        month_number(F.min("customer_created_dt")).alias("cohort"),
        month_number(F.max(F.when(F.col("is_current") == 1, F.col("customer_canceled_dt")))).alias("left"),
    )
    stayed = F.when(F.col("left").isNotNull(), F.greatest(F.col("left") - F.col("cohort"), F.lit(0)))
    exits = customers.where("cohort is not null").groupBy("cohort", stayed.alias("months_since")).agg(F.count("*").alias("customers"))
    end = versions.agg(month_number(latest_known("starts_at", "ends_at")).alias("end"))
    # From here on, there is a row for each month of each cohort at most.
    cohorts = exits.groupBy("cohort").agg(F.sum("customers").alias("cohort_customers")).join(F.broadcast(end), F.col("cohort") < F.col("end"))
    months = cohorts.select("cohort", "cohort_customers", F.explode(F.sequence(F.lit(0), F.col("end") - F.col("cohort") - 1)).alias("months_since"))
    by_month = Window.partitionBy("cohort").orderBy("months_since")
    later = exits.where("months_since is null").select("cohort", F.col("customers").alias("loyal"))
    left = exits.where("months_since is not null")
    counted = months.join(left, ["cohort", "months_since"], "full").join(later, "cohort", "left").withColumn(
        "leaving_later",
        F.coalesce(F.sum("customers").over(by_month.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)),
    )
    retained = F.col("leaving_later") + F.coalesce("loyal", F.lit(0))
    return counted.where("cohort_customers is not null").select(
        month_start(F.col("cohort")).alias("cohort_month_dt"), "months_since", "cohort_customers",
        retained.alias("retained_customers"), (retained / F.col("cohort_customers")).alias("retained_share"),
    )


def size_movements(versions: DataFrame) -> DataFrame:
    """How many domains move between package sizes from each month end to the next.

    ``versions`` is the raw domain history; temporary domains are left out. At a month end, a domain
    has the version valid then, of several the one that starts last (then ends last, then has the larger
    count). Domains that stay in their size are reported as well, those without a version before and
    after are not.

    Only months in which a domain's state changes are looked at. A stretch without change adds one to
    its size where it begins and takes one off where it ends; running sums give the months between.
    """
    count = F.col("full_subpage_count")
    permanent = versions.where("is_temp_domains = 0")
    spans = (
        permanent.select(
            "domain_id", month_number(F.col("dw_valid_from")).alias("first"), (month_number(F.col("dw_valid_to")) - 1).alias("last"),
            F.struct("dw_valid_from", "dw_valid_to", count.isNotNull().alias("counted"), count.alias("pages")).alias("state"),
        )
        # A version that starts and ends between two month ends shows at neither.
        .where(F.col("first") <= F.col("last"))
        # No domain has more spans than there are pairs of months, however many versions it has.
        .groupBy("domain_id", "first", "last").agg(F.max("state").alias("state"))
        .repartition("domain_id")
    )
    changes = spans.select("domain_id", F.explode(F.array("first", F.col("last") + 1)).alias("month")).distinct()
    states = changes.join(spans, "domain_id").groupBy("domain_id", "month").agg(
        F.max(F.when(F.col("month").between(F.col("first"), F.col("last")), F.col("state"))).alias("state")
    )
    sized = states.select(
        "domain_id", "month", F.coalesce("state.pages", F.lit(0)).alias("pages"),
        F.when(F.col("state").isNull(), NOT_LIVE).otherwise(F.coalesce(band("state.pages"), F.lit(NO_SIZE))).alias("size"),
    )
    order = Window.partitionBy("domain_id").orderBy("month")
    steps = sized.select(
        "month", "size", F.lag("size", 1, NOT_LIVE).over(order).alias("before"), F.lead("month").over(order).alias("next"),
        (F.col("pages") - F.lag("pages", 1, 0).over(order)).alias("change"),
    )
    moves = steps.groupBy("month", F.col("before").alias("from_size"), F.col("size").alias("to_size")).agg(
        F.count("*").alias("domains"), F.sum("change").alias("subpages_change")
    )
    turns = F.array(F.struct((F.col("month") + 1).alias("month"), F.lit(1).alias("by")), F.struct(F.col("next").alias("month"), F.lit(-1).alias("by")))
    stays = steps.where(F.col("size") != NOT_LIVE).select("size", F.explode(turns).alias("turn")).groupBy("size", "turn.month").agg(F.sum("turn.by").alias("by"))

    months = permanent.agg(
        month_number(F.min("dw_valid_from")).alias("first"), (month_number(latest_known("dw_valid_from", "dw_valid_to")) - 1).alias("last")
    ).where(F.col("first") <= F.col("last")).select(F.explode(F.sequence("first", "last")).alias("month"))
    # One row for each month and size.
    grid = months.select("month", F.explode(F.array(*map(F.lit, ("S", "M", "L", NO_SIZE)))).alias("size"))
    running = F.sum(F.coalesce("by", F.lit(0))).over(Window.partitionBy("size").orderBy("month"))
    staying = grid.join(stays, ["month", "size"], "left").select(
        "month", F.col("size").alias("from_size"), F.col("size").alias("to_size"), running.alias("domains"), F.lit(0).alias("subpages_change")
    )
    total = moves.join(F.broadcast(months), "month").union(staying).groupBy("month", "from_size", "to_size").agg(
        F.sum("domains").alias("domains"), F.sum("subpages_change").alias("subpages_change")
    )
    return total.where((F.col("domains") > 0) & ((F.col("from_size") != NOT_LIVE) | (F.col("to_size") != NOT_LIVE))).select(
        F.last_day(month_start(F.col("month"))).alias("snapshot_dt"), "from_size", "to_size", "domains", "subpages_change"
    )


def free_to_paid_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that start on the free plan, and how many move to a paid one, per starting month."""
    return conversion(star_schema(spark, source_dir).dim_customers_history)


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers left after each month, per month of creation."""
    return retention(star_schema(spark, source_dir).dim_customers_history)


def domain_size_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domains that move between package sizes from each month end to the next."""
    return size_movements(read_source(spark, source_dir, "domain_versions"))
