"""What each output of the mart and each of its columns holds, and how that is stored with the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTPUTS = {
    "dim_countries": "Countries and territories of ISO 3166-1, one row each.",
    "dim_date": "Calendar, one row per day, with the bounds of its week, month, quarter and year.",
    "stg_customers_created": "When each member created its account, one row per customer.",
    "stg_customer_profiles_history": "Profile states of each customer; states that return are one row.",
    "stg_customers_domain_groups_bridge": "Which customer owned which domain group, one row per pair.",
    "stg_domains_history": "States of each domain; states that return are one row.",
    "int_customers_history": "Customer versions with keys, current version and cancellation.",
    "int_customers": "The latest version of each customer; versions that end together are all kept.",
    "int_customers_domain_groups_history_bridge": "Links between customer versions and the domain groups owned when they started.",
    "int_customers_domain_groups_bridge": "The current link of each customer and domain group.",
    "int_domains": "Domain states with keys and package size, attributed to the ownership valid at their start.",
    "dim_customers_history": "Customer history dimension, one row per customer version.",
    "dim_customers_domain_groups_history_bridge": "Bridge between customer versions and the domain groups they owned.",
    "dim_customers_domain_groups_bridge": "Bridge between customers and their current domain groups.",
    "dim_product_specs": "Combinations of package size and temporary flag that occur among domains.",
    "fact_domains": "Domain states over time, one row per state and ownership.",
    "dim_customers": "Current customer dimension with the largest subpage count of each customer.",
    "cube_customers_snapshots_last_24m": "Live domains and subpages at each month end per customer version, package size and temporary flag.",
    "snapshot_metrics_last_24m": "Known customers and their permanent domains at each month end.",
}

COLUMNS = {
    "country_iso_code_2_digits": "ISO 3166-1 code of two letters.",
    "country_iso_code_3_digits": "ISO 3166-1 code of three letters.",
    "country_name_official": "Official English name of the country.",
    "country_name": "Short English name of the country.",
    "date_sk": "The day, which is the key of the calendar.",
    "sunday_week_start_dt": "First day of the week, a Monday.",
    "sunday_week_end_dt": "Last day of the week, a Sunday.",
    "month_start_dt": "First day of the month.",
    "month_end_dt": "Last day of the month.",
    "quarter_start_dt": "First day of the quarter.",
    "quarter_end_dt": "Last day of the quarter.",
    "year_start_dt": "First day of the year.",
    "year_end_dt": "Last day of the year.",
    "customer_id": "Id of the customer in the source systems.",
    "customer_sk": "Key of the customer.",
    "customer_history_sk": "Key of the customer version.",
    "customer_country_name": "Country of the customer, Unknown if its code is not in the country table.",
    "customer_plan": "Plan of the customer; all free plans have one name.",
    "customer_payment_type": "How the customer pays; N/A on the free plan, Unknown if missing on others.",
    "customer_created_ts": "Earliest time at which the customer's account was created.",
    "customer_created_dt": "Day on which the customer's account was created.",
    "customer_canceled_dt": "Day on which the customer's current version ended, null while it is open.",
    "is_current": "1 for the version that ends last, else 0.",
    "is_canceled": "1 if this is the customer's current version and has ended, else 0.",
    "is_deleted": "1 if this is the current row and has ended, else 0.",
    "domain_group_id": "Id of the domain group in the source systems.",
    "domain_group_sk": "Key of the domain group.",
    "domain_group_history_sk": "Key of the pair of domain group and customer.",
    "domain_group_deleted_dt": "Day on which the current link ended, null while it is open.",
    "customers_domain_groups_sk": "Key of the current link.",
    "customers_domain_groups_history_sk": "Key of the link.",
    "domain_id": "Id of the domain in the source systems.",
    "domain_sk": "Key of the domain.",
    "domain_history_sk": "Key of the domain state.",
    "domain_deleted_dt": "Day on which the domain's current state ended, null while it is open.",
    "domain_package_size": "Package size by subpages: S up to 500, M up to 5000, L above, null if not counted.",
    "is_temp_domains": "1 for a temporary domain, else 0.",
    "full_subpage_count": "Subpages found when the domain was scanned.",
    "product_specs_sk": "Key of the combination of package size and temporary flag.",
    "largest_subpage_count": "Largest subpage count that a domain of the customer's current groups ever had, 0 if none.",
    "dw_valid_from": "First day on which the row is valid.",
    "dw_valid_to": "Day on which the row's validity ends, 9999-12-31 while it is open.",
    "starts_at": "First day on which the row is valid.",
    "ends_at": "Day on which the row's validity ends, 9999-12-31 while it is open.",
    "dw_created_at": "Time of the build that created the row.",
    "dw_updated_at": "Time of the build that last wrote the row.",
    "snapshot_sk": "Key of the snapshot row.",
    "snapshot_dt": "Month end that the figures describe.",
    "unique_domains_count": "Different domains live at the month end.",
    "full_subpage_total_count": "Subpages of all live domains together.",
    "unique_customers_count": "Different known customers with a live domain.",
    "unique_domains_s_package_count": "Permanent domains of size S, null if there are none.",
    "unique_domains_m_package_count": "Permanent domains of size M, null if there are none.",
    "unique_domains_l_package_count": "Permanent domains of size L, null if there are none.",
}

# Where a column holds something else than elsewhere.
EXCEPTIONS = {
    ("int_customers", "customer_canceled_dt"): "Day on which the customer's latest version ended, null while it is open.",
    ("dim_customers", "customer_canceled_dt"): "Day on which the customer's latest version ended, null while it is open.",
    ("int_customers_domain_groups_history_bridge", "is_current"): "1 for the link of the pair that ends last, else 0.",
    ("dim_customers_domain_groups_history_bridge", "is_current"): "1 for the link of the pair that ends last, else 0.",
    ("int_domains", "is_current"): "1 for the domain's state that ends last, else 0.",
    ("fact_domains", "is_current"): "1 for the domain's state that ends last, else 0.",
    ("fact_domains", "domain_group_history_sk"): "Key of the pair of domain group and customer, -1 if nobody owned the group.",
    ("cube_customers_snapshots_last_24m", "customer_history_sk"): "Key of the customer version, -1 if unknown.",
    ("cube_customers_snapshots_last_24m", "customer_sk"): "Key of the customer, -1 if unknown.",
    ("snapshot_metrics_last_24m", "unique_domains_count"): "Permanent domains live at the month end, once per customer version.",
}


def with_descriptions(name: str, df: DataFrame) -> DataFrame:
    """``df``, the output ``name``, with the meaning of each column as its comment.

    Comments are part of the schema, so they are stored with a table and found by whoever reads it.
    """
    return df.select(*[F.col(c).alias(c, metadata={"comment": EXCEPTIONS.get((name, c), COLUMNS[c])}) for c in df.columns])
