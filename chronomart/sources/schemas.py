"""Declared schemas of the four raw sources.

Each source is a versioned export: one row per version of a business entity, valid from
``dw_valid_from`` (inclusive) to ``dw_valid_to`` (exclusive); ``9999-12-31`` marks an open version.
No business key is unique, and every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

VALIDITY = [
    T.StructField("dw_valid_from", T.DateType(), True),
    T.StructField("dw_valid_to", T.DateType(), True),
]

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "aspnet_membership": T.StructType(
        [
            T.StructField("user_id", T.LongType(), True),
            T.StructField("user_create_time", T.TimestampNTZType(), True),
            *VALIDITY,
        ]
    ),
    "aspnet_profile": T.StructType(
        [
            T.StructField("user_id", T.LongType(), True),
            T.StructField("address_country_code", T.StringType(), True),
            T.StructField("customer_plan", T.StringType(), True),
            T.StructField("customer_payment_type", T.StringType(), True),
            *VALIDITY,
        ]
    ),
    "domain_group": T.StructType(
        [
            T.StructField("domain_group_id", T.LongType(), True),
            T.StructField("customer_id", T.LongType(), True),
            *VALIDITY,
        ]
    ),
    "domain_versions": T.StructType(
        [
            T.StructField("domain_id", T.LongType(), True),
            T.StructField("domain_group_id", T.LongType(), True),
            T.StructField("is_temp_domains", T.IntegerType(), True),
            T.StructField("full_subpage_count", T.LongType(), True),
            *VALIDITY,
        ]
    ),
}

# The business key each source claims (it is not unique: a key has one row per version).
BUSINESS_KEYS: dict[str, str] = {
    "aspnet_membership": "user_id",
    "aspnet_profile": "user_id",
    "domain_group": "domain_group_id",
    "domain_versions": "domain_id",
}
