"""Each star-schema model as a job over a source folder: ``(spark, source_dir) -> DataFrame``.

The jobs read the four sources from ``source_dir`` (one Parquet file per source) and build only
the models the requested one depends on. Jobs of mart tables replace the stored table and return its
rows, which carry the build time in their audit columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chronomart.plans.build import write_mart_table
from chronomart.plans.star import StarSchema
from chronomart.session import stores_result
from chronomart.sources.reader import read_sources


def star_schema(spark: SparkSession, source_dir: str, build_ts: dt.datetime | None = None,
                months: int = 24) -> StarSchema:
    return StarSchema(spark, read_sources(spark, source_dir), build_ts=build_ts, months=months)


def stg_customers_created(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).stg_customers_created


def stg_customer_profiles_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).stg_customer_profiles_history


def stg_customers_domain_groups_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).stg_customers_domain_groups_bridge


def stg_domains_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).stg_domains_history


def int_customers_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).int_customers_history


def int_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).int_customers


def int_customers_domain_groups_history_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).int_customers_domain_groups_history_bridge


def int_customers_domain_groups_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).int_customers_domain_groups_bridge


def int_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).int_domains


def dim_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).dim_countries


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).dim_date


def dim_customers_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_mart_table(spark, source_dir, "dim_customers_history")


def dim_customers_domain_groups_history_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_mart_table(spark, source_dir, "dim_customers_domain_groups_history_bridge")


def dim_customers_domain_groups_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_mart_table(spark, source_dir, "dim_customers_domain_groups_bridge")


def dim_product_specs(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_mart_table(spark, source_dir, "dim_product_specs")


def fact_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_mart_table(spark, source_dir, "fact_domains")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_mart_table(spark, source_dir, "dim_customers")


def cube_customers_snapshots_last_24m(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_mart_table(spark, source_dir, "cube_customers_snapshots_last_24m")


@stores_result
def snapshot_metrics_last_24m(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_schema(spark, source_dir).snapshot_metrics_last_24m
