"""Every star-schema model against its reference SQL on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from chronomart.plans import analysis, models
from chronomart.plans import models_sql as q
from chronomart.plans.star import StarSchema
from chronomart.sources.reader import Sources, read_sources
from chronomart.sources.static import country_rows
from tests.conftest import assert_same_rows

AUDIT = ("dw_created_at", "dw_updated_at")

CASES = [
    ("stg_customers_created", q.STG_CUSTOMERS_CREATED_SQL, ()),
    ("stg_customer_profiles_history", q.STG_CUSTOMER_PROFILES_HISTORY_SQL, ()),
    ("stg_customers_domain_groups_bridge", q.STG_CUSTOMERS_DOMAIN_GROUPS_BRIDGE_SQL, ()),
    ("stg_domains_history", q.STG_DOMAINS_HISTORY_SQL, ()),
    ("int_customers_history", q.INT_CUSTOMERS_HISTORY_SQL, ()),
    ("int_customers", q.INT_CUSTOMERS_SQL, ()),
    ("int_customers_domain_groups_history_bridge", q.INT_CUSTOMERS_DOMAIN_GROUPS_HISTORY_BRIDGE_SQL, ()),
    ("int_customers_domain_groups_bridge", q.INT_CUSTOMERS_DOMAIN_GROUPS_BRIDGE_SQL, ()),
    ("int_domains", q.INT_DOMAINS_SQL, ()),
    ("dim_product_specs", q.PRODUCT_SPECS_SQL, AUDIT),
    ("fact_domains", q.FACT_DOMAINS_SQL, AUDIT),
    ("dim_customers", q.CUSTOMER_LARGEST_SUBPAGES_SQL, AUDIT),
    ("cube_customers_snapshots_last_24m", q.SNAPSHOT_CUBE_SQL, ()),
    ("snapshot_metrics_last_24m", q.SNAPSHOT_METRICS_SQL, ()),
]


@pytest.fixture(scope="module")
def star_small(spark, small_dir):
    return StarSchema(spark, read_sources(spark, small_dir))


@pytest.fixture(scope="module")
def star_odd(spark, odd_dir):
    return StarSchema(spark, read_sources(spark, odd_dir))


@pytest.mark.parametrize("name,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(star_small, duck_small, name, sql, drop):
    assert_same_rows(star_small.get(name), duck_small, sql, drop)


@pytest.mark.parametrize("name,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql_on_odd_rows(star_odd, duck_odd, name, sql, drop):
    assert_same_rows(star_odd.get(name), duck_odd, sql, drop)


def test_query_functions_return_model_columns(spark, tiny_dir):
    df = models.snapshot_metrics_last_24m(spark, tiny_dir)
    assert df.columns == [
        "snapshot_dt",
        "unique_customers_count",
        "unique_domains_count",
        "unique_domains_s_package_count",
        "unique_domains_m_package_count",
        "unique_domains_l_package_count",
    ]


def test_restated_metrics_are_equal_when_nothing_is_later(spark, tiny_dir):
    rows = analysis.metrics_restatement(spark, tiny_dir, dt.date(2100, 1, 1)).collect()
    assert len(rows) > 12
    assert all(r.customers_then == r.customers_now and r.domains_then == r.domains_now for r in rows)


def test_sources_as_of_a_past_date(spark):
    day, end = dt.date(2024, 1, 1), dt.date(9999, 12, 31)
    rows = spark.createDataFrame(
        [(1, day, dt.date(2024, 1, 2)), (2, dt.date(2024, 1, 2), end), (3, dt.date(2023, 1, 1), day)],
        "id int, dw_valid_from date, dw_valid_to date",
    )
    known = analysis.sources_as_of(Sources(rows, rows, rows, rows), day).profile
    assert {tuple(r) for r in known.collect()} == {(1, day, end), (3, dt.date(2023, 1, 1), day)}


def test_official_country_names(spark):
    names = {code: (official, short) for code, _, official, short in country_rows(spark)}
    assert len(names) == 249
    assert names["CD"] == ("Congo (the Democratic Republic of the)", "Democratic Republic of the Congo")
    assert names["VN"] == ("Viet Nam", "Vietnam") and names["TR"] == ("Türkiye", "Türkiye")


def test_domain_states_are_not_stored_apart_from_their_numbered_rows(spark, odd_dir):
    stored = []

    def materialize(name, df):
        stored.append(name)
        return df

    star = StarSchema(spark, read_sources(spark, odd_dir), materialize=materialize)
    assert star.int_domains.groupBy("domain_id", "is_current").count().count() > 0
    assert stored == []
