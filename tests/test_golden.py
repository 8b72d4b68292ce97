"""The hand-traced golden fixture and edge cases of the temporal rules, end to end."""

from __future__ import annotations

import datetime as dt

import pytest

from chronomart.plans.star import StarSchema
from chronomart.sources.static import dim_date
from tests.fixtures import GOLDEN, OPEN, d, make_sources


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def golden(spark):
    return StarSchema(spark, make_sources(spark, **GOLDEN))


def test_customer_history(golden):
    assert rows(
        golden.dim_customers_history,
        "customer_history_sk", "customer_sk", "customer_country_name", "customer_plan",
        "customer_payment_type", "is_current", "is_canceled", "starts_at", "ends_at",
    ) == [
        (1, 1, "Germany", "Free Premium", "N/A", 0, 0, d(1, 1), d(4, 10)),
        (2, 2, "Unknown", "Unknown", "Unknown", 1, 1, d(2, 1), d(6, 15)),
        (3, 1, "Germany", "Premium", "Card", 1, 0, d(4, 10), OPEN),
    ]


def test_history_bridge(golden):
    assert rows(
        golden.dim_customers_domain_groups_history_bridge,
        "customers_domain_groups_history_sk", "customer_history_sk", "domain_group_history_sk",
        "is_current", "is_deleted", "starts_at", "ends_at",
    ) == [
        (1, 1, 1, 0, 0, d(1, 5), d(4, 10)),
        (2, 2, 2, 1, 1, d(2, 10), d(6, 15)),
        (3, 3, 1, 1, 0, d(4, 10), OPEN),
    ]


def test_product_specs(golden):
    assert rows(golden.dim_product_specs, "product_specs_sk", "domain_package_size", "is_temp_domains") == [
        (1, "S", 0), (2, "M", 1), (3, "M", 0), (4, "L", 0),
    ]


def test_facts(golden):
    assert rows(
        golden.fact_domains,
        "domain_history_sk", "domain_group_history_sk", "domain_sk", "product_specs_sk",
        "is_current", "is_deleted", "full_subpage_count", "starts_at", "ends_at",
    ) == [
        (1, 1, 1, 1, 0, 0, 500, d(1, 5), d(2, 28)),
        (2, 2, 2, 2, 1, 0, 5000, d(2, 10), d(6, 15)),
        (3, 1, 1, 3, 1, 0, 501, d(2, 28), d(4, 10)),
        (4, -1, 3, 4, 1, 0, 5001, d(3, 1), OPEN),
    ]


def test_current_customers(golden):
    assert rows(golden.dim_customers, "customer_id", "largest_subpage_count", "customer_canceled_dt") == [
        (1, 501, None), (2, 5000, d(6, 15)),
    ]


def test_cube_rows_per_month(golden):
    per_month = rows(golden.cube_customers_snapshots_last_24m.groupBy("snapshot_dt").count(), "*")
    assert per_month == [(d(1, 31), 2), (d(2, 28), 5), (d(3, 31), 4), (d(4, 30), 2), (d(5, 31), 2)]


def test_metrics(golden):
    assert rows(golden.snapshot_metrics_last_24m, "*") == [
        (d(1, 31), 1, 2, 2, None, None),
        (d(2, 28), 2, 4, 2, 2, None),
        (d(3, 31), 2, 3, None, 2, 1),
        (d(4, 30), 1, 1, None, None, 1),
        (d(5, 31), 1, 1, None, None, 1),
    ]


def test_collapse_ignores_adjacency(spark):
    star = StarSchema(spark, make_sources(spark, domain_versions=[
        (1, 1, 0, 10, d(1, 1), d(2, 1)),
        (1, 1, 0, 20, d(2, 1), d(3, 1)),
        (1, 1, 0, 10, d(3, 1), OPEN),
    ]))
    assert rows(star.stg_domains_history, "full_subpage_count", "dw_valid_from", "dw_valid_to") == [
        (10, d(1, 1), OPEN), (20, d(2, 1), d(3, 1)),
    ]


def test_ownership_must_contain_the_version_start(spark):
    # The customer's only version starts before the ownership, so no link exists.
    star = StarSchema(spark, make_sources(
        spark,
        membership=[(1, None, d(1, 1), OPEN)],
        profile=[(1, "DE", "Premium", "Card", d(1, 1), OPEN)],
        domain_group=[(10, 1, d(2, 1), OPEN)],
        domain_versions=[(100, 10, 0, 10, d(2, 5), OPEN)],
    ))
    assert star.int_customers_domain_groups_history_bridge.count() == 0
    assert rows(star.fact_domains, "domain_group_history_sk") == [(-1,)]


def test_inverted_link_survives(spark):
    star = StarSchema(spark, make_sources(
        spark,
        membership=[(1, None, d(1, 1), OPEN)],
        profile=[(1, "DE", "Premium", "Card", d(1, 1), d(2, 1)),
                 (1, "FR", "Premium", "Card", d(2, 1), OPEN)],
        domain_group=[(10, 1, d(1, 1), OPEN)],
        domain_versions=[(100, 10, 0, 10, d(3, 1), OPEN)],
    ))
    links = rows(star.int_customers_domain_groups_history_bridge, "dw_valid_from", "dw_valid_to")
    assert (d(3, 1), d(2, 1)) in links


def test_snapshot_window_has_25_month_ends(spark):
    star = StarSchema(spark, make_sources(
        spark,
        domain_versions=[(1, 1, 0, 10, d(6, 1, 2020), OPEN), (2, 1, 0, 10, d(1, 1, 2024), d(3, 15, 2024))],
    ))
    dates = [r[0] for r in rows(star.cube_customers_snapshots_last_24m.select("snapshot_dt").distinct(), "*")]
    assert len(dates) == 25 and dates[0] == dt.date(2022, 2, 28) and dates[-1] == dt.date(2024, 2, 29)


def test_no_closed_fact_means_empty_cube(spark):
    star = StarSchema(spark, make_sources(spark, domain_versions=[(1, 1, 0, 10, d(1, 1), OPEN)]))
    assert star.cube_customers_snapshots_last_24m.count() == 0
    assert star.snapshot_metrics_last_24m.count() == 0


def test_week_starts_on_monday(spark):
    day = dim_date(spark, dt.date(2024, 3, 10), 1).collect()[0]
    assert day.sunday_week_start_dt == dt.date(2024, 3, 4)
    assert day.sunday_week_end_dt == dt.date(2024, 3, 10)


def test_latest_ties_are_kept(spark):
    star = StarSchema(spark, make_sources(
        spark,
        membership=[(1, None, d(1, 1), OPEN)],
        profile=[(1, "DE", "Premium", "Card", d(1, 1), OPEN),
                 (1, "FR", "Premium", "Card", d(2, 1), OPEN)],
    ))
    assert star.int_customers_history.where("is_current = 1").count() == 1
    assert star.int_customers.count() == 2


def test_null_count_has_no_spec(spark):
    star = StarSchema(spark, make_sources(spark, domain_versions=[
        (1, 1, 0, None, d(1, 1), d(2, 1)), (2, 1, 0, 10, d(1, 1), d(3, 1))
    ]))
    spec_of = {r[0]: r[1] for r in star.fact_domains.select("full_subpage_count", "product_specs_sk").collect()}
    assert spec_of == {None: None, 10: 1}
    january = [m for m in star.snapshot_metrics_last_24m.collect() if m.snapshot_dt == d(1, 31)]
    assert january[0].unique_domains_count == 1


def test_codes_with_one_name_stay_separate(spark):
    star = StarSchema(spark, make_sources(
        spark,
        membership=[(1, None, d(1, 1), OPEN)],
        profile=[(1, "VG", "Premium", "Card", d(1, 1), d(2, 1)),
                 (1, "VI", "Premium", "Card", d(2, 1), OPEN)],
    ))
    assert rows(star.int_customers_history, "customer_country_name") == [
        ("Virgin Islands",), ("Virgin Islands",)
    ]


def test_empty_sources_keep_schemas(spark):
    star = StarSchema(spark, make_sources(spark))
    assert star.dim_countries.count() == 249
    assert star.dim_date.count() == 365001
    for name in ("fact_domains", "dim_customers", "cube_customers_snapshots_last_24m",
                 "snapshot_metrics_last_24m"):
        assert star.get(name).count() == 0


def test_second_owner_of_a_reassigned_group_gets_no_link(spark):
    # The group's first domain appears under owner 1; owner 2 takes the group over later.
    star = StarSchema(spark, make_sources(
        spark,
        membership=[(1, None, d(1, 1), OPEN), (2, None, d(1, 1), OPEN)],
        profile=[(1, "DE", "Premium", "Card", d(1, 1), OPEN),
                 (2, "FR", "Premium", "Card", d(3, 1), OPEN)],
        domain_group=[(10, 1, d(1, 1), d(3, 1)), (10, 2, d(3, 1), OPEN)],
        domain_versions=[(100, 10, 0, 10, d(2, 1), OPEN)],
    ))
    assert rows(star.int_customers_domain_groups_history_bridge, "customer_id") == [(1,)]


def test_zero_month_window_has_one_month_end(spark):
    star = StarSchema(spark, make_sources(spark, **GOLDEN), months=0)
    assert rows(star.snapshot_metrics_last_24m, "*") == [(d(5, 31), 1, 1, None, None, 1)]


def test_cube_repeats_finished_rows_and_not_facts(spark, monkeypatch):
    from chronomart.plans import mart

    repeated, expand = [], mart.expand_to_snapshots
    monkeypatch.setattr(mart, "expand_to_snapshots", lambda rows, *args: repeated.append(rows) or expand(rows, *args))
    star = StarSchema(spark, make_sources(spark, **GOLDEN))
    assert star.cube_customers_snapshots_last_24m.count() > 0
    assert len(repeated) == 1 and "domain_sk" not in repeated[0].columns


def test_cube_counts_a_domain_once_and_adds_all_its_figures(spark, monkeypatch):
    from chronomart.plans import mart

    # Two states of domain 100 are live at the end of March: one domain, both counts.
    changed = make_sources(
        spark, membership=[(1, None, d(1, 1), OPEN)], profile=[(1, "DE", "Premium", "Card", d(1, 1), OPEN)],
        domain_group=[(10, 1, d(1, 1), OPEN)],
        domain_versions=[(100, 10, 0, 10, d(2, 1), d(3, 31)), (100, 10, 0, 20, d(3, 31), d(5, 2))],
    )
    monkeypatch.setattr(mart, "_BLOCK_BITS", 0)
    cube = StarSchema(spark, changed).cube_customers_snapshots_last_24m
    assert rows(cube, "snapshot_sk", "snapshot_dt", "unique_domains_count", "full_subpage_total_count") == [
        (1, d(2, 28), 1, 10), (2, d(3, 31), 1, 30), (3, d(4, 30), 1, 20),
    ]
