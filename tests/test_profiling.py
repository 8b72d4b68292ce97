"""Profiling and analysis jobs against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from chronomart.plans import analysis, profiling
from chronomart.plans import models_sql as mq
from chronomart.plans import profiling_sql as pq
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql

SOURCE_CASES = [
    (profiling.source_load, pq.SOURCE_LOAD_SQL),
    (profiling.source_key_repeats, pq.SOURCE_KEY_REPEATS_SQL),
    (profiling.source_column_profile, pq.SOURCE_COLUMN_PROFILE_SQL),
    (profiling.version_continuity, pq.VERSION_CONTINUITY_SQL),
    (profiling.version_breaks, pq.VERSION_BREAKS_SQL),
    (profiling.membership_create_time_conflicts, pq.MEMBERSHIP_CREATE_TIME_CONFLICTS_SQL),
    (profiling.churned_customers, pq.CHURNED_CUSTOMERS_SQL),
    (profiling.signups_per_year, pq.SIGNUPS_PER_YEAR_SQL),
    (profiling.signups_per_month, pq.SIGNUPS_PER_MONTH_SQL),
    (profiling.membership_profile_coverage, pq.MEMBERSHIP_PROFILE_COVERAGE_SQL),
    (profiling.group_ownership_coverage, pq.GROUP_OWNERSHIP_COVERAGE_SQL),
    (profiling.payment_completeness_by_plan, pq.PAYMENT_COMPLETENESS_BY_PLAN_SQL),
    (profiling.country_code_coverage, pq.COUNTRY_CODE_COVERAGE_SQL),
    (profiling.subpage_count_decreases, pq.SUBPAGE_COUNT_DECREASES_SQL),
    (profiling.subpage_count_spikes, pq.SUBPAGE_COUNT_SPIKES_SQL),
    (profiling.domain_group_dependency, pq.DOMAIN_GROUP_DEPENDENCY_SQL),
    (profiling.groups_per_customer, pq.GROUPS_PER_CUSTOMER_SQL),
    (profiling.group_owner_changes, pq.GROUP_OWNER_CHANGES_SQL),
    (profiling.domain_lifespans, pq.DOMAIN_LIFESPANS_SQL),
    (analysis.domain_state_as_of, pq.DOMAIN_STATE_AS_OF_2024_SQL),
    (analysis.live_domains_by_size_unattributed, pq.LIVE_DOMAINS_BY_SIZE_UNATTRIBUTED_SQL),
    (analysis.temp_domain_plan_violations, mq.TEMP_DOMAIN_PLAN_VIOLATIONS_SQL),
    (analysis.customer_profile_as_of, mq.CUSTOMER_PROFILE_AS_OF_2024_SQL),
    (analysis.customer_cancellations_by_month, mq.CUSTOMER_CANCELLATIONS_BY_MONTH_SQL),
    (analysis.snapshot_month_ends, mq.SNAPSHOT_MONTH_ENDS_SQL),
    (analysis.cube_metrics_by_plan, mq.CUBE_METRICS_BY_PLAN_SQL),
    (analysis.snapshot_metrics_rollup, mq.SNAPSHOT_METRICS_ROLLUP_SQL),
    (analysis.cube_metrics_by_country, mq.CUBE_METRICS_BY_COUNTRY_SQL),
    (analysis.attribution_coverage_by_month, mq.ATTRIBUTION_COVERAGE_SQL),
    (analysis.snapshot_metrics_window, mq.SNAPSHOT_METRICS_12_MONTHS_SQL),
    (analysis.customer_plan_transitions, mq.CUSTOMER_PLAN_TRANSITIONS_SQL),
    (analysis.domains_deleted_by_month, mq.DOMAINS_DELETED_BY_MONTH_SQL),
    (analysis.customer_version_changes, mq.CUSTOMER_VERSION_CHANGES_SQL),
]
IDS = [fn.__name__ for fn, _ in SOURCE_CASES]


@pytest.mark.parametrize("fn,sql", SOURCE_CASES, ids=IDS)
def test_job_matches_sql(spark, small_dir, duck_small, fn, sql):
    assert_same_rows(fn(spark, small_dir), duck_small, sql)


@pytest.mark.parametrize("fn,sql", SOURCE_CASES, ids=IDS)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck_odd, sql)


def test_approximate_metrics_stay_within_five_percent(spark, small_dir, duck_small):
    cols, approx = rows_of_spark(analysis.snapshot_metrics_approx(spark, small_dir))
    _, exact = rows_of_sql(duck_small, mq.SNAPSHOT_METRICS_SQL)
    exact_by_date = {r[0]: r for r in exact}
    assert sorted(r[0] for r in approx) == sorted(exact_by_date)
    within = 0
    for row in approx:
        ref = exact_by_date[row[0]]
        ok = True
        for got, want in zip(row[1:], ref[1:]):
            assert (got is None) == (want is None)
            if want is not None and abs(got - want) > 0.05 * abs(want):
                ok = False
        within += ok
    assert within >= 0.95 * len(approx)


def test_mart_integrity_checks_pass_on_a_build(spark, tiny_dir, tmp_path):
    checks = dict(
        analysis.mart_integrity_checks(spark, tiny_dir, root=str(tmp_path / "mart")).collect()
    )
    assert checks == {
        "customer_history_sk_gapless": 0,
        "one_current_per_customer": 0,
        "bridge_pair_unique": 0,
        "fact_spec_key": 0,
        "domain_history_sk_gapless": 0,
        "metric_sizes_add_up": 0,
    }


def test_mart_checks_count_planted_violations(spark):
    import datetime as dt

    from chronomart.plans.analysis import mart_checks

    day = dt.date(2024, 1, 31)
    # Made-up mart rows for the test, one planted violation per law.
    history = spark.createDataFrame(
        [(1, 10, 1), (2, 10, 1), (4, 11, 1)],  # key 3 missing; customer 10 has two current rows
        "customer_history_sk long, customer_id long, is_current int",
    )
    bridge = spark.createDataFrame([(1, 5), (1, 5), (2, 6)], "customer_sk long, domain_group_sk long")
    facts = spark.createDataFrame(
        [(1, None, 100), (2, 1, 200), (3, None, None)],
        "domain_history_sk long, product_specs_sk long, full_subpage_count long",
    )
    cube = spark.createDataFrame([(day, "S")], "snapshot_dt date, domain_package_size string")
    metrics = spark.createDataFrame(
        [(day, 5, 1, 1, None)],
        "snapshot_dt date, unique_domains_count long, unique_domains_s_package_count long, "
        "unique_domains_m_package_count long, unique_domains_l_package_count long",
    )
    got = dict(mart_checks(history, bridge, facts, cube, metrics).collect())
    assert got == {
        "customer_history_sk_gapless": 1,
        "one_current_per_customer": 1,
        "bridge_pair_unique": 2,
        "fact_spec_key": 1,
        "domain_history_sk_gapless": 0,
        "metric_sizes_add_up": 1,
    }
