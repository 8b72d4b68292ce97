"""Single-operator jobs over the sf0.01 tables against their reference SQL."""

from __future__ import annotations

import pytest

from chronomart.plans import operator_jobs as oj
from chronomart.plans import profiling_sql as pq
from tests.conftest import assert_same_rows

CASES = [
    (oj.scan_domain_versions, pq.SCAN_DOMAIN_VERSIONS_SQL),
    (oj.plan_conformance, pq.PLAN_CONFORMANCE_SQL),
    (oj.payment_fill, pq.PAYMENT_FILL_SQL),
    (oj.package_size_bands, pq.PACKAGE_SIZE_BANDS_SQL),
    (oj.domain_group_spans, pq.DOMAIN_GROUP_SPANS_SQL),
    (oj.customer_keys, pq.CUSTOMER_KEYS_SQL),
    (oj.domain_keys, pq.DOMAIN_KEYS_SQL),
    (oj.current_domain_states, pq.CURRENT_DOMAIN_STATES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_operator_job_matches_sql(spark, odd_dir, duck_odd, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck_odd, sql)


def test_calendar_covers_the_sources(spark, small_dir):
    days = oj.calendar_for_sources(spark, small_dir)
    first, last, n = days.selectExpr("min(date_sk)", "max(date_sk)", "count(*)").first()
    versions = oj.scan_domain_versions(spark, small_dir)
    lo, hi = versions.selectExpr(
        "min(dw_valid_from)", "max(CASE WHEN dw_valid_to <> DATE'9999-12-31' THEN dw_valid_to END)"
    ).first()
    assert (first, last) == (lo, hi) and (last - first).days + 1 == n


def test_facts_through_bridge_and_expansion(spark, tiny_dir):
    joined = oj.facts_through_bridge(spark, tiny_dir)
    assert joined.count() >= oj.closed_facts(spark, tiny_dir).count()
    live = oj.live_facts_at_month_ends(spark, tiny_dir)
    assert live.where("snapshot_dt < starts_at OR snapshot_dt > ends_at").count() == 0
