"""Retention, conversion and size movements: hand-written rows, and the stored tables against SQL."""

from __future__ import annotations

import pytest

from chronomart.plans import lifecycle, lifecycle_sql, semantic
from chronomart.sources.schemas import SOURCE_SCHEMAS
from tests.conftest import assert_same_rows
from tests.fixtures import OPEN, d

HISTORY = ("customer_id long, customer_plan string, is_current int, customer_created_dt date, customer_canceled_dt date,"
           " starts_at date, ends_at date")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_conversion_by_hand(spark):
    free, paid = "Free Premium", "Premium"
    plans = [
        (1, free, d(1, 5)), (1, paid, d(1, 15)), (1, free, d(2, 1)), (1, paid, d(3, 1)),  # 10 days, returns to free
        (2, free, d(1, 9)), (2, "Unknown", d(1, 10)), (2, "premium", d(1, 29)),  # 20 days
        (3, free, d(1, 31)),  # never
        (4, free, d(2, 1)), (4, paid, d(2, 1)),  # starts on both
        (5, "Unknown", d(2, 2)), (5, free, d(2, 3)),  # does not start free
        (6, free, d(3, 7)), (6, free, d(3, 7)),  # repeated
    ]
    rows = [(i, plan, 0, None, None, start, OPEN) for i, plan, start in plans]
    assert _rows(lifecycle.conversion(spark.createDataFrame(rows, HISTORY))) == [
        (d(1, 1), 3, 2, pytest.approx(2 / 3), 15.0), (d(3, 1), 1, 0, 0.0, None),
    ]


def test_retention_by_hand(spark):
    customers = [
        (1, d(1, 5), None), (2, d(1, 31), d(1, 31)), (3, d(1, 1), d(2, 1)), (4, d(1, 1), d(4, 30)),
        (5, d(3, 3), d(2, 1)), (6, d(3, 9), d(12, 1, 2024)), (7, None, None), (8, d(5, 1), None),
    ]
    rows = [(i, "Premium", 1, created, left, created or d(1, 1), left if left and left.year < 2024 else OPEN) for i, created, left in customers]
    rows += [(1, "Trial", 0, d(1, 5), d(1, 6), d(1, 1), d(5, 2))]
    assert _rows(lifecycle.retention(spark.createDataFrame(rows, HISTORY))) == [
        (d(1, 1), 0, 4, 3, 0.75), (d(1, 1), 1, 4, 2, 0.5), (d(1, 1), 2, 4, 2, 0.5), (d(1, 1), 3, 4, 1, 0.25),
        (d(3, 1), 0, 2, 1, 0.5), (d(3, 1), 1, 2, 1, 0.5),
    ]


def test_size_movements_by_hand(spark):
    versions = [
        (1, 9, 0, 500, d(1, 5), d(2, 28)), (1, 9, 0, 501, d(2, 28), OPEN), (1, 9, 0, 501, d(2, 28), OPEN),
        (2, 9, 0, None, d(1, 31), d(3, 31)),  # gone on the last day of March
        (3, 9, 0, 9000, d(1, 1), d(5, 1)), (3, 9, 0, 10, d(2, 2), d(3, 3)),  # a later start wins while it lasts
        (4, 9, 0, 1, d(2, 2), d(2, 27)), (5, 9, 1, 1, d(1, 1), d(12, 1)),  # between month ends; temporary
    ]
    frame = spark.createDataFrame(versions, SOURCE_SCHEMAS["domain_versions"])
    assert _rows(lifecycle.size_movements(frame)) == [
        (d(1, 31), "none", "L", 1, 9000), (d(1, 31), "none", "S", 1, 500), (d(1, 31), "none", "unsized", 1, 0),
        (d(2, 28), "L", "S", 1, -8990), (d(2, 28), "S", "M", 1, 1), (d(2, 28), "unsized", "unsized", 1, 0),
        (d(3, 31), "M", "M", 1, 0), (d(3, 31), "S", "L", 1, 8990), (d(3, 31), "unsized", "none", 1, 0),
        (d(4, 30), "L", "L", 1, 0), (d(4, 30), "M", "M", 1, 0),
    ]
    assert _rows(lifecycle.size_movements(frame.limit(0))) == []


def test_rollup_counts_everyone_once(spark):
    day = d(1, 31)
    live = spark.createDataFrame(
        # Domain 7 belongs to both versions of customer 1 and to customer 2, and has two sizes.
        [(day, 11, 1, 7), (day, 12, 1, 7), (day, 12, 2, 7), (day, 20, 1, 7), (day, 20, 1, 8), (day, 30, 3, 9), (day, None, 1, 6)],
        "snapshot_dt date, customer_history_sk long, product_specs_sk long, domain_sk long",
    )
    customers = spark.createDataFrame(
        [(11, 1, "Chile", "Free"), (12, 1, "Chile", "Premium"), (20, 2, "Peru", "Premium"), (30, 3, None, "Free")],
        "customer_history_sk long, customer_sk long, customer_country_name string, customer_plan string",
    )
    specs = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "product_specs_sk long, is_temp_domains int")
    assert _rows(semantic.metrics_rollup(live, customers, specs)) == sorted([
        (day, None, None, 3, 3),
        (day, "Chile", None, 1, 1), (day, "Peru", None, 1, 2), (day, "Unknown", None, 1, 1),
        (day, None, "Free", 2, 1), (day, None, "Premium", 2, 2), (day, None, "Unknown", 0, 1),
        (day, "Chile", "Free", 1, 1), (day, "Chile", "Premium", 1, 1), (day, "Peru", "Premium", 1, 2),
        (day, "Unknown", "Free", 1, 0), (day, "Unknown", "Unknown", 0, 1),
    ], key=str)


def test_rollup_reads_month_ends_marked_in_one_row(spark):
    ends = [d(1, 31), d(2, 28), d(3, 31)]
    places = spark.createDataFrame(list(zip(ends, range(3))), "snapshot_dt date, __place int")
    # Live at the first two month ends, at the last two, and at the last one.
    marked = spark.createDataFrame(
        [(11, 1, 7, 0b011), (20, 1, 7, 0b110), (None, 1, 8, 0b100)],
        "customer_history_sk long, product_specs_sk long, domain_sk long, live_0 long",
    )
    customers = spark.createDataFrame(
        [(11, 1, "Chile", "Free"), (20, 2, "Chile", "Premium")],
        "customer_history_sk long, customer_sk long, customer_country_name string, customer_plan string",
    )
    specs = spark.createDataFrame([(1, 0)], "product_specs_sk long, is_temp_domains int")
    got = semantic.metrics_rollup(marked, customers, specs, places, months=2)
    assert _rows(got.where("customer_plan IS NULL")) == sorted([
        (ends[0], None, None, 1, 1), (ends[0], "Chile", None, 1, 1),
        (ends[1], None, None, 2, 1), (ends[1], "Chile", None, 2, 1),
        (ends[2], None, None, 1, 2), (ends[2], "Chile", None, 1, 1), (ends[2], "Unknown", None, 0, 1),
    ], key=str)


CASES = [
    (lifecycle.free_to_paid_conversion, lifecycle_sql.FREE_TO_PAID_CONVERSION_SQL),
    (lifecycle.customer_retention_cohorts, lifecycle_sql.CUSTOMER_RETENTION_COHORTS_SQL),
    (lifecycle.domain_size_movements, lifecycle_sql.DOMAIN_SIZE_MOVEMENTS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_jobs_match_sql(spark, small_dir, odd_dir, duck_small, duck_odd, job, sql):
    assert_same_rows(job(spark, small_dir), duck_small, sql)
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)
