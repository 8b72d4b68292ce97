"""Operator properties: distributed keys, neighbour lookups and plans without slow paths."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from chronomart.functions.conform import band, conform_plan
from chronomart.operators.keys import number_ranges, surrogate_key
from chronomart.operators.profiling import runs
from chronomart.operators.sequence import RANGE, in_order, with_neighbours
from chronomart.operators.temporal import collapse_history
from chronomart.plans.intermediary import int_domains
from chronomart.plans.star import StarSchema
from tests.fixtures import GOLDEN, OPEN, d, make_sources


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    values=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1000)), min_size=0, max_size=60, unique=True),
    partitions=st.integers(1, 7),
)
def test_surrogate_key_equals_global_row_number(spark, values, partitions):
    df = spark.createDataFrame(values, "a int, b int").repartition(3)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    got = surrogate_key(df, order, "k", partitions=partitions)
    want = df.withColumn("k", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, got.select("a", "b", "k").collect())) == sorted(
        map(tuple, want.select("a", "b", "k").collect())
    )


def test_surrogate_key_splits_a_hot_leading_value(spark):
    # Half of the rows share one leading value; the key must still be 1..N in order.
    df = spark.range(2000).select((F.col("id") % 2 * F.col("id")).alias("a"), F.col("id").alias("b"))
    keyed = surrogate_key(df, [F.col("a").asc(), F.col("b").asc()], "k", partitions=8)
    per_task = keyed.groupBy(F.spark_partition_id()).count().collect()
    assert max(r[1] for r in per_task) < 1000
    ks = [r.k for r in keyed.orderBy("a", "b").collect()]
    assert ks == list(range(1, 2001))


def test_neighbours_match_window_lag_and_lead(spark):
    rows = [(k, t, v) for k in (1, 2, 3, None) for t in range(6) for v in [(k or 0) * t % 4]]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = with_neighbours(df, ["k"], [F.col("t").asc()], ["v"], previous=True, following=True)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
    assert sorted(map(tuple, got.select("k", "t", "previous_v", "next_v").collect()), key=str) == sorted(
        map(tuple, want.collect()), key=str
    )


def test_neighbours_across_ranges_and_with_a_hot_key(spark):
    # A third of the rows share one key; small ranges put many neighbours into different ones.
    rows = [(0 if i % 3 == 0 else i // 10, i, i // 4) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = in_order(df, ["k"], [F.col("t").asc()])
        assert max(r["count"] for r in ordered.groupBy(RANGE).count().collect()) < 300
        got = with_neighbours(df, ["k"], [F.col("t").asc()], ["v"], following=True).select("k", "t", "previous_v", "next_v").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    w = Window.partitionBy("k").orderBy("t")
    assert sorted(got) == sorted(df.select("k", "t", F.lag("v").over(w), F.lead("v").over(w)).collect())


def test_runs_merge_equal_neighbours(spark):
    rows = [("a", 5, 1, 2), ("a", 5, 2, 3), ("a", 7, 3, 4), ("a", 5, 4, 9), ("b", 5, 1, 3), ("b", None, 3, 4), ("b", None, 4, 6)]
    df = spark.createDataFrame(rows, "k string, v int, s int, e int")
    found = runs(df, "k", [F.col("s").asc()], "v", "s", "e").collect()
    assert sorted(map(tuple, found), key=str) == [
        ("a", 5, 1, 3, None, 7), ("a", 5, 4, 9, 7, None), ("a", 7, 3, 4, 5, 5), ("b", 5, 1, 3, None, None), ("b", None, 3, 6, 5, None),
    ]
    assert runs(df.limit(0), "k", [F.col("s").asc()], "v", "s", "e").count() == 0


def test_collapse_is_idempotent(spark):
    df = spark.createDataFrame(
        [(1, "A", 1, 2), (1, "B", 2, 3), (1, "A", 3, 9), (1, None, 4, 5), (1, None, 6, 7)],
        "k int, s string, dw_valid_from int, dw_valid_to int",
    )
    once = collapse_history(df, ["k"], ["s"])
    twice = collapse_history(once, ["k"], ["s"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == 3


def test_band_and_plan_rules(spark):
    df = spark.createDataFrame([(500, "Trial"), (501, "premium"), (5000, None), (5001, "Freemium"), (None, "FREEMIUM")],
                               "c long, p string")
    got = df.select(band("c").alias("s"), conform_plan("p").alias("p")).collect()
    assert [tuple(r) for r in got] == [
        ("S", "Free Premium"), ("M", "premium"), ("M", "Unknown"), ("L", "Free Premium"), (None, "FREEMIUM")
    ]


def test_cube_plan_has_no_python_or_cartesian_step(spark, small_dir):
    from chronomart.plans.models import star_schema

    plan = star_schema(spark, small_dir).cube_customers_snapshots_last_24m._jdf.queryExecution().executedPlan().toString()
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert slow not in plan


def test_models_do_not_depend_on_row_order_or_partitions(spark, odd_dir):
    from collections import Counter

    from chronomart.plans.star import StarSchema
    from chronomart.sources.reader import Sources, read_sources

    def outputs(sources):
        star = StarSchema(spark, sources)
        return {
            name: Counter(tuple(r) for r in star.get(name).collect())
            for name in ("int_customers_history", "int_domains", "cube_customers_snapshots_last_24m")
        }

    plain = outputs(read_sources(spark, odd_dir))
    src = read_sources(spark, odd_dir)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = Sources(
            membership=src.membership.repartition(5),
            profile=src.profile.repartition(7),
            domain_group=src.domain_group.repartition(2),
            domain_versions=src.domain_versions.repartition(9),
        )
        assert outputs(shuffled) == plain
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_neighbours_with_a_key_holding_a_third_of_rows(spark):
    # Key 0 holds a third of the rows; the others are small. How such a key is split across tasks
    # is covered by the surrogate key test above, which positions are built on.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("t"),
        (F.col("id") % 7).alias("v"),
    )
    got = with_neighbours(df, ["k"], [F.col("t").asc()], ["v"])
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("p"))
    assert sorted(map(tuple, got.select("k", "t", "previous_v").collect()), key=str) == sorted(
        map(tuple, want.collect()), key=str
    )


def test_marked_months_are_those_the_fact_covers(spark):
    import calendar
    import datetime as dt

    from chronomart.operators.snapshots import live_at, mark_live_months

    months = 70  # More than one column has bits for.
    ends = [dt.date(2018 + n // 12, n % 12 + 1, calendar.monthrange(2018 + n // 12, n % 12 + 1)[1]) for n in range(months + 1)]
    spans = [
        (dt.date(2010, 1, 1), dt.date(9999, 12, 31)), (dt.date(2018, 1, 31), dt.date(2018, 2, 27)),
        (dt.date(2018, 1, 31), dt.date(2018, 2, 28)), (dt.date(2018, 3, 1), dt.date(2018, 3, 30)),
        (dt.date(2022, 11, 30), dt.date(2023, 3, 1)), (dt.date(2023, 11, 30), dt.date(2024, 5, 1)),
        (dt.date(2019, 5, 1), dt.date(2019, 2, 1)), (dt.date(2000, 1, 1), dt.date(2001, 1, 1)),
    ]
    facts = spark.createDataFrame(spans, "starts_at date, ends_at date")
    marked = mark_live_months(facts, F.lit(ends[0]), F.col("starts_at"), F.col("ends_at"), months)
    got = marked.select("starts_at", "ends_at", F.array(*[live_at(n) for n in range(months + 1)])).collect()
    assert {(a, b): live for a, b, live in got} == {(a, b): [a <= end <= b for end in ends] for a, b in spans}


def test_number_ranges_numbers_by_date_without_moving_rows(spark):
    """Rows stay in ranges of ids and are numbered by date all the same, dates that are NULL last."""
    rows = [(i, None if i % 11 == 0 else dt.date(2023, 1, 1 + i * 7 % 5)) for i in range(200)]
    placed = (
        spark.createDataFrame(rows, "id long, day date").repartitionByRange(7, "id")
        .sortWithinPartitions(F.col("day").asc_nulls_last(), "id").withColumn("p", F.monotonically_increasing_id())
    )
    got = [(r.id, r.day) for r in sorted(number_ranges(placed, "p", "day", "k").collect(), key=lambda r: r.k)]
    assert got == sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.date.max, r[0]))
    assert sorted(r.k for r in number_ranges(placed, "p", "day", "k").collect()) == list(range(1, 201))


def test_domain_states_of_a_large_group_are_dealt_out(spark):
    """A group with more rows than may lie together gives the same states, keys and links."""
    many = [(1000 + i % 40, 10, i % 2, 100 * i, d(1 + i % 12, 1 + i % 28), OPEN) for i in range(120)]
    star = StarSchema(spark, make_sources(spark, **GOLDEN | {"domain_versions": [*GOLDEN["domain_versions"], *many]}))
    inputs = star.sources.domain_versions, star.domain_group_keys, star.int_customers_domain_groups_history_bridge
    together, dealt = int_domains(*inputs), int_domains(*inputs, group_rows=9)
    assert together.count() > len(many) and dealt.exceptAll(together).isEmpty() and together.exceptAll(dealt).isEmpty()
