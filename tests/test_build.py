"""Full build, crash-and-resume, cube rebuild and the atomic table store."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections import Counter
from pathlib import Path

import pytest

from chronomart.plans import build as B
from chronomart.plans import models
from chronomart.plans.star import OUTPUTS
from chronomart.session import checkpoint_root
from chronomart.sources.reader import read_sources
from chronomart.sources.sinks import TableStore

BUILD_TS = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)


def table_rows(store: TableStore, name: str) -> Counter:
    return Counter(tuple(r) for r in store.read(name).collect())


@pytest.fixture(scope="module")
def reference_build(spark, tiny_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reference") / "mart")
    report = B.full_build(spark, tiny_dir, root=root, build_ts=BUILD_TS).collect()
    return root, {r.output_name: r for r in report}


def test_full_build_reports_every_output(reference_build):
    _, report = reference_build
    assert [name for name, _ in OUTPUTS] == list(report)
    assert sum(r.kind == "table" for r in report.values()) == 9
    assert report["dim_countries"].row_count == 249
    assert report["snapshot_metrics_last_24m"].row_count <= 25


def test_audit_columns_carry_the_build_time(spark, reference_build):
    root, _ = reference_build
    stamps = TableStore(spark, root).read("fact_domains").select("dw_created_at", "dw_updated_at").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0] == stamps[0][1]
    written = stamps[0][0].astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert written == BUILD_TS


def test_a_repeated_timestamp_rebuilds_everything(spark, tiny_dir, tmp_path):
    root, sources = str(tmp_path / "mart"), read_sources(spark, tiny_dir)
    B.run_full_build(spark, sources, root, BUILD_TS)
    again = B.run_full_build(spark, sources, root, BUILD_TS)
    assert all(rebuilt == 1 for *_, rebuilt in again.report)


def test_only_the_latest_build_is_resumed(spark, tmp_path):
    fs = B.FileSystem(spark, str(tmp_path))
    stamp = '{"build_ts": "2025-01-02T03:04:05"}'
    old, new = (B.build_token(BUILD_TS) for _ in range(2))
    fs.create_new(f"{tmp_path}/_builds/{old}/_started", stamp)
    assert B._unfinished_build(spark, str(tmp_path))[0] == old
    fs.create_new(f"{tmp_path}/_builds/{new}/_started", stamp)
    fs.create_new(f"{tmp_path}/_builds/{new}/_finished", "{}")
    assert B._unfinished_build(spark, str(tmp_path)) is None


def test_a_stop_while_writing_a_commit_leaves_no_trace(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(3))
    # What a stop before the rename leaves behind: a hidden, half-written draft.
    (tmp_path / "store" / "t" / "_commits" / ".99999999999999999999-x.draft").write_text('{"vers')
    assert store.read("t").count() == 3


class Crash(RuntimeError):
    pass


def test_resume_after_a_crash_equals_one_build(spark, tiny_dir, tmp_path, reference_build, monkeypatch):
    ref_root, ref_report = reference_build
    root = str(tmp_path / "mart")
    original = B.Build._record
    calls = {"n": 0}

    def failing_record(self, name, info):
        calls["n"] += 1
        if calls["n"] == 14:  # the table is written, its marker is not: the crash point
            raise Crash(name)
        return original(self, name, info)

    monkeypatch.setattr(B.Build, "_record", failing_record)
    with pytest.raises(Crash):
        B.run_full_build(spark, read_sources(spark, tiny_dir), root, BUILD_TS)
    monkeypatch.setattr(B.Build, "_record", original)

    resumed = {r.output_name: r for r in B.build_resume(spark, tiny_dir, root=root).collect()}
    names = [name for name, _ in OUTPUTS]
    assert [resumed[n].rebuilt for n in names] == [0] * 13 + [1] * 6
    assert {n: resumed[n].row_count for n in names} == {n: ref_report[n].row_count for n in names}
    ref, got = TableStore(spark, ref_root), TableStore(spark, root)
    for name, kind in OUTPUTS:
        if kind == "table":
            assert table_rows(got, name) == table_rows(ref, name), name


def test_cube_rebuild_touches_only_the_cube(spark, tiny_dir, tmp_path):
    root = str(tmp_path / "mart")
    B.full_build(spark, tiny_dir, root=root, build_ts=BUILD_TS)
    store = TableStore(spark, root)
    before = {name: store.current_version(name) for name, kind in OUTPUTS if kind == "table"}
    first = Counter(tuple(r) for r in B.cube_rebuild(spark, tiny_dir, root=root).collect())
    second = Counter(tuple(r) for r in B.cube_rebuild(spark, tiny_dir, root=root).collect())
    after = {name: store.current_version(name) for name, kind in OUTPUTS if kind == "table"}
    assert first == second
    changed = {name for name in before if before[name] != after[name]}
    assert changed == {"cube_customers_snapshots_last_24m"}


def test_a_finished_mart_opens_in_a_new_session(spark, tiny_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "mart")
    with pytest.raises(FileNotFoundError):
        B.open_mart(spark, root)
    report = B.full_build(spark, tiny_dir, root=root, build_ts=BUILD_TS).collect()
    session = spark.newSession()
    opened = B.opened_outputs(session, root).collect()
    assert [(r.output_name, r.kind, r.row_count) for r in opened] == [tuple(r) for r in report]
    assert {r.output_name for r in opened if r.built_at} == {
        name for name, kind in OUTPUTS if "dw_created_at" in session.table(name).columns
    }
    # A later build that stops half-way is not seen, though it has replaced some tables.
    original = B.Build._record

    def stop(self, name, info):
        if name == "dim_customers":
            raise Crash(name)
        return original(self, name, info)

    monkeypatch.setattr(B.Build, "_record", stop)
    fewer = read_sources(spark, tiny_dir)
    fewer = dataclasses.replace(fewer, domain_versions=fewer.domain_versions.where("domain_id % 4 = 0"))
    with pytest.raises(Crash):
        B.run_full_build(spark, fewer, root)
    assert B.opened_outputs(spark.newSession(), root).collect() == opened
    # Nor does it reach a cube that is rebuilt in the meantime.
    monkeypatch.setattr(B.Build, "_record", original)
    cube = {r.output_name: r.row_count for r in opened}["cube_customers_snapshots_last_24m"]
    assert B.cube_rebuild(spark, tiny_dir, root).count() == cube


def test_the_catalog_comes_from_the_stored_tables(spark, tiny_dir, reference_build):
    root, _ = reference_build
    catalog = B.mart_catalog(spark.newSession(), tiny_dir, root).collect()
    assert len(catalog) == 160 and len({(r.output_name, r.column_name) for r in catalog}) == 160
    assert all(r.output_description.strip() and r.column_description.strip() for r in catalog)
    facts = [r for r in catalog if r.output_name == "fact_domains"]
    assert [(r.column_position, r.column_name, r.data_type) for r in facts][-3:] == [
        (11, "ends_at", "date"), (12, "dw_created_at", "timestamp"), (13, "dw_updated_at", "timestamp"),
    ]
    # Whoever reads a table's files, by whatever means, finds the same texts.
    version = TableStore(spark, root).current_version("fact_domains")
    plain = spark.newSession().read.parquet(f"{root}/fact_domains/{version}").schema
    assert [f.metadata["comment"] for f in plain] == [r.column_description for r in facts]


def test_one_table_is_rebuilt_from_the_stored_others(spark, tiny_dir, tmp_path, reference_build):
    root = str(tmp_path / "mart")
    with pytest.raises(ValueError):
        B.mart_table_rebuild(spark, tiny_dir, "int_domains", root)
    report = B.mart_table_rebuild(spark, tiny_dir, root=root).collect()
    assert [r.output_name for r in report if r.rebuilt] == ["dim_customers"] and len(report) == 9
    got, ref = TableStore(spark, root), TableStore(spark, reference_build[0])
    assert {name: len(list(got.versions(name))) for name in B.MART_TABLES} == {
        name: 1 + (name == "dim_customers") for name in B.MART_TABLES
    }
    audit = ("dw_created_at", "dw_updated_at")
    rows = [Counter(tuple(r) for r in s.read("dim_customers").drop(*audit).collect()) for s in (got, ref)]
    assert rows[0] == rows[1]


def test_a_table_job_replaces_its_table_only(spark, tiny_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "mart"))
    for _ in range(2):
        stored = B.write_mart_table(spark, tiny_dir, "dim_customers_history", store.root)
    assert stored.inputFiles() == store.read("dim_customers_history").inputFiles()
    assert [name for name in B.MART_TABLES if store.exists(name)] == ["dim_customers_history"]


def test_star_schema_entry_returns_the_metrics(spark, tiny_dir, tmp_path):
    metrics = B.star_schema_entry(spark, tiny_dir, root=str(tmp_path / "mart"))
    assert metrics.columns[0] == "snapshot_dt" and metrics.count() <= 25


def test_table_store_keeps_the_old_version_until_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(3))
    v1 = store.current_version("t")
    # A version folder without a commit file (an interrupted write) stays invisible.
    spark.range(10).write.parquet(f"{store.table_dir('t')}/v-unfinished")
    assert store.current_version("t") == v1 and store.read("t").count() == 3
    store.write("t", spark.range(5))
    assert store.read("t").count() == 5


def test_build_on_odd_rows_matches_sql(spark, odd_dir, duck_odd, tmp_path):
    from chronomart.plans import models_sql
    from tests.conftest import assert_same_rows

    root = str(tmp_path / "mart")
    metrics = B.star_schema_entry(spark, odd_dir, root=root)
    assert_same_rows(metrics, duck_odd, models_sql.SNAPSHOT_METRICS_SQL)
    cube = TableStore(spark, root).read("cube_customers_snapshots_last_24m")
    assert dict(cube.dtypes)["snapshot_dt"] == "date"
    assert_same_rows(cube, duck_odd, models_sql.SNAPSHOT_CUBE_SQL)


def _stored_steps(spark) -> set[str]:
    return {str(p) for p in Path(checkpoint_root(spark)).glob("chronomart-*/*")}


def test_a_build_and_a_table_job_leave_no_steps_behind(spark, tiny_dir, tmp_path):
    before = _stored_steps(spark)
    B.full_build(spark, tiny_dir, root=str(tmp_path / "mart"))
    B.write_mart_table(spark, tiny_dir, "dim_customers_history", root=str(tmp_path / "mart"))
    assert _stored_steps(spark) == before


def test_monthly_metrics_leave_only_their_result_behind(spark, tiny_dir):
    before = _stored_steps(spark)
    metrics = models.snapshot_metrics_last_24m(spark, tiny_dir)
    assert len(_stored_steps(spark) - before) == 1 and metrics.count() > 0
