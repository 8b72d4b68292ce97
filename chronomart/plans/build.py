"""Build jobs: the full star-schema build, its resumable form, and a cube-only rebuild.

A build reads the four sources once, builds the outputs in dependency order, writes the nine
mart tables (names starting ``dim_``, ``fact_`` or ``cube_``) as atomically replaced Parquet
tables and publishes the ten staging, intermediary and metric outputs as session views, whose rows
are stored as well so that later sessions can open them. All audit columns of a build carry its one
build timestamp.

Layout under the build root::

    <root>/<table>/v-<token>/...         table versions (see ``TableStore``)
    <root>/_stages/<build>/<stage>/...   rows of the views and intermediate results of one build
    <root>/_builds/<build>/<output>.json one marker per finished output, with its row count

Because every key has a total order, rebuilding an output gives exactly the same rows, so a
restarted build may keep what an earlier attempt finished and build only the rest.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronomart.plans import descriptions, mart, semantic
from chronomart.plans.star import OUTPUTS, StarSchema
from chronomart.session import removes_steps
from chronomart.sources.reader import Sources, read_sources
from chronomart.sources.sinks import FileSystem, TableStore, publish_view

KINDS = dict(OUTPUTS)
# Tables written partitioned, so that filters on these columns skip whole folders.
PARTITIONING = {"cube_customers_snapshots_last_24m": ["snapshot_dt"]}
MART_TABLES = [name for name, kind in OUTPUTS if kind == "table"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("output_name", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)
CATALOG_SCHEMA = (
    "output_name string, kind string, column_position int, column_name string, data_type string, output_description string,"
    " column_description string"
)
RESUME_SCHEMA = T.StructType(REPORT_SCHEMA.fields + [T.StructField("rebuilt", T.IntegerType(), False)])


def default_root(spark: SparkSession, source_dir: str) -> str:
    """A build root in the session's warehouse, one per source folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", source_dir.rstrip("/").split("/")[-1]) or "sources"
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:10]
    return f"{warehouse}/chronomart/{base}-{digest}"


def build_token(build_ts: dt.datetime) -> str:
    """A new name for a build, in the order in which builds start; a repeated timestamp gets another."""
    return f"b{time.time_ns():020d}-{build_ts.strftime('%Y%m%dT%H%M%S%fZ')}"


def store_output(store: TableStore, name: str, df: DataFrame, build: str | None = None) -> str:
    """Write the output ``name`` with its descriptions; return the new version."""
    meta = {"build": build, "description": descriptions.OUTPUTS[name]}
    return store.write_version(name, descriptions.with_descriptions(name, df), PARTITIONING.get(name), meta)


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Build:
    """One build of the star schema into ``root`` with a fixed build timestamp."""

    def __init__(self, spark: SparkSession, sources: Sources, root: str, build_ts: dt.datetime,
                 months: int = 24, token: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.build_ts = build_ts
        self.token = token or build_token(build_ts)
        self.tables = TableStore(spark, self.root)
        self.stages = TableStore(spark, f"{self.root}/_stages/{self.token}")
        self.fs = FileSystem(spark, self.root)
        self.progress = f"{self.root}/_builds/{self.token}"
        self.star = StarSchema(
            spark,
            sources,
            build_ts=build_ts,
            materialize=self._materialize,
            publish=self._publish,
            months=months,
        )
        self.star.preload = self._preload
        # All that a later output reads is stored with the build, so steps on the way can go with each output.
        self.star.stages = ("profile_states", "domain_group_keys")
        self._versions: dict[str, str] = {}
        self.report: list[tuple[str, str, int, int]] = []

    # progress markers
    def _marker(self, name: str) -> str:
        return f"{self.progress}/{name}.json"

    def finished(self, name: str) -> dict | None:
        marker = self._marker(name)
        return json.loads(self.fs.read_text(marker)) if self.fs.exists(marker) else None

    def _record(self, name: str, info: dict) -> None:
        self.fs.create_new(self._marker(name), json.dumps(info))

    def start(self) -> None:
        self.fs.create_new(
            f"{self.progress}/_started", json.dumps({"build_ts": self.build_ts.isoformat()})
        )

    # hooks of the model graph
    def _materialize(self, name: str, df: DataFrame) -> DataFrame:
        if self.stages.exists(name):
            return self.stages.read(name)
        return self.stages.write(name, df)

    def _preload(self, name: str) -> DataFrame | None:
        """An output finished by an earlier attempt of this build is read instead of rebuilt."""
        info = self.finished(name) if name in KINDS else None
        if not info:
            return None
        if KINDS[name] == "table":
            self.tables.make_current(name, info["version"])
        return publish_view(self._store(name).read_version(name, info["version"]), name)

    def _store(self, name: str) -> TableStore:
        return self.tables if KINDS[name] == "table" else self.stages

    def _publish(self, name: str, df: DataFrame) -> DataFrame:
        store = self._store(name)
        version = store_output(store, name, df, self.token)
        self._versions[name] = version
        return publish_view(store.read_version(name, version), name)

    def run(self) -> list[tuple[str, str, int, int]]:
        """Build every output not yet finished; return (name, kind, rows, rebuilt) per output."""
        self.start()
        report = []
        for name, kind in OUTPUTS:
            info = self.finished(name)
            if info is not None:
                self.star.get(name)
                report.append((name, kind, int(info["row_count"]), 0))
                continue
            with removes_steps(self.spark):
                df = self.star.get(name)
            rows = df.count()
            self._record(name, {"kind": kind, "row_count": rows, "version": self._versions[name]})
            report.append((name, kind, rows, 1))
        self.fs.create_new(f"{self.progress}/_finished", json.dumps({"outputs": len(report)}))
        return report


def _unfinished_build(spark: SparkSession, root: str) -> tuple[str, dt.datetime] | None:
    """Name and timestamp of the latest build, if it was started and not finished.

    Builds older than a finished one are never taken up again: that would mix the two.
    """
    fs = FileSystem(spark, root)
    for token in reversed(fs.list_names(f"{root}/_builds")):
        folder = f"{root}/_builds/{token}"
        if fs.exists(f"{folder}/_finished"):
            return None
        if fs.exists(f"{folder}/_started"):
            return token, dt.datetime.fromisoformat(json.loads(fs.read_text(f"{folder}/_started"))["build_ts"])
    return None


def run_full_build(spark: SparkSession, sources: Sources, root: str,
                   build_ts: dt.datetime | None = None) -> Build:
    build = Build(spark, sources, root, build_ts or now_utc())
    build.report = build.run()
    return build


def full_build(spark: SparkSession, source_dir: str, root: str | None = None,
               build_ts: dt.datetime | None = None) -> DataFrame:
    """Rebuild the whole star schema from ``source_dir``; one row per output with its row count."""
    root = root or default_root(spark, source_dir)
    build = run_full_build(spark, read_sources(spark, source_dir), root, build_ts)
    return spark.createDataFrame([r[:3] for r in build.report], REPORT_SCHEMA)


def build_resume(spark: SparkSession, source_dir: str, root: str | None = None,
                 build_ts: dt.datetime | None = None) -> DataFrame:
    """Finish the latest unfinished build (or start one) so the outputs equal one whole build.

    The timestamp recorded by the unfinished build is reused; a new build gets ``build_ts``. Outputs that an
    earlier attempt finished are kept (``rebuilt`` = 0); the others are built now.
    """
    root = root or default_root(spark, source_dir)
    token, ts = _unfinished_build(spark, root) or (None, build_ts or now_utc())
    build = Build(spark, read_sources(spark, source_dir), root, ts, token=token)
    return spark.createDataFrame(build.run(), RESUME_SCHEMA)


def _visible(spark: SparkSession, root: str) -> dict[str, tuple[TableStore, str, dict]]:
    """Where each output of the latest finished build is stored: store, version and its metadata."""
    fs, tables = FileSystem(spark, root), TableStore(spark, root)
    finished = [t for t in fs.list_names(f"{root}/_builds") if fs.exists(f"{root}/_builds/{t}/_finished")]
    if not finished:
        raise FileNotFoundError(f"no finished build under {root}")
    stages = TableStore(spark, f"{root}/_stages/{finished[-1]}")
    found = {}
    for name, kind in OUTPUTS:
        store = tables if kind == "table" else stages
        version, meta = next((v, m) for v, m in store.versions(name) if m.get("build") in (None, *finished))
        found[name] = store, version, meta
    return found


def open_mart(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Make all outputs of the mart under ``root`` readable by name in this session.

    Shows the latest finished build, and tables replaced on their own since. Nothing is computed or
    changed, and a build that has not finished is never seen. Fails if none has finished.
    """
    return {name: publish_view(store.read_version(name, version), name) for name, (store, version, _) in _visible(spark, root).items()}


def _finished_mart(spark: SparkSession, source_dir: str, root: str) -> dict[str, DataFrame]:
    """The finished mart under ``root``; if there is none, it is built first."""
    try:
        return open_mart(spark, root)
    except FileNotFoundError:
        run_full_build(spark, read_sources(spark, source_dir), root)
        return open_mart(spark, root)


def mart_catalog(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every column of the finished mart with its type and meaning, as stored with the outputs."""
    root = root or default_root(spark, source_dir)
    _finished_mart(spark, source_dir, root)
    rows = [
        (name, KINDS[name], place, field.name, field.dataType.simpleString(), meta["description"], field.metadata["comment"])
        for name, (store, version, meta) in _visible(spark, root).items()
        for place, field in enumerate(store.read_version(name, version).schema, 1)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def opened_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Open the mart under ``root`` and report each output: its kind, rows and build time."""
    report = None
    for name, df in open_mart(spark, root).items():
        built = F.max("dw_created_at") if "dw_created_at" in df.columns else F.lit(None)
        row = df.agg(F.count("*").alias("row_count"), built.cast("timestamp").alias("built_at")).select(
            F.lit(name).alias("output_name"), F.lit(KINDS[name]).alias("kind"), "row_count", "built_at"
        )
        report = row if report is None else report.union(row)
    return report


def mart_open(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Open the finished mart of ``source_dir`` in a new session and report each output; see ``open_mart``."""
    root = root or default_root(spark, source_dir)
    _finished_mart(spark, source_dir, root)
    return opened_outputs(spark.newSession(), root)


def write_mart_table(spark: SparkSession, source_dir: str, name: str, root: str | None = None) -> DataFrame:
    """Compute the mart table ``name`` from the sources, replace it, and return the stored rows."""
    star = StarSchema(spark, read_sources(spark, source_dir), build_ts=now_utc())
    tables = TableStore(spark, root or default_root(spark, source_dir))
    with removes_steps(spark):
        version = store_output(tables, name, star.get(name))
    return tables.read_version(name, version)


def mart_table_rebuild(spark: SparkSession, source_dir: str, name: str = "dim_customers",
                       root: str | None = None) -> DataFrame:
    """Recompute one mart table and replace only that one; report the rows of all nine.

    Other mart tables it depends on are read as stored; staging and intermediary results follow
    the sources as they are now. Builds the whole mart first if there is none.
    """
    if name not in MART_TABLES:
        raise ValueError(f"{name!r} is not one of the mart tables {MART_TABLES}")
    root = root or default_root(spark, source_dir)
    stored, tables = _finished_mart(spark, source_dir, root), TableStore(spark, root)
    star = StarSchema(spark, read_sources(spark, source_dir), build_ts=now_utc())
    star.preload = lambda wanted: stored[wanted] if wanted in MART_TABLES and wanted != name else None
    with removes_steps(spark):
        version = store_output(tables, name, star.get(name))
    stored[name] = publish_view(tables.read_version(name, version), name)
    rows = [(table, stored[table].count(), int(table == name)) for table in MART_TABLES]
    return spark.createDataFrame(rows, "output_name string, row_count long, rebuilt int")


def rebuild_cube(spark: SparkSession, root: str, months: int = 24) -> DataFrame:
    """Recompute the snapshot cube from the mart tables of the finished build and replace only that table."""
    stored, tables = open_mart(spark, root), TableStore(spark, root)
    name = "cube_customers_snapshots_last_24m"
    with removes_steps(spark):
        cube = mart.cube_customers_snapshots(
            stored["fact_domains"],
            stored["dim_customers_domain_groups_history_bridge"],
            stored["dim_customers_history"],
            stored["dim_product_specs"],
            months,
        )
        version = store_output(tables, name, cube)
    return publish_view(tables.read_version(name, version), name)


def cube_rebuild(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the cube of the mart of ``source_dir``, building the mart first if there is none."""
    root = root or default_root(spark, source_dir)
    _finished_mart(spark, source_dir, root)
    return rebuild_cube(spark, root)


def star_schema_entry(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the full build, then return the monthly metrics from the cube table it wrote."""
    root = root or default_root(spark, source_dir)
    run_full_build(spark, read_sources(spark, source_dir), root)
    return semantic.snapshot_metrics(TableStore(spark, root).read("cube_customers_snapshots_last_24m"))
