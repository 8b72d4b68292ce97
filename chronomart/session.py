"""Spark session helpers shared by the jobs, the command line and the tests."""

from __future__ import annotations

import atexit
import functools
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins by the measured size of each side
# and splits skewed join partitions; dates and timestamps are interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins that follow each other on one key are split as well, at the price of another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Checkpoint files of this application are removed once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "chronomart",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the settings above.

    ``checkpoint_dir`` is only applied when the cluster names none in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the build needs a shared folder to cut lineage"
        )
    return root


_RUN_ID = uuid.uuid4().hex[:12]
_RUN_FOLDERS: set[str] = set()
# Tables stored since the innermost job marked with ``stores_result`` or block of ``removes_steps`` began.
_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def _remove_run_folders() -> None:
    """Remove the lineage-cut folders this process created (and nothing else) when it exits."""
    sc = SparkContext._active_spark_context
    for folder in _RUN_FOLDERS:
        try:
            if sc is not None:
                path = sc._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
            elif urlparse(folder).scheme in ("", "file"):
                shutil.rmtree(urlparse(folder).path, ignore_errors=True)
        except Exception:
            pass


atexit.register(_remove_run_folders)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and return it read back.

    The stored copy survives lost executors, fixes values that depend on row order (such as
    positions after a sort), and keeps the logical plans of later stages small. Parquet keeps the
    copy columnar and compressed, and it is written in a single pass. The folder of this process
    is removed when the process exits. The shuffle files that led to the copy are of no more use: Spark removes
    them when the driver collects garbage, which may otherwise take half an hour.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark).rstrip('/')}/chronomart-{_RUN_ID}"
    _RUN_FOLDERS.add(folder)
    path = f"{folder}/{uuid.uuid4().hex}"
    steps = _STEPS.get()
    if steps is not None:
        steps.append(path)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(path)


@contextmanager
def removes_steps(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``cut_lineage`` stores inside the block when it ends, and their shuffle files.

    For blocks that leave nothing to be computed from those tables, as they write their result elsewhere.
    """
    outer = _STEPS.set([])
    try:
        yield
        steps = _STEPS.get()
    finally:
        _STEPS.reset(outer)
    _remove(spark, steps)


def _remove(spark: SparkSession, steps: list[str]) -> None:
    sc = spark.sparkContext
    for step in steps:
        path = sc._jvm.org.apache.hadoop.fs.Path(step)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
    sc._jvm.System.gc()


def stores_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``job`` store its result with ``cut_lineage`` and remove every table it stored on the way.

    For jobs whose result is much smaller than their steps. Shuffle files go as well.
    """

    @functools.wraps(job)
    def run(*args: object, **kwargs: object) -> DataFrame:
        outer = _STEPS.set([])
        try:
            result = job(*args, **kwargs)
            steps = _STEPS.get()
        finally:
            _STEPS.reset(outer)
        stored = cut_lineage(result)
        del result
        _remove(stored.sparkSession, steps)
        return stored

    return run
