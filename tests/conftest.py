"""Shared fixtures: one local Spark session, the test tables, and a DuckDB reference engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from chronomart.session import build_session
from chronomart.sources.reader import SOURCE_NAMES, source_path
from chronomart.sources.static import country_rows


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="chronomart-ckpt-")
    session = build_session(
        "local[4]",
        app_name="chronomart-tests",
        shuffle_partitions=4,
        checkpoint_dir=checkpoints,
        extra_conf={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(source_dir: str, spark) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_NAMES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_path(source_dir, name)}')"
        )
    con.execute(
        "CREATE TABLE dim_countries (country_iso_code_2_digits VARCHAR, "
        "country_iso_code_3_digits VARCHAR, country_name_official VARCHAR, country_name VARCHAR)"
    )
    con.executemany("INSERT INTO dim_countries VALUES (?, ?, ?, ?)", country_rows(spark))
    return con


@pytest.fixture(scope="session")
def duck_small(spark, small_dir):
    return duck_for(small_dir, spark)


@pytest.fixture(scope="session")
def duck_odd(spark, odd_dir):
    return duck_for(odd_dir, spark)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def rows_of_sql(con, sql, drop=()):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [cols[i] for i in keep], [tuple(_norm(r[i]) for i in keep) for r in cur.fetchall()]


def assert_same_rows(df, con, sql, drop=()):
    """The Spark result and the SQL result hold the same multiset of rows and the same columns."""
    s_cols, s_rows = rows_of_spark(df, drop)
    q_cols, q_rows = rows_of_sql(con, sql, drop)
    assert s_cols == q_cols
    s_count, q_count = Counter(s_rows), Counter(q_rows)
    missing = list((q_count - s_count).elements())[:5]
    extra = list((s_count - q_count).elements())[:5]
    assert not missing and not extra, f"missing {missing}\nextra {extra}"
