"""Source reading: declared schemas are enforced; the static dimensions have their fixed shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chronomart.__main__ import main
from chronomart.sources.reader import SourceSchemaError, read_source
from chronomart.sources.static import dim_countries, dim_date


def write_sources(spark, folder, small_dir, change=None):
    for name in ("aspnet_membership", "aspnet_profile", "domain_group", "domain_versions"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet").limit(50)
        if change and name == change[0]:
            df = change[1](df)
        df.write.parquet(f"{folder}/{name}.parquet")


def test_missing_column_fails(spark, small_dir, tmp_path):
    write_sources(spark, tmp_path, small_dir, ("domain_versions", lambda df: df.drop("is_temp_domains")))
    with pytest.raises(SourceSchemaError, match="missing column is_temp_domains"):
        read_source(spark, str(tmp_path), "domain_versions")


def test_type_mismatch_fails(spark, small_dir, tmp_path):
    write_sources(
        spark, tmp_path, small_dir,
        ("domain_group", lambda df: df.withColumn("customer_id", F.col("customer_id").cast("string"))),
    )
    with pytest.raises(SourceSchemaError, match="customer_id is string"):
        read_source(spark, str(tmp_path), "domain_group")


def test_declared_sources_keep_every_row(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/aspnet_profile.parquet").count()
    assert read_source(spark, small_dir, "aspnet_profile").count() == raw


def test_country_dimension_shape(spark):
    rows = {r.country_iso_code_2_digits: r for r in dim_countries(spark).collect()}
    assert len(rows) == 249
    assert rows["NA"].country_name == "Namibia"
    assert rows["VG"].country_name == rows["VI"].country_name == "Virgin Islands"
    assert rows["DE"].country_iso_code_3_digits == "DEU"
    assert "XK" not in rows and "UK" not in rows


def test_calendar_shape(spark):
    cal = dim_date(spark)
    first, last, n = cal.selectExpr("min(date_sk)", "max(date_sk)", "count(*)").first()
    assert (first, n) == (dt.date(2010, 1, 1), 365001) and (last - first).days == 365000
    q = cal.where("date_sk = DATE'2024-05-17'").first()
    assert (q.quarter_start_dt, q.quarter_end_dt) == (dt.date(2024, 4, 1), dt.date(2024, 6, 30))
    assert (q.year_end_dt, q.month_end_dt) == (dt.date(2024, 12, 31), dt.date(2024, 5, 31))


def test_command_line_runs_a_profile(spark, tiny_dir, capsys):
    main(["signups_per_year", tiny_dir, "--show", "3"])
    assert "signup_year" in capsys.readouterr().out
