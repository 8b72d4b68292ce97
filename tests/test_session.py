"""Stored steps: what a job leaves in the shared checkpoint folder."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from chronomart.session import checkpoint_root, cut_lineage, stores_result


def _tables(spark) -> set[str]:
    root = urlparse(checkpoint_root(spark)).path
    return {os.path.join(folder, name) for folder, names, _ in os.walk(root) for name in names}


def test_a_job_keeps_its_result_and_removes_its_steps(spark):
    @stores_result
    def doubled(df):
        return cut_lineage(df.withColumn("n", F.col("id") * 2)).select("n")

    @stores_result
    def summed(df):
        return doubled(cut_lineage(df)).agg(F.sum("n").alias("n"))

    given = cut_lineage(spark.range(5))
    before = _tables(spark)
    result = summed(given)
    assert len(_tables(spark) - before) == 1
    assert before <= _tables(spark)
    assert result.first()["n"] == 20
    assert given.count() == 5
