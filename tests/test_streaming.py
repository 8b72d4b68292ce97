"""The streamed domain history equals the batch one, whatever the batches and restarts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from chronomart.plans.staging import stg_domains_history
from chronomart.sources.reader import read_source
from chronomart.streaming.domain_history import read_domain_history, start_domain_history_stream


def as_counter(df):
    cols = ["domain_id", "domain_group_id", "is_temp_domains", "full_subpage_count", "dw_valid_from", "dw_valid_to"]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_split_late_and_restarted_stream(spark, odd_dir, tmp_path):
    versions = read_source(spark, odd_dir, "domain_versions")
    expected = as_counter(stg_domains_history(versions))
    # Split the rows into five arrival files in a shuffled order; the last ones arrive late.
    parts = versions.withColumn("__part", F.pmod(F.xxhash64("domain_id", "dw_valid_from", F.rand(7)), F.lit(5)))
    incoming = tmp_path / "incoming"
    for i in range(5):
        parts.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(
            str(incoming / f"part{i}")
        )
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    root, checkpoint = str(tmp_path / "history"), str(tmp_path / "checkpoint")

    def arrive(i):
        src = next((incoming / f"part{i}").glob("*.parquet"))
        (arrivals / f"part{i}.parquet").write_bytes(src.read_bytes())

    for i in (3, 0, 4):
        arrive(i)
    start_domain_history_stream(spark, str(arrivals), root, checkpoint, files_per_batch=1).awaitTermination()
    partial = as_counter(read_domain_history(spark, root))
    assert partial != expected
    for i in (1, 2):
        arrive(i)
    # A restart continues from the saved progress.
    start_domain_history_stream(spark, str(arrivals), root, checkpoint, files_per_batch=2).awaitTermination()
    assert as_counter(read_domain_history(spark, root)) == expected
    # Running again with nothing new changes nothing.
    start_domain_history_stream(spark, str(arrivals), root, checkpoint).awaitTermination()
    assert as_counter(read_domain_history(spark, root)) == expected


def test_compaction_keeps_the_history(spark, odd_dir, tmp_path):
    from chronomart.streaming.domain_history import compact_domain_history

    versions = read_source(spark, odd_dir, "domain_versions")
    expected = as_counter(stg_domains_history(versions))
    incoming = tmp_path / "arrivals"
    parts = versions.withColumn("__part", F.pmod(F.xxhash64("domain_id", "dw_valid_to"), F.lit(4)))
    for i in range(4):
        parts.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(str(incoming / f"p{i}"))
    arrivals = tmp_path / "files"
    arrivals.mkdir()
    root, checkpoint = str(tmp_path / "history"), str(tmp_path / "checkpoint")
    for i in (0, 1):
        (arrivals / f"p{i}.parquet").write_bytes(next((incoming / f"p{i}").glob("*.parquet")).read_bytes())
    start_domain_history_stream(spark, str(arrivals), root, checkpoint, files_per_batch=1).awaitTermination()
    compact_domain_history(spark, root)
    for i in (2, 3):
        (arrivals / f"p{i}.parquet").write_bytes(next((incoming / f"p{i}").glob("*.parquet")).read_bytes())
    start_domain_history_stream(spark, str(arrivals), root, checkpoint, files_per_batch=1).awaitTermination()
    assert as_counter(read_domain_history(spark, root)) == expected
    assert as_counter(compact_domain_history(spark, root)) == expected
    assert as_counter(read_domain_history(spark, root)) == expected
