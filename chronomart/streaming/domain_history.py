"""Maintain the collapsed domain state history while domain version rows arrive as a stream.

Each micro-batch is pre-aggregated to one row per distinct state (earliest start, latest end)
and appended under a new folder named by its batch id. The maintained history is the aggregate of all
finished batch outputs. Minimum and maximum are idempotent and order-free, so the result does not depend on
how rows are split into batches, on their order, on late rows, or on repeated rows, and a batch
replayed after a restart changes nothing. Compaction folds finished batches into one stored
version that records the batches it covers, so reads stay cheap as batches accumulate. It is a job of
its own that may run at any time, also beside the stream. Progress lives in the query's checkpoint
location; no streaming state grows with the history, and every batch costs time in proportion to its
own size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chronomart.plans.staging import stg_domains_history
from chronomart.sources.schemas import SOURCE_SCHEMAS
from chronomart.sources.sinks import FileSystem, TableStore

STATE_COLUMNS = ["domain_id", "domain_group_id", "is_temp_domains", "full_subpage_count"]
COMPACTED = "domain_history"


def _write_batch(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Every attempt writes a folder of its own and nothing is overwritten. A batch replayed
        # after a restart may be stored twice, which the min / max merge absorbs.
        name = f"batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        stg_domains_history(batch).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/batches/{name}")
        FileSystem(batch.sparkSession, root).create_new(f"{root.rstrip('/')}/finished/{name}", "")

    return write


def start_domain_history_stream(
    spark: SparkSession,
    source_path: str,
    root: str,
    checkpoint_location: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream of domain version files at ``source_path`` (a folder or glob).

    ``root`` receives the batch outputs; ``checkpoint_location`` records progress for restarts.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["domain_versions"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source_path)
    writer = (
        rows.writeStream.foreachBatch(_write_batch(root))
        .option("checkpointLocation", checkpoint_location)
        .queryName("domain_history")
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_folders(spark: SparkSession, root: str) -> list[str]:
    """Batch folders whose write finished: one listing of the markers written after them."""
    names = FileSystem(spark, root).list_names(f"{root.rstrip('/')}/finished")
    return [name for name in names if not name.startswith(".")]


def read_domain_history(spark: SparkSession, root: str) -> DataFrame:
    """The maintained history: one row per distinct state with its earliest start and latest end.

    Reads the latest compacted version (if any) and the batch folders it does not cover.
    """
    schema = SOURCE_SCHEMAS["domain_versions"]
    store = TableStore(spark, f"{root.rstrip('/')}/compacted")
    meta = store.current_meta(COMPACTED) if store.exists(COMPACTED) else None
    covered = set(meta["batches"]) if meta else set()
    fresh = [
        f"{root.rstrip('/')}/batches/{name}"
        for name in _batch_folders(spark, root)
        if name not in covered
    ]
    parts = [store.read(COMPACTED)] if meta is not None else []
    if fresh:
        parts.append(spark.read.schema(schema).parquet(*fresh))
    if not parts:
        return spark.createDataFrame([], schema)
    stored = parts[0]
    for part in parts[1:]:
        stored = stored.unionByName(part)
    return stg_domains_history(stored.select(*schema.fieldNames()))


def compact_domain_history(spark: SparkSession, root: str) -> DataFrame:
    """Fold the compacted version and all finished batches into a new compacted version.

    The new version records which batch folders it covers, so later reads skip them; nothing is
    deleted. Returns the compacted history.
    """
    covered = _batch_folders(spark, root)
    merged = read_domain_history(spark, root)
    store = TableStore(spark, f"{root.rstrip('/')}/compacted")
    version = store.write_version(COMPACTED, merged, meta={"batches": covered})
    return store.read_version(COMPACTED, version)


def domain_history_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream the domain versions of ``source_dir`` into the maintained history and return it.

    The stream runs until every available file is processed. Running it again continues from the
    recorded progress, so rows already processed are neither lost nor counted twice.
    """
    from chronomart.plans.build import default_root

    root = root or f"{default_root(spark, source_dir)}/streams/domain_state_history"
    query = start_domain_history_stream(
        spark,
        f"{source_dir.rstrip('/')}/domain_versions*.parquet",
        root,
        f"{root}/_checkpoint",
    )
    query.awaitTermination()
    return read_domain_history(spark, root).select(*STATE_COLUMNS, "dw_valid_from", "dw_valid_to")


def domain_history_compaction(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Let the stream process all rows of ``source_dir``, compact its history, and return that."""
    from chronomart.plans.build import default_root

    root = root or f"{default_root(spark, source_dir)}/streams/domain_state_history"
    domain_history_stream(spark, source_dir, root)
    compact_domain_history(spark, root)
    return read_domain_history(spark, root).select(*STATE_COLUMNS, "dw_valid_from", "dw_valid_to")
