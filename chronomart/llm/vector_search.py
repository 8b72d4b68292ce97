"""Exact top-k search by inner product with a three-phase uniform threshold.

Vectors are cut into slices of dimensions, and a score is the sum of one local score per slice.

1. Every block of vectors gathers its best local scores of each slice, and completes their sums. The
   k-th best of these over all blocks is a safe cutoff: no worse vector can be in the answer.
2. A score that reaches the cutoff has a local score of at least the cutoff divided by the number of
   slices. With the cutoffs broadcast to the blocks, all vectors with such an entry are collected.
3. The remaining scores of those vectors are resolved exactly.

Queries and vectors are held in blocks of bounded size; each block of queries visits every block of
vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.session import cut_lineage

SLICES = 4
BLOCK_VECTORS = 2048
BLOCK_QUERIES = 512
SCALE = 256

_SCORES = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, key: str = "vec_id", values: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v``: components times 256, rounded down; unusable vectors are left out."""
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(values, lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where(F.col(key).isNotNull() & F.col(values).isNotNull() & usable).select(
        F.col(key).cast("long").alias("vec_id"), scaled.alias("v")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Integer vectors as rows; missing dimensions count as 0."""
    rows = column.to_pylist()
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _local_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products by slice: slice, query, vector. Exact as long as they fit 53 bits, else 64."""
    width = max(queries.shape[1], vectors.shape[1], 1)
    q, v = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * width
    kind = np.float64 if largest < 2**53 else np.int64
    edges = np.linspace(0, width, SLICES + 1).astype(int)
    return np.stack([(q[:, a:b].astype(kind) @ v[:, a:b].T.astype(kind)).astype(np.int64) for a, b in zip(edges, edges[1:])])


def _visit(blocks: DataFrame, queries: DataFrame, k: int, collect: bool) -> DataFrame:
    """Scores of each block of queries against each block of vectors, above the cutoffs if known."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_id, v_id, cut = (np.array(batch.column(i)[row].as_py(), np.int64) for i in (0, 2, 4))
                q, v = (_matrix(batch.column(i)[row].values) for i in (1, 3))
                local = _local_scores(q, v)
                total = local.sum(axis=0)
                own = q_id[:, None] == v_id[None, :]
                if collect:
                    wanted = (local * SLICES >= cut[None, :, None]).any(axis=0) & ~own
                    wanted &= total >= cut[:, None]
                else:
                    wanted = np.zeros(total.shape, dtype=bool)
                    local[:, own] = np.iinfo(np.int64).min
                    best = min(k, len(v_id))
                    for of_slice in local:
                        top = np.argpartition(-of_slice.astype(np.float64), best - 1, axis=1)[:, :best]
                        np.put_along_axis(wanted, top, True, axis=1)
                    wanted &= ~own
                    # No more than k sums of a block can raise the cutoff.
                    if total.shape[1] > k:
                        known = np.where(wanted, total, np.iinfo(np.int64).min)
                        wanted &= total >= np.partition(known, -k, axis=1)[:, -k][:, None]
                i, j = np.nonzero(wanted)
                yield pa.record_batch([pa.array(q_id[i]), pa.array(v_id[j]), pa.array(total[i, j])],
                                      names=["query_id", "vec_id", "score"])

    pairs = blocks.withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(queries.count() - 1))))
    joined = pairs.join(queries, pairs["to"] == queries["number"])
    return joined.select("q_ids", "q", "v_ids", "v", "cuts").mapInArrow(score, _SCORES)


def _blocks(rows: DataFrame, size: int, columns: dict[str, str]) -> DataFrame:
    """``rows`` gathered into about equal blocks of at most some more than ``size`` rows."""
    count = max(1, -(-rows.count() // size))
    return rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("number")).agg(
        F.collect_list(F.struct(*columns)).alias("rows")
    ).select("number", *[F.col(f"rows.{c}").alias(name) for c, name in columns.items()])


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    ``vectors`` is the result of ``integer_vectors``; ``is_query`` tells which rows are queries,
    each of which is compared with every row of another ``vec_id``. Rows that repeat a ``vec_id``
    count once, with the smallest vector. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; equal scores rank by ``vec_id``, and a query with fewer candidates gets them all.
    """
    rows = cut_lineage(vectors.groupBy("vec_id").agg(F.min("v").alias("v")))
    asked = rows.where(is_query)
    blocks = cut_lineage(_blocks(rows, BLOCK_VECTORS, {"vec_id": "v_ids", "v": "v"}))
    parts = {"vec_id": "q_ids", "v": "q", "cut": "cuts"}
    queries = cut_lineage(_blocks(asked.withColumn("cut", F.lit(0).cast("long")), BLOCK_QUERIES, parts))
    first = _best(_visit(blocks, queries, k, collect=False), k)
    lowest = cut_lineage(first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("cut")))
    # With fewer than k candidates, every one is wanted.
    cut = asked.join(lowest, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "v", F.coalesce("cut", F.lit(-(2**60))).alias("cut")
    )
    queries = cut_lineage(_blocks(cut, BLOCK_QUERIES, parts))
    return _best(_visit(blocks, queries, k, collect=True), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = integer_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
