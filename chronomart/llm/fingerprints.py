"""Fingerprints of texts that stay alike when a part of the text changes.

A fingerprint keeps a text's improbable features. Every window of 64 bytes has a level of entropy, and
a level is the rarer, the fewer windows of the whole corpus have it. In every stretch of text, the
window of the rarest level is selected and entered into a Bloom filter; after a number of features a
new filter begins, which makes a chain. Two fingerprints are compared filter by filter: the bits in
common, less those expected by chance, as a share of the most that could be in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.text_arrays import BLOCK_BYTES, blocks, gram_hashes, mix, sliding_minimum, utf8

WINDOW = 64
LEVELS = 256
FILTER_BITS = 2048
FILTER_FEATURES = 128
BITS_EACH = 5
# Long texts are measured in parts of this size, which bounds the memory for them.
_PART_BYTES = 1 << 20
_CLASSES = np.arange(16, dtype=np.uint8)[:, None]
# Bytes fall into 16 classes by their low bits, which tell the letters of a text apart best.
_CLASS_OF = (np.arange(256) & 15).astype(np.uint8)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The level of collision entropy of every window: 0 if all bytes are of one class, up to 255."""
    if len(data) > _PART_BYTES + WINDOW:
        # Parts overlap by all but one byte of a window, so each window is in one of them.
        return np.concatenate([entropy_levels(data[at : at + _PART_BYTES + WINDOW - 1]) for at in range(0, len(data) - WINDOW + 1, _PART_BYTES)])
    if len(data) < WINDOW:
        return np.zeros(0, np.uint8)
    counts = np.zeros((16, len(data) + 1), np.uint8)
    np.cumsum(_CLASS_OF[data] == _CLASSES, axis=1, dtype=np.uint8, out=counts[:, 1:])
    # The running counts wrap around, their differences over a window don't.
    within = (counts[:, WINDOW:] - counts[:, :-WINDOW]).astype(np.uint16)
    collisions = np.einsum("ij,ij->j", within, within)
    entropy = np.log2(WINDOW**2 / np.arange(1, WINDOW**2 + 1)) / 4
    return np.minimum(entropy * LEVELS, LEVELS - 1).astype(np.uint8)[collisions - 1]


def level_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of each level over all texts of ``docs``: 0 for the one that fewest windows have."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            data, bounds = utf8(batch.column(0))
            for first, end in blocks(bounds, BLOCK_BYTES // 4):
                levels = entropy_levels(data[bounds[first] : bounds[end]])
                # Windows that reach into the next text count as none.
                text_end = np.repeat(bounds[first + 1 : end + 1], np.diff(bounds[first : end + 1]))[: len(levels)]
                inside = np.arange(len(levels)) + bounds[first] + WINDOW <= text_end
                total += np.bincount(levels[inside], minlength=LEVELS)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found, pa.int32()), pa.array(total[found])], names=["level", "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    rows = texts.mapInArrow(count, "level int, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(LEVELS, np.int64)
    for row in rows:
        totals[row["level"]] = row["n"]
    return np.argsort(np.argsort(totals, kind="stable"), kind="stable")


def features(text: bytes, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows of ``text`` in order; a shorter text is one feature."""
    if len(text) < WINDOW:
        digest = hashlib.blake2b(text, digest_size=8).digest()
        return np.frombuffer(digest, np.uint64) if text else np.zeros(0, np.uint64)
    data = np.frombuffer(text, np.uint8)
    keys = ranks[entropy_levels(data)].astype(np.uint64) << np.uint64(56) | gram_hashes(data, WINDOW) >> np.uint64(8)
    lowest = sliding_minimum(keys, min(WINDOW, len(keys)))
    return lowest[np.append(True, lowest[1:] != lowest[:-1])]


def bloom_filters(found: np.ndarray) -> np.ndarray:
    """A chain of filters, one row of bytes each, for ``found`` features."""
    chain = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    bits = mix(found)
    row = np.arange(len(found)) // FILTER_FEATURES
    for i in range(BITS_EACH):
        chain[row, (bits >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = 1
    return np.packbits(chain, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two chains are: 0 (no more than by chance) to 1 (one is part of the other)."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    of_a, of_b = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b))
    best = np.zeros(len(a))
    for i, one in enumerate(a):
        common = np.bitwise_count(one & b).sum(axis=1, dtype=np.int64)
        chance = of_a[i] * of_b / FILTER_BITS
        most = np.minimum(of_a[i], of_b)
        best[i] = max(0.0, float(((common - chance) / np.maximum(most - chance, 1e-9)).max()))
    return float(min(1.0, (best * of_a).sum() / of_a.sum()))


def _with_followers(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` in ranges of ``doc_id``, each closed by a copy of the row that follows it.

    The copies save a second shuffle: every row then finds the next one in its own range.
    """
    count = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # A table without rows has no quantiles, but needs two ranges like any other.
    inner = docs.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.1 / count) or [0.0]
    edges = [-float("inf"), *sorted(set(inner)), float("inf")]
    place = Bucketizer(splits=edges, inputCol="at", outputCol="range", handleInvalid="keep")
    placed = place.transform(docs.withColumn("at", F.col("doc_id").cast("double"))).withColumn("range", F.col("range").cast("int"))
    firsts = sorted((r["range"], r["first"]) for r in placed.groupBy("range").agg(F.min("doc_id").alias("first")).collect())
    hosts = [(at, first, firsts[i - 1][0]) for i, (at, first) in enumerate(firsts)]
    # One row for each range.
    table = docs.sparkSession.createDataFrame(hosts, "range int, first long, host int")
    own = F.struct("range", F.lit(False).alias("copy"))
    copied = F.struct(F.col("host").alias("range"), F.lit(True).alias("copy"))
    to = F.when(F.col("doc_id") == F.col("first"), F.array(own, copied)).otherwise(F.array(own))
    return placed.join(F.broadcast(table), "range").select("doc_id", "text", F.explode(to).alias("to")), len(firsts)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    size = len(text) // 4
    return text[: len(text) - size] + following[:size]


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and how they take an edit.

    ``docs`` has ``doc_id`` and ``text``. Each document is also fingerprinted with its last quarter
    replaced by the start of the next document's text, in order of ``doc_id``; the first follows the
    last. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (filters in Base64), ``near_edited`` and ``near_next`` (likeness to the
    edited text's fingerprint and to the next document's, 0 to 1). An empty text has an empty
    fingerprint, like that of other empty texts only. Rows without ``doc_id`` have no place in the
    order and are left out; rows that repeat one follow each other in the order of their texts.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranks = level_ranks(texts)

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chain(text: str) -> np.ndarray:
            return bloom_filters(features(text.encode(), ranks))

        def written(filters: np.ndarray) -> str:
            return base64.b64encode(filters.tobytes()).decode()

        at = doc = text = own = None
        for batch in batches:
            rows = []
            for next_doc, next_text, to in zip(*(c.to_pylist() for c in batch.columns)):
                following = chain(next_text)
                if at == to["range"] and doc is not None:
                    other = edited(text, next_text)
                    changed = chain(other)
                    rows.append((doc, len(text), hashlib.sha256(other.encode()).hexdigest(), written(own), written(changed),
                                 likeness(own, changed), likeness(own, following)))
                at, doc, text, own = to["range"], None if to["copy"] else next_doc, next_text, following
            columns = zip(*rows) if rows else [()] * 7
            kinds = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    followed, count = _with_followers(texts)
    return followed.repartition(max(count, 1), "to.range").sortWithinPartitions("to.range", "to.copy", "doc_id", "text").mapInArrow(
        report, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
                " near_edited double, near_next double"
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return fingerprint_report(spark.read.parquet(f"{source_dir}/documents.parquet"))
