"""Removing long strings that repeat anywhere in a corpus, down to the byte.

Finding repeats takes three steps:

1. *Pieces.* Every window of ``WIDTH`` bytes has an anchor, the run of ``GRAM`` bytes in it with the
   smallest hash. Neighbouring windows mostly share their anchor, so a text falls into overlapping
   pieces, each holding the windows of one anchor. Equal windows have equal anchors wherever they
   stand, so they lie in pieces that can be brought together by the anchor alone.
2. *Equal pieces.* Of equal pieces, all but the first are repeated throughout.
3. *Sorted suffixes.* Different pieces with the same anchor, as at the edges of repeated passages,
   may share some windows. Their suffixes are sorted together by column-wise construction
   (``string_order``), where equal windows are neighbours with a long common prefix.

An anchor that very many different pieces share, such as the middle of a common phrase, would make a
large group; the windows of those pieces are compared by their own digest instead. Each batch of
documents passes on the first of its equal windows only, so that no window, however common, makes a
large group either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.llm.string_order import equal_windows
from chronomart.llm.text_arrays import BLOCK_BYTES, blocks, gram_hashes, mix, sliding_minimum, utf8
from chronomart.session import cut_lineage, stores_result

WIDTH = 100
GRAM = 32
_SPAN = WIDTH - GRAM + 1
_SIDE = (WIDTH - GRAM) // 2
_POSITION = np.uint64((1 << 21) - 1)
# Different pieces with one anchor up to which they are sorted together.
GROUP_LIMIT = 5_000
# Strings sorted at a time: about 150 bytes each.
_SORTED_TOGETHER = 4_000
# Repeated spans put in order and merged at a time.
_MERGED_TOGETHER = 100_000

_SPANS = "doc_id long, start int, size int"


def _parts(bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Byte ranges to search at once: whole rows, or a part of a long row, with the rows' starts."""
    for first, end in blocks(bounds):
        low, high = int(bounds[first]), int(bounds[end])
        if high - low <= BLOCK_BYTES:
            yield low, high, np.arange(first, end), bounds[first:end]
            continue
        for at in range(low, high - WIDTH + 1, BLOCK_BYTES - WIDTH + 1):
            yield at, min(at + BLOCK_BYTES, high), np.array([first]), np.array([at])


def _pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, size, place of the anchor in it, anchor and digest of the pieces of ``data``.

    Its rows begin at ``starts``.
    """
    if len(data) < WIDTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = gram_hashes(data, GRAM)
    keyed = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
    anchors = sliding_minimum(keyed, _SPAN) & _POSITION
    # Windows that reach into the next row count as none.
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, np.maximum(starts[1:] - WIDTH + 1, 0), 1)
    np.add.at(edge, starts[1:], -1)
    crossing = np.cumsum(edge[: len(anchors)]) > 0
    changes = (anchors[1:] != anchors[:-1]) | (crossing[1:] != crossing[:-1])
    changes[starts[(starts > 0) & (starts < len(anchors))] - 1] = True
    first = np.append(0, np.flatnonzero(changes) + 1)
    size = np.diff(np.append(first, len(anchors))) + WIDTH - 1
    inside = ~crossing[first]
    first, size = first[inside], size[inside]
    digest, end = size.astype(np.uint64), first + size
    for at in (first, first + GRAM, first + 2 * GRAM, end - GRAM, end - 2 * GRAM, end - 3 * GRAM):
        digest = mix(digest ^ hashes[at])
    anchor = anchors[first].astype(np.int64)
    return first, size, anchor - first, hashes[anchor].astype(np.uint32).view(np.int32), digest.view(np.int64)


def _runs(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Overlapping or touching spans of one document as one span; input sorted by document and start."""
    if not len(doc):
        return doc, start, size
    end = start + size
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]))
    first = np.flatnonzero(new)
    return doc[first], start[first], np.maximum.reduceat(end, first) - start[first]


def _merged(spans: list[tuple[int, int, int]]) -> tuple[np.ndarray, ...]:
    """Spans (document, start, size) in any order as runs."""
    doc, start, size = np.array(spans, np.int64).reshape(-1, 3).T
    order = np.lexsort([start, doc])
    return _runs(doc[order], start[order], size[order])


def pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all documents; those that repeat one of the same batch are merged to spans."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            ids = batch.column(0).to_numpy()
            found = []
            for low, high, rows, starts in _parts(bounds):
                at, size, place, anchor, digest = _pieces(data[low:high], starts - low)
                row = rows[np.searchsorted(starts - low, at, "right") - 1]
                found.append((ids[row], at + low - bounds[row], size, place, anchor, digest))
            if not found:
                continue
            doc, start, size, place, anchor, digest = map(np.concatenate, zip(*found))
            order = np.lexsort([start, doc, digest])
            first = np.append(True, digest[order][1:] != digest[order][:-1])[: len(order)]
            lead = order[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(order) else order
            again = np.zeros(len(order), dtype=bool)
            again[order] = (doc[order] != doc[lead]) | (start[order] != start[lead])
            by_place = np.flatnonzero(again)[np.lexsort([start[again], doc[again]])]
            spans = _runs(doc[by_place], start[by_place], size[by_place])
            kept, none = ~again, len(spans[0])
            yield pa.record_batch(
                [pa.array(np.concatenate([doc[kept], spans[0]]), pa.int64()),
                 pa.array(np.concatenate([start[kept], spans[1]]).astype(np.int32)),
                 pa.array(np.concatenate([size[kept], spans[2]]).astype(np.int32)),
                 pa.concat_arrays([pa.array(place[kept], pa.int8()), pa.nulls(none, pa.int8())]),
                 pa.concat_arrays([pa.array(anchor[kept], pa.int32()), pa.nulls(none, pa.int32())]),
                 pa.concat_arrays([pa.array(digest[kept], pa.int64()), pa.array(mix(spans[0].astype(np.uint64)).view(np.int64))])],
                names=["doc_id", "start", "size", "place", "anchor", "digest"],
            )

    return docs.mapInArrow(find, f"{_SPANS}, place tinyint, anchor int, digest long")


def _strings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the ``wanted`` pieces, in buckets that bring equal windows together.

    A window reaches at least ``_SIDE`` bytes beyond its anchor to the left or else to the right, so
    each piece gives up to two strings, and windows can only be equal where the anchor is followed
    or preceded by the same bytes. This tells most anchors that are alike by chance.

    Pieces of very common anchors give the digests of their windows (``window``) instead of strings.
    Of equal windows in a batch only the first is returned so; the others are repeated for certain
    and returned as spans, with neither ``piece`` nor ``window``.
    """

    def key(text: bytes) -> int:
        return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)

    listed = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "place", "shared")).alias("pieces"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, again = [], []
            first: dict[bytes, tuple[int, int]] = {}
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                for p in found:
                    start, end = p["start"], p["start"] + p["size"]
                    if p["shared"] > GROUP_LIMIT:
                        # Another row of the same document may be shorter.
                        for at in range(start, min(end, len(text)) - WIDTH + 1):
                            window = hashlib.blake2b(text[at : at + WIDTH], digest_size=16).digest()
                            known = first.setdefault(window, (doc, at))
                            if known != (doc, at):
                                first[window] = min(known, (doc, at))
                                again.append((*max(known, (doc, at)), WIDTH))
                        continue
                    anchor = start + p["place"]
                    if p["place"] >= _SIDE:
                        rows.append((key(text[anchor - _SIDE : anchor + GRAM]), doc, start, None, None, text[start : anchor - _SIDE + WIDTH]))
                    start = max(start, anchor - _SIDE + 1)
                    if start + WIDTH <= end:
                        rows.append((key(text[anchor : anchor - _SIDE + 1 + WIDTH]), doc, start, None, None, text[start:end]))
            rows += [(int.from_bytes(w[:8], "little", signed=True), doc, at, WIDTH, w, None) for w, (doc, at) in first.items()]
            rows += [(doc, doc, at, size, None, None) for doc, at, size in zip(*(x.tolist() for x in _merged(again)))]
            columns = zip(*rows) if rows else [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["bucket", "doc_id", "start", "size", "window", "piece"])

    joined = docs.join(listed, "doc_id").select("doc_id", "text", "pieces")
    return joined.mapInArrow(cut, f"bucket long, {_SPANS}, window binary, piece binary")


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that stand earlier in the same bucket.

    Rows arrive sorted by bucket, and equal single windows by document and start, so that the first
    of them comes first and none has to be held.
    """

    def spans_batch(spans: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, k) for x, k in zip(spans, (pa.int64(), pa.int32(), pa.int32()))],
                               names=["doc_id", "start", "size"])

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        _, doc, at, _, _, strings = zip(*rows)
        owner, offset, group = equal_windows(strings, WIDTH)
        doc, start = np.array(doc, np.int64)[owner], np.array(at, np.int64)[owner] + offset
        order = np.lexsort([start, doc, group])
        first = np.append(True, group[order][1:] != group[order][:-1])[: len(order)]
        lead = order[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(order) else order
        again = order[(doc[order] != doc[lead]) | (start[order] != start[lead])]
        again = again[np.lexsort([start[again], doc[again]])]
        return spans_batch(_runs(doc[again], start[again], np.full(len(again), WIDTH)))

    rows: list[tuple] = []
    bucket: list[tuple] = []
    repeated: list[tuple] = []
    first = None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            _, doc, at, size, window, piece = row
            if piece is None:
                if window is not None and (first is None or window != first[0]):
                    first = window, doc, at
                elif (window, doc, at) != first:
                    repeated.append((doc, at, size))
                    if len(repeated) >= _MERGED_TOGETHER:
                        yield spans_batch(_merged(repeated))
                        repeated = []
                continue
            if bucket and row[0] != bucket[0][0]:
                # A string alone in its bucket shares no window with another one, nor, short as it is
                # around its anchor, with itself.
                if len(bucket) > 1:
                    rows += bucket
                bucket = []
                if len(rows) >= _SORTED_TOGETHER:
                    yield flush(rows)
                    rows = []
            bucket.append(row)
    if len(bucket) > 1:
        rows += bucket
    if rows:
        yield flush(rows)
    if repeated:
        yield spans_batch(_merged(repeated))


@stores_result
def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (``doc_id``, ``start``, ``size`` in bytes) covered by strings that also start earlier.

    ``docs`` has ``doc_id`` and ``text``; a string starts earlier in a document with a smaller
    ``doc_id``, or further ahead in the same one. Spans may overlap. Rows without a ``doc_id`` have
    no place in that order and take no part; rows that repeat one count as the same document.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    )
    same = Window.partitionBy("anchor", "digest").orderBy("doc_id", "start")
    placed = cut_lineage(
        pieces(texts).withColumn("again", F.col("anchor").isNull() | (F.rank().over(same) > 1))
        .select("doc_id", "start", "size", "place", "anchor", "again")
    )
    firsts = placed.where("not again")
    shared = firsts.groupBy("anchor").agg(F.count("*").alias("shared")).where("shared > 1")
    strings = _strings(texts, firsts.join(shared, "anchor"))
    sorted_strings = strings.repartition("bucket").sortWithinPartitions("bucket", "window", "doc_id", "start")
    partial = sorted_strings.mapInArrow(_repeats, _SPANS)
    return placed.where("again").select("doc_id", "start", "size").union(partial)


def _cut(text: bytes, spans: list) -> tuple[bytes, int]:
    """``text`` without ``spans`` (pairs of start and size), and the number of separate gaps."""
    kept, at, gaps = [], 0, 0
    end = -1
    for start, size in sorted(spans):
        if start > end:
            kept.append(text[at:start])
            gaps += 1
        end = max(end, start + size)
        at = end
    return b"".join([*kept, text[at:]]), gaps


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the array ``spans``, null where nothing repeats."""
    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias("__doc")).agg(
        F.collect_list(F.struct("start", "size")).alias("__spans")
    )
    return docs.join(spans, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")


def repetition_report(docs: DataFrame) -> DataFrame:
    """What removing repeated strings leaves of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed runs) and
    ``kept_sha256``, the SHA-256 of the remaining bytes.
    """

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text = text or b""
                kept, gaps = _cut(text, [(s["start"], s["size"]) for s in spans or ()])
                rows.append((len(text), len(text) - len(kept), gaps, hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows) if rows else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return _with_spans(texts).mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def repeated_strings_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repetition report of all documents."""
    return repetition_report(spark.read.parquet(f"{source_dir}/documents.parquet"))


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; other columns stay as they are.

    A character of which only a part is cut goes as a whole, so a text stays valid UTF-8.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([
            text if text is None or found is None
            else _cut(text.encode(), [(s["start"], s["size"]) for s in found])[0].decode(errors="ignore")
            for text, found in zip(texts, spans)
        ], dtype=object)

    return _with_spans(docs).withColumn("text", cut("text", "__spans")).select(*docs.columns)
