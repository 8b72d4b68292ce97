"""The trie of conversation prefixes: which conversations begin alike, and what sharing that would save.

Conversations are sorted by their turns, so that those with a common prefix stand together, and each one
gets the length of the prefix it has in common with the one before. A sparse table over these lengths
answers for any range of conversations what all of it has in common. With it, each prefix searches for
the first and the last conversation that have it by halving steps, independently of all others.

The sorted conversations are spread over tasks in ranges. A prefix that reaches the edge of its range
may go on in the next: its parts are summed up afterwards, less what two neighbouring ranges counted
twice. There are no more such parts than the first and the last conversation of each range have turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronomart.llm.text_arrays import utf8
from chronomart.session import cut_lineage

# A turn in a path: 16 bytes of its digest, and the number of its code points.
TURN_BYTES = 20
_PIECE = 100_000
_ROWS = 50_000

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTS = pa.schema(
    [("kind", pa.string()), ("prefix", pa.binary()), ("parent_prefix", pa.binary()), ("conv_id", pa.int64()),
     ("depth", pa.int64()), ("parent_conv_id", pa.int64()), *((name, pa.int64()) for name in COUNTS),
     ("ends_sha256", pa.string()), ("data", pa.binary()), ("last", pa.binary())]
)
_PARTS_SQL = ("kind string, prefix binary, parent_prefix binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
              " n_children long, n_leaves long, saved_tokens long, ends_sha256 string, data binary, last binary")


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, its turns in order, ``TURN_BYTES`` each.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in the order of
    ``turn`` (nulls first), turns of the same number in that of their roles and texts, and repeated rows
    count as turns of their own. Null roles and texts are empty; rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    # Turns of one number are a window of their own, so that a very long conversation is spread.
    tied = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    digest = F.left(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256), F.lit(32))
    turns = rows.select(
        "conv_id", F.struct(F.col("turn").isNotNull(), "turn", F.row_number().over(tied),
                            F.concat(digest, F.lpad(F.hex(F.char_length("text")), 8, "0")).alias("code")).alias("entry"),
    )
    codes = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    return codes.select("conv_id", F.unhex(F.array_join("entries.code", "")).alias("path"))


def _sparse(values: np.ndarray) -> list[np.ndarray]:
    """For each power of two, the smallest of as many ``values`` from each position on."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def last_with(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last position whose common prefix with position ``at`` is as long as ``depth``."""
    at = at.copy()
    for level in range(len(table) - 1, -1, -1):
        fits = np.flatnonzero(at + 2**level < len(table[0]))
        fits = fits[table[level][at[fits] + 1] >= depth[fits]]
        at[fits] += 2**level
    return at


def first_with(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The first position whose common prefix with position ``at`` is as long as ``depth``."""
    at = at.copy()
    for level in range(len(table) - 1, -1, -1):
        fits = np.flatnonzero(at - 2**level >= 0)
        fits = fits[table[level][at[fits] - 2**level + 1] >= depth[fits]]
        at[fits] -= 2**level
    return at


def _smallest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` from ``first`` to ``last``; one level of the table is held at a time."""
    out = np.empty(len(first), values.dtype)
    levels = np.frexp(last - first + 1)[1] - 1
    for level in range(int(levels.max()) + 1):
        if level:
            values = np.minimum(values[: -(2 ** (level - 1))], values[2 ** (level - 1) :])
        here = np.flatnonzero(levels == level)
        out[here] = np.minimum(values[first[here]], values[last[here] - 2**level + 1])
    return out


def common_prefixes(turns: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many turns each path has in common with the one before; -1 for the first."""
    words, length = turns.view(np.uint32), np.diff(bounds)
    row = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(turns)) - bounds[row]
    same = np.zeros(len(turns), bool)
    both = np.flatnonzero((row > 0) & (place < length[row - 1]))
    same[both] = (words[both] == words[bounds[row[both] - 1] + place[both]]).all(axis=1)
    common = length.copy()
    differs = np.flatnonzero(~same)[::-1]
    common[row[differs]] = place[differs]  # The first difference of a row is assigned last.
    common[0] = -1
    return common


def _prefix_names(path: bytes) -> list[bytes]:
    """A name for every prefix of ``path``, the empty one included."""
    digest = hashlib.sha256()
    names = [digest.digest()]
    for at in range(0, len(path), TURN_BYTES):
        digest.update(path[at : at + TURN_BYTES])
        names.append(digest.digest())
    return names


def _chars(turns: np.ndarray) -> np.ndarray:
    """Running sums of the turns' code points, with a zero before the first."""
    return np.concatenate([[0], np.cumsum(np.ascontiguousarray(turns[:, 16:]).view(">u4")[:, 0], dtype=np.int64)])


def _range_nodes(ids: np.ndarray, data: np.ndarray, byte_bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of sorted conversations, complete or in part."""
    turns, bounds, size = data.reshape(-1, TURN_BYTES), byte_bounds // TURN_BYTES, len(ids)
    length, common, chars = np.diff(bounds), common_prefixes(turns, bounds), _chars(turns)
    table = _sparse(common)

    # Candidates: every prefix at the first conversation that has it.
    fresh = length - common
    start = np.concatenate([[0], np.cumsum(fresh)])
    first = np.repeat(np.arange(size), fresh)
    depth = np.arange(start[-1]) - start[first] + common[first] + 1
    last = last_with(table, first, depth)
    # A conversation's first own prefix hangs below one that an earlier conversation has as well.
    parent = np.arange(len(first)) - 1
    forks = np.flatnonzero(fresh[1:] > 0) + 1
    origin = first_with(table, forks, common[forks])
    parent[start[forks]] = start[origin] + common[forks] - common[origin] - 1

    whole = chars[bounds[1:]] - chars[bounds[:-1]]
    own = whole - (chars[bounds[:-1] + np.maximum(common, 0)] - chars[bounds[:-1]])
    sum_whole, sum_own = (np.concatenate([[0], np.cumsum(x)]) for x in (whole, own))
    before = chars[bounds[first] + np.maximum(depth - 1, 0)] - chars[bounds[first]]
    members = last - first + 1
    saved = (sum_whole[last + 1] - sum_whole[first] - members * before
             - (whole[first] - before) - (sum_own[last + 1] - sum_own[first + 1]))
    ends_here = np.append(common[1:] < length[:-1], True)
    sum_ends = np.concatenate([[0], np.cumsum(ends_here)])
    smallest = _smallest(ids, first, last)

    edge = (first == 0) | (last == size - 1)
    path = [data[byte_bounds[i] : byte_bounds[i + 1]].tobytes() for i in (0, size - 1)]
    names = [_prefix_names(p) for p in path]

    def name(node: int) -> bytes | None:
        return names[int(first[node] > 0)][depth[node]] if node >= 0 and edge[node] else None

    hashes: list[str | None] = [hashlib.sha256().hexdigest()] * len(first)
    pieces = []
    runs = np.flatnonzero(np.append(True, (common[1:] != length[1:]) | (length[1:] != length[:-1])))
    for begin, end in zip(runs, np.append(runs[1:], size)):
        node = start[begin + 1] - 1
        if edge[node]:
            pieces += [(name(node), int(ids[i]), ",".join(map(str, ids[i : min(i + _PIECE, end)])).encode())
                       for i in range(begin, end, _PIECE)]
        else:
            hashes[node] = hashlib.sha256(",".join(map(str, ids[begin:end])).encode()).hexdigest()

    known = (parent >= 0) & ~edge[parent]
    columns = {
        "kind": np.where(edge, "part", "node"), "conv_id": smallest, "depth": depth, "n_convs": members,
        "n_children": np.bincount(parent[1:], minlength=len(first)), "n_leaves": sum_ends[last + 1] - sum_ends[first],
        "saved_tokens": saved, "parent_conv_id": pa.array(smallest[parent], mask=~known),
    }
    for at in range(0, len(first), _ROWS):
        rows = range(at, min(at + _ROWS, len(first)))
        part = {key: pa.array(values[at : at + _ROWS]) if isinstance(values, np.ndarray) else values[at : at + _ROWS]
                for key, values in columns.items()}
        part |= {"prefix": [name(i) for i in rows], "parent_prefix": [name(parent[i]) for i in rows], "ends_sha256": hashes[at : at + _ROWS]}
        yield _batch(part, len(rows))
    for prefix, conv_id, text in pieces:
        yield _batch({"kind": ["ids"], "prefix": [prefix], "conv_id": [conv_id], "data": [text]}, 1)
    yield _batch({"kind": ["range"], "conv_id": [int(ids[0])], "data": [path[0]], "last": [path[1]]}, 1)


def _batch(columns: dict, rows: int) -> pa.RecordBatch:
    arrays = [columns.get(field.name, pa.nulls(rows, field.type)) for field in _PARTS]
    return pa.record_batch([a.cast(f.type) if isinstance(a, pa.Array) else pa.array(a, f.type) for a, f in zip(arrays, _PARTS)], schema=_PARTS)


def _nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = [(batch.column(0), batch.column(1).cast(pa.large_binary())) for batch in batches if batch.num_rows]
    if columns:
        ids, paths = (pa.concat_arrays(column) for column in zip(*columns))
        yield from _range_nodes(ids.to_numpy(), *utf8(paths))


def _counted_twice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to take off for prefixes that the end of one range shares with the start of the next."""
    for batch in batches:
        for previous, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = np.frombuffer(previous + path, np.uint8).reshape(-1, TURN_BYTES)
            length = len(previous) // TURN_BYTES
            shared = int(common_prefixes(data, np.array([0, length, len(data)]))[1])
            chars, depth, names = _chars(data[length:]), np.arange(shared + 1), _prefix_names(path[: shared * TURN_BYTES])
            yield _batch({
                "kind": ["part"] * (shared + 1), "prefix": names, "parent_prefix": [None, *names[:-1]], "depth": pa.array(depth),
                "n_convs": pa.array(depth * 0), "n_children": pa.array(-(depth < shared).astype(np.int64)),
                "n_leaves": pa.array(depth * 0 - int(shared == length)),
                "saved_tokens": pa.array(chars[shared] - chars[np.maximum(depth - 1, 0)]),
            }, shared + 1)


def _joined_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined pieces of each prefix; the pieces come in order, one after another."""
    current, digest = None, None
    for batch in batches:
        for prefix, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if prefix != current:
                if digest:
                    yield pa.record_batch([[current], [digest.hexdigest()]], names=["prefix", "ends"])
                current, digest = prefix, hashlib.sha256(data)
            else:
                digest.update(b"," + data)
    if digest:
        yield pa.record_batch([[current], [digest.hexdigest()]], names=["prefix", "ends"])


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the trie of conversations: one for each distinct sequence of first turns.

    ``paths`` has ``conv_id`` and ``path`` as ``conversation_paths`` makes them; a conversation without
    turns has an empty path. Returns per node: ``conv_id`` (the smallest of its members, which are the
    conversations that begin with it), ``depth`` (its number of turns), ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children at or below it),
    ``saved_tokens`` (code points of turns at or below it that need not be repeated if members share
    them) and ``ends_sha256`` (of the comma-joined ids of the members that end here). No conversations
    have no nodes. A path must fit one row.
    """
    rows = paths.select(F.col("conv_id").cast("long"), F.coalesce("path", F.lit(b"")).alias("path"))
    ranged = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = cut_lineage(ranged.mapInArrow(_nodes, _PARTS_SQL))

    # One row for each range, whatever the number of conversations.
    ranges = found.where("kind = 'range'").select(F.lag("last").over(Window.orderBy("data", "conv_id")).alias("previous"), "data")
    twice = ranges.where("previous is not null").mapInArrow(_counted_twice, _PARTS_SQL)
    hashes = (
        found.where("kind = 'ids'").select("prefix", "data", "conv_id").repartition("prefix").sortWithinPartitions("prefix", "conv_id")
        .select("prefix", "data").mapInArrow(_joined_hashes, "prefix binary, ends string")
    )
    shared = cut_lineage(
        found.where("kind = 'part'").unionByName(twice).groupBy("prefix").agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_prefix").alias("parent_prefix"),
            *[F.sum(name).alias(name) for name in COUNTS],
        )
        .join(hashes, "prefix", "left").withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256)))
    )
    parents = shared.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    nodes = found.where("kind = 'node'")
    below = nodes.where("parent_prefix is not null").drop("parent_conv_id").select(*shared.columns[1:4], "prefix", *COUNTS, "ends_sha256")
    linked = below.unionByName(shared.select(below.columns)).join(parents, "parent_prefix", "left")
    return nodes.where("parent_prefix is null").select(columns).union(linked.select(columns))
