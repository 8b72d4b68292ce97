"""Near-duplicate documents: an exact Jaccard join on word shingles, and its components.

A size-aware heavy-light join. Every set of shingles is ordered from rare to common shingles. Two
sets as similar as asked for must share shingles among the rarest of each, and so:

- *light* (small) sets enumerate all pairs of their rarest shingles, and meet under equal pairs;
- *heavy* (large) sets are entered in one inverted list per rare shingle, and meet in these lists.

The boundary is the size at which enumerating pairs would cost more than scanning the lists; light
sets that are large enough to resemble a heavy one are entered in the lists, too. Candidates whose
short sketches prove them too different are left out, and all others are compared in full, so the
join loses no link and reports no false one.

Equal sets are merged first. Sets that share two of three minimum hashes are compared with one
representative, which joins most of a large group of near copies with one comparison each.

What is left meets groups, not their members: a set is compared with the representative of a group
that it shares a key with. How far two sets are from the same representative, and how many of these
differences they share, tells exactly how similar they are. If they share none, the member with the
largest margin decides for the whole group; only members that share a difference are looked up. The
work for a group thus grows with its size, not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.components import connected_components
from chronomart.llm.text_arrays import blocks, mix, utf8, word_hashes
from chronomart.session import cut_lineage, stores_result

# Shingles are counted in a table of this many cells, whatever the size of the corpus.
CELL_BITS = 20
_SLICES = 16
# Size of the bitmaps that tell which keys or documents can't be in a candidate pair.
_CELLS = 1 << 27
# Fewest bits of a set's sketch; larger sets have one for each shingle, up to the next power of two.
SKETCH_BITS = 1024
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

SETS = "doc_id long, n int, key_a long, key_b long, low_0 long, low_1 long, low_2 long, sketch binary, members binary"


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct shingles of one document; a shorter document is one shingle."""
    if not len(words):
        return words
    size = min(width, len(words))
    hashes = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        hashes = hashes * _FACTORS[0] + words[i : len(words) - size + 1 + i]
    return np.unique(mix(hashes))


def _sketch(shingles: np.ndarray) -> bytes:
    """For each cell of shingles, whether the set has an odd number of them.

    A shingle that only one of two sets has changes one bit, so sketches differ in no more bits
    than the sets differ in shingles.
    """
    bits = max(SKETCH_BITS, 1 << len(shingles).bit_length())
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).tobytes()


def _differing(a: np.ndarray, b: np.ndarray) -> int:
    """In how many bits two sketches differ, the longer one folded to the size of the shorter."""
    a, b = sorted((a, b), key=len)
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """One row per document: its number of shingles, a key of the whole set, and the set itself."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            rows: list[tuple] = []
            for first, end in blocks(bounds):
                part = data[bounds[first] : bounds[end]]
                words, at = word_hashes(part, bounds[first : end + 1] - bounds[first])
                for i in range(end - first):
                    s = _shingles(words[at[i] : at[i + 1]], width)
                    keys = [int(mix(s + f).sum()) for f in _FACTORS[:2]]
                    lows = [int((s * f).min()) if len(s) else 0 for f in _FACTORS]
                    rows.append((len(s), *keys, *lows, _sketch(s), s.astype(np.uint32).tobytes()))
            n, *longs, sketches, members = zip(*rows) if rows else [()] * 8
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int32()),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in longs),
                 pa.array(sketches, pa.binary()), pa.array(members, pa.binary())],
                names=["doc_id", "n", "key_a", "key_b", "low_0", "low_1", "low_2", "sketch", "members"],
            )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return columns.mapInArrow(build, SETS)


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each cell occur, over all sets (2**CELL_BITS numbers)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            data, _ = utf8(batch.column(0))
            total += np.bincount(data.view(np.uint32) >> (32 - CELL_BITS), minlength=len(total))
        parts = [x.tobytes() for x in np.split(total, _SLICES)] if total.any() else []
        yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                              names=["slice", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << CELL_BITS) // _SLICES, np.int64)
        for batch in batches:
            for part in batch.column("counts"):
                total += np.frombuffer(part.as_py(), np.int64)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                              names=["slice", "counts"])

    schema = "slice int, counts binary"
    rows = sets.select("members").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    total = np.zeros(1 << CELL_BITS, np.int64)
    for row in rows:
        part = np.frombuffer(bytes(row["counts"]), np.int64)
        total[row["slice"] * len(part) : (row["slice"] + 1) * len(part)] = part
    return total


def _prefix(n: int, percent: int, shared: int) -> int:
    """How many of ``n`` shingles, rarest first, hold ``shared`` of those common to a similar set."""
    return min(n, n - -(-percent * n // 100) + shared)


def boundary(counts: np.ndarray, percent: int) -> int:
    """The largest size at which listing pairs of rare shingles costs less than scanning lists."""
    length = 1 + float(np.median(counts[counts > 0])) if counts.any() else 1.0
    size = 2
    while _prefix(size + 1, percent, 2) ** 2 / 2 <= _prefix(size + 1, percent, 1) * min(length, 8.0):
        size += 1
    return size


def _bitmap(cells: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which all ``cells`` (one column, from 0) are marked."""
    place = F.col("cell") + 1
    maps = cells.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    table = np.zeros(_CELLS // 8, np.uint8)
    for row in maps:
        part = np.frombuffer(bytes(row["bits"]), np.uint8)
        table[(row["part"] - 1) * len(part) : row["part"] * len(part)] = part
    return table


def _marked(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return table[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 == 1


def candidate_keys(sets: DataFrame, counts: np.ndarray, percent: int, wanted: np.ndarray | None = None) -> DataFrame:
    """The keys under which each set meets all similar ones: ``doc_id``, ``n``, ``key_a``, ``keys``.

    Single shingles come first, from the rarest on; keys of pairs are negative. Keys that the bitmap
    ``wanted`` doesn't mark are null.
    """
    light = boundary(counts, percent)
    # Rough classes of frequency are enough to order by, and make the broadcast table small.
    ranks = sets.sparkSession.sparkContext.broadcast(np.log2(counts + 1.0).astype(np.uint8))
    bits = None if wanted is None else sets.sparkSession.sparkContext.broadcast(wanted)

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(2))
            out = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                s = data[a:b].view(np.uint32)
                order = np.sort(ranks.value[s >> (32 - CELL_BITS)].astype(np.uint64) << np.uint64(32) | s)
                found = [np.zeros(0, np.uint64)]
                if 100 * len(s) >= percent * (light + 1):
                    found.append(order[: _prefix(len(s), percent, 1)] & np.uint64(0xFFFFFFFF))
                if len(s) <= light:
                    rare = order[: _prefix(len(s), percent, 2)]
                    i, j = np.triu_indices(len(rare), 1)
                    found.append(mix(rare[i] * _FACTORS[0] + rare[j]) | np.uint64(1 << 63))
                out.append(np.concatenate(found).view(np.int64))
            ends = np.cumsum([0, *map(len, out)])
            values = np.concatenate(out) if out else np.zeros(0, np.int64)
            left_out = None if bits is None else ~_marked(bits.value, values & (_CELLS - 1))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), batch.column(3), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, mask=left_out))],
                names=["doc_id", "n", "key_a", "keys"],
            )

    return sets.select("doc_id", "n", "members", "key_a").mapInArrow(keys, "doc_id long, n int, key_a long, keys array<long>")


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` of a set ``x`` and a group's representative ``y``, without groups too far away.

    ``reach`` is the largest difference that a member of the group bridges, weighted like the rest.
    Sketches are much smaller than sets, so most chance candidates cost little.
    """

    def screen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, of_a), (b, of_b) = (utf8(batch.column(i)) for i in (3, 4))
            differing = np.array([
                _differing(a[of_a[i] : of_a[i + 1]], b[of_b[i] : of_b[i + 1]]) for i in range(batch.num_rows)
            ], np.int64)
            keep = differing * (100 + percent) <= batch.column(2).to_numpy()
            yield batch.select(["x", "y"]).filter(pa.array(keep))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("n").cast("long").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    joined = pairs.join(side("x"), "x").join(side("y"), "y")
    bridged = F.col("n_x") * (100 - percent) + F.col("reach")
    return joined.select("x", "y", bridged, "sketch_x", "sketch_y").mapInArrow(screen, "x long, y long")


def _involved(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``sets`` without most of those that are in none of the ``pairs``.

    Leaves out what a bitmap of fixed size proves to be in no pair, so that only the rest has to be
    shuffled. A crowded bitmap leaves out less, but never a set that is needed.
    """

    def cell(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(_CELLS))

    bits = sets.sparkSession.sparkContext.broadcast(_bitmap(pairs.select(cell("x").alias("cell")).union(pairs.select(cell("y")))))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id", "members"]).filter(pa.array(_marked(bits.value, batch.column(2).to_numpy())))

    return sets.select("doc_id", "members", cell("doc_id").alias("cell")).mapInArrow(keep, "doc_id long, members binary")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``x`` and ``y`` of ``pairs`` with their sets."""
    pairs = cut_lineage(pairs)
    sets = _involved(sets, pairs)

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("members").alias(f"set_{name}"))

    return pairs.join(side("x"), "x").join(side("y"), "y").select("x", "y", "set_x", "set_y")


@stores_result
def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``x``, ``y``) with the sizes of their sets and in how many shingles they differ."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [utf8(batch.column(i)) for i in (2, 3)]
            apart = []
            for i in range(batch.num_rows):
                both = np.sort(np.concatenate([data[at[i] : at[i + 1]].view(np.uint32) for data, at in sides]))
                apart.append(len(both) - 2 * int(np.count_nonzero(both[1:] == both[:-1])))
            sizes = [pa.array(np.diff(at) // 4, pa.int64()) for _, at in sides]
            yield pa.record_batch([batch.column(0), batch.column(1), *sizes, pa.array(apart, pa.int64())],
                                  names=["x", "y", "n_x", "n_y", "apart"])

    return _with_sets(pairs, sets).mapInArrow(compare, "x long, y long, n_x long, n_y long, apart long")


def differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles that only one set of each pair has: ``x``, ``y``, ``shingle``."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [utf8(batch.column(i)) for i in (2, 3)]
            found = [np.setxor1d(*(data[at[i] : at[i + 1]].view(np.int32) for data, at in sides)) for i in range(batch.num_rows)]
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.record_batch([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                                   pa.array(np.concatenate([np.zeros(0, np.int32), *found]))], names=["x", "y", "shingle"])

    return _with_sets(pairs, sets).mapInArrow(compare, "x long, y long, shingle int")


def _margin(n: str, apart: str, percent: int) -> Column:
    """What a set adds to the balance of a pair, given its distance from their representative.

    Two sets are similar if their margins and ``2 * (100 + percent)`` for each difference that they
    share add up to 0 or more.
    """
    return F.col(n) * (100 - percent) - F.col(apart) * (100 + percent)


def _placed(classes: DataFrame, groups: DataFrame, compared: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every set with its group and its distance from the representative, and what the groups are like.

    The representative is the smallest member; a set of its own is a group of one. Groups are
    numbered by size in ``rank``.
    """
    to_first = groups.where("node != component").select(F.col("component").alias("x"), F.col("node").alias("y"))
    known = compared.select("x", "y", "apart")
    others = distances(to_first.join(known, ["x", "y"], "left_anti"), sets).select("x", "y", "apart")
    apart = to_first.join(known, ["x", "y"]).union(others).select(F.col("y").alias("doc_id"), F.col("x").alias("first"), "apart")
    placed = classes.select("doc_id", "n").join(apart, "doc_id", "left").select(
        "doc_id", "n", F.coalesce("first", "doc_id").alias("part"), F.coalesce("apart", F.lit(0)).alias("apart")
    ).withColumn("margin", _margin("n", "apart", percent))
    placed = cut_lineage(placed)
    parts = placed.groupBy("part").agg(
        F.count("*").alias("size"), F.max("margin").alias("best"),
        F.max(F.col("margin") + F.col("apart") * 2 * (100 + percent)).alias("reach"),
    )
    return placed, cut_lineage(parts.orderBy("size", "part").withColumn("rank", F.monotonically_increasing_id()))


@stores_result
def _meetings(sets: DataFrame, ranks: DataFrame, percent: int) -> DataFrame:
    """Which sets share a key with which larger groups: ``x`` and the group's ``rank``.

    ``ranks`` has the ``rank`` of each ``doc_id``. Most keys are those of one set only, equal sets
    counted once. They are left out, most of them by a bitmap, before whole rows are shuffled.
    """
    counts = shingle_counts(sets)
    listed = candidate_keys(sets, counts, percent).select("key_a", F.explode("keys").alias("key"))
    common = listed.groupBy("key").agg(F.min("key_a").alias("one"), F.max("key_a").alias("other")).where("one != other")
    wanted = _bitmap(common.select(F.col("key").bitwiseAND(F.lit(_CELLS - 1)).alias("cell")))
    shared = (
        candidate_keys(sets, counts, percent, wanted).join(ranks, "doc_id")
        .select("doc_id", "n", "rank", F.posexplode("keys").alias("place", "key")).where("key is not null")
    )
    # What is left of a set from a shingle on bounds what two sets share that first meet there.
    left = F.when(F.col("key") < 0, F.col("n")).otherwise(F.col("n") - F.col("place"))
    shared = cut_lineage(shared.withColumn("spare", left * (100 + percent) - F.col("n") * percent).drop("place"))
    ends = shared.groupBy("key").agg(F.max("rank").alias("top"), F.min("rank").alias("bottom")).where("top != bottom")
    met = cut_lineage(shared.join(ends, "key").drop("bottom"))
    of_group = met.groupBy("key", F.col("rank").alias("to")).agg(F.max("spare").alias("most_spare"), F.min("n").alias("least_n"))
    # Sets of the largest group under a key have no larger one to meet.
    return (
        met.where("rank < top").join(of_group, "key")
        .where((F.col("rank") < F.col("to")) & (F.col("most_spare") >= F.col("n") * percent) & (F.col("spare") >= F.col("least_n") * percent))
        .select(F.col("doc_id").alias("x"), F.col("to").alias("rank")).distinct()
    )


@stores_result
def _links_by_difference(pending: DataFrame, placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets and members of a group that share differences from its representative.

    ``pending`` has the set ``x``, the group ``y``, and the set's ``apart`` and ``margin`` toward it.
    """
    weight = 2 * (100 + percent)
    members = placed.where("apart > 0").join(pending.select(F.col("y").alias("part")).distinct(), "part", "left_semi")
    inside = members.select(F.col("doc_id").alias("x"), F.col("part").alias("y"), "apart", "margin", F.lit(True).alias("member"))
    sides = cut_lineage(pending.select("x", "y", "apart", "margin", F.lit(False).alias("member")).union(inside))
    rows = cut_lineage(differences(sides.select("x", "y"), sets).join(sides, ["x", "y"]))
    a, b = rows.where("not member").alias("a"), rows.where("member").alias("b")
    total = F.col("a.margin") + F.col("b.margin")
    within_reach = total + F.least("a.apart", "b.apart") * weight >= 0
    return (
        a.join(b, (F.col("a.y") == F.col("b.y")) & (F.col("a.shingle") == F.col("b.shingle")) & within_reach)
        .groupBy(F.col("a.x").alias("x"), F.col("b.x").alias("y"), F.col("a.y").alias("part")).agg((F.min(total) + F.count("*") * weight).alias("balance"))
        .where("balance >= 0").select("x", "y")
    )


@stores_result
def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by near-duplicate texts.

    ``docs`` has ``doc_id`` and ``text``. A document's set is its distinct ``width``-word shingles,
    ASCII letters lower-cased; a text of fewer words is one shingle. Two documents link when
    ``100 * intersection >= percent * union``. Returns a row for every row of ``docs``: ``doc_id``,
    ``n_shingles``, ``copy_of`` (the smallest ``doc_id`` with the same set), and ``component_id``
    (the smallest ``doc_id`` reachable by links). Documents without words link with nothing. Rows
    that share a ``doc_id`` count as one document; rows without one are returned with null groups.
    """
    sets = cut_lineage(shingle_sets(docs, width))
    known = sets.where("n > 0 and doc_id is not null")
    classes = cut_lineage(
        known.groupBy("key_a", "key_b").agg(
            F.min("doc_id").alias("doc_id"), F.min("n").alias("n"),
            *[F.min(f"low_{i}").alias(f"low_{i}") for i in range(3)],
        )
    )
    stars = []
    for i in range(3):
        lows = [f"low_{i}", f"low_{(i + 1) % 3}"]
        first = classes.groupBy(*lows).agg(F.min("doc_id").alias("x"), F.count("*").alias("size")).where("size > 1")
        stars.append(classes.join(first, lows).select("x", F.col("doc_id").alias("y")).where("x != y"))
    compared = distances(stars[0].union(stars[1]).union(stars[2]).distinct(), known)
    near = compared.where((F.col("n_x") + F.col("n_y")) * (100 - percent) >= F.col("apart") * (100 + percent))
    groups = connected_components(near)
    placed, parts = _placed(classes, groups, compared, known, percent)

    ranks = placed.join(parts, "part").select("doc_id", "rank")
    meetings = _meetings(known, ranks, percent).join(parts, "rank").select("x", F.col("part").alias("y"), "reach")
    met = distances(_plausible(meetings, known, percent), known).withColumn("margin", _margin("n_x", "apart", percent))
    met = cut_lineage(met.join(parts.select(F.col("part").alias("y"), "size", "best", "reach"), "y"))
    joined = connected_components(met.where("margin + best >= 0").select("x", "y").union(groups.select("node", "component")))

    # Sets that only a shared difference can link to a group that they are not in yet.
    open_ends = met.where((F.col("margin") + F.col("best") < 0) & (F.col("size") > 1) & (F.col("margin") + F.col("reach") >= 0))
    of = [joined.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}")) for side in ("x", "y")]
    pending = cut_lineage(open_ends.join(of[0], "x", "left").join(of[1], "y", "left").where("not of_x <=> of_y").select("x", "y", "apart", "margin"))
    if not pending.isEmpty():
        joined = connected_components(_links_by_difference(pending, placed, known, percent).union(joined))
    named = classes.join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "key_a", "key_b", F.col("doc_id").alias("copy_of"), F.coalesce("component", "doc_id").alias("component_id")
    )
    own = F.when(F.col("n") == 0, F.col("doc_id"))
    return sets.drop("sketch", "members").join(named, ["key_a", "key_b"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.coalesce(own, "copy_of").alias("copy_of"), F.coalesce(own, "component_id").alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity of 0.85 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), width=4, percent=85)


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents that are the first of their near-duplicate group, with all their columns.

    Of rows that repeat a ``doc_id``, one stays; rows without ``doc_id`` stay.
    """
    first = (
        near_duplicate_groups(docs, width, percent).where("doc_id = component_id").select("doc_id").distinct()
    )
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(first, "doc_id", "left_semi")
    return named.union(docs.where("doc_id is null"))
