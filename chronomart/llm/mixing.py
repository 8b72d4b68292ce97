"""Mixing documents of overlapping sources to target weights.

Documents are first summed by the set of sources they belong to. A minimum-cost flow then routes the
words of each set to the quotas of its sources. Taking a set's words a second or third time costs
more than taking fresh ones (a convex cost), so repetition happens only where quotas call for it and
is spread evenly. Finally, documents are selected in the order of a seeded hash, up to the amount of
their set; the cut is found from sums over ranges of the hash, never by sorting a whole set. Where a
document is too long for what is left, shorter ones further on take its place.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.session import cut_lineage

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Each set's documents fall into 2**16 ranges of the hash, of which one is searched.
_RANGE_BITS = 48
_FIRST, _LAST = -(2**63), 2**63 - 1
# How often gaps are filled with shorter documents before a last one may go beyond the amount.
_PASSES = 4


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], repeats: int) -> dict[str | None, float]:
    """Share the total of ``sizes`` by weight; no source gets more than ``repeats`` times its size.

    Sources take the weights in turn, in the order of their code points, null last. What a capped
    source can't take is shared again among the others.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_names, targets = float(sum(sizes.values())), list(names), {}
    while open_names:
        total = sum(weight[name] for name in open_names)
        share = {name: left * weight[name] / total for name in open_names}
        full = [name for name in open_names if share[name] > repeats * sizes[name]]
        if not full:
            return targets | share
        for name in full:
            targets[name] = float(repeats * sizes[name])
            left -= targets[name]
        open_names = [name for name in open_names if name not in targets]
    return targets


def minimum_cost_flow(edges: list[tuple], source: object, sink: object) -> list[int]:
    """The flow on each edge ``(from, to, capacity, cost)`` of a largest flow with the least cost."""
    ends = [(to, cap, cost) for a, b, cap, cost in edges for to, cap, cost in ((b, cap, cost), (a, 0, -cost))]
    room = [cap for _, cap, _ in ends]
    leaving = defaultdict(list)
    for i, (a, b, _, _) in enumerate(edges):
        leaving[a].append(2 * i)
        leaving[b].append(2 * i + 1)
    while True:
        cost, by, queue = {source: 0}, {}, deque([source])
        while queue:
            node = queue.popleft()
            for e in leaving[node]:
                to, _, price = ends[e]
                if room[e] > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], by[to] = cost[node] + price, e
                    queue.append(to)
        if sink not in cost:
            return [room[2 * i + 1] for i in range(len(edges))]
        path, node = [], sink
        while node != source:
            path.append(by[node])
            node = ends[by[node] ^ 1][0]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount


def route_words(sets: dict[tuple, int], targets: dict[str | None, float], repeats: int) -> dict[tuple, int]:
    """How many words to take from each set of sources, repeats counted."""
    edges: list[tuple] = []
    for members, size in sets.items():
        edges += [("all", ("set", members), size, level) for level in range(repeats)]
        edges += [(("set", members), ("source", name), repeats * size, 0) for name in members]
    edges += [(("source", name), "mix", round(target), 0) for name, target in targets.items()]
    taken: dict[tuple, int] = defaultdict(int)
    for (a, b, _, _), flow in zip(edges, minimum_cost_flow(edges, "all", "mix")):
        if a == "all":
            taken[b[1]] += flow
    return dict(taken)


def words_in(text: str = "text") -> Column:
    """The number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


class Stretch(NamedTuple):
    """Documents of up to ``most`` words whose places are beyond ``after`` and not beyond ``last``."""

    after: int
    last: int
    most: int


def _fill(sized: DataFrame, wanted: dict[tuple, tuple[int, int]]) -> dict[tuple, tuple[int, int | None, int]]:
    """Take documents in order of their places while they fit.

    ``wanted`` has the words to take from each set and the place to start after; documents longer than
    that are passed over. Returns the last place taken, the place of the first document that doesn't
    fit, if any, and the words taken.
    """
    spark, span = sized.sparkSession, F.shiftright("place", _RANGE_BITS)
    table = F.broadcast(spark.createDataFrame([(list(m), *x) for m, x in wanted.items()], "sources array<string>, part long, after long"))
    rows = sized.join(table, "sources").where("place > after and size <= part").withColumn("span", span)
    ranges = rows.groupBy("sources", "part", "span").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("sources").orderBy("span"))
    found = ranges.withColumn("upto", upto).groupBy("sources").agg(
        F.max("upto").alias("all"), F.min(F.when(F.col("upto") > F.col("part"), F.struct("span", (F.col("upto") - F.col("size")).alias("before")))).alias("cut")
    ).collect()
    result = {tuple(r["sources"]): (_LAST, None, r["all"]) for r in found if r["cut"] is None}
    cuts = [(r["sources"], r["cut"]["span"], r["cut"]["before"]) for r in found if r["cut"] is not None]
    if cuts:
        within = rows.join(F.broadcast(spark.createDataFrame(cuts, "sources array<string>, span long, before long")), ["sources", "span"])
        upto = F.col("before") + F.sum("size").over(Window.partitionBy("sources").orderBy("place"))
        fits = F.col("upto") <= F.col("part")
        for r in within.withColumn("upto", upto).groupBy("sources", "before").agg(
            F.min(F.when(~fits, F.col("place"))).alias("next"), F.max(F.when(fits, F.col("upto"))).alias("taken")
        ).collect():
            result[tuple(r["sources"])] = r["next"] - 1, r["next"], r["before"] if r["taken"] is None else r["taken"]
    return result


def _select(sized: DataFrame, parts: dict[tuple, int]) -> dict[tuple, list[Stretch]]:
    """Which documents of each set to take, so that their words come near ``parts``.

    Where a document doesn't fit, later and shorter ones fill the gap. A last document may go beyond
    the amount if that comes nearer to it.
    """
    chosen: dict[tuple, list[Stretch]] = {members: [] for members in parts}
    wanted = {members: (part, _FIRST) for members, part in parts.items() if part > 0}
    gaps = {members: part for members, (part, _) in wanted.items()}
    for _ in range(_PASSES):
        filled = _fill(sized, wanted) if wanted else {}
        following = {}
        for members, (last, beyond, words) in filled.items():
            part, after = wanted[members]
            chosen[members].append(Stretch(after, last, part))
            gaps[members] = part - words
            if beyond is not None and gaps[members] * 1000 > parts[members]:
                following[members] = gaps[members], beyond
        wanted = following
    left = [(list(m), gap, [tuple(x) for x in chosen[m]]) for m, gap in gaps.items() if gap * 1000 > parts[m]]
    if left:
        table = sized.sparkSession.createDataFrame(left, "sources array<string>, gap long, chosen array<struct<after: long, last: long, most: long>>")
        taken = F.exists("chosen", lambda x: (F.col("place") > x["after"]) & (F.col("place") <= x["last"]) & (F.col("size") <= x["most"]))
        nearer = sized.join(F.broadcast(table), "sources").where(~taken & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")))
        best = nearer.groupBy("sources").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "place", "size")).alias("best"))
        for r in best.collect():
            chosen[tuple(r["sources"])].append(Stretch(r["best"]["place"] - 1, r["best"]["place"], r["best"]["size"]))
    return chosen


def mixing_plan(
    docs: DataFrame, sources: Column, weights: Sequence[float] = WEIGHTS, repeats: int = MOST_REPEATS, seed: int = 7
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``).

    ``sources`` is an array of the sources a document belongs to. All sources' targets together
    are the words of all documents; see ``source_targets``. Returns ``doc_id``, ``size`` in words,
    ``sources``, ``copies`` (0 to ``repeats``), and for each of its sources, in the same order,
    ``source_sizes`` and ``targets``. The same documents and seed give the same mix. Rows that repeat a ``doc_id`` are
    taken alike; rows without one are, too. The driver gets one row for each distinct set of sources.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = cut_lineage(docs.select(
        "doc_id", words_in().alias("size"), F.array_sort(F.array_distinct(sources)).alias("sources"), order.alias("place")
    ))
    sets = {tuple(r["sources"]): r["size"] for r in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = defaultdict(int)
    for members, size in sets.items():
        for name in members:
            sizes[name] += size
    total, counted = sum(sets.values()), sum(sizes.values())
    targets = source_targets(sizes, weights, repeats)
    if counted > total:
        targets = {name: target * total / counted for name, target in targets.items()}
    taken = route_words(sets, targets, repeats)

    whole = {members: taken[members] // size if size else 0 for members, size in sets.items()}
    chosen = _select(sized, {members: taken[members] - whole[members] * size for members, size in sets.items()})
    plan = docs.sparkSession.createDataFrame(
        [(list(m), whole[m], [tuple(x) for x in chosen[m]], [float(targets[name]) for name in m], [sizes[name] for name in m]) for m in sets],
        "sources array<string>, whole long, chosen array<struct<after: long, last: long, most: long>>, targets array<double>, source_sizes array<long>",
    )
    fits = F.exists("chosen", lambda x: (F.col("place") > x["after"]) & (F.col("place") <= x["last"]) & (F.col("size") <= x["most"]))
    return sized.join(F.broadcast(plan), "sources").select(
        "doc_id", "size", "sources", (F.col("whole") + fits.cast("long")).alias("copies"), "targets", "source_sizes"
    )


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix of all documents, each of one source, takes of each document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mixing_plan(docs, F.array("source")).select(
        "doc_id", "size", F.get("source_sizes", F.lit(0)).alias("source_size"),
        F.get("targets", F.lit(0)).alias("target"), (F.col("copies") * F.col("size")).alias("taken"),
    )


def mixed_documents(docs: DataFrame, sources: Column) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    copies = mixing_plan(docs, sources).where("copies > 0 and doc_id is not null").groupBy("doc_id").agg(F.max("copies").cast("int").alias("__copies"))
    return docs.join(copies, "doc_id").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)
