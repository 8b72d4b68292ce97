"""A Merkle tree over documents, and proofs that single documents belong to it.

Every document is a leaf. The leaves of each language form a tree of their own, whose root is one node
of the tree above all languages. Each built level is stored as node rows that name their parent. A
recursive query then starts from every leaf at once and climbs: each step meets the node above, keeps
the digests of the siblings there, and folds them with the digest found so far. Started from what a
document looks like now, it ends in the tree's root only if the document has not changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.operators.keys import surrogate_key
from chronomart.session import cut_lineage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 8
# All leaves meet near the root. A node is stored once for about this many leaves that pass it, so that no
# join key is hot.
VISITORS = WIDTH**4
_DIGEST = 32
# Levels of the tree above all languages are numbered from here on.
_TOP = 64

# Above its first step, a run of leaves has the same siblings; its first leaf alone keeps them.
_CLIMB = """
WITH RECURSIVE climb (at, run, height, folded, siblings, node, copy, slot) AS (
  SELECT at, run, 0, seen, CAST(NULL AS BINARY), node, pmod(at, copies), slot FROM {leaves}
  UNION ALL
  SELECT c.at, c.run, c.height + 1,
    unhex(sha2(lower(hex(concat(left(n.children, {digest} * c.slot), c.folded, substr(n.children, {digest} * (c.slot + 1) + 1)))), 256)),
    CASE WHEN c.height = 0 OR c.at = c.run
      THEN concat(left(n.children, {digest} * c.slot), substr(n.children, {digest} * (c.slot + 1) + 1)) END,
    n.parent, pmod(c.at, n.copies), n.slot
  FROM climb c JOIN {nodes} n ON c.node = n.node AND c.copy = n.copy
)
SELECT at, run, height, folded, siblings FROM climb WHERE height > 0 AND (siblings IS NOT NULL OR node IS NULL)
"""


def digest_of(values: Sequence[Column]) -> Column:
    """SHA-256 of ``values``: each is written as ``-`` if null, else as its bytes after their number."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _bytes(digests: Column) -> Column:
    """An array of binary digests as one value."""
    return F.unhex(F.array_join(F.transform(digests, F.hex), ""))


def _copies(level: int, leaves: int) -> int:
    """How often a node of ``level`` is stored; any leaf may pass a node of the tree above all languages."""
    return -(-leaves // VISITORS) if level >= _TOP else max(1, WIDTH**level // VISITORS)


def _node(origin: Column, place: Column, height: int, level: int) -> Column:
    """Name of a node by the first position below it and its level."""
    return (origin + place * WIDTH**height) * 128 + level


def _linked(nodes: DataFrame, height: int, base: int, trees: int, leaves: int) -> DataFrame:
    """Add to the nodes of one level their name (``node``), the ``parent``, their ``slot`` in it, and
    how often that is stored (``copies``).

    The last node of a language goes on into the tree above all ``trees``, whose levels start at ``_TOP``.
    """
    level, inner = base + height, F.col("n") > 1
    parent = F.when(inner, _node(F.col("origin"), F.expr(f"place DIV {WIDTH}"), height + 1, level + 1))
    slot = F.when(inner, F.col("place") % WIDTH)
    copies = F.lit(_copies(level + 1, leaves))
    if base < _TOP and trees > 1:
        parent = F.coalesce(parent, _node(F.lit(0), F.expr(f"(tree - 1) DIV {WIDTH}"), 1, _TOP + 1))
        slot = F.coalesce(slot, (F.col("tree") - 1) % WIDTH)
        copies = F.when(inner, copies).otherwise(_copies(_TOP + 1, leaves))
    return nodes.withColumns({"node": _node(F.col("origin"), F.col("place"), height, level), "parent": parent,
                              "slot": slot.cast("int"), "copies": copies})


def _levels(nodes: DataFrame, base: int, most: int, trees: int, leaves: int) -> tuple[list[DataFrame], DataFrame]:
    """Build all levels above ``nodes``, which are those of level ``base``.

    ``nodes`` has ``tree``, ``origin`` (position of the tree's first leaf), ``place`` in the tree, ``n``
    nodes of this level there, and ``digest``. ``most`` is the largest ``n``. Returns the rows of each
    level and the root of every tree.
    """
    levels, height = [], 0
    roots = nodes.where("n = 1").select("tree", "digest")
    while most > 1:
        height += 1
        runs = nodes.where("n > 1").groupBy("tree", "origin", "n", F.expr(f"place DIV {WIDTH}").alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("below")
        )
        nodes = cut_lineage(
            runs.select("tree", "origin", F.col("run").alias("place"), F.expr(f"(n + {WIDTH - 1}) DIV {WIDTH}").alias("n"),
                        _bytes(F.col("below.digest")).alias("children"))
            .withColumn("digest", F.unhex(F.sha2(F.lower(F.hex("children")), 256)))
        )
        copy = F.explode(F.sequence(F.lit(0), F.lit(_copies(base + height, leaves) - 1))).alias("copy")
        levels.append(_linked(nodes, height, base, trees, leaves).select("node", "children", "parent", "slot", "copies", copy))
        roots = roots.union(nodes.where("n = 1").select("tree", "digest"))
        most = -(-most // WIDTH)
    return levels, roots


def membership_proofs(docs: DataFrame, seen: Mapping[str, Column] | None = None) -> DataFrame:
    """Prove for every row of ``docs`` whether it still belongs to the tree built over ``docs``.

    ``docs`` has the columns of ``FIELDS``. ``seen`` gives, for some of them, the values that were found
    when the documents were read again, as expressions over ``docs``; without it nothing has changed.
    Leaves stand in the order of ``doc_id`` (nulls first; rows that share one by their digests), trees in
    that of ``lang``. Returns a row for every row of ``docs``: ``doc_id``, ``leaf`` (its digest),
    ``subroot`` (of its language), ``root``, ``siblings`` (digests of the siblings from the leaf up,
    binary, 32 bytes each), ``folded_root`` (what the climb from the values seen ends in), and
    ``verified`` (whether that is the root). A single document is its own root.
    """
    spark = docs.sparkSession
    now = [(seen or {}).get(name, F.col(name)) for name in FIELDS]
    rows = cut_lineage(
        docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), digest_of([F.col(c) for c in FIELDS]).alias("leaf"),
                    digest_of(now).alias("seen"))
    )
    ordered = surrogate_key(rows, [F.col(c).asc_nulls_first() for c in ("lang", "doc_id", "leaf")], "at")
    languages = ordered.groupBy("lang").agg(F.min("at").alias("origin"), F.count("*").alias("n"))
    languages = cut_lineage(surrogate_key(languages, [F.col("lang").asc_nulls_first()], "tree"))
    trees, most, leaves = languages.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    placed = (
        ordered.alias("d").join(languages.alias("l"), F.col("d.lang").eqNullSafe(F.col("l.lang")))
        .select("at", "doc_id", "tree", "origin", "n", (F.col("at") - F.col("origin")).alias("place"), F.col("leaf").alias("digest"), "seen")
    )
    starts = cut_lineage(
        _linked(placed, 0, 0, trees, leaves).drop("node").withColumnRenamed("parent", "node")
        .withColumn("run", F.when(F.col("n") > 1, F.col("at") - F.col("slot")).otherwise(F.col("at")))
    )
    levels, subroots = _levels(starts, 0, most, trees, leaves)
    subroots = cut_lineage(subroots)
    tops = subroots.select(F.lit(0).alias("tree"), F.lit(0).alias("origin"), (F.col("tree") - 1).alias("place"), F.lit(trees).alias("n"), "digest")
    top_levels, roots = _levels(tops, _TOP, trees, trees, leaves)
    root = roots.first()

    nodes = spark.createDataFrame([], "node long, children binary, parent long, slot int, copies int, copy int")
    for level in levels + top_levels:
        nodes = nodes.union(level)
    steps = _climb(starts, cut_lineage(nodes)).unionByName(
        starts.select("at", "run", F.lit(0).alias("height"), F.col("seen").alias("folded"), "doc_id", "tree", F.col("digest").alias("leaf")),
        allowMissingColumns=True,
    )
    above = F.when(F.col("height") > 1, F.struct("height", "siblings"))
    proofs = steps.repartition("run").groupBy("run", "at").agg(
        *[F.max(c).alias(c) for c in ("doc_id", "tree", "leaf")], F.max_by("folded", "height").alias("folded_root"),
        F.max(F.when(F.col("height") == 1, F.col("siblings"))).alias("beside"),
        _bytes(F.array_sort(F.collect_list(F.when(F.col("siblings").isNotNull(), above)))["siblings"]).alias("above"),
    )
    # The first leaf of a run kept what stands beside the way up for all of them.
    upper = F.max("above").over(Window.partitionBy("run"))
    siblings = F.concat(F.coalesce("beside", F.lit(b"")), upper)
    whole = F.lit(bytes(root["digest"]) if root else None).cast("binary")
    named = proofs.withColumn("siblings", siblings).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")

    def text(digest: Column) -> Column:
        return F.lower(F.hex(digest))

    return named.select("doc_id", text(F.col("leaf")).alias("leaf"), text(F.col("subroot")).alias("subroot"), text(whole).alias("root"),
                        "siblings", text(F.col("folded_root")).alias("folded_root"), (F.col("folded_root") == whole).alias("verified"))


def _climb(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Steps of the climbs from ``starts`` to the root: the last ones, and those that keep siblings."""
    spark, limit = starts.sparkSession, "spark.sql.cteRecursionRowLimit"
    views = {"leaves": f"leaves_{uuid.uuid4().hex}", "nodes": f"nodes_{uuid.uuid4().hex}"}
    before = spark.conf.get(limit)
    starts.createOrReplaceTempView(views["leaves"])
    nodes.createOrReplaceTempView(views["nodes"])
    try:
        # Spark stops a recursion of more rows than this by default; this one ends at the root.
        spark.conf.set(limit, -1)
        return cut_lineage(spark.sql(_CLIMB.format(width=WIDTH, digest=_DIGEST, **views)))
    finally:
        spark.conf.set(limit, before)
        for view in views.values():
            spark.catalog.dropTempView(view)
