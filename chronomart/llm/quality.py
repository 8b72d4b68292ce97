"""Document quality from hierarchical empirical Bayes: text evidence, site and path.

A naive Bayes classifier on simple shape features of the text gives each document its evidence, the
log-odds in favour of good quality. A document's site and the path within it add what their other
documents tell: a site's share of good documents is shrunk toward the overall share, a path's toward
its site's, the more so the fewer documents they have. How strongly is estimated from how much sites
and paths differ. Every step is a grouped aggregate; the classifier is a small table of counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.session import cut_lineage

_BINS = 20
_FEATURES = 6


def _share(characters: str) -> Column:
    return F.regexp_count("text", F.lit(characters)) / F.greatest(F.length("text"), F.lit(1))


def text_features() -> list[Column]:
    """Features of ``text`` and its ``words``, each between 0 and 1."""
    count = F.greatest(F.size("words"), F.lit(1))
    same_as_last = F.filter("words", lambda w, i: (i > 0) & (w == F.get("words", i - 1)))
    return [
        F.sqrt(F.size(F.array_distinct("words")) / count),
        F.sqrt(F.size(same_as_last) / count),
        _share("[A-Z]"),
        F.sqrt(_share("[!|#*=<>{}_~^]")),
        F.sqrt(_share("[0-9]")),
        F.least(F.log10(F.length("text") + 1) / 8, F.lit(1.0)),
    ]


def text_bins(docs: DataFrame) -> DataFrame:
    """``docs`` with the array ``bins`` in place of ``text``: one bin number for each feature."""
    texts = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn(
        "words", F.filter(F.split("text", r"\s+"), lambda w: w != "")
    )
    bins = [F.least((value * _BINS).cast("int"), F.lit(_BINS - 1)) for value in text_features()]
    return texts.withColumn("bins", F.array(*bins)).drop("text", "words")


def bin_weights(labelled: DataFrame) -> list[list[float]]:
    """The log-odds of good quality that each bin of each feature adds (``bins``, ``good``: 0 or 1)."""
    counted = (
        labelled.select("good", F.posexplode("bins").alias("feature", "bin"))
        .groupBy("feature", "bin").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
        .collect()
    )
    weights = [[0.0] * _BINS for _ in range(_FEATURES)]
    for feature in range(_FEATURES):
        rows = [r for r in counted if r["feature"] == feature]
        good, bad = (1 + sum(r[side] for r in rows) for side in ("good", "bad"))
        for r in rows:
            # One pseudo-count, split as the classes are, leaves rare bins without weight.
            rates = (r["good"] + good / (good + bad)) / good, (r["bad"] + bad / (good + bad)) / bad
            weights[feature][r["bin"]] = math.log(rates[0] / rates[1])
    return weights


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _strength(groups: DataFrame, mean: Column) -> float:
    """The number of documents that the prior of ``groups`` (``good``, ``n``) weighs, from moments."""
    share = F.col("good") / F.col("n")
    # The scatter between groups beyond that of drawing so few documents each.
    scatter = F.sum(F.col("n") * (share - mean) ** 2) - F.sum(mean * (1 - mean))
    row = groups.agg((scatter / F.sum("n")).alias("between"), F.avg(mean * (1 - mean)).alias("within")).first()
    if row["between"] is None or row["within"] is None:
        return 1.0
    return min(max(row["within"] / max(row["between"], 1e-9) - 1, 1.0), 1e6)


def _binned(docs: DataFrame, host: str, path: str, *columns: Column) -> DataFrame:
    names = F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path")
    return text_bins(docs.select(*columns, "text", *names))


def _scored(binned: DataFrame, labelled: DataFrame, scored_too: DataFrame) -> DataFrame:
    """``scored_too`` with scores, learned from the texts of ``binned`` and the labels of ``labelled``."""
    weights = bin_weights(labelled)
    overall = labelled.agg(F.avg("good")).first()[0]
    overall = 0.5 if overall is None else overall
    table = [F.array(*map(F.lit, of_feature)) for of_feature in weights]
    evidence = sum((F.get(t, F.get("bins", F.lit(i))) for i, t in enumerate(table)), F.lit(0.0))

    alone = _sigmoid(evidence + _logit(F.lit(overall)))
    paths = cut_lineage(binned.groupBy("host", "path").agg(F.sum(alone).alias("good"), F.count("*").alias("n")))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    host_weight = _strength(hosts.select(F.col("host_good").alias("good"), F.col("host_n").alias("n")), F.lit(overall))
    hosts = hosts.withColumnRenamed("host", "of_host")
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))

    def shrunk(good: Column, n: Column, weight: float, prior: Column) -> Column:
        return (good + weight * prior) / (n + weight)

    path_weight = _strength(paths, shrunk(F.col("host_good"), F.col("host_n"), host_weight, F.lit(overall)))
    sums = paths.select("of_host", F.col("path").alias("of_path"), "host_good", "host_n", F.col("good").alias("path_good"), F.col("n").alias("path_n"))
    same = F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    # A document's own evidence counts once, so its site and path tell only of the others.
    return (
        scored_too.join(sums, same).withColumn("evidence", evidence).withColumn("own", alone)
        .withColumn("host_rate", shrunk(F.col("host_good") - F.col("own"), F.col("host_n") - 1, host_weight, F.lit(overall)))
        .withColumn("path_rate", shrunk(F.col("path_good") - F.col("own"), F.col("path_n") - 1, path_weight, F.col("host_rate")))
        .withColumn("score", _sigmoid(F.col("evidence") + _logit(F.col("path_rate"))))
    )


def _labelled(binned: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    return cut_lineage(binned.join(known, "doc_id").select("bins", "good"))


def quality_scores(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """How likely each row of ``docs`` is of good quality.

    ``docs`` has ``doc_id``, ``text`` and the columns named by ``host`` and ``path``; ``labels`` has
    ``doc_id`` and ``quality`` (1: good, 0: bad; other rows teach nothing). Returns a row for every
    row of ``docs``: ``doc_id``, ``host``, ``path``, ``evidence`` (log-odds from the text),
    ``host_rate`` and ``path_rate`` (posterior shares of good documents), and ``score`` (0 to 1).
    Null hosts and paths are groups of their own. Without labels, every score is 0.5.
    """
    binned = cut_lineage(_binned(docs, host, path, F.col("doc_id")))
    return _scored(binned, _labelled(binned, labels), binned).select(
        "doc_id", "host", "path", "evidence", "host_rate", "path_rate", "score"
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents; the source is the site, the language its path."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    return quality_scores(docs, labels)


def good_documents(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", least: float = 0.3
) -> DataFrame:
    """The rows of ``docs`` with a quality score of ``least`` or more, with all their columns."""
    binned = cut_lineage(_binned(docs, host, path, F.col("doc_id")))
    rows = _binned(docs, host, path, F.struct(*docs.columns).alias("row"))
    return _scored(binned, _labelled(binned, labels), rows).where(F.col("score") >= least).select("row.*")
