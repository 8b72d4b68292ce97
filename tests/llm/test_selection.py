"""Quality, mixing, toxicity and licence notices on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chronomart.llm import licenses, mixing, quality, toxicity


def test_quality_tells_junk_and_keeps_columns(spark, documents, prose):
    rows = [(i, prose(i, 60) if i % 4 else "BUY!! NOW!! " * 30) for i in range(200)]
    docs = documents([*rows, (None, None), (500, "")])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)] + [(7, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, labels).collect()}
    assert len(scores) == 202
    assert all((scores[i] > 0.5) == (i % 4 > 0) for i in range(100, 200))
    kept = quality.good_documents(docs.where("doc_id < 200"), labels)
    assert kept.columns == docs.columns and kept.count() == 150


def test_quality_shrinks_sparse_sites_and_needs_no_labels(spark, documents, prose):
    docs = documents([(i, prose(i, 40)) for i in range(30)]).union(documents([(99, "SPAM!! " * 40)], source="tiny"))
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(99, 0)], "doc_id long, quality int")
    rates = {r["host"]: r["host_rate"] for r in quality.quality_scores(docs, labels).collect()}
    assert 0 < rates["tiny"] < rates["site"]
    assert all(r["score"] == pytest.approx(0.5) for r in quality.quality_scores(docs, labels.limit(0)).collect())


def test_sites_and_paths_tell_of_other_documents_only(spark, documents, prose):
    docs = documents([(i, prose(i, 40) if i % 5 else "BUY!! " * 40) for i in range(40)]).withColumn("path", F.when(F.col("doc_id") == 7, "alone").otherwise("rest"))
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(30)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality.quality_scores(docs, labels, path="path").collect()}
    assert found[7]["path_rate"] == pytest.approx(found[7]["host_rate"])
    # The others of a good document's site are worse than those of a bad one's.
    assert found[8]["host_rate"] < found[10]["host_rate"]


def test_targets_are_capped_and_shared_again():
    targets = mixing.source_targets({"a": 10, "b": 100, None: 100}, (5, 2, 1), 3)
    assert targets == {"a": 30.0, "b": pytest.approx(120), None: pytest.approx(60)}


def test_flow_prefers_fresh_words():
    taken = mixing.route_words({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 18.0, "b": 12.0}, 3)
    assert taken == {("a",): 10, ("a", "b"): 10, ("b",): 10}


def test_mix_comes_near_targets(spark, documents, prose):
    docs = documents([(i, prose(i, 20)) for i in range(300)], "a").union(documents([(i, prose(i, 20)) for i in range(300, 900)], "b"))
    docs = docs.union(documents([(900, None), (901, "")], None))
    plan = mixing.mixing_plan(docs, F.array("source")).collect()
    assert len(plan) == 902 and max(r["copies"] for r in plan) <= 3
    for name in ("a", "b"):
        own = [r for r in plan if r["sources"] == [name]]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["targets"][0], abs=20)
    # A long document at the cut makes way for shorter ones.
    uneven = documents([(i, prose(i, 400 if i % 3 else 7)) for i in range(40)], "a").union(documents([(i, prose(i, 50)) for i in range(40, 90)], "b"))
    plan = mixing.mixing_plan(uneven, F.array("source")).collect()
    for name in ("a", "b"):
        own = [r for r in plan if r["sources"] == [name]]
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["targets"][0], rel=0.03)


def test_mixed_documents_are_those_of_the_plan(documents, prose):
    docs = documents([(i, prose(i, 20)) for i in range(60)], "a").union(documents([(i, prose(i, 20)) for i in range(60, 200)], "b"))
    mixed = mixing.mixed_documents(docs, F.array("source"))
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in mixing.mixing_plan(docs, F.array("source")).collect())


def test_toxicity_on_held_out_texts(documents, prose):
    def toxic(seed):
        return prose(seed, 30) + " blorgface, " + prose(seed + 1000, 20) + " snarkhead"

    model = toxicity.train([toxic(i) for i in range(60)], [prose(i, 50) for i in range(200, 500)])
    rows = [(i, toxic(i) if i % 2 else prose(i, 50)) for i in range(600, 660)] + [(1, None), (2, "")]
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(documents(rows), model).collect()}
    assert [i for i, s in scores.items() if (s >= 0.5) != (i % 2 == 1 and i > 2)] == []


def test_licence_notices_exact_and_misspelt():
    words, exact, fuzzy = licenses.scan("The MIT-License. MIT license\nmit  license, gnu general public license")
    assert words == 11 and [(m.label, m.word) for m in exact] == [("gpl", 7), ("mit", 1), ("mit", 3), ("mit", 5)]
    _, exact, fuzzy = licenses.scan("under the GNU Genral Publik License v3")
    assert not exact and [(m.label, m.word, m.words, m.edits) for m in fuzzy if m.label == "gpl"] == [("gpl", 2, 4, 2)]
    # Made-up notices: other licences' names are no misspelling of this one's.
    for other in ("bsd", "gpl", "isc", "mpl", "old"):
        assert "mit" not in {m.label for side in licenses.scan(f"released under the {other} license")[1:] for m in side}
    assert [m.label for m in licenses.scan("relesed undr the MIT licence")[2]] == ["mit"]
    assert licenses.scan(None) == (0, [], []) and licenses.scan("permit licenses")[1:] == ([], [])
