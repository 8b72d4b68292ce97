"""The Merkle tree over documents against a plain one."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chronomart.llm import manifest


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _proofs(nodes):
    """The root over ``nodes``, and the siblings of each on the way up."""
    paths = [([], i) for i in range(len(nodes))]
    while len(nodes) > 1:
        for number, (path, at) in enumerate(paths):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            path += run[: at % 8] + run[at % 8 + 1 :]
            paths[number] = path, at // 8
        nodes = [_h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], [path for path, _ in paths]


def _expected(rows):
    """Per document: leaf, subroot, root and siblings; rows are (doc_id, source, lang, n_chars, text)."""
    rows = sorted(rows, key=lambda r: ((r[2] is not None, (r[2] or "").encode()), (r[0] is not None, r[0] or 0), _leaf(r)))
    trees = [list(group) for _, group in groupby(rows, key=lambda r: r[2])]
    built = [_proofs([_leaf(r) for r in tree]) for tree in trees]
    root, tops = _proofs([subroot for subroot, _ in built])
    return sorted(
        (str(r[0]), _leaf(r), subroot, root, "".join(path + top))
        for tree, (subroot, paths), top in zip(trees, built, tops) for r, path in zip(tree, paths)
    )


def _found(proofs):
    rows = proofs.withColumn("siblings", F.lower(F.hex("siblings"))).collect()
    return sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in rows), rows


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, node long"


def _docs(spark, rows):
    # Two further columns are named like those that the operator uses inside.
    return spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("languages", [("en",), ("en", "de", None, "ä", "z"), tuple(f"l{i:02}" for i in range(11))])
def test_tree_and_proofs_equal_a_plain_tree(spark, languages):
    rows = [(i, "s", languages[i % len(languages)] if i > 70 else languages[0], i, f"Text {i}" if i % 9 else None) for i in range(150)]
    rows += [(7, "s", languages[0], 7, "Text 7"), (None, None, languages[0], None, "")]
    found, details = _found(manifest.membership_proofs(_docs(spark, rows)))
    assert found == _expected(rows)
    assert all(r["verified"] for r in details)


def test_changed_documents_do_not_verify(spark):
    docs = _docs(spark, [(i, "s", "en", i, f"Text {i}") for i in range(40)])
    seen = F.when(F.col("doc_id") == 11, F.lower("text")).otherwise(F.col("text"))
    rows = manifest.membership_proofs(docs, {"text": seen}).collect()
    assert {r["doc_id"] for r in rows if not r["verified"]} == {11}
    assert len({r["root"] for r in rows}) == 1 and len({r["folded_root"] for r in rows}) == 2


def test_small_tables(spark):
    one = [(1, "s", None, 4, "text")]
    (found,) = manifest.membership_proofs(_docs(spark, one)).collect()
    assert found["root"] == found["subroot"] == found["leaf"] == found["folded_root"] == _leaf(one[0]) and found["siblings"] == b""
    assert manifest.membership_proofs(_docs(spark, one).limit(0)).count() == 0
