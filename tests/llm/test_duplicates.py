"""Near duplicates, repeated strings and suffix order against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from chronomart.llm import repeated_strings
from chronomart.llm.components import connected_components
from chronomart.llm.near_duplicates import _differing, _sketch, near_duplicate_groups, without_near_duplicates
from chronomart.llm.repeated_strings import WIDTH, repetition_report, without_repeated_strings
from chronomart.llm.string_order import equal_windows, suffix_order


def test_suffix_order_equals_sorting():
    rng = random.Random(3)
    for _ in range(150):
        strings = [bytes(rng.choice([0, 1, 2, 255]) for _ in range(rng.randrange(12))) for _ in range(rng.randrange(1, 9))]
        owner, length, common = suffix_order(strings)
        suffixes = [strings[o][len(strings[o]) - n :] for o, n in zip(owner, length)]
        assert suffixes == sorted(s[i:] for s in strings for i in range(len(s) + 1))
        for a, b, shared in zip(suffixes, suffixes[1:], common[1:]):
            assert a[:shared] == b[:shared] and (a[shared : shared + 1] != b[shared : shared + 1] or shared == len(a) == len(b))


def test_equal_windows_share_a_group():
    owner, start, group = equal_windows([b"abcabc", b"xabc"], 3)
    of = {(o, s): g for o, s, g in zip(owner, start, group)}
    assert of[0, 0] == of[0, 3] == of[1, 1] != of[1, 0]


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 9), (9, 9), (1, 2), (2, 1), (7, 8), (8, 5)], "x long, y long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(4, 4), (5, 4), (7, 4), (8, 4), (9, 4), (1, 1), (2, 1)}
    assert connected_components(links.limit(0)).count() == 0


def _groups(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(documents, prose, width, percent):
    rows, rng = [], random.Random(width)
    for base in range(12):
        words = prose(base, rng.choice([2, 5, 9, 30, 80, 200])).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            rows.append((len(rows), " ".join(copy).upper() if rng.random() < 0.2 and words[0].isascii() and "ü" not in " ".join(copy) else " ".join(copy)))
    rows += [(100, ""), (101, None), (102, " \n"), (103, "one"), (104, "One")]
    found = near_duplicate_groups(documents(rows), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows, width, percent)


def test_copies_of_copies_are_linked_by_the_differences_they_share(documents, prose):
    rows, rng = [], random.Random(8)
    for base in range(6):
        words = prose(base, 80).split()
        # Each copy has one more edit than the last, and only copies one edit apart are similar.
        for _ in range(15):
            words = list(words)
            words[rng.randrange(len(words))] = "edit" + str(rng.random())
            rows.append((rng.randrange(10**9), " ".join(words)))
    rows.sort(key=lambda row: rng.random())
    found = near_duplicate_groups(documents(rows), 4, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows, 4, 85)


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size, other_size in [(0, 0), (0, 9), (40, 40), (900, 1100), (6000, 900), (6000, 6000)]:
        a, b = (np.unique(rng.integers(0, 90_000, n, dtype=np.uint64)) for n in (size, other_size))
        one, other = (np.frombuffer(_sketch(x), np.uint8) for x in (a, b))
        assert _differing(one, other) <= len(np.setxor1d(a, b))
    # Large sets that have little in common differ in more bits than sets of a similarity of 0.8 can.
    assert _differing(one, other) * 180 > (len(a) + len(b)) * 20


def test_one_of_each_group_stays(documents, prose):
    docs = documents([(3, prose(1, 50)), (2, prose(1, 50)), (2, prose(1, 50)), (5, prose(2, 50)), (None, prose(1, 50)), (6, None)])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0 for r in kept.collect())) == [0, 2, 5, 6]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def _without_repeats(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - WIDTH + 1):
            window = data[at : at + WIDTH]
            if window in seen:
                gone[at : at + WIDTH] = b"\1" * WIDTH
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_strings_equal_brute_force(documents, prose):
    shared = [prose(90 + i, n) for i, n in enumerate((12, 25, 60))]
    rows = [(i, prose(i, 15) + shared[i % 3] + prose(50 + i, 10) + shared[(i * 2) % 3]) for i in range(20)]
    rows += [(30, "a" * 350), (31, "ab" * 200 + "c"), (32, None), (33, ""), (34, "short"), (35, rows[4][1]), (36, "é" * 120)]
    random.Random(1).shuffle(rows)
    found = repetition_report(documents(rows).repartition(3)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == _without_repeats(rows)


def test_windows_of_common_anchors_equal_brute_force(spark, documents, prose, monkeypatch):
    monkeypatch.setattr(repeated_strings, "GROUP_LIMIT", 2)
    shared = prose(90, 30)
    rows = [(i, prose(i, 12) + shared + prose(50 + i, 12)) for i in range(30)] + [(40, "ab" * 200), (41, "c" + "ab" * 90)]
    random.Random(1).shuffle(rows)
    # Small batches, so that equal windows meet within batches and between them.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        found = repetition_report(documents(rows).repartition(3)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r[0]: tuple(r)[1:] for r in found} == _without_repeats(rows)


def test_common_windows_make_no_large_bucket(documents, prose):
    shared = prose(90, 30)
    docs = documents([(i, prose(i, 12) + shared + prose(500 + i, 12)) for i in range(200)])
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    wanted = repeated_strings.pieces(texts).where("anchor is not null").withColumn("shared", F.lit(repeated_strings.GROUP_LIMIT + 1))
    buckets = repeated_strings._strings(texts, wanted).groupBy("bucket").count()
    assert buckets.agg(F.max("count")).first()[0] <= 10


def test_cutting_repeats_keeps_columns_and_valid_text(documents, prose):
    docs = documents([(1, prose(1, 60)), (2, "x" + prose(1, 60) + "y"), (3, None)])
    cut = without_repeated_strings(docs)
    assert cut.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {1: prose(1, 60), 2: "xy", 3: None}
