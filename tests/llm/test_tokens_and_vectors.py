"""Packing, token counts, fingerprints and vector search."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronomart.llm import fingerprints, packing, token_counts, vector_search

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
ODD_TEXTS = ["", "Don'T  stop!!\nİstanbul ΟΔΟΣ éa ", "a\x1cb  c <|endoftext|> d", "naïve, 12.5% 😀😀 x_y", "...", "́x"]


@needs_tokenizers
def test_words_encode_as_whole_texts_do(prose):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = [*ODD_TEXTS, prose(1, 300)]
    whole = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert packing.WordEncoder(path)(texts) == whole


@needs_tokenizers
@pytest.mark.parametrize("odd", ["\t", "\r", "\u3000", "<|endoftext|>"])
def test_words_without_an_end_leave_others_whole(odd):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = [f"{odd} don't", "don't", odd]
    whole = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert packing.WordEncoder(path)(texts) == whole


@needs_tokenizers
def test_packed_pieces_hold_every_token_once(documents, prose):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = [(i, prose(i, 5 + i * 7)) for i in range(60)] + [(90, None), (91, "")]
    pieces = packing.packed_sequences(documents(rows), path, tokens=256).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for piece in pieces[pieces.doc_id == doc].sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert bytes(piece.ids) == ids[piece.start : at].tobytes()
        assert at == len(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == list(sequence.length.cumsum() - sequence.length)
        assert sequence.length.sum() <= 256


@needs_tokenizers
def test_packed_documents_state_checksums_of_their_ids(spark, documents, prose, tmp_path):
    docs = documents([(i, prose(i, 900 * i)) for i in range(4)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ids = packing.packed_sequences(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json")).collect()
    found = packing.packed_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert {(r.doc_id, r.start, r.ids_crc32) for r in found.collect()} == {(r.doc_id, r.start, zlib.crc32(r.ids)) for r in ids}


def test_differencing_balances_windows():
    sizes = np.random.default_rng(5).integers(1, 4000, 400)
    window = packing.pack_windows(sizes, 4096)
    sums = np.bincount(window, sizes)
    assert sums.max() <= 4096 and sizes.sum() / (4096 * len(sums)) > 0.95


def test_crossing_tokens_follow_the_rule():
    ends, bounds = np.array([3, 8, 10]), np.array([0, 4, 4, 10])
    assert [list(token_counts.attribute(ends, bounds, rule)[0]) for rule in token_counts.RULES] == [[2, 0, 1], [1, 0, 2], [1, 0, 2]]


@needs_tokenizers
def test_section_tokens_sum_up(documents):
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    rows = list(enumerate([*ODD_TEXTS, "one\n\n two\nthree", None]))
    found = token_counts.section_tokens(documents(rows), ranks).toPandas()
    sums = found.groupby("doc_id").agg(tokens=("n_tokens", "sum"), bytes=("n_bytes", "sum"), all=("doc_tokens", "first"))
    assert list(sums.tokens) == list(sums["all"]) and list(sums.bytes) == [len((t or "").encode()) for _, t in rows]


def test_fingerprints_follow_the_next_document(documents, prose):
    rows = [(3 * i, prose(i, 200)) for i in range(15)] + [(100, None), (101, ""), (102, "x" * 300), (103, "short")]
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_report(documents(rows)).collect()}
    texts = [t or "" for _, t in rows]
    for (doc, _), text, following in zip(rows, texts, [*texts[1:], texts[0]]):
        size = len(text) // 4
        expected = text[: len(text) - size] + following[:size]
        assert found[doc]["edited_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert (found[doc]["fingerprint"] == found[doc]["edited_fingerprint"]) == (text == expected)
    assert all(found[3 * i]["near_edited"] > 0.4 > 0.3 > found[3 * i]["near_next"] for i in range(13))


def test_fingerprints_with_few_rows_and_one_partition(spark, documents, prose):
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    rows = [(i, prose(i, 30)) for i in range(5)]
    whole = sorted(fingerprints.fingerprint_report(documents(rows)).collect())
    try:
        for count in ("1", partitions):
            spark.conf.set("spark.sql.shuffle.partitions", count)
            assert sorted(fingerprints.fingerprint_report(documents(rows)).collect()) == whole
            assert fingerprints.fingerprint_report(documents(rows).limit(0)).count() == 0
            only = fingerprints.fingerprint_report(documents(rows[:1])).collect()
            assert [(r["doc_id"], r["near_next"]) for r in only] == [(0, 1.0)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_long_texts_are_measured_in_parts(monkeypatch):
    data = np.random.default_rng(4).integers(97, 123, 5000).astype(np.uint8)
    whole = fingerprints.entropy_levels(data)
    monkeypatch.setattr(fingerprints, "_PART_BYTES", 700)
    for size in (63, 64, 763, 764, 765, 1400, 1463, 1464, 5000):
        assert list(fingerprints.entropy_levels(data[:size])) == list(whole[: max(0, size - 63)])


def test_level_ranks_count_windows_within_texts_only(documents, prose):
    texts = [prose(i, 12) + "x" * (i % 5) for i in range(60)] + [None, "", "short", "y" * fingerprints.WINDOW]
    totals = np.zeros(fingerprints.LEVELS, np.int64)
    for text in texts:
        levels = fingerprints.entropy_levels(np.frombuffer((text or "").encode(), np.uint8))
        totals += np.bincount(levels, minlength=fingerprints.LEVELS)
    expected = np.argsort(np.argsort(totals, kind="stable"), kind="stable")
    for parts in (1, 7):
        assert list(fingerprints.level_ranks(documents(list(enumerate(texts))).repartition(parts))) == list(expected)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(300, 10)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)] + [(0, [float(x) for x in values[0]])]
    odd = [(400, None), (450, [1.0, None]), (None, [1.0]), (500, [float("nan")]), (550, [float("inf")])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vector_search.integer_vectors(table), F.col("vec_id") % 50 == 0)
    whole = np.floor(values * 256).astype(np.int64)
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort([np.arange(300), -scores]) if i != q][:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert vector_search.nearest_vectors(vector_search.integer_vectors(table.limit(0)), F.col("vec_id") % 50 == 0).count() == 0
