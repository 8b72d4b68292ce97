"""Finding licence notices in texts, also misspelt ones.

A notice with at most ``k`` errors keeps at least one of ``k + 1`` parts of its wording unchanged (the
pigeonhole principle). Texts are searched for these exact parts; only around them does the ``regex``
library match the whole wording with bounded errors, which verifies the edits and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Wordings that stand for a licence wherever their words follow each other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Longer wordings, with the number of character edits that they bear and the words that name the
# licence, which bear none: an edited name is another licence's.
NOTICES = {
    "gnu general public license": ("gpl", 3, "gnu"),
    "gnu lesser general public license": ("lgpl", 3, "lesser"),
    "licensed under the apache license": ("apache", 3, "apache"),
    "released under the mit license": ("mit", 3, "mit"),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", 7, ""),
    "redistribution and use in source and binary forms": ("bsd", 4, ""),
    "creative commons attribution": ("cc-by", 3, "commons"),
    "mozilla public license": ("mpl", 2, "mozilla"),
}

# Everything but digits, letters and non-ASCII bytes separates words; capitals become small letters.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class Match(NamedTuple):
    """A notice found: its label, first word, number of words, and edits against the wording."""

    label: str
    word: int
    words: int
    edits: int
    length: int


class _Notice:
    def __init__(self, wording: str, label: str, edits: int, name: str) -> None:
        self.label, self.edits, self.length = label, edits, len(wording)
        cuts = [round(i * len(wording) / (edits + 1)) for i in range(edits + 2)]
        self.seeds = [(at, wording[at:end].encode()) for at, end in zip(cuts, cuts[1:])]
        around = wording.split(name) if name else [wording]
        parts = [rf"(?:{regex.escape(part)}){{e<={edits}}}" if part else "" for part in around]
        self.pattern = regex.compile(rf"(?b)(?<!\S){name.join(parts)}(?!\S)")

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and edits of the places in ``text``; of overlapping ones, the first."""
        windows = []
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                # Characters take up to four bytes, and each edit may shift the rest.
                low = max(0, at - offset - 4 * self.edits - 1)
                windows.append((low, at - offset + self.length + 4 * self.edits + 1))
                at = text.find(seed, at + 1)
        end = -1
        for low, high in sorted(windows):
            if low < end:
                low = end
            part = text[low:high].decode(errors="replace") if high > low else ""
            found = self.pattern.search(part)
            # Each side of the name may use up all edits, but not both.
            if found and sum(found.fuzzy_counts) <= self.edits:
                start = low + len(part[: found.start()].encode())
                end = start + len(found.group().encode())
                yield start, end, sum(found.fuzzy_counts)


_NOTICES = [_Notice(wording, *rest) for wording, rest in NOTICES.items()]


def scan(text: str | None) -> tuple[int, list[Match], list[Match]]:
    """The number of words of ``text``, the places of ``PHRASES``, and those of ``NOTICES``."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)

    def word_at(place: int) -> int:
        return int(np.searchsorted(spaces, place))

    exact, fuzzy = [], []
    for phrase, label in PHRASES.items():
        wording = f" {phrase} ".encode()
        at = line.find(wording)
        while at >= 0:
            exact.append(Match(label, word_at(at), phrase.count(" ") + 1, 0, len(phrase)))
            at = line.find(wording, at + 1)
    for notice in _NOTICES:
        for start, end, edits in notice.find(line):
            first = word_at(start)
            fuzzy.append(Match(notice.label, first - 1, word_at(end) - first + 1, edits, notice.length))
    return len(words), exact, fuzzy


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``exact`` and ``fuzzy``: arrays of ``label``, ``word`` (the
    first, counted from 0), ``words``, ``edits`` and ``length`` (characters of the wording).
    """
    match = "array<struct<label: string, word: int, words: int, edits: int, length: int>>"

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), *((n, pa.int32()) for n in Match._fields[1:])]))
        for batch in batches:
            found = [scan(text) for text in batch.column(1).to_pylist()]
            lists = [pa.array([[m._asdict() for m in f[side]] for f in found], kind) for side in (1, 2)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.int64()), *lists],
                                  names=["doc_id", "n_words", "exact", "fuzzy"])

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(search, f"doc_id long, n_words long, exact {match}, fuzzy {match}")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence labels of all documents, and how closely the best notice keeps to its wording."""
    found = license_notices(spark.read.parquet(f"{source_dir}/documents.parquet"))

    def joined(*sides: str):
        labels = F.concat(*[F.transform(side, lambda m: m["label"]) for side in sides])
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    places = F.transform("exact", lambda m: m["word"].cast("long"))
    closeness = F.transform(F.concat("exact", "fuzzy"), lambda m: 1 - m["edits"] / m["length"])
    return found.select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined("exact").alias("base_labels"), joined("exact", "fuzzy").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"), "fuzzy",
    )
