"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on what is telling of toxic text and one on ordinary
text. A window of text that compresses better with the toxic dictionary is closer to toxic text. The
windows are single words, each set before the same carrier text, which both dictionaries know: only
the word makes a difference, and each different word is compressed once. Up to how many bytes a toxic
word may take with the toxic dictionary, how many it must save against the ordinary one, and what so
many toxic words say of a document is calibrated on labelled documents that the dictionaries were not
trained on.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled documents used for training, at most, of each class.
SAMPLE_TOXIC = 3_000
SAMPLE_ORDINARY = 6_000
DICTIONARY_BYTES = 16_384
# Toxic texts, copies counted once, from which on a word is no accident; in large samples, 1 % of them.
LEAST_TEXTS = 5
LEVEL = 6
REMEMBERED_WORDS = 400_000
_CARRIER = b"\ncompression distance of one word\n"
_PUNCTUATION = ".,;:!?\"'()"
_COUNTED = 3


class Model(NamedTuple):
    """Both dictionaries, the bytes that a toxic word takes at most and saves at least, and the scores
    by number of toxic words."""

    toxic: bytes
    ordinary: bytes
    most_bytes: int
    least_saved: int
    scores: tuple[float, ...]


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _contexts(texts: Iterable[str]) -> dict[str, int]:
    """In how many texts each word, bare of punctuation, first occurs after another word than in the rest.

    Copied passages and long texts thus count once.
    """
    before: dict[str, set[str]] = defaultdict(set)
    for text in texts:
        words = [word.strip(_PUNCTUATION) for word in _words(text)]
        first = dict(zip(reversed(words), reversed(["", *words[:-1]])))
        for word, previous in first.items():
            before[word].add(previous)
    return {word: len(seen) for word, seen in before.items() if word}


def _dictionary(words: Sequence[str]) -> bytes:
    """A dictionary of the first ``words`` that fit; the first stand last, where they cost least."""
    content = b""
    for word in words:
        entry = b"\n" + word.encode()
        if len(content) + len(entry) > DICTIONARY_BYTES:
            break
        content = entry + content
    return content + _CARRIER


class WordDistance:
    """Bytes that words take with the toxic dictionary, and save against the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self._compressors = []
        for content in (toxic, ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self._compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False))
        self._alone = len(self._compressors[0].compress(_CARRIER))
        self._known: dict[str, tuple[int, int]] = {}

    def __call__(self, text: str | None) -> list[tuple[int, int]]:
        words = _words(text)
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        known = self._known
        for word in set(words).difference(known):
            window = b"\n" + word.strip(_PUNCTUATION).encode() + _CARRIER
            toxic, ordinary = (len(c.compress(window)) for c in self._compressors)
            known[word] = toxic - self._alone, ordinary - toxic
        return [known[word] for word in words]


def _toxic(found: tuple[int, int], limits: tuple[int, int]) -> bool:
    return found[0] <= limits[0] and found[1] >= limits[1]


def train(toxic: Sequence[str], ordinary: Sequence[str]) -> Model:
    """Train on texts of both classes; a quarter of them is kept for calibration."""
    parts = [([t for i, t in enumerate(texts) if i % 4], list(texts[::4])) for texts in (toxic, ordinary)]
    (toxic_train, toxic_rest), (ordinary_train, ordinary_rest) = parts
    usual, seen = _contexts(ordinary_train), _contexts(toxic_train)
    share = sum(seen.values()) / max(1, sum(usual.values()))
    enough = max(LEAST_TEXTS, len(toxic_train) // 100)
    telling = [w for w, n in seen.items() if n >= enough and n > 20 * share * (usual.get(w, 0) + 0.5)]
    telling.sort(key=lambda w: (-seen[w], w))
    common = sorted((w for w in usual if w not in set(telling)), key=lambda w: (-usual[w], w))
    model = Model(_dictionary(telling), _dictionary(common[: max(len(telling), 1)]), 0, 0, ())

    distance = WordDistance(model.toxic, model.ordinary)
    sizes = [[Counter(distance(t)) for t in texts] for texts in (toxic_rest, ordinary_rest)]

    def counted(limits: tuple[int, int]) -> list[Counter]:
        return [Counter(min(_COUNTED, sum(n for found, n in of.items() if _toxic(found, limits))) for of in side) for side in sizes]

    def balance(limits: tuple[int, int]) -> float:
        hit, false = ((sum(c.values()) - c[0]) / max(1, sum(c.values())) for c in counted(limits))
        return hit - 2 * false

    limits = max(((most, least) for most in range(8) for least in range(1, 10)), key=balance)
    bad, good = counted(limits)
    scores = []
    for n in range(_COUNTED + 1):
        # More toxic words never count for less; a class without examples leaves the score even.
        rates = [(c[n] + 0.5) / (sum(c.values()) + 1) for c in (bad, good)]
        scores.append(max([rates[0] / sum(rates), *scores]))
    return model._replace(most_bytes=limits[0], least_saved=limits[1], scores=tuple(scores))


def training_texts(docs: DataFrame, labels: DataFrame, toxic: int, limit: int) -> list[str]:
    """Texts of up to ``limit`` documents with the given label, chosen by a hash of their id."""
    chosen = labels.where(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    return [row["text"] for row in rows.orderBy(F.xxhash64("doc_id")).select("text").collect()]


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``toxic_words`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``)."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = WordDistance(model.toxic, model.ordinary)
        for batch in batches:
            found = [sum(_toxic(found, (model.most_bytes, model.least_saved)) for found in distance(t)) for t in batch.column(1).to_pylist()]
            scores = [model.scores[min(n, _COUNTED)] for n in found]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64()), pa.array(scores, pa.float64())],
                                  names=["doc_id", "toxic_words", "score"])

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(score, "doc_id long, toxic_words long, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels; the rest is held out."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    learned = labels.where(~held_out)
    model = train(training_texts(docs, learned, 1, SAMPLE_TOXIC), training_texts(docs, learned, 0, SAMPLE_ORDINARY))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_words"
    )
