"""Quality rules as a cascade: what rejects the most texts for the least time is asked first.

Each rule is first run by itself on a sample, which gives its cost and the share of texts it rejects. All
documents then pass the rules in the order of rejections per second, and a document that one rule
rejects never meets the next. The order changes how long this takes, not which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.text_arrays import mix

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8
SAMPLE_ROWS = 2000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Text:
    """Measures of one text; each is computed when it is first asked for.

    Words are separated by ASCII white space, lines by line feeds.
    """

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that have a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that are equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in runs of ``REPEAT_WORDS`` words that stand in the text more than once."""
        if self.n_words <= REPEAT_WORDS:
            return 0
        runs = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)
        width = 1
        while width < REPEAT_WORDS:
            runs = mix(runs[:-width] * _FACTOR + runs[width:])
            width *= 2
        order = np.argsort(runs)
        equal = runs[order[1:]] == runs[order[:-1]]
        if not equal.any():
            return 0
        change = np.zeros(self.n_words + 1, np.int64)
        repeated = order[np.append(equal, False) | np.append(False, equal)]
        change[repeated] += 1
        change[repeated + REPEAT_WORDS] -= 1
        return int(np.count_nonzero(np.cumsum(change)))

    @cached_property
    def shouting(self) -> float:
        """Capitals as a share of all ASCII letters."""
        lower = len(self.data) - len(self.data.translate(None, bytes(range(97, 123))))
        upper = len(self.data) - len(self.data.translate(None, bytes(range(65, 91))))
        return upper / max(upper + lower, 1)


@dataclass(frozen=True)
class Rule:
    """A reason to reject a text."""

    name: str
    rejects: Callable[[Text], bool]


RULES = (
    Rule("too few words", lambda t: t.n_words < 20),
    Rule("repeated words", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
    Rule("repeated lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("word length", lambda t: not 3 * t.n_words <= t.word_chars <= 12 * t.n_words),
    Rule("capitals", lambda t: t.shouting > 0.5),
)


def _texts(column: pa.Array) -> Iterator[Text]:
    for value in column:
        yield Text(value.as_py() or b"")


def rule_profile(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[dict]:
    """What each rule costs and rejects on at most ``sample_rows`` rows of ``docs``, best one first.

    Returns a dictionary per rule: ``rule``, ``texts``, ``rejected``, ``seconds``. Every rule measures
    every text of the sample anew, so that none profits from another.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rule in rules:
                start = time.perf_counter()
                rejected = sum(rule.rejects(text) for text in _texts(batch.column(0)))
                found.append({"rule": rule.name, "texts": batch.num_rows, "rejected": rejected, "seconds": time.perf_counter() - start})
            yield pa.RecordBatch.from_pylist(found)

    sample = docs.select(F.col("text").cast("binary").alias("text")).limit(sample_rows)
    costs = sample.mapInArrow(measure, "rule string, texts long, rejected long, seconds double").groupBy("rule").agg(
        *[F.sum(c).alias(c) for c in ("texts", "rejected", "seconds")]
    )
    by_name = {row["rule"]: row.asDict() for row in costs.collect()}
    profile = [by_name.get(rule.name, {"rule": rule.name, "texts": 0, "rejected": 0, "seconds": 0.0}) for rule in rules]
    return sorted(profile, key=lambda p: -p["rejected"] / max(p["seconds"], 1e-9))


def rule_verdicts(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Which rule rejects each document.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty. Returns for every row ``doc_id``,
    ``rejected_by`` (null if no rule does) and the ``measures`` asked for, which are names of whole-number
    attributes of ``Text`` and are then computed for rejected documents as well. Where several rules
    reject a document, the first of the measured order is named, which may differ between runs; whether
    a document is rejected never does.
    """
    named = {rule.name: rule for rule in rules}
    ordered = [named[p["rule"]] for p in rule_profile(docs, rules, sample_rows)]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts, found = [], [[] for _ in measures]
            for text in _texts(batch.column(1)):
                verdicts.append(next((rule.name for rule in ordered if rule.rejects(text)), None))
                for values, name in zip(found, measures):
                    values.append(getattr(text, name))
            yield pa.record_batch([batch.column(0), pa.array(verdicts, pa.string()), *(pa.array(v, pa.int64()) for v in found)],
                                  names=["doc_id", "rejected_by", *measures])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return columns.mapInArrow(judge, ", ".join(["doc_id long", "rejected_by string", *(f"{name} long" for name in measures)]))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of all documents.

    ``base_failed`` tells whether a document is too short or repeats itself, which are two of the rules.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = rule_verdicts(spark.read.parquet(f"{source_dir}/documents.parquet"), measures=names)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return verdicts.select("doc_id", *names, base.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))
