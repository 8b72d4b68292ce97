"""Counting the tokens of each section of a document.

A document is encoded once, as a whole, since cutting it first would change tokens at the cuts. The
tokens' byte spans, which follow from their lengths, are then joined to the sections' spans. A token
that crosses from one section into the next is given to one of them by an explicit rule.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How the byte-level tokenizers split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

RULES = ("first", "last", "most")

_ENCODINGS: dict[str, tuple] = {}


def _encoding(path: str) -> tuple:
    """This process's encoding for the rank file ``path``, and the byte length of every token."""
    if path not in _ENCODINGS:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        name = os.path.basename(path)
        _ENCODINGS[path] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths
    return _ENCODINGS[path]


def attribute(ends: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them reach into another one.

    ``ends``: where each token ends; the first starts at 0. ``bounds``: where each section starts,
    and the end of the last. Rules: the section of a token's ``first`` or ``last`` byte, or the
    one with ``most`` of its bytes, the earlier of equal ones.
    """
    count = len(bounds) - 1
    starts = np.append(0, ends[:-1])[: len(ends)]
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends - 1, "right") - 1
    crossing = first != last
    owner = last if rule == "last" else first.copy()
    if rule == "most":
        for i in np.flatnonzero(crossing):
            edges = np.clip(bounds[first[i] : last[i] + 2], starts[i], ends[i])
            owner[i] = first[i] + int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=count), np.bincount(owner[crossing], minlength=count)


def section_tokens(docs: DataFrame, ranks: str, sections: Column | None = None, rule: str = "first") -> DataFrame:
    """The number of tokens in each section of every row of ``docs`` (``doc_id``, ``text``).

    ``sections`` is an array of texts that make up the document when put together; by default its
    lines, each with its line end. ``ranks`` is a byte-level tokenizer's rank file, readable on
    every executor. Returns ``doc_id``, ``section`` (from 0), ``n_bytes``, ``n_tokens``,
    ``n_crossing`` (those of its tokens that reach into another section) and ``doc_tokens``. The
    tokens of the sections sum up to the document's. An empty or null text is one empty section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    if sections is None:
        sections = F.split("text", r"(?<=\n)")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(ranks)
        for batch in batches:
            out = []
            for doc, parts in zip(*(c.to_pylist() for c in batch.columns)):
                parts = [part or "" for part in parts or [""]]
                ids = encoding.encode_to_numpy("".join(parts), disallowed_special=())
                sizes = np.array([len(part.encode()) for part in parts])
                tokens, crossing = attribute(np.cumsum(lengths[ids]), np.append(0, np.cumsum(sizes)), rule)
                out.append((np.full(len(parts), -1 if doc is None else doc), np.full(len(parts), doc is None),
                            np.arange(len(parts)), sizes, tokens, crossing, np.full(len(parts), len(ids))))
            if out:
                doc, missing, *numbers = map(np.concatenate, zip(*out))
                yield pa.record_batch([pa.array(doc, pa.int64(), mask=missing), *(pa.array(n, pa.int64()) for n in numbers)],
                                      names=["doc_id", "section", "n_bytes", "n_tokens", "n_crossing", "doc_tokens"])

    columns = docs.select(F.col("doc_id").cast("long"), sections.alias("parts"))
    return columns.mapInArrow(
        count, "doc_id long, section long, n_bytes long, n_tokens long, n_crossing long, doc_tokens long"
    )


def document_section_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each line of all documents; the tokenizer lies in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), ranks)
