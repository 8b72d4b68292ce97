"""Packing tokenized documents into training sequences of one length.

Documents longer than a sequence fill whole sequences first. What is left of each document is packed
by Karmarkar-Karp multiway differencing: two partial partitions are merged by laying the fullest
windows of one onto the emptiest of the other, so that their imbalances cancel, until one partition
with nearly equal windows is left. If its fullest window exceeds the length, the number of windows
rises and the block of documents is packed again.
"""

from __future__ import annotations

import heapq
import math
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.session import cut_lineage

SEQUENCE_TOKENS = 4096
END_ID = 2
# Documents packed together; larger blocks balance hardly better and take longer.
BLOCK_DOCUMENTS = 1_000
# Words whose ids a worker remembers at a time (about 200 bytes each).
REMEMBERED_WORDS = 1_000_000
_ENCODED_TOGETHER = 1_000

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def _parts(word: str) -> tuple[str, ...]:
    """A word of letters and the punctuation after it, which the tokenizer keeps apart."""
    letters = word.rstrip(".,;:!?")
    if not letters.isalpha():
        return (word,)
    return letters.lower() if letters.isascii() else letters, word[len(letters) :]


class WordEncoder:
    """Token ids of whole texts for a lower-casing tokenizer that treats words apart from each other.

    Such a tokenizer never joins text across spaces, line ends, or between letters and punctuation.
    It gives a word the same ids everywhere, so each word is encoded once and then remembered. Ids
    are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {"": b""}

    def _encode(self, parts: list[str]) -> list[bytes]:
        """Ids of each part of letters. Encoding them in one text is faster, if it shows where each ends.

        Letters give one end or more, so as many ends as parts mean one for each.
        """
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
        if len(ends) == len(parts):
            joined = ids.tobytes()
            return [joined[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        return self._encode_alone(parts)

    def _encode_alone(self, parts: list[str]) -> list[bytes]:
        """Ids of each part, which may have any number of ends or none."""
        alone = self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [array("I", encoded.ids).tobytes() for encoded in alone]

    def forget(self) -> None:
        """Free the memory of the words encoded so far."""
        self._known = {"": b""}

    def __call__(self, texts: list[str]) -> list[bytes]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self.forget()
        known = self._known
        new = {word: _parts(word) for of_text in words for word in of_text if word not in known}
        parts = list({part for of_word in new.values() for part in of_word if part not in known})
        for letters, encode in ((True, self._encode), (False, self._encode_alone)):
            chosen = [part for part in parts if part.isalpha() == letters]
            for first in range(0, len(chosen), _ENCODED_TOGETHER):
                some = chosen[first : first + _ENCODED_TOGETHER]
                known.update(zip(some, encode(some)))
        for word, of_word in new.items():
            known[word] = b"".join(map(known.__getitem__, of_word))
        return [b"".join(map(known.__getitem__, of_text)) for of_text in words]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for the tokenizer file ``path``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def forget_words() -> None:
    """Free what this process's encoders remember, for tasks that follow the encoding."""
    for known in _ENCODERS.values():
        known.forget()


def difference_partition(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each size, and the windows' sums, by multiway differencing."""
    left, right = np.full(2 * len(sizes), -1), np.full(2 * len(sizes), -1)
    total = np.append(np.asarray(sizes, np.int64), np.zeros(len(sizes), np.int64))
    used = len(sizes)
    heap = [(-int(size), i, np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    ticket = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # Both list their filled windows from the fullest on; those beyond the number meet.
        meet = max(0, len(a) + len(b) - windows)
        apart = np.concatenate([a[: len(a) - meet], b[: len(b) - meet]])
        if meet:
            nodes = np.arange(used, used + meet)
            left[nodes], right[nodes] = a[len(a) - meet :], b[len(b) - meet :][::-1]
            total[nodes] = total[left[nodes]] + total[right[nodes]]
            used += meet
            apart = np.concatenate([apart, nodes])
        apart = apart[np.argsort(-total[apart], kind="stable")]
        least = total[apart[-1]] if len(apart) == windows else 0
        heapq.heappush(heap, (int(least - total[apart[0]]), ticket, apart))
        ticket += 1
    window = np.zeros(used, np.int64)
    final = heap[0][2] if heap else np.zeros(0, np.int64)
    window[final] = np.arange(len(final))
    for node in range(used - 1, len(sizes) - 1, -1):
        window[left[node]] = window[right[node]] = window[node]
    return window[: len(sizes)], total[final]


def pack_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, with as few near-equal windows as differencing fits to ``capacity``."""
    windows = max(1, math.ceil(sizes.sum() / capacity))
    while True:
        window, sums = difference_partition(sizes, windows)
        if not len(sums) or sums.max() <= capacity:
            return window
        windows += 1


def token_pieces(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of every row of ``docs``: whole sequences of ``tokens`` ids, then the rest."""

    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                docs_of, texts = (column.to_pylist() for column in batch.slice(first, 256).columns)
                rows = []
                for doc, ids in zip(docs_of, encode([text or "" for text in texts])):
                    ids += end
                    count = len(ids) // 4
                    for start in range(0, count, tokens):
                        piece = ids[4 * start : 4 * (start + tokens)]
                        rows.append((doc, start, len(piece) // 4, piece, count))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def packed_sequences(
    docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of at most ``tokens`` ids.

    ``tokenizer`` is the path of a tokenizer file, readable on every executor, that lower-cases
    and treats words apart (see ``WordEncoder``). A document is its ids and then ``end_id``; an
    empty or null text is the end id alone. Rows that repeat a ``doc_id`` are packed each for
    itself. Returns a row for each piece: ``doc_id``, ``start`` and ``length`` (which ids of the
    document it holds), ``ids`` (those ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id``, and ``offset`` (where it begins in the sequence).
    """
    # Stored, so that a piece keeps its number when a lost task runs again.
    pieces = cut_lineage(
        token_pieces(docs, tokenizer, tokens, end_id).withColumn("piece", F.monotonically_increasing_id())
    )
    rest = pieces.where(F.col("length") < tokens)
    blocks = max(1, round(rest.count() / BLOCK_DOCUMENTS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        table = pa.Table.from_batches(batches).sort_by([("length", "descending"), ("piece", "ascending")])
        sizes, piece = table["length"].to_numpy(), table["piece"].to_numpy()
        window = pack_windows(sizes, tokens)
        order = np.lexsort([piece, window])
        window, sizes, piece = window[order], sizes[order], piece[order]
        first = np.append(True, window[1:] != window[:-1])
        lead = np.flatnonzero(first)[np.cumsum(first) - 1]
        before = np.cumsum(sizes) - sizes
        table = table.take(order).drop_columns(["block"])
        table = table.append_column("sequence_id", pa.array(piece[lead]))
        yield from table.append_column("offset", pa.array(before - before[lead])).to_batches()

    packed = (
        rest.withColumn("block", F.pmod(F.xxhash64("piece"), F.lit(blocks)))
        .groupBy("block").applyInArrow(pack, f"{_PIECES}, piece long, sequence_id long, offset long")
    )
    whole = pieces.where(F.col("length") == tokens).select("*", F.col("piece").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.union(packed).drop("piece")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; the tokenizer lies in ``TOKENIZER_DIR``.

    Columns are those of ``packed_sequences``, with the checksum ``ids_crc32`` in place of ``ids``.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packed_sequences(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
