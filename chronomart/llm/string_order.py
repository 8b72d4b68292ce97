"""Sorted order of all suffixes of a collection of strings, built column by column.

The strings are read from their ends: each round inserts one symbol of every string, which adds one
longer suffix of each. The collection's Burrows-Wheeler transform tells where a new suffix goes (as
many places after the start of its symbol's range as that symbol occurs earlier in the transform),
and the lengths of common prefixes are updated for the new suffixes and their followers only. Each
round reads and rewrites the arrays once, from front to back; no suffix is ever compared.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_END = 0


def suffix_order(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each suffix in sorted order: its string, its length, its common prefix with the one before.

    Empty suffixes are included; strings may be equal, empty and of any bytes. Memory is about 30
    bytes for each byte of the strings.
    """
    count = len(strings)
    lengths = np.array([len(s) for s in strings], np.int64)
    ends = np.cumsum(lengths)
    found, codes = np.unique(np.frombuffer(b"".join(strings), np.uint8), return_inverse=True)
    symbols = (codes + 1).astype(np.uint8 if len(found) < 255 else np.int16)
    longest = int(lengths.max(initial=0))
    small = np.uint8 if longest < 256 else np.int32

    def symbol(of: np.ndarray, size: int) -> np.ndarray:
        """What stands before the last ``size`` bytes of the strings ``of``."""
        out = np.full(len(of), _END, symbols.dtype)
        more = lengths[of] > size
        out[more] = symbols[ends[of[more]] - size - 1]
        return out

    owner = np.arange(count, dtype=np.int32)
    length = np.zeros(count, small)
    common = np.zeros(count, small)
    before = symbol(owner, 0)
    newest = before != _END
    for size in range(1, longest + 1):
        # The transform in order of its symbols tells the order of the suffixes one symbol longer.
        order = np.argsort(before, kind="stable")
        finished = int(np.count_nonzero(before == _END))
        fresh = newest[order]
        rank = np.flatnonzero(fresh)
        of = owner[order[rank]]

        # A suffix shares with the one before it the symbol just inserted, and what follows it.
        # That changes for the new suffixes and for those right after one.
        after = rank[rank < len(order) - 1] + 1
        changed = np.concatenate([rank, after[~fresh[after]]])
        row, previous = order[changed], order[changed - 1]
        same = np.flatnonzero((changed > finished) & (before[row] == before[previous]))
        same = same[np.argsort(previous[same])]
        shared = np.zeros(len(changed), small)
        if len(same):
            spans = np.column_stack([previous[same] + 1, row[same] + 1]).ravel()
            shared[same] = np.minimum.reduceat(np.append(common, small(0)), spans)[::2] + 1

        places, total = rank - finished + count, len(owner) + len(rank)
        newest = np.zeros(total, dtype=bool)
        newest[places] = True
        kept = ~newest

        def inserted(old: np.ndarray, values: np.ndarray | int) -> np.ndarray:
            new = np.empty(total, old.dtype)
            new[kept] = old
            new[places] = values
            return new

        owner, length, common = inserted(owner, of), inserted(length, size), inserted(common, 0)
        common[changed - finished + count] = shared
        preceding = symbol(of, size)
        before = inserted(before, preceding)
        newest[places] = preceding != _END
    return owner, length, common


def equal_windows(strings: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of ``width`` bytes in all strings: string, offset, and a number that equal ones share."""
    owner, length, common = suffix_order(strings)
    group = np.cumsum(common < width)
    whole = length >= width
    owner = owner[whole]
    starts = np.array([len(s) for s in strings], np.int64)[owner] - length[whole]
    return owner, starts, group[whole]
