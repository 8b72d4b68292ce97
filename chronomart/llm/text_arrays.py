"""Texts as NumPy arrays: hashes of words and byte windows, computed for many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in blocks of about this many bytes, so that the temporary arrays stay small.
BLOCK_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(1729))
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_LEVEL_FACTORS = _RANDOM.integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# ASCII capitals hash as their lower-case letters in words.
_WORD_VALUES = _BYTE_VALUES.copy()
_WORD_VALUES[65:91] = _BYTE_VALUES[97:123]

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = int(_LEVEL_FACTORS[-1])
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each row's begin (with the end as last element)."""
    column = column.fill_null(b"").cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``size`` bytes together, or a single longer row."""
    first = 0
    while first < len(bounds) - 1:
        end = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        end = min(max(end, first + 1), len(bounds) - 1)
        yield first, end
        first = end


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, ASCII letters lower-cased, and each row's range of words."""
    inside = ~_IS_SPACE[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[bounds] = True
    before = np.ones(len(data) + 1, dtype=bool)
    before[1:] = ~inside
    starts = np.flatnonzero(inside & (before[:-1] | fresh[:-1]))
    after = np.ones(len(data), dtype=bool)
    after[:-1] = ~inside[1:]
    ends = np.flatnonzero(inside & (after | fresh[1:])) + 1
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_WORD_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` bytes; ``width`` is a power of two."""
    hashes, size, level = _BYTE_VALUES[data], 1, 0
    while size < width:
        if len(hashes) <= size:
            return np.zeros(0, np.uint64)
        hashes = hashes[:-size] * _LEVEL_FACTORS[level] + hashes[size:]
        size, level = size * 2, level + 1
    return mix(hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every run of ``width`` values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
