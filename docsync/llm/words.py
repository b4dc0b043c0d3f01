"""Vectorised hashes of the words of Arrow text columns.

A word is a run of bytes other than the space and ``\\t``-``\\r``; A-Z counts as a-z.  All
work is on whole byte buffers, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once.  A longer text makes a slice of its own, hashed in pieces.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(256, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


_VALUE = _byte_values()
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of consecutive texts as ``(first row, word hashes, bounds)``.

    The words of row ``first + i`` are ``hashes[bounds[i]:bounds[i + 1]]``; a null text has none.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        at = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        if last == first + 1 and len(part) > SLICE_BYTES:
            hashes = np.concatenate([_hash_slice(x, np.array([0, len(x)]))[0] for x in _pieces(part)])
            yield first, hashes, np.array([0, len(hashes)])
        else:
            yield (first, *_hash_slice(part, at))
        first = last


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text, cut at spaces into pieces of about ``SLICE_BYTES``."""
    begin = 0
    while begin < len(data):
        end = min(begin + SLICE_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield data[begin:end]
        begin = end


def _hash_slice(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    up, down = _power_tables(n)
    solid = ~_SPACE[data]
    cut = np.zeros(n + 1, bool)  # a text begins or ends here
    cut[at] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | cut[1:n]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | cut[1:n]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[data] * up[:n], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(begin, at)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words; of all words if there are fewer."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, np.uint64(size), np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + count]
    return mix(total)
