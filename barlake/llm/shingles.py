"""Hashed words and word shingles of texts, computed with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Letters A to Z count as lower case.
"""

from __future__ import annotations

import numpy as np

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lower = np.arange(256)
    lower[65:91] += 32
    values = mix((lower.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_VALUES = _byte_values()
_STEP = np.uint64(0xD6E8FEB86659FD93)
_TRUE = np.ones(1, bool)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_tables.get("up", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        _tables["up"] = _powers(_BASE, size)
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


def _segments(texts: list[str | None]):
    """The texts' UTF-8 bytes joined by line feeds and cut behind white space, with the length of each text."""
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    return np.frombuffer(b"\n".join(coded) + b"\n", np.uint8), np.array([len(c) + 1 for c in coded], np.int64)


def _hashed(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of ``data``, which ends in white space."""
    edge = np.ones(len(data) + 1, bool)
    edge[1:] = _SPACE[data]
    turns = np.flatnonzero(edge[1:] != edge[:-1])
    starts, ends = turns[::2], turns[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word of all texts, in order, and the number of words of each text."""
    data, sizes = _segments(texts)
    hashes, begins, start = [], [], 0
    while start < len(data):
        stop = start + _SEGMENT
        if stop < len(data):
            while not len(cuts := np.flatnonzero(_SPACE[data[start:stop]])):
                stop += _SEGMENT
            stop = start + int(cuts[-1]) + 1
        h, b = _hashed(data[start:stop])
        hashes.append(h)
        begins.append(b + start)
        start = min(stop, len(data))
    bounds = np.searchsorted(np.concatenate(begins), np.concatenate([[0], np.cumsum(sizes)]))
    return np.concatenate(hashes), np.diff(bounds)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``words``-word shingles.

    A text with fewer words is one shingle; a text without words has none.
    """
    w, counts = word_hashes(texts)
    full = np.full(max(0, len(w) - words + 1), words, np.uint64)
    for j in range(words):
        full = full * _STEP + w[j: j + len(full)]
    full = mix(full)
    out, start = [], 0
    for n in counts.tolist():
        if n >= words:
            s = np.sort(full[start: start + n - words + 1])
            out.append(s[np.concatenate([_TRUE, s[1:] != s[:-1]])])
        else:
            acc = n
            for x in w[start: start + n].tolist():
                acc = (acc * int(_STEP) + x) & _MASK
            out.append(mix(np.array([acc] if n else [], np.uint64)))
        start += n
    return out
