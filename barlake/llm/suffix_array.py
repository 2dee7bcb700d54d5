"""Suffix arrays by two-stage sorting, in numpy.

Only suffixes smaller than their successor are sorted directly.  All others
follow from one scan over the first-byte buckets: a suffix that is larger than
its successor comes, within its bucket, in the order of those successors.
"""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray, extra: int) -> np.ndarray:
    """For each position the next eight bytes as a number that sorts like them; zeros follow the end."""
    x = np.concatenate([data, np.zeros(extra + 7, np.uint8)]).astype(np.uint64)
    two = x[:-1] << np.uint64(8) | x[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return four[:-4] << np.uint64(32) | four[4:]


def _sorted_directly(positions: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their next ``depth`` bytes, eight bytes at a time, ties only."""
    order = np.argsort(words[positions], kind="stable")
    positions = positions[order]
    key = words[positions]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    for step in range(8, depth, 8):
        tied = np.flatnonzero(~new | ~np.concatenate([new[1:], [True]]))
        if not len(tied):
            break
        group = np.cumsum(new)[tied]
        part = positions[tied]
        key = words[part + step]
        order = np.lexsort((key, group))
        positions[tied], key = part[order], key[order]
        new[tied[1:]] |= key[1:] != key[:-1]
    return positions


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``data`` (bytes), sorted by at least their first ``depth`` bytes."""
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    step = np.concatenate([np.sign(np.diff(data.astype(np.int16))), [-1]])
    places = np.where(step != 0, np.arange(n), n - 1)
    ahead = np.minimum.accumulate(places[::-1])[::-1]  # where the next different byte decides
    direct = _sorted_directly(np.flatnonzero(step[ahead] > 0), _words(data, depth + 8), depth)
    ends = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))  # the last suffix is followed by the end, which is smallest
    out = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else np.empty(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[data[wave] == byte]
        bucket.append(direct[ends[byte]: ends[byte + 1]])
        whole = np.concatenate(bucket)
        out.append(whole)
        before = whole[whole > 0] - 1
        first = data[before]
        before, first = before[first > byte], first[first > byte]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else []:
            induced[data[part[0]]].append(part)
    return np.concatenate(out)


def common_prefix_reaches(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix after the first, whether it shares ``depth`` bytes with the one before it."""
    words, same = _words(data, depth), np.ones(max(0, len(suffixes) - 1), bool)
    for step in [*range(0, depth - 7, 8), depth - 8]:
        left = np.flatnonzero(same)
        same[left] = words[suffixes[left] + step] == words[suffixes[left + 1] + step]
    return same
