"""Periodic runs: stretches of a text that repeat the same words over and over.

Periods are proposed by string synchronising sets.  At each scale, a hash
selects positions that depend only on the words around them, so two copies of
a passage select the same places.  Selected positions with equal surroundings,
a plausible distance apart, propose that distance as a period.  Regions with a
much smaller period select nothing; such periods are found first, the smallest
by comparing every word with its neighbours.  Each proposal is then extended
word by word, so the runs found are exact.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, functions as F

from barlake.llm.shingles import mix
from barlake.llm.tables import map_batches

#: The smallest scale of the synchronising sets, in words.  Periods under 1.5 times this are compared directly.
_SCALE = 8
_REPEATS = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64(2**64 - 1)
_BATCH_CHARS = 1 << 20

Run = tuple[int, int, int]


def _reach(w: np.ndarray, i: int, q: int) -> int:
    """The first place from ``i`` on where a word differs from the one ``q`` places later."""
    step = 32
    while True:
        later = w[i + q: i + q + step]
        differ = np.flatnonzero(w[i: i + len(later)] != later)
        if len(differ):
            return i + int(differ[0])
        if len(later) < step:
            return i + len(later)
        i, step = i + step, step * 2


def _small_periods(w: np.ndarray, below: int) -> list[Run]:
    """Maximal stretches of at least three periods, for each period under ``below``."""
    runs = []
    for q in range(1, min(below, len(w) // _REPEATS + 1)):
        same = np.zeros(len(w) - q + 2, np.int8)
        same[1:-1] = w[:-q] == w[q:]
        turns = np.flatnonzero(np.diff(same))
        starts, lengths = turns[::2], turns[1::2] - turns[::2] + q
        long = lengths >= _REPEATS * q
        runs += [(s, n, q) for s, n in zip(starts[long].tolist(), lengths[long].tolist())]
    return runs


def _highly_periodic(runs: list[Run], scale: int, size: int) -> np.ndarray:
    """Marks windows of ``scale`` words that repeat a stretch of at most a third of their length."""
    edges = np.zeros(size + 1, np.int64)
    for start, length, period in runs:
        if _REPEATS * period <= scale <= length:
            edges[start] += 1
            edges[start + length - scale + 1] -= 1
    return np.cumsum(edges[:-1]) > 0


def _selected(names: np.ndarray, scale: int) -> np.ndarray:
    """Places whose own or ``scale`` places later window has the least hash of all windows from one to the other."""
    least, width = names, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    last = names[scale:]
    least = np.minimum(least[: len(last)], last)
    return np.flatnonzero((least < _NEVER) & ((names[: len(last)] == least) | (last == least)))


def _proposals(context: np.ndarray, chosen: np.ndarray, scale: int) -> list[tuple[int, int]]:
    """``(distance, place)`` for chosen places with equal contexts, 1.5 to 3 times the scale apart."""
    order = chosen[np.lexsort((chosen, context[chosen]))]
    out = [np.zeros((0, 2), np.int64)]
    for ahead in count(1):
        near, far = order[:-ahead], order[ahead:]
        apart = far - near
        close = (context[near] == context[far]) & (apart < 3 * scale)
        if not close.any():
            return np.unique(np.concatenate(out), axis=0).tolist()
        close &= 2 * apart >= 3 * scale
        out.append(np.stack([apart[close], near[close]], 1))


def find_runs(w: np.ndarray, longest: int | None = None) -> list[Run]:
    """All maximal stretches of ``w`` that repeat at least three times: start, length and smallest period.

    ``w`` numbers the words, equal words alike.  ``longest`` bounds the
    distance between stretches of interest, where ``w`` joins several texts.
    """
    runs = {(s, n): q for s, n, q in reversed(_small_periods(w, _SCALE * 3 // 2))}
    longest = len(w) if longest is None else longest
    names, scale, backwards = mix((w.astype(np.uint64) + np.uint64(1)) * _STEP), 1, w[::-1]
    while 9 * scale <= 2 * longest:
        if scale >= _SCALE:
            known = [(s, n, q) for (s, n), q in runs.items()]
            hashes = np.where(_highly_periodic(known, scale, len(w))[: len(names)], _NEVER, names)
            context = _doubled(names, scale)
            chosen = _selected(hashes, scale)
            reached: dict[int, int] = {}
            for q, i in _proposals(context, chosen[chosen < len(context)], scale):
                if i < reached.get(q, 0):
                    continue
                end = reached[q] = _reach(w, i, q)
                back = len(w) - i - q
                start = i + back - _reach(backwards, back, q)
                if end + q - start >= _REPEATS * q:
                    runs.setdefault((start, end + q - start), q)
        names, scale = _doubled(names, scale), scale * 2
    return sorted((s, n, q) for (s, n), q in runs.items())


def _doubled(names: np.ndarray, scale: int) -> np.ndarray:
    """Hashes of windows of twice ``scale`` words, from those of ``scale`` words."""
    return mix(names[:-scale] * _STEP + names[scale:]) if len(names) > scale else names[:0]


def _text_runs(texts: list[list[bytes]], shortest: int) -> list[list[Run]]:
    """Runs of at least ``shortest`` words of every text, found over all texts at once.

    Each text ends in a word of its own, which no run can cross.
    """
    numbers: dict[bytes, int] = {}
    unused = count()
    parts = [np.array([*map(numbers.setdefault, words, unused), -1], np.int64) for words in texts]
    ends = np.cumsum([len(p) for p in parts])
    joined = np.concatenate(parts)
    joined[ends - 1] = -1 - np.arange(len(texts))
    out: list[list[Run]] = [[] for _ in texts]
    for start, length, period in find_runs(joined, int(max(map(len, parts)))):
        if length >= shortest:
            text = int(np.searchsorted(ends, start, "right"))
            out[text].append((start - int(ends[text]) + len(parts[text]), length, period))
    return out


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words that are left when every run keeps only its first period, joined by single spaces."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, shortest: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Periodic runs of every text: ``doc_id, runs, collapsed``.

    A run is a stretch of at least ``shortest`` words and three periods that
    cannot be longer with the same period; it has a ``start`` and ``length``
    in words and its smallest ``period``.  ``runs`` are in order of start, then
    period.  ``collapsed`` is the text with one period left of each run and
    single spaces between words.  Null and empty texts have no runs and
    collapse to an empty text.  Every row gives a row, repeated ones and those
    without an id too; other columns are ignored.
    """
    def analyse(batch: dict[str, list]) -> dict[str, list]:
        out = {"doc_id": batch["doc_id"], "runs": [], "collapsed": []}
        group, chars = [], 0
        for i, content in enumerate(batch["text"], 1):
            group.append((content or "").encode("utf-8", "surrogatepass").split())
            chars += len(content or "")
            if chars >= _BATCH_CHARS or i == len(batch["text"]):
                for words, runs in zip(group, _text_runs(group, shortest)):
                    out["runs"].append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    out["collapsed"].append(collapsed(words, runs).decode("utf-8", "surrogatepass"))
                group, chars = [], 0
        return out

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_batches(rows, analyse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, "
                                      "collapsed string")
