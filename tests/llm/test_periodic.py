"""Periodic runs against a search that tries every period.  All texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings, strategies as st

from barlake.llm import periodic


def plain_runs(words: list, shortest: int = 24) -> list[tuple]:
    runs: dict = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(shortest, 3 * q):
                runs.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in runs.items())


def plain_rest(words: list[str], runs: list[tuple]) -> str:
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def stretches(rng: random.Random) -> list[int]:
    """Words that repeat blocks of many lengths, some of which repeat a shorter block themselves."""
    out, letters = [], rng.choice([1, 2, 3, 8])
    while len(out) < rng.choice([30, 120, 400]):
        size = rng.choice([1, 2, 3, 5, 7, 11, 12, 13, 16, 23, 24, 25, 31, 47, 48, 60])
        block = rng.choice([[rng.randrange(letters) for _ in range(size)], [0] * (size - 1) + [1],
                            ([0, 1] * size)[: size - 1] + [2]])
        length = rng.randint(1, 6 * size)
        out += (block * (length // size + 1))[:length] + [9] * rng.randint(0, 1)
    return out


def test_runs_of_mixed_periods():
    rng, found = random.Random(3), 0
    for _ in range(400):
        words = stretches(rng)
        runs = [r for r in periodic.find_runs(np.array(words)) if r[1] >= 24]
        assert runs == plain_runs(words)
        found += len(runs)
    assert found > 400


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=90))
def test_runs_of_any_words(words):
    assert periodic.find_runs(np.array(words, np.int64)) == plain_runs(words, 0)


def test_odd_texts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "ab " * 9_000, "a\tb\x0bc\r\n" * 8, "a b c " * 7 + "a b", "é ü ñ " * 12,
             "Aa aA " * 12, "x" * 70_000, *(" ".join(map(str, stretches(rng))) for _ in range(20))]
    rows = [(i, t, "r") for i, t in enumerate(texts)] + [(4, texts[4], "r"), (None, texts[5], "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    found = periodic.periodic_runs(docs).collect()
    expected = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if i != 4 else [(0, 9_000, 1)]
        expected.append((i, runs, plain_rest(words, runs)))
    assert sorted(((r[0], [tuple(x) for x in r[1]], r[2]) for r in found), key=repr) == sorted(expected, key=repr)
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
