"""Ranked search against scores worked out one by one.  All texts are made up for the test."""

from __future__ import annotations

import collections
import math
import re

import pytest

from barlake.llm import queries, search


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def plain(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counted = [(i, collections.Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    held = collections.Counter(t for _, c in counted for t in c)
    wanted = collections.defaultdict(set)
    for item, text in items:
        wanted[item].update(terms(text))
    out = []
    for item, words in wanted.items():
        scored = []
        for doc, counts in counted:
            length = 10 + 90 * counts.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * length)) for t in words if counts[t])
            if score > 0:
                scored.append((-score, doc is None, doc))
        ranked = sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:top]
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(ranked, 1)]
    return sorted(out, key=repr)


DOCS = [(1, "Red fox, red den"), (2, "red FOX red den"), (3, None), (4, ""), (5, "?! --"), (6, "Ärger ärger 漢字 x2"),
        (7, "fox " * 30_000), (8, "den"), (8, "den"), (None, "den fox"), (None, "den fox"), (9, "rare word_pair here"),
        (10, "the the the fox"), (12, "den")]
ITEMS = [(1, "fox den"), (2, "ÄRGER? Ärger!"), (3, None), (4, "unseen"), (5, "word-pair; pair"), (1, "rare"), (6, ""),
         (None, "den"), (7, "the red fox the red den")]


@pytest.mark.parametrize("tile, block_chars, exact_terms", [(64, 1 << 18, 1 << 17), (2, 10, 1)])
def test_ranks_equal_plain_scores(spark, monkeypatch, tile, block_chars, exact_terms):
    monkeypatch.setattr(search, "_EXACT_TERMS", exact_terms)
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in DOCS], "doc_id long, text string, part string, score int")
    items = spark.createDataFrame([(i, t, 2) for i, t in ITEMS], "item_id long, text string, doc_id int")
    found = search.search(docs.repartition(3), items, top=4, tile=tile, block_chars=block_chars)
    assert sorted(map(tuple, found.collect()), key=repr) == plain(DOCS, ITEMS, 4)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    assert search.search(none, items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0


def test_whole_tables(spark, small):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{small}/{name}.parquet").select(key, "text").collect()]
    found = queries.benchmark_search(spark, small).collect()
    assert sorted(map(tuple, found), key=repr) == plain(read("documents", "doc_id"), read("benchmark", "item_id"), 10)
