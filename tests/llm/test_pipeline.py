"""The corpus pipeline on a few made-up rows: every stage's decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(2)
    good = [" ".join(rng.choice(["the", "of", "and", "river", "stone", "light", "winter", "quiet"]) + rng.choice(
        ["", "s", "ly", "er", "ing"]) for _ in range(80)) for _ in range(12)]
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(good)]
    rows += [(20, good[3], "en", "s0", 1), (21, "too short", "en", None, 9), (22, None, None, None, None),
             (23, good[5] + ' secret = "abcd1234efgh"', "en", "s1", 0), (None, good[0][::-1], "en", "s1", 0),
             # One id for two texts, a repeated row, and copies without an id.
             (30, good[1][::-1], "en", "s0", 0), (30, good[2][::-1], "en", "s0", 0), (30, good[2][::-1], "en", "s0", 0),
             (None, good[4][::-1], "en", "s0", 0), (None, good[4][::-1] + " end", "en", "s0", 0)]
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, lang string, source string, "
                                 "n_chars long, row string, copies int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        results[name] = docs.collect()
        docs = spark.createDataFrame(results[name], docs.schema)
        if name != "token ids":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "copies"]
    ids = lambda name: {r.doc_id for r in results[name]}
    assert ids("quality rules") == {*range(12), 20, 23, 30, None}
    assert ids("near duplicates") == {*range(12), 30, None}
    assert sorted(str(r.doc_id) for r in results["near duplicates"]) == sorted(
        map(str, [*range(12), 30, 30, None, None]))
    assert len(results["secrets"]) == len(results["near duplicates"])
    assert len(results["source mix"]) > len(results["secrets"])
    assert all(r.n_tokens == len(r.ids) > 0 for r in results["token ids"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(results["token ids"])
