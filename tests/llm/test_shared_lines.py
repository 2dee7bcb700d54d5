"""Removal of common lines against a plain count.  All texts are made up for the test."""

from __future__ import annotations

import collections
import re
from hashlib import sha256

import pytest

from barlake.llm import line_dedup, queries


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def plain(rows: list[tuple], common_in: int) -> list[tuple]:
    """``doc_id, n_lines, n_dropped, kept`` of every row."""
    texts = [(i, (t or "").split("\n")) for i, t in rows]
    held = collections.Counter(k for _, lines in texts for k in {key(x) for x in lines} if k)
    out = []
    for i, lines in texts:
        kept = [x for x in lines if held[key(x)] < common_in]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


ROWS = [(i, f"Own line {i}\n  Terms apply.\t\n\nmenu") for i in range(6)] + [
    (6, None), (7, ""), (8, "\n\n"), (9, "TERMS APPLY.\nTerms apply.\r\nterms apply."), (10, " menu\x0b\nÄrger"),
    (11, "ärger\nMENU "), (12, "ÄRGER\nÄrGER \n"), (13, "last\n"), (13, "last\n"), (None, "last"), (None, "menu"),
    (14, "x\n" * 5_000 + "menu\n" + "y" * 200_000), (15, "Terms apply.")]


@pytest.mark.parametrize("batches, common_in", [(1, 3), (7, 3), (4, 1), (3, 100)])
def test_common_lines_go_everywhere(spark, batches, common_in):
    docs = spark.createDataFrame([(i, t, "a", 0, "b") for i, t in ROWS],
                                 "doc_id long, text string, high string, at int, line string").repartition(3)
    found = line_dedup.drop_common_lines(docs, common_in, batches).collect()
    assert sorted(map(tuple, found), key=repr) == plain(ROWS, common_in)


def test_no_documents(spark):
    assert line_dedup.drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()
    expected = [(i, n, d, sha256(t.encode()).hexdigest()) for i, n, d, t in plain([tuple(r) for r in docs], 10)]
    found = queries.without_common_lines(spark, medium).collect()
    assert sum(row[2] for row in expected) > 0
    assert sorted(map(tuple, found)) == sorted(expected)
