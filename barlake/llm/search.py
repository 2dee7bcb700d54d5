"""Ranked lexical search: the documents that share the rarest terms with each item of a query table.

Scores are whole numbers, yet the work is dense matrix multiplication: a tile
of items and their own vocabulary meets a tile of documents.  Products and
their sums stay below 2**53, so float64 holds them exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Every byte of UTF-8 as it counts in terms: A to Z in lower case, other ASCII marks as a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))
#: A weight is below 1000 * ln(2**63) and an impact below 10**6, so this many products add up to less than 2**53.
_EXACT_TERMS = 1 << 17


class Tile(NamedTuple):
    """Items scored together: their positions, the terms they use, and a weight per term and item."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with only A to Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _occurrences(texts: list[str | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """Number of terms of each text; then text, vocabulary term and count, wherever a text holds one."""
    sizes, found = [], [np.zeros(0, np.int64)]
    for text in texts:
        words = terms_of(text)
        sizes.append(len(words))
        found.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words)))
    term, width = np.concatenate(found), max(1, len(vocabulary))
    places = np.repeat(np.arange(len(texts)), sizes) * width + term
    keys, counts = np.unique(places[term >= 0], return_counts=True)
    return np.array(sizes, np.int64), keys // width, keys % width, counts


def _statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each vocabulary term the documents that hold it."""
    sent, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                sizes, _, term, _ = _occurrences(batch.slice(start, 256)["text"].to_pylist(), sent.value)
                totals[:size] += np.bincount(term, minlength=size)
                totals[size:] += (sizes > 0).sum(), sizes.sum()
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], ["place", "n"])

    totals = np.zeros(size + 2, np.int64)
    for place, n in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(
            F.sum("n")).collect():
        totals[place] = n
    return int(totals[size]), int(totals[size + 1]), totals[:size]


def _tiles(items: list[set[int]], weights: np.ndarray, width: int) -> list[Tile]:
    """Deal items out to tiles of at most ``width``, each with the vocabulary of its own items only."""
    tiles = []
    for start in range(0, len(items), width):
        part = items[start: start + width]
        terms = np.array(sorted(set().union(*part)), np.int64)
        table = np.zeros((len(terms), len(part)))
        for column, own in enumerate(part):
            rows = np.searchsorted(terms, sorted(own))
            table[rows, column] = weights[terms[rows]]
        tiles.append(Tile(np.arange(start, start + len(part)), terms, table))
    return tiles


def _scores(tile: Tile, docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
    """Exact scores of ``docs`` documents for the items of a tile."""
    total = np.zeros((docs, len(tile.items)), np.int64)
    for start in range(0, len(tile.terms), _EXACT_TERMS):
        terms = tile.terms[start: start + _EXACT_TERMS]
        column = np.searchsorted(terms, term)
        inside = column < len(terms)
        inside[inside] = terms[column[inside]] == term[inside]
        impacts = np.zeros((docs, len(terms)))
        impacts[doc[inside], column[inside]] = impact[inside]
        total += (impacts @ tile.weights[start: start + _EXACT_TERMS]).astype(np.int64)
    return total


def _best(found: list[np.ndarray], top: int) -> list[np.ndarray]:
    """The first ``top`` of each item among ``item, score, doc_id, unnamed``; at equal scores smaller ids lead."""
    item, score, doc, unnamed = found
    order = np.lexsort((doc, unnamed, -score, item))
    item = item[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < top
    return [column[order][keep] for column in found]


def search(docs: DataFrame, items: DataFrame, top: int = 10, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text", tile: int = 64, block_chars: int = 1 << 18) -> DataFrame:
    """The ``top`` documents of every item: ``item_id, rank, doc_id, score``.

    A term weighs more the fewer documents hold it; its occurrences count for
    less in longer documents.  Only scores above 0 are ranked.  Equal scores
    rank by ascending id, documents without an id last.  Rows that share an
    item id are one item with the terms of all their texts.  Texts without
    terms, empty and null ones among them, neither match nor count.

    Items are taken in blocks of about ``block_chars`` characters, which bounds
    what is sent to the tasks; each block reads the documents twice.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        ranked = _search_block(docs, part, top, tile)
        found = ranked if found is None else found.union(ranked)
    # Two steps, so that no task gets the candidates of one item from all tasks.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for keys in (["item_id", "part"], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(keys).orderBy(order))).where(
            F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, items: DataFrame, top: int, width: int) -> DataFrame:
    """Each task's best documents for the items: ``item_id, doc_id, score, part``."""
    vocabulary: dict[bytes, int] = {}
    used: dict[object, set[int]] = {}
    for row in items.toLocalIterator():
        used.setdefault(row["item_id"], set()).update(
            vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(row["text"]))
    n_docs, n_terms, holders = _statistics(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()])
    names = pa.array(list(used), to_arrow_type(items.schema["item_id"].dataType))
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, _tiles(list(used.values()), weights, width), names))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tiles, names = sent.value
        best = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, bool)]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                sizes, doc, term, count = _occurrences(rows["text"].to_pylist(), vocabulary)
                length = np.array([10 + 90 * n * n_docs // max(1, n_terms) for n in sizes.tolist()], np.int64)
                impact = 1_000_000_000 * count // (1000 * count + 8 * length[doc])
                ids, unnamed = rows["doc_id"].fill_null(0).to_numpy(), rows["doc_id"].is_null().to_numpy(False)
                for tile in tiles:
                    scores = _scores(tile, len(sizes), doc, term, impact)
                    at, column = np.nonzero(scores)
                    new = [tile.items[column], scores[at, column], ids[at], unnamed[at]]
                    best = _best([np.concatenate(pair) for pair in zip(best, new)], top)
        item, points, ids, unnamed = best
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(item)), pa.array(ids, mask=unnamed), pa.array(points)], ["item_id", "doc_id", "score"])

    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    return docs.mapInArrow(score, schema).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(256)))
