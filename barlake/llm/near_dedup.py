"""Near-duplicate documents by MinHash banding and sequential Bayesian verification.

Documents are sets of hashed word shingles.  Documents that agree on all rows
of one signature band meet in a bucket.  Inside a bucket their signatures are
compared batch by batch; a pair is dropped as soon as the posterior chance
that it is similar enough falls below ``miss``.  Pairs that survive are
confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barlake.llm.components import connected_components
from barlake.llm.shingles import mix, shingle_sets
from barlake.llm.tables import map_batches, staged


class Similarity(NamedTuple):
    """What counts as near, and how hard to look for it.

    ``percent``: link sets whose intersection is at least this share of their
    union.  With 28 bands of 6 rows a pair at 85 % is overlooked with a chance
    of about 2 in a million, a pair at 80 % with one of 2 in 10,000.
    ``block``: bucket members compared with each other in one task.
    """

    words: int = 5
    percent: int = 80
    bands: int = 28
    rows: int = 6
    miss: float = 1e-6
    block: int = 1024


_SEEDS = mix(np.arange(1, 2049, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` 32-bit minima, one under each of as many hash functions."""
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start: start + 4096, None]
        np.minimum(out, ((part ^ _SEEDS[:size]) * (_SEEDS[1024: 1024 + size] | np.uint64(1))).min(0), out=out)
    return (out >> np.uint64(32)).astype(np.uint32)


def least_matches(threshold: float, size: int, miss: float) -> int:
    """Matches among ``size`` signature rows below which a pair reaches ``threshold`` with a chance under ``miss``.

    With a uniform prior the posterior is a beta distribution, whose tail is
    a binomial sum.
    """
    tail = 0.0
    for matches in range(size + 1):
        tail += math.comb(size + 1, matches) * threshold**matches * (1 - threshold) ** (size + 1 - matches)
        if tail >= miss:
            return matches
    return size


def _linked(sets: list[np.ndarray], signatures: np.ndarray, classes: np.ndarray, guests: np.ndarray, band: int,
            how: Similarity) -> list[tuple]:
    """Confirmed links that join the members into as few classes as all their links would.

    ``classes`` numbers the class that each member is already known to be in;
    members of one class are not compared.  Where there are ``guests``, they are
    compared with the other members only, neither side within itself.  Pairs
    that agree on a band before ``band`` are left to the bucket they share there.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, root, links = sizes[order], classes[order], []
    ordered, guests, visited = signatures[order], guests[order], guests.any()
    stops = list(range(how.rows * 4, ordered.shape[1] + 1, how.rows * 4))
    limits = [least_matches(how.percent / 100, n, how.miss) for n in stops]
    for i in range(len(order) - 1):
        end = np.searchsorted(sizes, sizes[i] * 100 // how.percent, "right")
        others = np.arange(i + 1, end)
        others = others[root[others] != root[i]]
        if visited:
            others = others[guests[others] != guests[i]]
        matches, done = np.zeros(len(others), np.int32), 0
        for stop, limit in zip(stops, limits):
            if not len(others):
                break
            matches += (ordered[others, done:stop] == ordered[i, done:stop]).sum(1, dtype=np.int32)
            keep = matches >= limit
            others, matches, done = others[keep], matches[keep], stop
        before = (ordered[others, :band * how.rows] == ordered[i, :band * how.rows]).reshape(len(others), band, how.rows)
        new = ~before.all(2).any(1)
        others, matches = others[new], matches[new]
        for j in others[np.argsort(-matches, kind="stable")].tolist():
            if root[j] != root[i]:
                a, b = sets[order[i]], sets[order[j]]
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= how.percent * (len(a) + len(b) - shared):
                    links.append((order[i], order[j]))
                    root[root == root[j]] = root[i]
    return links


def near_duplicates(docs: DataFrame, how: Similarity = Similarity(), doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Class of every document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included; only that document is ``kept``.  Texts without words are
    empty and linked with nothing, as are rows without an id, which are kept
    with a null class.  Repeated rows share a class.  Other columns are ignored.
    """
    width = how.bands * how.rows

    def sketch(batch: dict[str, list]) -> dict[str, list]:
        sets = shingle_sets(batch["text"], how.words)
        signatures = [signature(s, width) for s in sets]
        bands = np.arange(1, how.bands + 1, dtype=np.uint64)
        keys = []
        for rows in signatures:
            acc = mix(bands)
            for column in rows.reshape(how.bands, how.rows).T:
                acc = mix(acc ^ column)
            keys.append(acc.view(np.int64))
        return {"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "low": [int(np.add.reduce(s).view(np.int64)) for s in sets],
                "high": [int(np.add.reduce(mix(s)).view(np.int64)) for s in sets], "bands": keys}

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = staged(map_batches(
        rows, sketch, "doc_id long, n_shingles long, low long, high long, bands array<long>"), "sketches")
    # Equal sets are one node, named by their smallest id.
    same = ["n_shingles", "low", "high"]
    nodes = staged(sketches.where("doc_id is not null and n_shingles > 0").groupBy(same).agg(
        F.min("doc_id").alias("id"), F.min("bands").alias("bands")), "nodes")
    links = staged(_bucket_links(rows, nodes, how), "pairs")
    links = links.union(_links_across_blocks(rows, nodes, links, how))
    classes = connected_components(links)
    named = nodes.drop("bands").join(classes, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component_id"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return sketches.drop("bands").join(named, same, "left").select(
        "doc_id", "n_shingles", own.alias("component_id"),
        F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept"))


def _bucket_members(nodes: DataFrame, block: int, larger_than: int) -> DataFrame:
    """Members of every bucket of more than ``larger_than`` nodes that are not yet all of one class.

    Each has its ``id``, ``class``, ``bucket`` and ``band``, its ``block`` out of
    ``blocks``, and the bucket's ``first`` member and that member's class,
    ``main``.  Of buckets with the same members, that of the first band is kept.
    """
    banded = nodes.select("id", "class", F.posexplode("bands").alias("band", "bucket"))
    code = lambda seed: F.bit_xor(F.xxhash64("id", F.lit(seed)))
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("band").alias("at"), F.min("id").alias("first"),
        F.min_by("class", "id").alias("main"), F.min("class").alias("low"), F.max("class").alias("high"),
        code(1).alias("c1"), code(2).alias("c2")).where((F.col("n") > larger_than) & (F.col("low") != F.col("high")))
    different = buckets.groupBy("n", "first", "main", "c1", "c2").agg(F.min_by("bucket", "at").alias("bucket"))
    different = different.select("bucket", "first", "main", F.ceil(F.col("n") / block).alias("blocks"))
    return banded.join(different, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))


def _compare(rows: DataFrame, groups: DataFrame, how: Similarity) -> DataFrame:
    """Links inside each ``(bucket, block, chunk)``, between guests and others where it has guests.

    Signatures and shingle sets are computed once for each document that has a bucket.
    """
    def full(batch: dict[str, list]) -> dict[str, list]:
        sets = shingle_sets(batch["text"], how.words)
        return {"id": batch["doc_id"], "shingles": [s.tobytes() for s in sets],
                "signature": [signature(s, how.bands * how.rows).tobytes() for s in sets]}

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        signatures = np.stack([np.frombuffer(x, np.uint32) for x in table["signature"].to_pylist()])
        known = np.unique(table["class"].to_numpy(), return_inverse=True)[1]
        links = _linked(sets, signatures, known, table["guest"].to_numpy(), table["band"][0].as_py(), how)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())})

    groups = groups.select("bucket", "block", "chunk", "band", "id", "class", "guest")
    # Written out, the ids have a known size: Spark sends few to the texts, and shuffles texts only for many.
    ids = staged(groups.select(F.col("id").alias("doc_id")).distinct(), "members")
    sets = map_batches(rows.join(ids, "doc_id", "left_semi"), full, "id long, shingles binary, signature binary")
    return groups.join(sets, "id").groupBy("bucket", "block", "chunk").applyInArrow(compare, "a long, b long")


def _bucket_links(rows: DataFrame, nodes: DataFrame, how: Similarity) -> DataFrame:
    """Links inside the blocks of each bucket.  Every block also sees the bucket's first member."""
    members = staged(_bucket_members(nodes.withColumn("class", F.col("id")), how.block, 1), "members")
    shared = F.when((F.col("id") == F.col("first")) & (F.col("blocks") > 1), F.sequence(F.lit(0), F.col("blocks") - 1))
    return _compare(rows, members.withColumns({
        "chunk": F.lit(0), "guest": F.lit(False),
        "block": F.explode(F.coalesce(shared.cast("array<long>"), F.array("block")))}), how)


def _links_across_blocks(rows: DataFrame, nodes: DataFrame, links: DataFrame, how: Similarity) -> DataFrame:
    """Links between blocks of one bucket.

    Members already in the class of the bucket's first member need no further
    comparison with each other.  Only the others visit every block, in chunks
    no larger than a block, so a task never holds more than two blocks.
    """
    classes = connected_components(links)
    known = nodes.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id"))
    members = staged(_bucket_members(known, how.block, how.block), "members")
    if members.isEmpty():
        return links.limit(0)
    apart = members.where(F.col("class") != F.col("main"))
    chunks = apart.groupBy("bucket").agg(F.ceil(F.count("*") / how.block).alias("chunks"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1).cast("array<long>"))
    hosts = members.join(chunks, "bucket").withColumn("chunk", every("chunks")).withColumn("guest", F.lit(False))
    guests = apart.join(chunks, "bucket").withColumns({
        "block": every("blocks"), "chunk": F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks")), "guest": F.lit(True)})
    return _compare(rows, hosts.unionByName(guests), how)
