"""Remove passages that occurred before, with suffix arrays.

A byte goes when a string of 100 bytes that covers it also starts earlier: in
a document with a smaller id, or further up in the same one.

Every such string is named by the 20 bytes inside it that hash lowest, its
anchor, so equal strings meet under one anchor wherever they are.  Anchors seen
once need no further work.  The neighbouring strings that share an anchor form
a segment.  Equal segments are found by their hash.  What is left, different
segments around one anchor, is compared in suffix arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from barlake.llm.shingles import mix
from barlake.llm.suffix_array import common_prefix_reaches, suffix_array
from barlake.llm.tables import map_batches, staged

LENGTH, ANCHOR = 100, 20
#: Bytes that one suffix array covers, and the segments of one anchor beyond which their strings are dealt out singly.
CHUNK, WIDE = 1 << 20, 4096
#: Segments that a task remembers to have passed on.
REMEMBERED = 500_000


class Segments(NamedTuple):
    anchors: np.ndarray  # hash of the anchor
    starts: np.ndarray  # first byte of the first string
    ends: np.ndarray  # behind the last byte of the last string


def segments(content: bytes) -> Segments:
    """The anchors of a text in order, each with the stretch of all strings that it names."""
    n = len(content) - LENGTH + 1
    if n < 1:
        return Segments(*(np.empty(0, t) for t in (np.int64, np.int64, np.int64)))
    x = np.frombuffer(content, np.uint8).astype(np.uint64)
    two = x[:-1] | x[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    count = len(content) - ANCHOR + 1
    hashes = mix(eight[:count] * np.uint64(0x9E3779B97F4A7C15) ^ mix(eight[8: 8 + count]) ^ four[16: 16 + count])
    # The lowest hash in each string; the position in the low half makes the first one win a tie.
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
    width, window = 1, LENGTH - ANCHOR + 1
    while width < window:
        step = min(width, window - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    places = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    firsts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    return Segments(hashes[places[firsts]].view(np.int64), firsts,
                    np.append(firsts[1:], n) + LENGTH - 1)


def _anchor_counts(batch: dict[str, list]) -> dict[str, list]:
    found = [np.unique(segments(_bytes(t)).anchors, return_counts=True) for t in batch["text"]]
    return {"doc_id": batch["doc_id"], "anchors": [a for a, _ in found], "often": [a[n > 1] for a, n in found]}


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _packed(rows: DataFrame) -> DataFrame:
    """``doc_id, packed``: texts compressed, as whole texts are what this job shuffles most."""
    def pack(batch: dict[str, list]) -> dict[str, list]:
        press = zstandard.ZstdCompressor(level=1)
        return {"doc_id": batch["doc_id"], "packed": [press.compress(_bytes(t)) for t in batch["text"]]}

    return map_batches(rows, pack, "doc_id long, packed binary")


def _wanted_anchors(rows: DataFrame) -> DataFrame:
    """``doc_id, wanted``: each document's anchors that occur twice or more in the table."""
    found = map_batches(rows, _anchor_counts, "doc_id long, anchors array<long>, often array<long>")
    single = found.select("doc_id", F.explode("anchors").alias("anchor"))
    seen = found.select(F.explode(F.concat("anchors", "often")).alias("anchor"))
    shared = seen.groupBy("anchor").count().where("count > 1").select("anchor")
    return single.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("wanted"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of wanted anchors.

    A segment that this task has already passed on from an earlier place is
    known to be a repeat, so it travels without its bytes.  A passage that
    very many documents share thus leaves each task about once.
    """
    passed: dict[bytes, tuple[int, int]] = {}
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            out: list[tuple] = []
            for doc_id, packed, wanted in zip(*(batch.slice(at, 256)[c].to_pylist()
                                                for c in ("doc_id", "packed", "wanted"))):
                content = zstandard.decompress(packed)
                found = segments(content)
                chosen = np.flatnonzero(np.isin(found.anchors, np.array(wanted, np.int64)))
                for anchor, start, end in zip(*(column[chosen].tolist() for column in found)):
                    part = content[start:end]
                    code = blake2b(part, digest_size=16).digest()
                    known = passed.get(code)
                    if known and known < (doc_id, start):
                        out.append((anchor, doc_id, start, end, None))
                    elif known != (doc_id, start):
                        passed[code] = (doc_id, start)
                        out.append((anchor, doc_id, start, end, part))
            if len(passed) > REMEMBERED:
                passed = {}
            yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                      names=["anchor", "doc_id", "start", "end", "content"])


def _compare(batches: Iterator[pa.RecordBatch], wide: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches among segments that arrive sorted by anchor, document and start.

    Anchors with more than ``wide`` different segments are passed on as they are.
    """
    held: list[tuple] = []
    group: list[tuple] = []
    known: set[bytes] = set()
    copies: list[tuple] = []
    size, count, anchor = 0, 0, None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc_id", "start", "end", "content"))):
            if row[0] != anchor:
                if 1 < count <= wide:
                    held += group
                    size += sum(len(r[4]) for r in group)
                anchor, group, known, count = row[0], [], set(), 0
                if size > CHUNK:
                    yield _repeats(held)
                    held, size = [], 0
            code = blake2b(row[4], digest_size=16).digest()
            if code in known:
                copies.append((*row[:4], None))
            else:
                count += 1
                group.append(row)
                if count <= wide:
                    known.add(code)
                else:
                    copies += group
                    group = []
            if len(copies) >= 4096:
                yield _batch(copies)
                copies = []
    if 1 < count <= wide:
        held += group
    if held:
        yield _repeats(held)
    yield _batch(copies)


def _repeats(rows: list[tuple]) -> pa.RecordBatch:
    data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
    lengths = np.array([len(r[4]) for r in rows])
    begins = np.cumsum(lengths) - lengths
    order = suffix_array(data, LENGTH)
    owner = np.repeat(np.arange(len(rows)), lengths)
    order = order[order + LENGTH <= (begins + lengths)[owner[order]]]  # strings inside one segment
    classes = np.cumsum(np.concatenate([[0], ~common_prefix_reaches(data, order, LENGTH)]))
    earliest = np.full(len(order), len(data))
    np.minimum.at(earliest, classes, order)
    again = np.sort(order[order > earliest[classes]])
    segment = owner[again]
    cut = np.concatenate([[True], (np.diff(again) != 1) | (np.diff(segment) != 0)]) if len(again) else again
    firsts = np.flatnonzero(cut)
    lasts = np.append(firsts[1:], len(again)) - 1 if len(firsts) else firsts
    return _batch([(rows[s][0], rows[s][1], int(rows[s][2] + a - begins[s]), int(rows[s][2] + b - begins[s]) + LENGTH,
                    None)
                   for s, a, b in zip(segment[firsts].tolist(), again[firsts].tolist(), again[lasts].tolist())])


def repeated_spans(rows: DataFrame, packed: DataFrame, wide: int = WIDE) -> DataFrame:
    """``doc_id, start, end`` in bytes of stretches that occurred before; they may overlap."""
    schema = "anchor long, doc_id long, start long, end long, content binary"
    cut = staged(packed.join(_wanted_anchors(rows), "doc_id").mapInArrow(_cut, schema), "segments")
    compared = staged(cut.where("content is not null").repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start").mapInArrow(lambda batches: _compare(batches, wide), schema), "compared")
    spans = cut.where("content is null").union(compared.where("content is null")).select("doc_id", "start", "end")
    return spans.union(_single_strings(compared.where("content is not null")))


def _single_strings(segments_: DataFrame) -> DataFrame:
    """Repeated strings of anchors with very many different segments, which no one task could hold.

    Each string is a row, so equal ones are counted before they are shuffled.
    """
    def explode(batch: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"doc_id": [], "start": [], "code": []}
        for doc_id, start, content in zip(batch["doc_id"], batch["start"], batch["content"]):
            for i in range(len(content) - LENGTH + 1):
                out["doc_id"].append(doc_id)
                out["start"].append(start + i)
                out["code"].append(blake2b(content[i: i + LENGTH], digest_size=16).digest())
        return out

    strings = map_batches(segments_.select("doc_id", "start", "content"), explode,
                          "doc_id long, start long, code binary")
    place = F.struct("doc_id", "start")
    firsts = strings.groupBy("code").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return strings.join(firsts, "code").where(place != F.col("first")).select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def remaining(content: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left without the spans, and how many separate stretches they are."""
    parts, done, count = [], 0, 0
    for start, end in sorted(spans):
        if start > done or not count:
            parts.append(content[done:start])
            count += 1
        done = max(done, end)
    return b"".join([*parts, content[done:]]), count


def remove_repeats(docs: DataFrame, function, schema: str, doc_id: str = "doc_id", text: str = "text",
                   wide: int = WIDE) -> DataFrame:
    """Apply ``function(doc_id, content, kept, spans)`` to every row; it returns a row of ``schema``.

    ``content`` and ``kept`` are the text's bytes before and after removal,
    ``spans`` the number of stretches removed.  Null texts are empty.  Rows
    without an id keep their whole text.  Rows that repeat an id are one
    document and must repeat its text.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    packed = _packed(rows)
    spans = repeated_spans(rows.where("doc_id is not null"), packed, wide).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))

    def run(batch: dict[str, list]) -> dict[str, list]:
        out = []
        for doc, content, found in zip(batch["doc_id"], batch["packed"], batch["spans"]):
            content = zstandard.decompress(content)
            out.append(function(doc, content, *remaining(content, [(s["start"], s["end"]) for s in found or []])))
        return {name: [row[name] for row in out] for name in out[0]}

    return map_batches(packed.join(spans, "doc_id", "left"), run, schema)
