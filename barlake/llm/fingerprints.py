"""Document fingerprints: all shingle hashes below a fixed share of the hash range.

The share is the same for every document, so sketches of documents of very
different length can be merged and tell how much of one is contained in the
other.  Short documents keep more, since few of their hashes lie that low.  A
shingle is a run of 12 UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barlake.llm.shingles import mix

SHINGLE = 12
SHARE = 16
#: Hashes that a sketch keeps at least, if the text has as many.
LEAST = 128
_LIMIT = 2**32 // SHARE


def sketch(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of the text's shingles that lie in the lowest 1/16 of the range, or its smallest 128.

    Only an empty text has an empty sketch.  A text under 12 bytes is one shingle.
    """
    content = (text or "").encode("utf-8", "surrogatepass")
    if not content:
        return np.empty(0, np.uint32)
    data = np.frombuffer(content.ljust(SHINGLE, b"\0"), np.uint8).astype(np.uint64)
    pairs = data[:-1] | data[1:] << np.uint64(8)
    fours = pairs[:-2] | pairs[2:] << np.uint64(16)
    eights = fours[:-4] | fours[4:] << np.uint64(32)
    hashes = (mix(eights[:-4] * np.uint64(0x9E3779B97F4A7C15) ^ fours[8:]) >> np.uint64(32)).astype(np.uint32)
    low = np.unique(hashes[hashes < _LIMIT])
    return low if len(low) >= LEAST else _kept(np.unique(hashes))


def _kept(hashes: np.ndarray) -> np.ndarray:
    return hashes[: max(LEAST, int(np.searchsorted(hashes, _LIMIT)))]


def _comparable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of two sketches below the point up to which both hold every hash of their text."""
    known = lambda s: 2**32 if len(s) < LEAST else max(_LIMIT, int(s[-1]) + 1)
    end = min(known(a), known(b))
    return a[: np.searchsorted(a, end)], b[: np.searchsorted(b, end)]


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two documents taken together."""
    return _kept(np.union1d(a, b))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of ``a``'s shingles that ``b`` has; an empty document is contained in any.

    0 where a short document has no hash as low as all that are known of a long one.
    """
    if not len(a):
        return 1.0
    a, b = _comparable(a, b)
    return len(np.intersect1d(a, b, assume_unique=True)) / max(1, len(a))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated shared part of all shingles of two documents, from 0 to 1; two empty ones are alike."""
    if not len(a) + len(b):
        return 1.0
    a, b = _comparable(a, b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(1, len(a) + len(b) - shared)


def written(hashes: np.ndarray) -> str:
    """A sketch as text, eight hexadecimal digits for each hash."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every row; null and empty texts have an empty fingerprint."""
    @F.pandas_udf("string")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series([written(sketch(t)) for t in texts], dtype=object)

    return docs.select(F.col(doc_id).alias("doc_id"), code(F.col(text)).alias("fingerprint"))


def with_next(docs: DataFrame, function, schema: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply ``function(doc_id, text, next_text)`` to every row; it returns a row of ``schema``.

    The next document is the one with the next smaller id; after the smallest
    comes the largest.  Null ids count as the smallest, repeated ids follow
    each other by text, and null texts are empty.

    Texts are cut into slices by id range, and each slice also gets the
    document that follows its last one.  So texts are shuffled once, and a
    task holds two of them at a time.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / count) for i in range(1, count)])
    bounds = rows.agg(F.percentile_approx("id", shares, F.lit(20 * count))).first()[0] or []
    bounds = np.unique(np.array(bounds, np.int64))

    @F.pandas_udf("int")
    def slice_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, "right").astype(np.int32))

    # One row per slice: its largest id follows the last document of the next slice above.
    tops = sorted(rows.groupBy(slice_of("id").alias("s")).agg(F.max("id").alias("top")).collect())
    follows = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}

    @F.pandas_udf("array<int>")
    def slices_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, ids, "right").tolist()
        return pd.Series([[s, -1 - follows[i]] if i in follows else [s] for s, i in zip(own, ids.tolist())])

    target = to_arrow_schema(_parse_datatype_string(schema))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, out = None, []
        for batch in batches:
            for slice_, extra, id_, content in zip(*(batch[c].to_pylist() for c in ("slice", "extra", "id", "text"))):
                if last and last[0] == slice_:
                    out.append(function(None if last[1] == -(2**63) else last[1], last[2], content))
                last = None if extra else (slice_, id_, content)
                if len(out) == 256:
                    yield pa.RecordBatch.from_pylist(out, schema=target)
                    out = []
        yield pa.RecordBatch.from_pylist(out, schema=target)

    dealt = rows.withColumn("slice", F.explode(slices_of("id"))).withColumn("extra", F.col("slice") < 0).withColumn(
        "slice", F.when(F.col("extra"), -1 - F.col("slice")).otherwise(F.col("slice")))
    return dealt.repartition("slice").sortWithinPartitions("slice", "extra", F.desc("id"), "text").mapInArrow(
        walk, schema)
