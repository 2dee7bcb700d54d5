"""Staged tables and text batches shared by the corpus operators."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from barlake.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: str,
                rows: int = 256) -> DataFrame:
    """Apply ``function`` to the columns of small row batches; it returns the columns of ``schema``.

    ``rows`` bounds how many documents' intermediate arrays are in memory at once.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = function(batch.slice(start, rows).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def overlap_test(spans: list) -> Callable[[int, int], bool]:
    """A function that tells whether ``start`` to ``end`` overlaps any of the spans, without visiting them all."""
    ordered = sorted((s.start, s.end) for s in spans)
    starts, reach = [s for s, _ in ordered], [0, *accumulate((e for _, e in ordered), max)]
    return lambda start, end: reach[bisect_left(starts, end)] > start
