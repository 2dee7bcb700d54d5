"""Row positions and chunked windows for series whose keys may be very large.

A window partitioned by key alone puts all of a key's rows in one task.
Here every row first gets its exact 1-based position within its key, found
from per-(key, month) counts and a prefix over that small table.  Rows are then
cut into chunks of at most ``CHUNK_ROWS`` consecutive positions, and the
``halo`` rows before each chunk are copied into it.  A rows-frame window that
looks back at most ``halo`` rows is then exact inside each (key, chunk)
partition; the copies are dropped afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 16
POS = "_rn"


def with_positions(df: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``_rn``, the row's 1-based position within ``key`` ordered by ``order`` (unique per key)."""
    bucket = F.date_trunc("month", F.col(order))
    rows = df.withColumn("_b", bucket)
    counts = rows.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(key, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_s"))
    inner = Window.partitionBy(key, "_b").orderBy(order)
    return (rows.join(starts, [key, "_b"]).withColumn(POS, F.col("_s") + F.row_number().over(inner))
                .drop("_b", "_s"))


def with_halo(df: DataFrame, halo: int, chunk: int = CHUNK_ROWS, ahead: int = 0) -> DataFrame:
    """Assign chunk ``_c`` by position and copy the last ``halo`` rows of each chunk into the next
    and the first ``ahead`` rows into the previous (marked ``_halo``), so windows reaching up to
    ``halo`` rows back and ``ahead`` rows forward are exact per (key, chunk)."""
    if halo >= chunk or ahead >= chunk:
        raise ValueError("halo must be smaller than the chunk")
    c = F.floor((F.col(POS) - 1) / chunk)
    off = (F.col(POS) - 1) % chunk
    out = df.withColumn("_c", c).withColumn("_halo", F.lit(False))
    if halo > 0:
        out = out.unionByName(df.where(off >= chunk - halo).withColumn("_c", c + 1)
                                .withColumn("_halo", F.lit(True)))
    if ahead > 0:
        out = out.unionByName(df.where((off < ahead) & (c > 0)).withColumn("_c", c - 1)
                                .withColumn("_halo", F.lit(True)))
    return out


def chunk_window(key: str):
    """The window spec to use after :func:`with_halo`: per (key, chunk), by position."""
    return Window.partitionBy(key, "_c").orderBy(POS)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(~F.col("_halo")).drop("_c", "_halo")


def lookback(df: DataFrame, key: str, order: str, halo: int, columns: dict,
             chunk: int = CHUNK_ROWS, keep_position: bool = False, ahead: int = 0) -> DataFrame:
    """Add window ``columns`` (built by functions of the chunk window spec) that look back at
    most ``halo`` rows (and forward at most ``ahead``); exact for keys of any size."""
    staged = with_halo(with_positions(df, key, order), halo, chunk, ahead)
    w = chunk_window(key)
    out = drop_halo(staged.withColumns({name: make(w) for name, make in columns.items()}))
    return out if keep_position else out.drop(POS)


def with_neighbours(df: DataFrame, key: str, order: str, cols: list[str],
                    chunk: int = CHUNK_ROWS) -> DataFrame:
    """For each column ``c`` add ``_prev_c`` and ``_next_c``: the nearest rows at or before and at or
    after the current row (by ``order``) where ``c`` is known, as structs ``(o, v)``.

    A two-level scan: the last and first known value of every (key, chunk),
    a prefix and suffix over that small table, then running windows inside
    each chunk (ascending, and descending for the backward direction).
    """
    rows = with_positions(df, key, order).withColumn("_c", F.floor((F.col(POS) - 1) / chunk))
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("o"), F.col(c).alias("v")))
             for c in cols}
    summary = rows.groupBy(key, "_c").agg(
        *[F.max(k).alias(f"_cl_{c}") for c, k in known.items()],
        *[F.min(k).alias(f"_cf_{c}") for c, k in known.items()])
    before = Window.partitionBy(key).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy("_c").rowsBetween(1, Window.unboundedFollowing)
    edges = summary.select(key, "_c", *[F.max(f"_cl_{c}").over(before).alias(f"_pl_{c}") for c in cols],
                           *[F.min(f"_cf_{c}").over(after).alias(f"_nf_{c}") for c in cols])
    up = Window.partitionBy(key, "_c").orderBy(F.col(POS).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(key, "_c").orderBy(F.col(POS).desc()).rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.withColumns({**{f"_ip_{c}": F.last(k, ignorenulls=True).over(up) for c, k in known.items()},
                               **{f"_in_{c}": F.last(k, ignorenulls=True).over(down) for c, k in known.items()}})
    out = inside.join(edges, [key, "_c"], "left")
    out = out.withColumns({**{f"_prev_{c}": F.coalesce(f"_ip_{c}", f"_pl_{c}") for c in cols},
                           **{f"_next_{c}": F.coalesce(f"_in_{c}", f"_nf_{c}") for c in cols}})
    drop = ["_c", POS] + [f"_{p}_{c}" for c in cols for p in ("ip", "in", "pl", "nf")]
    return out.drop(*drop)


def nth_smallest(df: DataFrame, column: str, n: int) -> int | None:
    """The ``n``-th smallest value of a whole-number column, from 1; null if there are fewer.

    Each pass counts values in at most 4,097 slices of the range still open, so nothing is sorted.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low is not None and low < high:
        width = (high - low) // 4096 + 1
        slices = df.where(F.col(column).between(low, high)).groupBy(
            F.expr(f"(`{column}` - {low}) div {width}").alias("slice")).count()
        for at, count in sorted(map(tuple, slices.collect())):
            if n <= count:
                low, high = low + at * width, min(high, low + (at + 1) * width - 1)
                break
            n -= count
        else:
            return None
    return low
