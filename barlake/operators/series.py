"""Per-series window operators: moving averages, differences, grids, fills, quantiles.

A series is the rows of one key in time order.  Windows share one spec
(``partitionBy(key).orderBy(time)``) so that several features need a single
shuffle and sort.  Frames count rows, not days.  Daily series are bounded by
the calendar (about 252 bars a year per key), so a per-key window stays small
however much data there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import weekdays_between
from barlake.operators.positions import (CHUNK_ROWS, POS, chunk_window, drop_halo, lookback,
                                        with_halo, with_neighbours, with_positions)


def concat_series(*frames: DataFrame) -> DataFrame:
    """Stack series by column name, keeping duplicates; a column missing from a part is null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def series_window(key: str = "ticker", ts: str = "datetime"):
    return Window.partitionBy(key).orderBy(ts)


def moving_average(x: str, n: int, key: str = "ticker", ts: str = "datetime",
                   full: bool = False) -> Column:
    """Mean of ``x`` over the current row and the ``n - 1`` before it.

    ``full=False``: mean of the non-null values present (null only if none).
    ``full=True``: null unless all ``n`` rows exist and are non-null.
    """
    frame = series_window(key, ts).rowsBetween(1 - n, 0)
    mean = F.avg(x).over(frame)
    if not full:
        return mean
    return F.when(F.count(x).over(frame) == n, mean)


def moving_average_over(w, x: str, n: int, full: bool) -> Column:
    frame = w.rowsBetween(1 - n, 0)
    mean = F.avg(x).over(frame)
    return F.when(F.count(x).over(frame) == n, mean) if full else mean


def with_moving_averages(df: DataFrame, x: str = "close", windows=(30, 90),
                         key: str = "ticker", ts: str = "datetime", full: bool = False,
                         prefix: str = "ma") -> DataFrame:
    """Moving averages over row frames, computed per (key, chunk) so no key needs one task."""
    cols = {f"{prefix}{n}": (lambda w, n=n: moving_average_over(w, x, n, full)) for n in windows}
    return lookback(df, key, ts, max(windows) - 1, cols)


def with_lag(df: DataFrame, x: str, out: str, k: int = 1, key: str = "ticker",
             ts: str = "datetime") -> DataFrame:
    """``out`` = ``x`` of the row ``k`` places earlier in its series (null for the first ``k``)."""
    return lookback(df, key, ts, k, {out: lambda w: F.lag(x, k).over(w)})


def first_difference(df: DataFrame, x: str = "close", key: str = "ticker",
                     ts: str = "datetime", out: str = "close_diff") -> DataFrame:
    """Change of ``x`` from the previous row of its series; rows without one are dropped."""
    diff = lookback(df, key, ts, 1, {out: lambda w: F.col(x) - F.lag(x).over(w)})
    return diff.where(F.col(out).isNotNull())


def day_grid(df: DataFrame, key: str, date: str, weekdays_only: bool = False) -> DataFrame:
    """Every calendar day (or Monday-to-Friday day) from each key's first to last date."""
    span = df.groupBy(key).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    days = (weekdays_between(F.col("_lo"), F.col("_hi")) if weekdays_only
            else F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 DAY")))
    return span.select(key, F.explode(days).alias(date))


def fill_forward_back(df: DataFrame, cols: list[str], key: str, order: str,
                      chunk: int = CHUNK_ROWS) -> DataFrame:
    """Per key and column: carry the last earlier non-null forward, then fill the leading gap.

    Neighbours come from a chunked two-level scan, so a long series is never
    held in one task and no frame is recomputed per row.
    """
    near = with_neighbours(df, key, order, cols, chunk)
    filled = {c: F.coalesce(F.col(f"_prev_{c}.v"), F.col(f"_next_{c}.v")) for c in cols}
    return near.withColumns(filled).drop(*[f"_{p}_{c}" for c in cols for p in ("prev", "next")])


def interpolate_linear(df: DataFrame, x: str, key: str, date: str, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Linear interpolation by day between known values; trailing gap holds; leading gap stays null."""
    out = with_neighbours(df, key, date, [x], chunk)
    p, n = f"_prev_{x}", f"_next_{x}"
    span = F.datediff(F.col(f"{n}.o"), F.col(f"{p}.o"))
    frac = F.datediff(F.col(date), F.col(f"{p}.o")) / span
    value = (F.when(F.col(x).isNotNull(), F.col(x))
              .when(F.col(p).isNull(), F.lit(None).cast("double"))
              .when(F.col(n).isNull(), F.col(f"{p}.v"))
              .otherwise(F.col(f"{p}.v") + (F.col(f"{n}.v") - F.col(f"{p}.v")) * frac))
    return out.withColumn(x, value).drop(p, n)


def box_stats(df: DataFrame, key: str, x: str) -> DataFrame:
    """Quartiles (linear interpolation at (n-1)p), 1.5 IQR whiskers and outlier count per key.

    Two aggregations joined on the key; exact percentiles keep a value-count
    map per key that is merged across tasks, so a hot key is combined map-side.
    """
    vals = df.where(F.col(x).isNotNull()).select(key, x)
    q = vals.groupBy(key).agg(
        F.count(x).alias("n"),
        F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(x)
    # A value below the low whisker is exactly a value below q1 - 1.5 IQR (and likewise
    # above), so whiskers and outliers come from one pass over the joined values.
    out = vals.join(q, key).groupBy(key, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count(F.when((v < lo) | (v > hi), 1)).alias("n_outliers"))
    return out.select(key, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def box_stats_approx(df: DataFrame, key: str, x: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per key from mergeable sketches; rank error at most n / accuracy."""
    vals = df.where(F.col(x).isNotNull())
    q = vals.groupBy(key).agg(F.count(x).alias("n"),
                              F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select(key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))


def seasonal_decompose(df: DataFrame, x: str, key: str, order: str, period: int = 30,
                       chunk: int = CHUNK_ROWS) -> DataFrame:
    """Additive decomposition: centred moving-average trend, mean seasonal profile, residual.

    For an even period the trend averages ``period + 1`` rows with half weight
    at both ends.  Each key needs at least ``2 * period`` rows.  The centred
    window runs per (key, chunk) with ``period // 2`` rows copied in from each
    neighbouring chunk, so long series are split across tasks.
    """
    half = period // 2
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    staged = with_halo(with_positions(df, key, order), half, chunk, ahead=half)
    w = chunk_window(key)
    frame = w.rowsBetween(-half, half)
    total = F.sum(x).over(frame)
    full = F.count(x).over(frame) == 2 * half + 1
    if period % 2 == 0:
        ends = 0.5 * (F.lag(x, half).over(w) + F.lead(x, half).over(w))
        trend = F.when(full, (total - ends) / period)
    else:
        trend = F.when(full, total / period)
    base = drop_halo(staged.withColumn("trend", trend)).join(counts, key)
    base = base.where(F.col("_n") >= 2 * period).withColumn("_phase", (F.col(POS) - 1) % period)
    phase = (base.where(F.col("trend").isNotNull())
                 .groupBy(key, "_phase").agg(F.avg(F.col(x) - F.col("trend")).alias("_pm")))
    centred = phase.withColumn(
        "seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy(key)))
    out = base.join(centred.select(key, "_phase", "seasonal"), [key, "_phase"], "left")
    return out.withColumn("resid", F.col(x) - F.col("trend") - F.col("seasonal")).drop(
        POS, "_n", "_phase")
