"""Bars of the landing table: series selection, first-wins deduplication, rollups.

Landing rows carry ``id`` (arrival order), ``ticker``, ``datetime`` (wall-clock
bar start), ``timeframe`` ('1d', '1m' or null), prices and volume.  A row
without a timeframe is a daily bar when stamped at midnight, a minute bar
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.calendar import is_midnight, midnight
from barlake.functions.text import norm_ticker

VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = ("ticker", "datetime", "timeframe") + VALUE_COLUMNS


def first_by(df: DataFrame, keys: list[str], order: str, cols: list[str] | None = None,
             keep_order: bool = True, keep: str = "first") -> DataFrame:
    """One row per key: the row with the smallest ``order`` value (``keep="last"``: the largest).

    A hash aggregate with ``min_by``/``max_by`` (partial aggregation before the
    shuffle), so a key repeated many times never gathers its rows in one task.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    pick, edge = (F.min_by, F.min) if keep == "first" else (F.max_by, F.max)
    cols = [c for c in (cols or df.columns) if c not in keys and c != order]
    packed = pick(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row")
    out = df.groupBy(*keys).agg(edge(order).alias(order), packed)
    select = [*keys] + ([order] if keep_order else []) + [f"_row.{c}" for c in cols]
    return out.select(*select)


def keyed_bars(landing: DataFrame) -> DataFrame:
    """Landing rows with a ticker and a time, ticker normalised."""
    return (landing.where(F.col("ticker").isNotNull() & F.col("datetime").isNotNull())
                   .withColumn("ticker", norm_ticker(F.col("ticker"))))


def is_daily(ts: Column, timeframe: Column) -> Column:
    return (timeframe == "1d") | (timeframe.isNull() & is_midnight(ts))


def is_minute(ts: Column, timeframe: Column) -> Column:
    return (timeframe == "1m") | (timeframe.isNull() & ~is_midnight(ts))


def daily_series(landing: DataFrame) -> DataFrame:
    """Daily bars per ticker: '1d' rows or timeframe-less midnight rows; lowest id per key wins."""
    bars = keyed_bars(landing).where(is_daily(F.col("datetime"), F.col("timeframe")))
    return first_by(bars, ["ticker", "datetime"], "id")


def minute_bars(landing: DataFrame) -> DataFrame:
    """Minute bars per ticker: '1m' rows or timeframe-less rows off midnight; lowest id wins."""
    bars = keyed_bars(landing).where(is_minute(F.col("datetime"), F.col("timeframe")))
    return first_by(bars, ["ticker", "datetime"], "id")


def rollup_daily(minutes: DataFrame, open_rule: str = "min", ts: str = "datetime") -> DataFrame:
    """One daily bar per (ticker, day) from minute bars.

    ``open_rule='min'`` takes the lowest open of the day; ``'first'`` the open of
    the earliest bar.  Close is the close of the latest bar (null if that close
    is null); high/low/volume are max/min/sum skipping nulls.
    """
    if open_rule not in ("min", "first"):
        raise ValueError("open_rule must be 'min' or 'first'")
    opening = F.min("open") if open_rule == "min" else F.min_by("open", F.col(ts))
    return (minutes.groupBy("ticker", midnight(F.col(ts)).alias("datetime"))
                   .agg(opening.alias("open"), F.max("high").alias("high"),
                        F.min("low").alias("low"), F.max_by("close", F.col(ts)).alias("close"),
                        F.sum("volume").alias("volume"))
                   .select("ticker", "datetime", F.lit("1d").alias("timeframe"),
                           "open", "high", "low", "close", "volume"))


#: Length of each rolled-up interval in minutes, and the minute of the hour at which intervals start.  Hours
#: start at half past, because the session opens at 09:30.
INTERVALS = {"5m": (5, 0), "15m": (15, 0), "1h": (60, 30)}


def interval_start(ts: Column, minutes: int, offset: int = 0) -> Column:
    """Start of the interval of ``minutes`` that holds a wall-clock time; intervals start ``offset`` past the hour."""
    into = F.pmod(F.minute(ts) - offset, F.lit(minutes))
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), into, F.extract(F.lit("SECOND"), ts))


def rollup_intervals(minutes: DataFrame, intervals: dict[str, tuple[int, int]] = INTERVALS) -> DataFrame:
    """One bar per ticker, interval length and interval that holds a minute bar; nothing is filled.

    Open and close are those of the earliest and latest bar, null if they are
    null there.  All lengths are rolled up in one pass.
    """
    starts = F.array(*[F.struct(F.lit(name).alias("timeframe"), interval_start(F.col("datetime"), *span).alias("start"))
                       for name, span in intervals.items()])
    dealt = minutes.select("ticker", "datetime", *VALUE_COLUMNS, F.inline(starts))
    return dealt.groupBy("ticker", "start", "timeframe").agg(
        F.min_by("open", "datetime").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "datetime").alias("close"), F.sum("volume").alias("volume")).withColumnRenamed("start", "datetime")


def rollup_sessions(minutes: DataFrame, opens: int = 9 * 60 + 30, closes: int = 16 * 60) -> DataFrame:
    """One bar per ticker, day and session: 'regular' between two minutes of the day, 'outside' before and after."""
    minute = F.hour("datetime") * 60 + F.minute("datetime")
    session = F.when((minute >= opens) & (minute < closes), "regular").otherwise("outside")
    return minutes.groupBy("ticker", F.to_date("datetime").alias("day"), session.alias("session")).agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("open").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "datetime").alias("close"), F.sum("volume").alias("volume"))


def with_faults(landing: DataFrame) -> DataFrame:
    """Landing rows with ``reasons``: what makes a row no usable bar, or contradicts itself; empty for sound rows.

    NaN becomes null, and a missing price or volume is no fault.
    """
    prices = VALUE_COLUMNS[:4]
    rows = landing.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in prices})
    c = F.col
    faults = {
        "no ticker": c("ticker").isNull() | (norm_ticker(c("ticker")) == ""),
        "no time": c("datetime").isNull(),
        "high below low": c("high") < c("low"),
        "open outside range": (c("open") < c("low")) | (c("open") > c("high")),
        "close outside range": (c("close") < c("low")) | (c("close") > c("high")),
        "negative price": F.array_min(F.array(*prices)) < 0,
        "negative volume": c("volume") < 0,
    }
    found = F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()])
    return rows.withColumn("reasons", F.array_compact(found))


def trusted(sound: DataFrame) -> DataFrame:
    """The first landed of the sound rows of each ticker, time and timeframe, where no timeframe counts as its usual one."""
    usual = F.when(is_midnight(F.col("datetime")), "1d").otherwise("1m")
    rows = sound.withColumns({"ticker": norm_ticker(F.col("ticker")), "timeframe": F.coalesce("timeframe", usual)})
    return first_by(rows.select("id", *BAR_COLUMNS), ["ticker", "datetime", "timeframe"], "id").select("id", *BAR_COLUMNS)


def key_versions(landing: DataFrame) -> DataFrame:
    """Natural keys (ticker, datetime) held by two or more rows, with the number of distinct versions."""
    bars = keyed_bars(landing)
    version = F.struct(*[F.col(c) for c in ("timeframe",) + VALUE_COLUMNS])
    # count(DISTINCT struct) treats a struct with null fields as a value, so null equals null.
    return (bars.groupBy("ticker", "datetime")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct(version).alias("n_versions"))
                .where(F.col("n_rows") >= 2))
