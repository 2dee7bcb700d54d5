"""Jobs over the landing table: rollups, compaction, filters, listings and key checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import is_weekend, prev_business_day, target_day
from barlake.functions.text import norm_ticker
from barlake.operators.bars import (daily_series, key_versions, minute_bars, rollup_daily, rollup_intervals,
                                    rollup_sessions, trusted, with_faults)
from barlake.operators.ingest import compact_day
from barlake.operators.positions import POS, with_positions
from barlake.operators.series import box_stats as box_stats_op
from barlake.operators.series import box_stats_approx as box_stats_approx_op
from barlake.plans.sql import DAILY_SERIES, MINUTE_BARS
from barlake.session import work_dir
from barlake.schemas import LANDING_SCHEMA, UNSOUND_SCHEMA
from barlake.sources.landing import fill_new, landing_tables
from barlake.sources.standing import StandingTables
from barlake.sources.tables import read_table

LANDING = ["id", "ticker", "datetime", "timeframe", "open", "high", "low", "close", "volume"]
BAR = LANDING[1:]


def landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_data")


def daily_rollup(spark: SparkSession, root: str, open_rule: str = "min") -> DataFrame:
    """One daily bar per ticker and day from the landing table's minute bars."""
    return rollup_daily(minute_bars(landing(spark, root)), open_rule)


DAILY_ROLLUP_SQL = "WITH " + MINUTE_BARS + """
SELECT ticker, CAST(date_trunc('day', datetime) AS TIMESTAMP) AS datetime, '1d' AS timeframe,
       min(open) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, datetime) AS close, CAST(sum(volume) AS BIGINT) AS volume
FROM minutes GROUP BY 1, 2"""


def daily_compaction(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 6, 25),
                     open_rule: str = "min", base: str | None = None) -> DataFrame:
    """Compact ``day`` of the landing table under ``base`` and return the whole table.

    A new table starts from the given bars.
    """
    tables = fill_new(landing_tables(spark, base or work_dir(spark, "daily_compaction")), root, ["stock_data"])
    compact_day(tables, day, open_rule)
    return tables.read("stock_data").select(*BAR)


DAILY_COMPACTION_SQL = "WITH " + MINUTE_BARS + """,
roll AS (
  SELECT ticker, TIMESTAMP '2026-06-25 00:00:00' AS datetime, '1d' AS timeframe,
         min(open) AS open, max(high) AS high, min(low) AS low,
         arg_max_null(close, datetime) AS close, CAST(sum(volume) AS BIGINT) AS volume
  FROM minutes WHERE CAST(datetime AS DATE) = DATE '2026-06-25' GROUP BY 1)
SELECT ticker, datetime, timeframe, open, high, low, close, volume FROM stock_data
WHERE NOT coalesce(CAST(datetime AS DATE) = DATE '2026-06-25'
                   AND upper(trim(ticker)) IN (SELECT ticker FROM roll), false)
UNION ALL
SELECT * FROM roll"""


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker present in the landing table with its number of rows."""
    rows = landing(spark, root).select(norm_ticker(F.col("ticker")).alias("ticker"))
    return rows.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"))


DISTINCT_SYMBOLS_SQL = """
SELECT upper(trim(ticker)) AS ticker, count(*) AS n_rows
FROM stock_data WHERE ticker IS NOT NULL GROUP BY 1"""


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of each ticker's daily closes."""
    return box_stats_op(daily_series(landing(spark, root)), "ticker", "close")


BOX_STATS_SQL = "WITH " + DAILY_SERIES + """,
q AS (
  SELECT ticker, count(close) AS n, quantile_cont(close, 0.25) AS q1,
         quantile_cont(close, 0.5) AS median, quantile_cont(close, 0.75) AS q3
  FROM daily WHERE close IS NOT NULL GROUP BY 1),
w AS (
  SELECT q.*, min(d.close) FILTER (WHERE d.close >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         max(d.close) FILTER (WHERE d.close <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q JOIN daily d USING (ticker) GROUP BY ALL)
SELECT w.ticker, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       count(d.close) FILTER (WHERE d.close < whisker_low OR d.close > whisker_high) AS n_outliers
FROM w JOIN daily d USING (ticker) GROUP BY ALL"""


def box_stats_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of daily closes, rank error at most n / accuracy."""
    return box_stats_approx_op(daily_series(landing(spark, root)), "ticker", "close", accuracy)


def time_ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's daily closes in time order with their 1-based position."""
    bars = with_positions(daily_series(landing(spark, root)), "ticker", "datetime")
    return bars.select("ticker", "datetime", "close", F.col(POS).cast("int").alias("rn"))


TIME_ORDERED_SERIES_SQL = "WITH " + DAILY_SERIES + """
SELECT ticker, datetime, close,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY datetime) AS INTEGER) AS rn
FROM daily"""


def preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` landing rows by id (a top-n, not a full sort)."""
    return landing(spark, root).orderBy("id").limit(n)


PREVIEW_SQL = "SELECT * FROM stock_data ORDER BY id LIMIT 5"


def target_day_filter(spark: SparkSession, root: str,
                      as_of: dt.date = dt.date(2026, 6, 27)) -> DataFrame:
    """Landing rows of ``as_of``, or of the Friday before when it is a weekend."""
    day = target_day(as_of)
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    ts = F.col("datetime")
    # A half-open range on the raw column so the predicate reaches the Parquet scan.
    return landing(spark, root).where((ts >= F.lit(start).cast("timestamp_ntz"))
                                      & (ts < F.lit(end).cast("timestamp_ntz")))


TARGET_DAY_FILTER_SQL = """
SELECT * FROM stock_data
WHERE datetime >= TIMESTAMP '2026-06-26 00:00:00' AND datetime < TIMESTAMP '2026-06-27 00:00:00'"""


def history_today_split(spark: SparkSession, root: str,
                        as_of: dt.date = dt.date(2026, 6, 26)) -> DataFrame:
    """Label rows before ``as_of`` 'history' and on it 'today'; later rows are left out."""
    start = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    end = F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    ts = F.col("datetime")
    return (landing(spark, root).where(ts < end)
            .select("id", F.when(ts < start, "history").otherwise("today").alias("part")))


HISTORY_TODAY_SPLIT_SQL = """
SELECT id, CASE WHEN datetime < TIMESTAMP '2026-06-26 00:00:00' THEN 'history' ELSE 'today' END AS part
FROM stock_data WHERE datetime < TIMESTAMP '2026-06-27 00:00:00'"""


def series_period_filter(spark: SparkSession, root: str, ticker: str = "ECDK",
                         year: int = 2024) -> DataFrame:
    """One ticker's daily bars for one calendar year."""
    start = F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz")
    end = F.lit(dt.datetime(year + 1, 1, 1)).cast("timestamp_ntz")
    ts = F.col("datetime")
    symbol = ticker.strip().upper()
    rows = landing(spark, root).where((ts >= start) & (ts < end))
    rows = rows.where(norm_ticker(F.col("ticker")) == symbol)
    return daily_series(rows).select("ticker", "datetime", "open", "high", "low", "close",
                                     "volume")


SERIES_PERIOD_FILTER_SQL = "WITH " + DAILY_SERIES + """
SELECT ticker, datetime, open, high, low, close, volume FROM daily
WHERE ticker = 'ECDK' AND year(datetime) = 2024"""


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows with no null in any column."""
    return landing(spark, root).na.drop(how="any")


DROP_INCOMPLETE_SQL = """
SELECT * FROM stock_data
WHERE COLUMNS(*) IS NOT NULL"""


def landing_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys held by several landing rows and how many distinct versions they carry."""
    return key_versions(landing(spark, root))


LANDING_KEY_VIOLATIONS_SQL = """
SELECT upper(trim(ticker)) AS ticker, datetime, count(*) AS n_rows,
       count(DISTINCT (timeframe, open, high, low, close, volume)) AS n_versions
FROM stock_data WHERE ticker IS NOT NULL AND datetime IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""


def business_day(spark: SparkSession, root: str) -> DataFrame:
    """Each landing date with a weekend flag and the previous business day."""
    days = (landing(spark, root).where(F.col("datetime").isNotNull())
            .select(F.to_date("datetime").alias("date")).distinct())
    return days.select("date", is_weekend(F.col("date")).alias("is_weekend"),
                       prev_business_day(F.col("date")).alias("prev_business_day"))


BUSINESS_DAY_SQL = """
SELECT DISTINCT CAST(datetime AS DATE) AS date,
       isodow(CAST(datetime AS DATE)) >= 6 AS is_weekend,
       CAST(CAST(datetime AS DATE) - CASE isodow(CAST(datetime AS DATE))
            WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS DATE) AS prev_business_day
FROM stock_data WHERE datetime IS NOT NULL"""


def intraday_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and day, the volume-weighted average close of the day's minute bars.

    Bars count when both close and volume are known; the price is null when
    their volume sums to zero.  Alongside: the number of minute bars and the
    day's volume, so the result can be set against the daily bar.
    """
    bars = minute_bars(landing(spark, root))
    known = F.col("close").isNotNull() & F.col("volume").isNotNull()
    pv = F.sum(F.when(known, F.col("close") * F.col("volume")))
    vol = F.sum(F.when(known, F.col("volume")))
    day = F.date_trunc("day", "datetime").cast("timestamp_ntz")
    out = bars.groupBy("ticker", day.alias("datetime")).agg(
        F.count(F.lit(1)).alias("n_bars"), F.sum("volume").alias("volume"), pv.alias("_pv"),
        vol.alias("_v"))
    return out.select("ticker", "datetime", "n_bars", "volume",
                      (F.col("_pv") / F.when(F.col("_v") != 0, F.col("_v"))).alias("vwap"))


INTRADAY_VWAP_SQL = "WITH " + MINUTE_BARS + """
SELECT ticker, CAST(date_trunc('day', datetime) AS TIMESTAMP) AS datetime, count(*) AS n_bars,
       CAST(sum(volume) AS BIGINT) AS volume,
       sum(close * volume) FILTER (WHERE close IS NOT NULL AND volume IS NOT NULL)
         / nullif(sum(volume) FILTER (WHERE close IS NOT NULL AND volume IS NOT NULL), 0) AS vwap
FROM minutes GROUP BY 1, 2"""


# Regular session of the minute bars, as wall-clock times: first and last minute.
SESSION_OPEN = dt.time(9, 30)
SESSION_LAST_MINUTE = dt.time(15, 59)


def intraday_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and trading day, minute bars on the 09:30-15:59 grid with missing minutes filled.

    A trading day is a day with at least one minute bar.  A missing minute
    becomes a flat bar at the previous close (open = high = low = close) with
    zero volume and ``filled`` set; minutes before the day's first bar stay
    empty.  Each fill window is one ticker-day (at most 390 rows).
    """
    bars = minute_bars(landing(spark, root)).select("ticker", "datetime", "open", "high", "low", "close",
                                                    "volume")
    day = F.date_trunc("day", "datetime").cast("timestamp_ntz")
    days = bars.select("ticker", day.alias("_day")).distinct()
    first = F.col("_day") + F.make_dt_interval(F.lit(0), F.lit(SESSION_OPEN.hour), F.lit(SESSION_OPEN.minute))
    last = F.col("_day") + F.make_dt_interval(F.lit(0), F.lit(SESSION_LAST_MINUTE.hour),
                                              F.lit(SESSION_LAST_MINUTE.minute))
    grid = days.select("ticker", "_day", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MINUTE")))
                       .alias("datetime"))
    marked = bars.withColumn("_bar", F.lit(True))
    rows = grid.join(marked, ["ticker", "datetime"], "left")
    w = Window.partitionBy("ticker", "_day").orderBy("datetime").rowsBetween(Window.unboundedPreceding, -1)
    prev_close = F.last("close", ignorenulls=True).over(w)
    missing = F.col("_bar").isNull()
    filled_price = {c: F.when(missing, prev_close).otherwise(F.col(c)) for c in ("open", "high", "low", "close")}
    out = rows.withColumns({**filled_price,
                            "volume": F.when(missing & prev_close.isNotNull(), F.lit(0).cast("bigint"))
                                       .otherwise(F.col("volume")),
                            "filled": missing & prev_close.isNotNull()})
    return out.select("ticker", "datetime", "open", "high", "low", "close", "volume", "filled")


INTRADAY_GAP_FILL_SQL = "WITH " + MINUTE_BARS + """,
days AS (SELECT DISTINCT ticker, date_trunc('day', datetime) AS d FROM minutes),
grid AS (SELECT ticker, d, unnest(generate_series(d + INTERVAL 9 HOUR + INTERVAL 30 MINUTE,
                                                  d + INTERVAL 15 HOUR + INTERVAL 59 MINUTE,
                                                  INTERVAL 1 MINUTE)) AS datetime FROM days),
g AS (SELECT g.ticker, g.d, CAST(g.datetime AS TIMESTAMP) AS datetime, m.open, m.high, m.low, m.close,
             m.volume, m.ticker IS NOT NULL AS present
      FROM grid g LEFT JOIN minutes m ON m.ticker = g.ticker AND m.datetime = g.datetime),
p AS (SELECT *, last(close IGNORE NULLS) OVER (PARTITION BY ticker, d ORDER BY datetime
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pc FROM g)
SELECT ticker, datetime,
       CASE WHEN present THEN open ELSE pc END AS open, CASE WHEN present THEN high ELSE pc END AS high,
       CASE WHEN present THEN low ELSE pc END AS low, CASE WHEN present THEN close ELSE pc END AS close,
       CASE WHEN NOT present AND pc IS NOT NULL THEN CAST(0 AS BIGINT) ELSE volume END AS volume,
       NOT present AND pc IS NOT NULL AS filled
FROM p"""


def interval_bars(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """5-minute, 15-minute and hourly bars from the landed minute bars.

    They are merged by ticker, time and timeframe into the table under
    ``base``, so a later run corrects intervals that have gained bars.
    """
    schema = "ticker string, datetime timestamp_ntz, timeframe string, open double, high double, low double, " \
             "close double, volume long"
    tables = StandingTables(spark, base or work_dir(spark, "interval_bars"), {"interval_bars": schema},
                            {"interval_bars": "trunc(datetime, 'month')"})
    change = tables.change()
    change.merge("interval_bars", rollup_intervals(minute_bars(landing(spark, root))), ["ticker", "datetime", "timeframe"])
    change.publish()
    return tables.read("interval_bars")


INTERVAL_BARS_SQL = "WITH " + MINUTE_BARS + """,
dealt AS (
  SELECT *, '5m' AS tf, time_bucket(INTERVAL 5 MINUTE, datetime) AS start FROM minutes
  UNION ALL SELECT *, '15m', time_bucket(INTERVAL 15 MINUTE, datetime) FROM minutes
  UNION ALL SELECT *, '1h', time_bucket(INTERVAL 60 MINUTE, datetime, INTERVAL 30 MINUTE) FROM minutes)
SELECT ticker, start AS datetime, tf AS timeframe, arg_min_null(open, datetime) AS open, max(high) AS high,
       min(low) AS low, arg_max_null(close, datetime) AS close, CAST(sum(volume) AS BIGINT) AS volume
FROM dealt GROUP BY 1, 2, 3"""


def session_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and day, one bar of the regular session and one of the minutes before and after it."""
    return rollup_sessions(minute_bars(read_table(spark, root, "extended_bars")))


SESSION_ROLLUP_SQL = "WITH " + MINUTE_BARS.replace("FROM stock_data", "FROM extended_bars") + """
SELECT ticker, CAST(datetime AS DATE) AS day,
       CASE WHEN CAST(datetime AS TIME) >= TIME '09:30:00' AND CAST(datetime AS TIME) < TIME '16:00:00'
            THEN 'regular' ELSE 'outside' END AS session,
       count(*) AS n_bars, min(open) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, datetime) AS close, CAST(sum(volume) AS BIGINT) AS volume
FROM minutes GROUP BY 1, 2, 3"""


def trusted_bars(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """One sound bar per ticker, time and timeframe; rows that contradict themselves are set aside with every reason.

    Both tables under ``base``, ``trusted_bars`` and ``unsound_bars``, change together.
    """
    month = "trunc(datetime, 'month')"
    tables = StandingTables(spark, base or work_dir(spark, "trusted_bars"),
                            {"trusted_bars": LANDING_SCHEMA, "unsound_bars": UNSOUND_SCHEMA}, {"trusted_bars": month})
    rows = with_faults(landing(spark, root))
    change = tables.change()
    change.replace("trusted_bars", trusted(rows.where(F.size("reasons") == 0)))
    change.replace("unsound_bars", rows.where(F.size("reasons") > 0))
    change.publish()
    return tables.read("trusted_bars")


TRUSTED_BARS_SQL = """
WITH known AS (
  SELECT id, upper(trim(ticker)) AS ticker, datetime,
         coalesce(timeframe, CASE WHEN datetime = date_trunc('day', datetime) THEN '1d' ELSE '1m' END) AS timeframe,
         CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(high) THEN high END AS high,
         CASE WHEN NOT isnan(low) THEN low END AS low, CASE WHEN NOT isnan(close) THEN close END AS close, volume
  FROM stock_data WHERE trim(ticker) <> '' AND datetime IS NOT NULL)
SELECT * FROM known
WHERE coalesce(high >= low, true) AND coalesce(open >= low, true) AND coalesce(open <= high, true)
  AND coalesce(close >= low, true) AND coalesce(close <= high, true) AND coalesce(least(open, high, low, close) >= 0, true)
  AND coalesce(volume >= 0, true)
QUALIFY row_number() OVER (PARTITION BY ticker, datetime, timeframe ORDER BY id) = 1"""
