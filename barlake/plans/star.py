"""Jobs that replay the landing table into star schemas and read them back as bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import warehouse as W
from barlake.operators.bars import daily_series
from barlake.operators.feed import monotonic_gate
from barlake.operators.positions import nth_smallest
from barlake.operators.series import with_moving_averages
from barlake.operators.star_sync import standing_star, sync_star
from barlake.plans.sql import DAILY_SERIES, KEYED_BARS
from barlake.session import work_dir
from barlake.sources.tables import read_table

BAR = ["ticker", "datetime", "timeframe", "open", "high", "low", "close", "volume"]


def replay(spark: SparkSession, root: str) -> DataFrame:
    return W.landing_bars(read_table(spark, root, "stock_data"))


def star_replay_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the landing table into dim_stock, dim_date, dim_price and fact_stock; read bars back."""
    paths = W.StarPaths.under(work_dir(spark, "star"))
    W.load_star(spark, replay(spark, root), paths)
    return W.read_star(spark, paths)


STAR_BARS = KEYED_BARS + """,
bars AS (SELECT id, ticker, datetime,
                coalesce(timeframe, CASE WHEN datetime = date_trunc('day', datetime) THEN '1d' ELSE '1m' END)
                  AS timeframe, open, high, low, close, volume FROM keyed)"""

STAR_REPLAY_LOAD_SQL = "WITH " + STAR_BARS + """,
facts AS (SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY id) = 1),
dates AS (SELECT datetime, timeframe FROM bars
          QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY id) = 1)
SELECT f.ticker, f.datetime, d.timeframe, f.open, f.high, f.low, f.close, f.volume
FROM facts f JOIN dates d USING (datetime)"""


def wide_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the landing table into a star whose fact carries the prices; read bars back."""
    paths = W.StarPaths.under(work_dir(spark, "wide_star"))
    W.load_star(spark, replay(spark, root), paths, wide=True)
    return W.read_star(spark, paths, wide=True)


WIDE_STAR_LOAD_SQL = STAR_REPLAY_LOAD_SQL


def gated_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Load only bars later than their ticker's last accepted bar (in id order); drops go aside."""
    base = work_dir(spark, "gated_star")
    monotonic_gate(replay(spark, root), order="id").write.parquet(f"{base}/gated")
    bars = spark.read.parquet(f"{base}/gated")
    bars.where(~F.col("accepted")).select("id", *BAR).write.parquet(f"{base}/dropped")
    paths = W.StarPaths.under(base)
    W.load_star(spark, bars.where(F.col("accepted")).drop("accepted"), paths)
    return W.read_star(spark, paths)


GATED_STAR_LOAD_SQL = "WITH " + STAR_BARS + """,
gate AS (SELECT *, coalesce(datetime > max(datetime) OVER (PARTITION BY ticker ORDER BY id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS accepted FROM bars),
acc AS (SELECT * FROM gate WHERE accepted),
dates AS (SELECT datetime, timeframe FROM acc
          QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY id) = 1)
SELECT a.ticker, a.datetime, d.timeframe, a.open, a.high, a.low, a.close, a.volume
FROM acc a JOIN dates d USING (datetime)"""

FEATURE_SCHEMA = ("ticker string, datetime timestamp_ntz, open double, high double, low double, "
                  "close double, volume bigint, ma30 double, ma90 double")
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def star_daily_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars, kept in a star, with 30- and 90-bar moving averages of close.

    Only the daily series enters the star, so no other bar at the same time can take a daily bar's place.
    """
    paths = W.StarPaths.under(work_dir(spark, "daily_star"))
    daily = daily_series(read_table(spark, root, "stock_data")).withColumn("timeframe", F.lit("1d"))
    W.load_star(spark, daily, paths)
    out = with_moving_averages(W.read_star(spark, paths), "close", (30, 90))
    return out.select("ticker", "datetime", "open", "high", "low", "close", "volume", "ma30", "ma90")


def feature_export(spark: SparkSession, root: str) -> DataFrame:
    """Star bars with moving averages exported as CSV with a header, then read back by schema."""
    path = work_dir(spark, "features_csv")
    (star_daily_features(spark, root).write.option("header", "true")
        .option("timestampNTZFormat", CSV_TIME_FORMAT).csv(path))
    return (spark.read.option("header", "true").option("timestampNTZFormat", CSV_TIME_FORMAT)
            .schema(FEATURE_SCHEMA).csv(path))


FEATURE_EXPORT_SQL = "WITH " + DAILY_SERIES + """
SELECT ticker, datetime, open, high, low, close, volume,
  avg(close) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30,
  avg(close) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS ma90
FROM daily"""


def incremental_star_sync(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Keep a standing star in step with the landing table over three runs; one row per run.

    The first run sees the half of the landing table with the lowest ids, the
    others all of it.  ``base`` is the folder of the star; one that exists
    already is carried on from its saved offset.
    """
    landing = read_table(spark, root, "stock_data")
    star = standing_star(spark, base or work_dir(spark, "standing_star"))
    half = nth_smallest(landing, "id", (landing.count() + 1) // 2)
    runs = [(run, *sync_star(rows, star)) for run, rows in enumerate(
        [landing.where(F.col("id") <= half), landing, landing], 1)]
    return spark.createDataFrame(runs, "run int, rows_read bigint, saved_offset bigint, new_stocks bigint, "
                                       "new_dates bigint, new_facts bigint, total_facts bigint")


INCREMENTAL_STAR_SYNC_SQL = "WITH " + STAR_BARS + """,
half AS (SELECT id FROM stock_data ORDER BY id LIMIT 1 OFFSET (SELECT (count(*) + 1) // 2 - 1 FROM stock_data)),
total AS (SELECT max(id) AS top, count(*) AS n, count(*) FILTER (id <= (FROM half)) AS n1 FROM stock_data),
facts AS (SELECT ticker, datetime, min(id) <= (FROM half) AS early FROM bars GROUP BY ALL),
stocks AS (SELECT ticker, bool_or(early) AS early FROM facts GROUP BY 1),
dates AS (SELECT datetime, bool_or(early) AS early FROM facts GROUP BY 1),
added AS (SELECT (SELECT count(*) FILTER (early) FROM stocks) AS s1, (SELECT count(*) FROM stocks) AS s,
                 (SELECT count(*) FILTER (early) FROM dates) AS d1, (SELECT count(*) FROM dates) AS d,
                 (SELECT count(*) FILTER (early) FROM facts) AS f1, (SELECT count(*) FROM facts) AS f)
SELECT 1 AS run, n1 AS rows_read, (FROM half) AS saved_offset, s1 AS new_stocks, d1 AS new_dates, f1 AS new_facts,
       f1 AS total_facts FROM total, added
UNION ALL SELECT 2, n - n1, top, s - s1, d - d1, f - f1, f FROM total, added
UNION ALL SELECT 3, 0, top, 0, 0, 0, f FROM total, added"""
