"""Jobs over each ticker's daily series: moving averages, grids, fills and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.calendar import weekdays_between
from barlake.operators import metrics as M
from barlake.operators.adf import adf
from barlake.operators import positions as P
from barlake.operators import stats as S
from barlake.operators.bars import daily_series
from barlake.operators.series import day_grid
from barlake.operators.series import fill_forward_back as fill_op
from barlake.operators.series import first_difference as diff_op
from barlake.operators.series import interpolate_linear
from barlake.operators.series import seasonal_decompose as decompose_op
from barlake.operators.series import with_lag, with_moving_averages
from barlake.plans.sql import DAILY_SERIES
from barlake.session import work_dir
from barlake.sources import jdbc
from barlake.sources.tables import read_table

VALUES = ["open", "high", "low", "close", "volume"]


def daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_series(read_table(spark, root, "stock_data"))


def moving_avg_partial(spark: SparkSession, root: str) -> DataFrame:
    """30- and 90-bar moving averages of close, defined from each ticker's first bar."""
    out = with_moving_averages(daily(spark, root), "close", (30, 90))
    return out.select("ticker", "datetime", "close", "ma30", "ma90")


MOVING_AVG_PARTIAL_SQL = "WITH " + DAILY_SERIES + """
SELECT ticker, datetime, close,
  avg(close) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30,
  avg(close) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS ma90
FROM daily"""


def moving_avg_full(spark: SparkSession, root: str) -> DataFrame:
    """30- and 90-bar moving averages of close where the whole window is present and non-null."""
    out = with_moving_averages(daily(spark, root), "close", (30, 90), full=True)
    return out.select("ticker", "datetime", "close", "ma30", "ma90")


MOVING_AVG_FULL_SQL = "WITH " + DAILY_SERIES + """
SELECT ticker, datetime, close,
  CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS ma30,
  CASE WHEN count(close) OVER w90 = 90 THEN avg(close) OVER w90 END AS ma90
FROM daily
WINDOW w30 AS (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)"""


def first_difference(spark: SparkSession, root: str) -> DataFrame:
    """Change of close from the previous daily bar of the same ticker."""
    return diff_op(daily(spark, root), "close").select("ticker", "datetime", "close_diff")


FIRST_DIFFERENCE_SQL = "WITH " + DAILY_SERIES + """
SELECT * FROM (
  SELECT ticker, datetime, close - lag(close) OVER (PARTITION BY ticker ORDER BY datetime) AS close_diff
  FROM daily) WHERE close_diff IS NOT NULL"""


def daily_interpolate(spark: SparkSession, root: str) -> DataFrame:
    """Daily close on a calendar-day grid, gaps filled by linear interpolation."""
    bars = daily(spark, root).select("ticker", F.to_date("datetime").alias("date"), "close")
    grid = day_grid(bars, "ticker", "date")
    on_grid = grid.join(bars, ["ticker", "date"], "left")
    return interpolate_linear(on_grid, "close", "ticker", "date")


def business_day_grid(spark: SparkSession, root: str) -> DataFrame:
    """Weekday bars reindexed on a Monday-to-Friday grid; missing days hold nulls."""
    bars = daily(spark, root).select("ticker", F.to_date("datetime").alias("date"), *VALUES)
    bars = bars.where(F.weekday("date") < 5)
    grid = day_grid(bars, "ticker", "date", weekdays_only=True)
    return grid.join(bars, ["ticker", "date"], "left").select("ticker", "date", *VALUES)


BUSINESS_DAY_GRID_SQL = "WITH " + DAILY_SERIES + """,
bars AS (SELECT ticker, CAST(datetime AS DATE) AS date, open, high, low, close, volume
         FROM daily WHERE isodow(datetime) <= 5),
span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM bars GROUP BY 1),
grid AS (SELECT ticker, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT g.ticker, g.date, b.open, b.high, b.low, b.close, b.volume
FROM grid g LEFT JOIN bars b USING (ticker, date) WHERE isodow(g.date) <= 5"""


def fill_forward_back(spark: SparkSession, root: str) -> DataFrame:
    """Business-day grid with each column filled forward, then its leading gap backward."""
    return fill_op(business_day_grid(spark, root), VALUES, "ticker", "date")


FILL_FORWARD_BACK_SQL = "WITH g AS (" + BUSINESS_DAY_GRID_SQL.replace("WITH ", "WITH ", 1) + ")" + """
SELECT ticker, date,
""" + ",\n".join(
    f"  coalesce(last({c} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING),"
    f" first({c} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING"
    f" AND UNBOUNDED FOLLOWING)) AS {c}" for c in VALUES) + "\nFROM g"


def seasonal_decompose(spark: SparkSession, root: str, period: int = 30) -> DataFrame:
    """Additive decomposition (period 30) of each ticker's interpolated daily close."""
    series = daily_interpolate(spark, root).where(F.col("close").isNotNull())
    out = decompose_op(series, "close", "ticker", "date", period)
    return out.select("ticker", "date", F.col("close").alias("observed"), "trend", "seasonal",
                      "resid")


def acf(spark: SparkSession, root: str, nlags: int = 40) -> DataFrame:
    """Autocorrelation of each ticker's daily close at lags 0..40 with a 95% band."""
    return S.acf(daily(spark, root), "close", "ticker", "datetime", nlags).drop("n")


ACF_SQL = "WITH " + DAILY_SERIES + """,
x AS (SELECT ticker, close, row_number() OVER (PARTITION BY ticker ORDER BY datetime) AS t,
             close - avg(close) OVER (PARTITION BY ticker) AS d
      FROM daily WHERE close IS NOT NULL),
n AS (SELECT ticker, count(*) AS n, sum(d * d) AS c0 FROM x GROUP BY 1),
lags AS (SELECT ticker, k AS lag FROM n, range(0, 41) r(k) WHERE k <= n - 1),
r AS (SELECT l.ticker, l.lag, sum(a.d * b.d) / nullif(any_value(n.c0), 0) AS acf,
             any_value(n.n) AS n, any_value(n.c0) AS c0
      FROM lags l JOIN n USING (ticker) JOIN x a ON a.ticker = l.ticker
      JOIN x b ON b.ticker = a.ticker AND b.t = a.t - l.lag
      GROUP BY 1, 2)
SELECT ticker, CAST(lag AS INTEGER) AS lag, acf,
  CASE WHEN lag = 0 THEN 0.0 WHEN lag = 1 THEN 1.96 * sqrt(1.0 / n)
       WHEN c0 <> 0 THEN 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END)
            OVER (PARTITION BY ticker ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n)
  END AS band
FROM r"""


def pacf(spark: SparkSession, root: str, nlags: int = 40) -> DataFrame:
    """Partial autocorrelation of each ticker's daily close (Yule-Walker, Durbin-Levinson)."""
    return S.pacf(S.acf(daily(spark, root), "close", "ticker", "datetime", nlags), "ticker", nlags)


def stationarity_report(spark: SparkSession, root: str) -> DataFrame:
    """ADF unit-root test of each ticker's daily close and of its first difference: two rows a ticker."""
    return unit_roots(daily(spark, root))


def unit_roots(bars: DataFrame) -> DataFrame:
    """ADF tests of ``close`` and of its first difference.  Tickers too short for a test have rows of nulls."""
    levels = adf(bars, "close", "ticker", "datetime", "close")
    changes = with_lag(bars, "close", "before").withColumn("change", F.col("close") - F.col("before"))
    diffs = adf(changes, "change", "ticker", "datetime", "diff")
    return levels.unionByName(diffs)


def last_value_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(close, previous close) pairs of each ticker's daily series: a last-value predictor."""
    bars = with_lag(daily(spark, root), "close", "y_pred")
    return bars.select("ticker", "datetime", F.col("close").alias("y_true"), "y_pred")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE, R squared and MAE of the last-value predictor per ticker."""
    return M.regression_metrics(last_value_pairs(spark, root), "ticker")


PAIRS = "WITH " + DAILY_SERIES + """,
p AS (SELECT ticker, close AS y_true, lag(close) OVER (PARTITION BY ticker ORDER BY datetime) AS y_pred
      FROM daily),
q AS (SELECT * FROM p WHERE y_true IS NOT NULL AND y_pred IS NOT NULL)"""

REGRESSION_METRICS_SQL = PAIRS + """
SELECT ticker, count(*) AS n, avg((y_true - y_pred) ^ 2) AS mse, sqrt(avg((y_true - y_pred) ^ 2)) AS rmse,
       1 - avg((y_true - y_pred) ^ 2) / nullif(var_pop(y_true), 0) AS r2, avg(abs(y_true - y_pred)) AS mae
FROM q GROUP BY 1"""


def tolerance_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Percent of last-value predictions strictly within 5% of the actual close, per ticker."""
    return M.tolerance_accuracy(last_value_pairs(spark, root), "ticker")


TOLERANCE_ACCURACY_SQL = PAIRS + """
SELECT ticker, count(*) AS n,
       avg(CASE WHEN y_true <> 0 AND abs((y_true - y_pred) / y_true) < 0.05 THEN 100.0 ELSE 0.0 END) AS accuracy
FROM q GROUP BY 1"""


def mape_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """One minus the mean relative error of last-value predictions, per ticker."""
    return M.mape_accuracy(last_value_pairs(spark, root), "ticker")


MAPE_ACCURACY_SQL = PAIRS + """
SELECT ticker, 1 - avg(CASE WHEN y_true <> 0 THEN abs(y_true - y_pred) / y_true END) AS mape_accuracy
FROM q GROUP BY 1"""


def rolling_volatility(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Per ticker, daily log returns and their ``n``-bar rolling standard deviation.

    A log return needs this and the previous bar's close, both positive.  The
    volatility is the sample standard deviation of the last ``n`` returns and
    is null unless all ``n`` are present.
    """
    staged = P.with_halo(P.with_positions(daily(spark, root), "ticker", "datetime"), n)
    w = P.chunk_window("ticker")
    prev = F.lag("close").over(w)
    ok = (F.col("close") > 0) & (prev > 0)
    bars = staged.withColumn("log_return", F.when(ok, F.log(F.col("close") / prev)))
    frame = w.rowsBetween(1 - n, 0)
    vol = F.when(F.count("log_return").over(frame) == n, F.stddev_samp("log_return").over(frame))
    out = P.drop_halo(bars.withColumn(f"vol{n}", vol))
    return out.select("ticker", "datetime", "log_return", f"vol{n}")


ROLLING_VOLATILITY_SQL = "WITH " + DAILY_SERIES + """,
r AS (SELECT ticker, datetime,
             CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS log_return
      FROM daily WINDOW w AS (PARTITION BY ticker ORDER BY datetime))
SELECT ticker, datetime, log_return,
       CASE WHEN count(log_return) OVER f = 20 THEN stddev_samp(log_return) OVER f END AS vol20
FROM r WINDOW f AS (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the Monday-to-Friday days between its first and last weekday bar that lack a bar."""
    days = (daily(spark, root).select("ticker", F.to_date("datetime").alias("date"))
            .where(F.weekday("date") < 5))
    out = days.groupBy("ticker").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                     F.count_distinct("date").alias("n_bars"))
    n_days = F.size(weekdays_between(F.col("first_date"), F.col("last_date"))).cast("bigint")
    return out.select("ticker", "first_date", "last_date", n_days.alias("n_business_days"), "n_bars",
                      (n_days - F.col("n_bars")).alias("n_missing"))


GAP_REPORT_SQL = "WITH " + DAILY_SERIES + """,
d AS (SELECT ticker, CAST(datetime AS DATE) AS date FROM daily WHERE isodow(datetime) <= 5),
s AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_bars
      FROM d GROUP BY 1)
SELECT ticker, first_date, last_date,
       (SELECT count(*) FROM generate_series(first_date, last_date, INTERVAL 1 DAY) g(x)
        WHERE isodow(x) <= 5) AS n_business_days, n_bars,
       (SELECT count(*) FROM generate_series(first_date, last_date, INTERVAL 1 DAY) g(x)
        WHERE isodow(x) <= 5) - n_bars AS n_missing
FROM s"""


DAILY_INTERPOLATE_SQL = "WITH " + DAILY_SERIES + """,
bars AS (SELECT ticker, CAST(datetime AS DATE) AS date, close FROM daily),
span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM bars GROUP BY 1),
grid AS (SELECT ticker, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
g AS (SELECT g.ticker, g.date, b.close FROM grid g LEFT JOIN bars b USING (ticker, date)),
n AS (SELECT *,
        last(CASE WHEN close IS NOT NULL THEN date END IGNORE NULLS) OVER up AS pd,
        last(close IGNORE NULLS) OVER up AS pv,
        first(CASE WHEN close IS NOT NULL THEN date END IGNORE NULLS) OVER down AS nd,
        first(close IGNORE NULLS) OVER down AS nv
      FROM g WINDOW up AS (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING),
                    down AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT ticker, date,
       CASE WHEN close IS NOT NULL THEN close WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
            ELSE pv + (nv - pv) * (date - pd) / (nd - pd) END AS close
FROM n"""

SEASONAL_DECOMPOSE_SQL = "WITH i AS (" + DAILY_INTERPOLATE_SQL + """),
x AS (SELECT * FROM i WHERE close IS NOT NULL),
t AS (SELECT ticker, date, close, row_number() OVER w - 1 AS pos, count(*) OVER (PARTITION BY ticker) AS n,
             CASE WHEN count(close) OVER f = 31
                  THEN (sum(close) OVER f - 0.5 * (lag(close, 15) OVER w + lead(close, 15) OVER w)) / 30 END AS trend
      FROM x WINDOW w AS (PARTITION BY ticker ORDER BY date),
                    f AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 15 PRECEDING AND 15 FOLLOWING)),
k AS (SELECT * FROM t WHERE n >= 60),
p AS (SELECT ticker, pos % 30 AS phase, avg(close - trend) AS pm FROM k WHERE trend IS NOT NULL GROUP BY 1, 2),
s AS (SELECT ticker, phase, pm - avg(pm) OVER (PARTITION BY ticker) AS seasonal FROM p)
SELECT k.ticker, k.date, k.close AS observed, k.trend, s.seasonal, k.close - k.trend - s.seasonal AS resid
FROM k LEFT JOIN s ON s.ticker = k.ticker AND s.phase = k.pos % 30"""


def latest_bars(bars: DataFrame) -> DataFrame:
    """Each ticker's latest daily bar with its moving averages and the close before it."""
    rows = with_lag(with_moving_averages(bars, "close", (30, 90)), "close", "prev_close")
    last = F.max_by(F.struct("datetime", "close", "prev_close", "ma30", "ma90"), "datetime")
    return rows.groupBy("ticker").agg(last.alias("last")).select("ticker", "last.*")


def market_snapshot_publish(spark: SparkSession, root: str, url: str | None = None, table: str = "MARKET_SNAPSHOT",
                            driver: str = jdbc.DERBY_DRIVER) -> DataFrame:
    """Publish each ticker's latest daily bar to a database table, replacing rows by ticker; read it back.

    The snapshot is published twice, as by two runs, and still has one row per
    ticker.  ``url`` is any JDBC address; by default a database of this session.
    """
    url = url or jdbc.derby_url(f"{work_dir(spark, 'snapshot')}/db")
    path = work_dir(spark, "latest_bars")
    latest_bars(daily(spark, root)).write.parquet(path)
    for _ in range(2):
        jdbc.replace_by_key(spark.read.parquet(path), url, table, "ticker", driver=driver)
    return jdbc.read_all(spark, url, table, driver)


MARKET_SNAPSHOT_PUBLISH_SQL = "WITH " + DAILY_SERIES + """
SELECT ticker, datetime, close, lag(close) OVER w AS prev_close,
  avg(close) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30,
  avg(close) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS ma90
FROM daily WINDOW w AS (PARTITION BY ticker ORDER BY datetime)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY datetime DESC) = 1"""
