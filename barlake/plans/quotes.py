"""Jobs over exported quote sheets: parsing, business-day grids, future frames and forests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import weekdays_between
from barlake.functions.text import norm_ticker
from barlake.functions.text import parse_volume as parse_volume_text
from barlake.operators import metrics as M
from barlake.operators import models as ML
from barlake.operators.bars import daily_series
from barlake.operators.features import chronological_split
from barlake.operators.positions import POS, lookback, with_positions
from barlake.operators.series import day_grid, fill_forward_back
from barlake.plans.sql import DAILY_SERIES
from barlake.session import work_dir
from barlake.sources.quotes import QUOTE_COLUMNS, parse_quotes
from barlake.sources.tables import read_table

VALUES = ["price", "open", "high", "low", "vol", "change_pct"]
FEATURES = ["open", "high", "low", "vol", "change_pct"]


def quote_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Quote sheets parsed into typed daily quotes, one row per sheet row."""
    return parse_quotes(read_table(spark, root, "quote_sheets"))


PARSED_QUOTES = r"""
WITH q AS (
  SELECT ticker, CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) AS date,
         TRY_CAST(replace(trim(price), ',', '') AS DOUBLE) AS price,
         TRY_CAST(replace(trim(open), ',', '') AS DOUBLE) AS open,
         TRY_CAST(replace(trim(high), ',', '') AS DOUBLE) AS high,
         TRY_CAST(replace(trim(low), ',', '') AS DOUBLE) AS low,
         CASE WHEN contains(replace(trim(vol), ',', ''), 'M')
                THEN TRY_CAST(replace(replace(trim(vol), ',', ''), 'M', '') AS DOUBLE) * 1e6
              WHEN contains(replace(trim(vol), ',', ''), 'K')
                THEN TRY_CAST(replace(replace(trim(vol), ',', ''), 'K', '') AS DOUBLE) * 1e3
              ELSE TRY_CAST(replace(trim(vol), ',', '') AS DOUBLE) END AS vol,
         TRY_CAST(replace(trim(change_pct), '%', '') AS DOUBLE) AS change_pct
  FROM quote_sheets)"""

QUOTE_CSV_SCAN_SQL = PARSED_QUOTES + "\nSELECT * FROM q"


def parse_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct volume text of the quote sheets with its numeric value."""
    texts = read_table(spark, root, "quote_sheets").select(F.col("vol").alias("vol_text")).distinct()
    return texts.select("vol_text", parse_volume_text(F.col("vol_text")).alias("volume"))


PARSE_VOLUME_SQL = r"""
SELECT vol_text,
       CASE WHEN contains(replace(trim(vol_text), ',', ''), 'M')
              THEN TRY_CAST(replace(replace(trim(vol_text), ',', ''), 'M', '') AS DOUBLE) * 1e6
            WHEN contains(replace(trim(vol_text), ',', ''), 'K')
              THEN TRY_CAST(replace(replace(trim(vol_text), ',', ''), 'K', '') AS DOUBLE) * 1e3
            ELSE TRY_CAST(replace(trim(vol_text), ',', '') AS DOUBLE) END AS volume
FROM (SELECT DISTINCT vol AS vol_text FROM quote_sheets)"""


def business_grid(quotes: DataFrame) -> DataFrame:
    """Quotes on a Monday-to-Friday grid per ticker, each column filled forward then backward.

    Per ticker only distinct rows count; a date whose rows disagree is treated
    as missing; weekend rows are dropped before the grid is built.
    """
    rows = quotes.where(F.col("date").isNotNull()).distinct()
    per_day = Window.partitionBy("ticker", "date")
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(per_day))
    rows = rows.where((F.col("_n") == 1) & (F.weekday("date") < 5)).drop("_n")
    grid = day_grid(rows, "ticker", "date", weekdays_only=True)
    on_grid = grid.join(rows, ["ticker", "date"], "left")
    return fill_forward_back(on_grid, VALUES, "ticker", "date").select(*QUOTE_COLUMNS)


def quote_business_grid(spark: SparkSession, root: str) -> DataFrame:
    """Parsed quotes per ticker on a Monday-to-Friday grid, gaps filled forward then backward."""
    return business_grid(quote_csv_scan(spark, root))


QUOTE_BUSINESS_GRID_SQL = PARSED_QUOTES + """,
d AS (SELECT DISTINCT * FROM q WHERE date IS NOT NULL),
ok AS (SELECT * FROM d QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1),
wk AS (SELECT * FROM ok WHERE isodow(date) <= 5),
span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM wk GROUP BY 1),
grid AS (SELECT ticker, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
g AS (SELECT g.ticker, g.date, w.price, w.open, w.high, w.low, w.vol, w.change_pct
      FROM grid g LEFT JOIN wk w USING (ticker, date) WHERE isodow(g.date) <= 5)
SELECT ticker, date,
""" + ",\n".join(
    f"  coalesce(last({c} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING),"
    f" first({c} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING"
    f" AND UNBOUNDED FOLLOWING)) AS {c}" for c in VALUES) + "\nFROM g"


def future_rows(grid: DataFrame, year: int) -> DataFrame:
    """Each ticker's last grid features held over every Monday-to-Friday date of ``year``."""
    last = grid.groupBy("ticker").agg(F.max_by(F.struct(*FEATURES), F.col("date")).alias("_f"))
    days = weekdays_between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    out = last.select("ticker", F.explode(days).alias("date"), "_f")
    return out.select("ticker", "date", *[F.col(f"_f.{c}").alias(c) for c in FEATURES],
                      F.dayofyear("date").alias("day_of_year"))


def future_frame(spark: SparkSession, root: str, forecast_year: int = 2027) -> DataFrame:
    """Next year's business days per ticker with the last known features held constant."""
    return future_rows(quote_business_grid(spark, root), forecast_year)


def lagged_features(grid: DataFrame) -> DataFrame:
    """Features taken from the previous grid day of the same ticker (the first day has none)."""
    lags = {f"_prev_{c}": (lambda w, c=c: F.lag(c).over(w)) for c in FEATURES}
    out = lookback(grid, "ticker", "date", 1, lags)
    return out.drop(*FEATURES).withColumnsRenamed({f"_prev_{c}": c for c in FEATURES})


def written(rows: DataFrame, path: str) -> DataFrame:
    """The rows written to ``path`` and read back, so that later steps start from stored ones."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def forest_quote_model(spark: SparkSession, root: str, lag_features: bool = False) -> DataFrame:
    """Per ticker, a 100-tree forest of price on same-day open, high, low, volume and change.

    Trained on the first 80% of each ticker's grid rows by date and scored on
    the rest; models and metrics are saved per ticker.  With ``lag_features``
    the features come from the previous business day, so the model forecasts
    instead of reading same-day prices.
    """
    base = work_dir(spark, "forest_quote_model")
    grid = quote_business_grid(spark, root)
    grid = written(chronological_split(lagged_features(grid) if lag_features else grid, "ticker", "date"), f"{base}/grid")
    train, test = (grid.where(F.col("split") == part) for part in ("train", "test"))
    models = written(ML.fit_forests(train, ["ticker"], "date", FEATURES, "price"), f"{base}/models")
    test = test.select("ticker", "date", F.col("price").alias("y_true"), *FEATURES)
    preds = written(ML.predict_forests(models, test, ["ticker"], FEATURES), f"{base}/predictions")
    M.regression_metrics(preds, "ticker").join(M.mape_accuracy(preds, "ticker"), "ticker").write.parquet(f"{base}/metrics")
    return preds


def fold_of(i, n, k: int = 5):
    """Fold of 0-based row ``i`` of ``n``: the first n mod k folds hold n // k + 1 rows."""
    q = F.floor(n / k)
    r = n % k
    big = r * (q + 1)
    return F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q)).cast("int")


def forest_cross_validate(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Per ticker, five contiguous folds in date order; a forest per fold scored by RMSE.

    The mean error and a forest of all rows are saved per ticker.
    """
    return cross_validate(quote_business_grid(spark, root), work_dir(spark, "forest_cv"), folds)


def cross_validate(grid: DataFrame, base: str, folds: int = 5) -> DataFrame:
    """``ticker, fold, n_train, n_test, rmse``; mean errors and final forests are saved under ``base``.

    A fold without rows has no error.
    """
    counts = grid.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    placed = with_positions(grid, "ticker", "date").join(counts, "ticker")
    grid = written(placed.withColumn("fold", fold_of(F.col(POS) - 1, F.col("n"), folds)).drop(POS), f"{base}/grid")
    every = F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold")
    train = grid.withColumnRenamed("fold", "own").select("*", every).where(F.col("fold") != F.col("own"))
    models = ML.fit_forests(train, ["ticker", "fold"], "date", FEATURES, "price")
    test = grid.select("ticker", "fold", "price", *FEATURES)
    miss = F.col("price") - F.col("y_pred")
    errors = ML.predict_forests(models, test, ["ticker", "fold"], FEATURES).groupBy("ticker", "fold").agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(miss * miss)).alias("rmse"))
    held = F.coalesce("rows", F.lit(0))
    scores = grid.select("ticker", "n").distinct().select("ticker", "n", every).join(errors, ["ticker", "fold"], "left")
    scores = written(scores.select("ticker", "fold", (F.col("n") - held).cast("int").alias("n_train"),
                                   held.cast("int").alias("n_test"), "rmse"), f"{base}/scores")
    scores.groupBy("ticker").agg(F.avg("rmse").alias("mean_rmse")).write.parquet(f"{base}/mean_rmse")
    ML.fit_forests(grid, ["ticker"], "date", FEATURES, "price").write.parquet(f"{base}/models")
    return scores


def forest_forecast_next_year(spark: SparkSession, root: str, forecast_year: int = 2027) -> DataFrame:
    """Per ticker, a forest with day of year added, applied to next year's business days."""
    base = work_dir(spark, "forest_forecast")
    grid = chronological_split(quote_business_grid(spark, root), "ticker", "date")
    grid = written(grid.withColumn("day_of_year", F.dayofyear("date")), f"{base}/grid")
    known = FEATURES + ["day_of_year"]
    models = ML.fit_forests(grid.where(F.col("split") == "train"), ["ticker"], "date", known, "price")
    preds = ML.predict_forests(models, future_rows(grid, forecast_year), ["ticker"], known)
    preds.withColumnRenamed("y_pred", "predicted_price").write.partitionBy("ticker").parquet(f"{base}/forecast")
    return spark.read.schema("ticker string, date date, predicted_price double").parquet(f"{base}/forecast").select(
        "ticker", "date", "predicted_price")


def quote_bar_reconciliation(spark: SparkSession, root: str, tolerance: float = 0.015) -> DataFrame:
    """Quote sheets against landed daily bars, per ticker and date: what is missing, unclear or different."""
    bars = daily_series(read_table(spark, root, "stock_data"))
    return reconcile(parse_quotes(read_table(spark, root, "quote_sheets")), bars, tolerance)


def reconcile(quotes: DataFrame, bars: DataFrame, tolerance: float) -> DataFrame:
    """``ticker, date, quote_price, bar_close, status`` for every date with a quote or a bar.

    Only tickers with quotes are compared, from their first to their last quote.
    A date's price is clear if its quotes agree on one.  ``status`` is the first
    that applies: ``no_bar``, ``no_quote``, ``unclear`` where a price is
    missing, ``match`` within the ``tolerance``, else ``differs``.
    """
    quoted = quotes.where(F.col("date").isNotNull()).groupBy(norm_ticker(F.col("ticker")).alias("ticker"), "date").agg(
        F.min("price").alias("low"), F.max("price").alias("high"))
    quoted = quoted.where(F.col("ticker").isNotNull()).select(
        "ticker", "date", F.when(F.col("low") == F.col("high"), F.col("low")).alias("quote_price"),
        F.lit(True).alias("quoted"))
    spans = quoted.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    landed = bars.groupBy("ticker", F.to_date("datetime").alias("date")).agg(
        F.max_by("close", "datetime").alias("bar_close"), F.lit(True).alias("landed"))
    landed = landed.join(spans, "ticker").where(F.col("date").between(F.col("first"), F.col("last")))
    apart = F.abs(F.col("quote_price") - F.col("bar_close"))
    status = (F.when(F.col("landed").isNull(), "no_bar").when(F.col("quoted").isNull(), "no_quote")
               .when(apart.isNull(), "unclear").when(apart < tolerance, "match").otherwise("differs"))
    return quoted.join(landed, ["ticker", "date"], "full_outer").select(
        "ticker", "date", "quote_price", "bar_close", status.alias("status"))


QUOTE_BAR_RECONCILIATION_SQL = PARSED_QUOTES + ",\n" + DAILY_SERIES.strip() + """,
quoted AS (SELECT upper(trim(ticker)) AS ticker, date, CASE WHEN min(price) = max(price) THEN min(price) END AS quote_price
           FROM q WHERE date IS NOT NULL GROUP BY 1, 2),
landed AS (SELECT ticker, CAST(datetime AS DATE) AS date, close AS bar_close FROM daily
           QUALIFY row_number() OVER (PARTITION BY ticker, CAST(datetime AS DATE) ORDER BY datetime DESC) = 1),
spans AS (SELECT ticker, min(date) AS first, max(date) AS last FROM quoted GROUP BY 1),
inside AS (SELECT landed.* FROM landed JOIN spans USING (ticker) WHERE date BETWEEN first AND last)
SELECT coalesce(q.ticker, b.ticker) AS ticker, coalesce(q.date, b.date) AS date, quote_price, bar_close,
  CASE WHEN b.ticker IS NULL THEN 'no_bar' WHEN q.ticker IS NULL THEN 'no_quote'
       WHEN quote_price IS NULL OR bar_close IS NULL THEN 'unclear'
       WHEN abs(quote_price - bar_close) < 0.015 THEN 'match' ELSE 'differs' END AS status
FROM quoted q FULL OUTER JOIN inside b ON q.ticker = b.ticker AND q.date = b.date"""
