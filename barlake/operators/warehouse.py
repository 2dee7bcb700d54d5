"""Star-schema loads of landing bars: stock, date and price dimensions and the bar fact.

Surrogate keys are hashes of natural keys, so they are stable across reruns and
retries and need no sequence: 64 bits for stocks and dates, 128 for prices, of
which there is one per bar.  Every table load is an anti-join
against what is already stored followed by an append, so loading the same
bars twice changes nothing.  Dimensions are written before the fact, and a
price row is written only together with its fact.  Tables that grow with
bars are partitioned by bar month; a load reads back only the months its bars
touch, so a micro-batch never scans the whole fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.calendar import is_midnight
from barlake.operators.bars import first_by, keyed_bars
from barlake.schemas import (DIM_DATE_SCHEMA, DIM_PRICE_SCHEMA, DIM_STOCK_SCHEMA, FACT_STOCK_SCHEMA,
                             WIDE_FACT_SCHEMA)
from barlake.sources.files import exists
from barlake.sources.landing import month_of

PRICES = ["open", "high", "low", "close"]


def stock_key(ticker: Column) -> Column:
    return F.xxhash64(F.lit("stock"), ticker)


def date_key(ts: Column, timeframe: Column | None = None) -> Column:
    """Key of the date dimension: by time alone, or by time and timeframe when given."""
    if timeframe is None:
        return F.xxhash64(F.lit("date"), ts)
    return F.xxhash64(F.lit("date"), ts, timeframe)


def price_key(ticker: Column, ts: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws("|", ticker, ts.cast("string"))))


def landing_bars(landing: DataFrame) -> DataFrame:
    """Bars with a ticker and time, ticker normalised, a null timeframe read from the time of day."""
    bars = keyed_bars(landing)
    tf = F.coalesce(F.col("timeframe"),
                    F.when(is_midnight(F.col("datetime")), F.lit("1d")).otherwise(F.lit("1m")))
    return bars.withColumn("timeframe", tf)


@dataclass
class StarPaths:
    dim_stock: str
    dim_date: str
    dim_price: str
    fact_stock: str

    @classmethod
    def under(cls, base: str) -> "StarPaths":
        return cls(f"{base}/dim_stock", f"{base}/dim_date", f"{base}/dim_price", f"{base}/fact_stock")


def create_if_absent(spark: SparkSession, path: str, schema) -> None:
    """Create an empty table with its declared schema unless one exists (never reset)."""
    if not exists(spark, path):
        writer = spark.createDataFrame([], schema).write
        if "month" in schema.fieldNames():
            writer = writer.partitionBy("month")
        writer.parquet(path)


def read_table_as(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a star table with its declared schema (works for a new, empty table too)."""
    return spark.read.schema(schema).parquet(path)


def append(df: DataFrame, path: str, schema) -> None:
    rows = df.select(*schema.fieldNames())
    if "month" in schema.fieldNames():
        rows.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(path)
    else:
        rows.write.mode("append").parquet(path)


def months_of(df: DataFrame, ts: str) -> list:
    """Months holding ``df``'s times (a calendar-bounded list), for partition pruning."""
    return sorted(r[0] for r in df.select(month_of(F.col(ts))).distinct().collect() if r[0] is not None)


def load_star(spark: SparkSession, bars: DataFrame, paths: StarPaths, wide: bool = False,
              date_per_timeframe: bool = False) -> None:
    """Load ``bars`` (ticker, datetime, timeframe, prices, volume, id) into the star.

    Per (ticker, datetime) the lowest id wins.  By default the date dimension
    is keyed by time alone and keeps the timeframe of the lowest-id bar at that
    time; with ``date_per_timeframe`` it is keyed by (time, timeframe), so bars
    of different timeframes at the same instant keep their own.
    """
    fact_schema = WIDE_FACT_SCHEMA if wide else FACT_STOCK_SCHEMA
    create_if_absent(spark, paths.dim_stock, DIM_STOCK_SCHEMA)
    create_if_absent(spark, paths.dim_date, DIM_DATE_SCHEMA)
    if not wide:
        create_if_absent(spark, paths.dim_price, DIM_PRICE_SCHEMA)
    create_if_absent(spark, paths.fact_stock, fact_schema)

    # The first bar per (ticker, datetime) feeds both the stock dimension and the facts: stage it
    # once so the deduplication runs once per load.
    staged_winners = paths.fact_stock + "._winners"
    first_by(bars.select("id", "ticker", "datetime", "timeframe", *PRICES, "volume"),
             ["ticker", "datetime"], "id").write.mode("overwrite").parquet(staged_winners)
    winners = spark.read.parquet(staged_winners)
    months = months_of(winners, "datetime")
    stocks = winners.select("ticker").distinct().select(stock_key(F.col("ticker")).alias("stock_id"),
                                                        "ticker")
    stored_stocks = read_table_as(spark, paths.dim_stock, DIM_STOCK_SCHEMA).select("ticker")
    append(stocks.join(stored_stocks, "ticker", "left_anti"), paths.dim_stock, DIM_STOCK_SCHEMA)

    if date_per_timeframe:
        dates = winners.select("datetime", "timeframe").distinct()
        date_cols, key_of = ["date", "timeframe"], (lambda c: date_key(c("datetime"), c("timeframe")))
    else:
        dates = first_by(bars.select("id", "datetime", "timeframe"), ["datetime"], "id", keep_order=False)
        date_cols, key_of = ["date"], (lambda c: date_key(c("datetime")))
    dates = dates.select(key_of(F.col).alias("date_id"), F.col("datetime").alias("date"),
                         "timeframe", month_of(F.col("datetime")).alias("month"))
    stored_dates = (read_table_as(spark, paths.dim_date, DIM_DATE_SCHEMA)
                    .where(F.col("month").isin(months)).select(*date_cols))
    append(dates.join(stored_dates, date_cols, "left_anti"), paths.dim_date, DIM_DATE_SCHEMA)

    fact_date = (date_key(F.col("datetime"), F.col("timeframe")) if date_per_timeframe
                 else date_key(F.col("datetime")))
    facts = winners.select(stock_key(F.col("ticker")).alias("stock_id"), fact_date.alias("date_id"),
                           price_key(F.col("ticker"), F.col("datetime")).alias("price_id"),
                           *PRICES, "volume", month_of(F.col("datetime")).alias("month"))
    stored = (read_table_as(spark, paths.fact_stock, fact_schema)
              .where(F.col("month").isin(months)).select("stock_id", "date_id"))
    new_facts = facts.join(stored, ["stock_id", "date_id"], "left_anti")
    stage = paths.fact_stock + "._stage"
    new_facts.write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    if not wide:
        # A load that failed between the two appends has stored prices without facts: skip those.
        priced = (read_table_as(spark, paths.dim_price, DIM_PRICE_SCHEMA)
                  .where(F.col("month").isin(months)).select("price_id"))
        append(staged.join(priced, "price_id", "left_anti"), paths.dim_price, DIM_PRICE_SCHEMA)
    append(staged, paths.fact_stock, fact_schema)


def read_star(spark: SparkSession, paths: StarPaths, wide: bool = False) -> DataFrame:
    """The star joined back into bars: one row per fact."""
    fact = read_table_as(spark, paths.fact_stock, WIDE_FACT_SCHEMA if wide else FACT_STOCK_SCHEMA)
    return join_star(fact, read_table_as(spark, paths.dim_stock, DIM_STOCK_SCHEMA),
                     read_table_as(spark, paths.dim_date, DIM_DATE_SCHEMA),
                     None if wide else read_table_as(spark, paths.dim_price, DIM_PRICE_SCHEMA))


def join_star(fact: DataFrame, stocks: DataFrame, dates: DataFrame, prices: DataFrame | None) -> DataFrame:
    """One bar per fact; ``prices`` is None where the fact holds them itself."""
    out = fact.drop("month").join(stocks, "stock_id").join(
        dates.drop("month").withColumnRenamed("date", "datetime"), "date_id")
    if prices is not None:
        out = out.join(prices.drop("month"), "price_id")
    return out.select("ticker", "datetime", "timeframe", *PRICES, "volume")
