"""Exported daily quote sheets: all-text columns parsed into typed quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.text import parse_percent, parse_price, parse_volume

QUOTE_COLUMNS = ["ticker", "date", "price", "open", "high", "low", "vol", "change_pct"]
SHEET_DATE_FORMAT = "MM/dd/yyyy"


def parse_quotes(sheets: DataFrame, date_format: str = SHEET_DATE_FORMAT) -> DataFrame:
    """Typed quotes: dates from text, prices without thousands commas, K/M volumes, percent points."""
    date = F.to_date(F.try_to_timestamp(F.trim(F.col("date")), F.lit(date_format)))
    return sheets.select(
        "ticker", date.alias("date"),
        *[parse_price(F.col(c)).alias(c) for c in ("price", "open", "high", "low")],
        parse_volume(F.col("vol")).alias("vol"), parse_percent(F.col("change_pct")).alias("change_pct"))


def read_quote_csv(spark: SparkSession, path: str, ticker: str) -> DataFrame:
    """Read a quote sheet CSV (Date, Price, Open, High, Low, Vol., Change %) as text columns."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    renamed = raw.toDF(*[c.strip() for c in raw.columns])
    return renamed.select(F.lit(ticker).alias("ticker"), F.col("Date").alias("date"),
                          F.col("Price").alias("price"), F.col("Open").alias("open"),
                          F.col("High").alias("high"), F.col("Low").alias("low"),
                          F.col("`Vol.`").alias("vol"), F.col("`Change %`").alias("change_pct"))
