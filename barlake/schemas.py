"""Declared schemas of the tables the jobs create."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _s(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


LANDING_SCHEMA = _s(("id", LongType(), False), ("ticker", StringType(), True),
                    ("datetime", TimestampNTZType(), True), ("timeframe", StringType(), True),
                    ("open", DoubleType(), True), ("high", DoubleType(), True),
                    ("low", DoubleType(), True), ("close", DoubleType(), True),
                    ("volume", LongType(), True))
UNSOUND_SCHEMA = StructType([*LANDING_SCHEMA.fields, StructField("reasons", ArrayType(StringType()))])
STATUS_SCHEMA = _s(("ticker", StringType(), False),
                   ("last_processed_time", TimestampNTZType(), True))
QUARANTINE_SCHEMA = _s(("offset", LongType(), True), ("value", StringType(), True), ("reason", StringType(), True))
DIM_STOCK_SCHEMA = _s(("stock_id", LongType(), False), ("ticker", StringType(), False))
# Star tables that grow with bars carry ``month`` (first day of the bar's month) as their
# partition column, so a load reads back only the months its bars touch.
DIM_DATE_SCHEMA = _s(("date_id", LongType(), False), ("date", TimestampNTZType(), False),
                     ("timeframe", StringType(), False), ("month", DateType(), True))
DIM_PRICE_SCHEMA = _s(("price_id", BinaryType(), False), ("open", DoubleType(), True),
                      ("high", DoubleType(), True), ("low", DoubleType(), True),
                      ("close", DoubleType(), True), ("month", DateType(), True))
FACT_STOCK_SCHEMA = _s(("stock_id", LongType(), False), ("date_id", LongType(), False),
                       ("price_id", BinaryType(), True), ("volume", LongType(), True),
                       ("month", DateType(), True))
WIDE_FACT_SCHEMA = _s(("stock_id", LongType(), False), ("date_id", LongType(), False),
                      ("open", DoubleType(), True), ("high", DoubleType(), True),
                      ("low", DoubleType(), True), ("close", DoubleType(), True),
                      ("volume", LongType(), True), ("month", DateType(), True))
BAR_MESSAGE_SCHEMA = _s(("Ticker", StringType(), True), ("Datetime", TimestampNTZType(), True),
                        ("Timeframe", StringType(), True), ("Open", DoubleType(), True),
                        ("High", DoubleType(), True), ("Low", DoubleType(), True),
                        ("Close", DoubleType(), True), ("Volume", LongType(), True))
FEED_SCHEMA = "offset bigint, topic string, partition int, kafka_time timestamp, value string"

# Snowflake warehouse of trades: the trade fact and its dimensions.
SNOWFLAKE_SCHEMAS = {
    "dim_sectors": _s(("sector_id", StringType(), False), ("sector_name", StringType(), True)),
    "dim_industries": _s(("industry_id", IntegerType(), False), ("industry_name", StringType(), True),
                         ("sector_id", StringType(), False)),
    "dim_interest_rates": _s(("interest_rate_id", StringType(), False), ("rate", DoubleType(), True),
                             ("description", StringType(), True), ("effective_date", TimestampNTZType(), True),
                             ("country_id", StringType(), False)),
    "dim_exchange_rates": _s(("exchange_rate_id", StringType(), False), ("currency_pair", StringType(), True),
                             ("rate", DoubleType(), True), ("effective_date", TimestampNTZType(), True),
                             ("source", StringType(), True)),
    "dim_economic_indicators": _s(("economic_indicator_id", StringType(), False), ("indicator_name", StringType(), True),
                                  ("value", DoubleType(), True), ("measurement_date", TimestampNTZType(), True),
                                  ("country_id", StringType(), False), ("source", StringType(), True)),
    "dim_time": _s(("transaction_time", TimestampNTZType(), False),
                   *((c, IntegerType(), True) for c in ("year", "quarter", "month", "day", "day_of_week", "hour",
                                                        "minute"))),
    "dim_countries": _s(("country_id", StringType(), False), ("country_name", StringType(), True),
                        ("continent", StringType(), True)),
    "dim_exchanges": _s(("exchange_id", StringType(), False), ("exchange_name", StringType(), True),
                        ("country_id", StringType(), False), ("founded_year", IntegerType(), True)),
    "dim_companies": _s(("company_id", StringType(), False), ("company_name", StringType(), True),
                        ("industry_id", IntegerType(), False), ("sector_id", StringType(), False),
                        ("country_id", StringType(), False), ("founded_year", IntegerType(), True),
                        ("ceo_name", StringType(), True)),
    "dim_stocks": _s(("stock_id", StringType(), False), ("stock_symbol", StringType(), True),
                     ("company_id", StringType(), False), ("exchange_id", StringType(), False),
                     ("isin", StringType(), True), ("market_cap", LongType(), True)),
    "fact_stock_market": _s(("transaction_id", StringType(), False), ("price", DoubleType(), True),
                            ("volume", LongType(), True),
                            ("transaction_time", TimestampNTZType(), False),
                            ("interest_rate_id", StringType(), False),
                            ("industry_id", IntegerType(), False),
                            ("country_id", StringType(), False), ("exchange_id", StringType(), False),
                            ("economic_indicator_id", StringType(), False),
                            ("exchange_rate_id", StringType(), False),
                            ("sector_id", StringType(), False), ("stock_id", StringType(), False),
                            ("company_id", StringType(), False),
                            ("transaction_type", StringType(), True)),
}
