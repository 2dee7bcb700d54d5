"""SQL fragments shared by the reference queries of the jobs (ANSI SQL as DuckDB runs it)."""

# Landing rows with a ticker and a time, ticker trimmed and upper-cased.
KEYED_BARS = """
keyed AS (
  SELECT id, upper(trim(ticker)) AS ticker, datetime, timeframe,
         open, high, low, close, volume
  FROM stock_data WHERE ticker IS NOT NULL AND datetime IS NOT NULL)"""

# The daily series: '1d' rows or timeframe-less midnight rows, lowest id per (ticker, datetime).
DAILY_SERIES = KEYED_BARS + """,
daily AS (
  SELECT * FROM keyed
  WHERE timeframe = '1d' OR (timeframe IS NULL AND datetime = date_trunc('day', datetime))
  QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY id) = 1)"""

# Minute bars: '1m' rows or timeframe-less rows off midnight, lowest id per (ticker, datetime).
MINUTE_BARS = KEYED_BARS + """,
minutes AS (
  SELECT * FROM keyed
  WHERE timeframe = '1m' OR (timeframe IS NULL AND datetime <> date_trunc('day', datetime))
  QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY id) = 1)"""
