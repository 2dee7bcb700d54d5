"""Bars from an outside market-data provider, read as a parallel Spark data source.

Each partition is one (symbol, interval, start, end) request, so requests run
in parallel across tasks.  The provider is pluggable: ``provider`` names a
callable ``module:function`` returning bars for a request.  The built-in
``parquet`` provider serves requests from a Parquet bar store (partitioned or
not), which keeps jobs and tests runnable without network access.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

BAR_SCHEMA = ("ticker string, datetime timestamp_ntz, timeframe string, open double, high double, "
              "low double, close double, volume bigint")


class Request(InputPartition):
    def __init__(self, ticker: str, interval: str, start: str, end: str):
        super().__init__(json.dumps([ticker, interval, start, end]))
        self.ticker, self.interval, self.start, self.end = ticker, interval, start, end


def parquet_provider(store: str):
    """A provider answering requests from a Parquet store of bars (ticker, datetime, timeframe, ...)."""
    import pyarrow.dataset as ds

    def fetch(ticker: str, interval: str, start: dt.datetime, end: dt.datetime):
        data = ds.dataset(store, format="parquet", partitioning="hive")
        flt = ((ds.field("ticker") == ticker) & (ds.field("timeframe") == interval)
               & (ds.field("datetime") >= start) & (ds.field("datetime") <= end))
        cols = ["ticker", "datetime", "timeframe", "open", "high", "low", "close", "volume"]
        table = data.to_table(columns=cols, filter=flt)
        return [tuple(r[c] for c in cols) for r in table.to_pylist()]

    return fetch


def load_provider(spec: str):
    if spec.startswith("parquet:"):
        return parquet_provider(spec[len("parquet:"):])
    module, func = spec.split(":")
    return getattr(importlib.import_module(module), func)


class BarReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return [Request(*r) for r in json.loads(self.options["requests"])]

    def read(self, partition: Request):
        fetch = load_provider(self.options["provider"])
        start = dt.datetime.fromisoformat(partition.start)
        end = dt.datetime.fromisoformat(partition.end)
        yield from fetch(partition.ticker, partition.interval, start, end)


class BarSource(DataSource):
    """``spark.read.format("barlake_bars").option("requests", json).option("provider", spec)``."""

    @classmethod
    def name(cls) -> str:
        return "barlake_bars"

    def schema(self) -> str:
        return BAR_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return BarReader(self.options)


def fetch_bars(spark: SparkSession, requests: list[tuple[str, str, dt.datetime, dt.datetime]],
               provider: str) -> DataFrame:
    """Bars for every (ticker, interval, start, end) request, one read task per request."""
    spark.dataSource.register(BarSource)
    payload = json.dumps([[t, i, s.isoformat(), e.isoformat()] for t, i, s, e in requests])
    return (spark.read.format("barlake_bars").option("requests", payload)
            .option("provider", provider).load())
