"""Files laid out along a curve: a filter on any of the columns reads few of them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.plans import snowflake
from tests.oracle import canon


@pytest.fixture(scope="module")
def trades(spark, medium):
    return snowflake.clustered_write(spark, medium), spark.read.parquet(f"{medium}/fact_stock_market.parquet")


def test_every_filter_skips_most_files(trades):
    clustered, _ = trades
    files = clustered.groupBy(F.input_file_name().alias("f")).agg(*[
        f(c).alias(f"{n}_{c}") for c in ("stock_id", "transaction_time", "price", "volume")
        for n, f in (("min", F.min), ("max", F.max))]).collect()
    assert len(files) > 100
    middle = clustered.select(*[F.median(c).alias(c) for c in ("price", "volume")]).first()
    values = {"stock_id": clustered.groupBy("stock_id").count().orderBy(F.desc("count")).first()[0],
              "transaction_time": dt.datetime(2023, 11, 1), "price": middle.price, "volume": middle.volume}
    for column, value in values.items():
        read = [f for f in files if f[f"min_{column}"] is not None
                and f[f"min_{column}"] <= value <= f[f"max_{column}"]]
        assert len(read) < 0.5 * len(files), (column, len(read), len(files))


def test_rows_are_unchanged(trades):
    clustered, given = trades
    assert clustered.columns == given.columns and canon(clustered.collect()) == canon(given.collect())
