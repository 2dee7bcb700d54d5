"""Repeated and interrupted loads, and inputs at the edge of a rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators import stats, transforms, warehouse
from barlake.operators.adf import adf
from barlake.operators.ingest import compact_day
from barlake.session import work_dir
from barlake.sources.landing import landing_tables, last_id

DAY = dt.datetime(2024, 3, 4, 9, 30)
BARS = "id long, ticker string, datetime timestamp_ntz, timeframe string, open double, high double, low double, " \
       "close double, volume long"


def add(tables, rows):
    change = tables.change()
    change.append("stock_data", rows)
    change.publish()


def minute_bars(spark, count: int, first_id: int = 1):
    rows = [(first_id + i, "AAAA", DAY + dt.timedelta(minutes=i), "1m", 1.0, 2.0, 0.5, 1.5, 10) for i in range(count)]
    return spark.createDataFrame(rows, BARS)


@pytest.mark.parametrize("fails_at", [1, 2, 3, 4])
def test_a_star_load_can_be_repeated_after_any_append(spark, monkeypatch, fails_at):
    append, done = warehouse.append, []
    paths = warehouse.StarPaths.under(work_dir(spark, "retry"))

    def stops(*args):
        append(*args)
        done.append(args)
        if len(done) == fails_at:
            raise OSError("stopped")

    monkeypatch.setattr(warehouse, "append", stops)
    with pytest.raises(OSError):
        warehouse.load_star(spark, minute_bars(spark, 3), paths)
    monkeypatch.setattr(warehouse, "append", append)
    warehouse.load_star(spark, minute_bars(spark, 3), paths)
    counts = [spark.read.parquet(p).count() for p in (paths.dim_stock, paths.dim_date, paths.dim_price, paths.fact_stock)]
    assert counts == [1, 3, 3, 3]


def test_ids_stay_unique_over_compaction(spark):
    tables = landing_tables(spark, work_dir(spark, "ids"))
    add(tables, minute_bars(spark, 3))
    compact_day(tables, DAY.date())
    add(tables, minute_bars(spark, 3, last_id(tables.change()) + 1))
    ids = [r.id for r in tables.read("stock_data").collect()]
    assert len(ids) == 4 and len(set(ids)) == 4


def test_an_empty_landing_table_can_be_read(spark):
    tables = landing_tables(spark, work_dir(spark, "empty"))
    add(tables, minute_bars(spark, 0))
    assert tables.read("stock_data").count() == 0 and last_id(tables.change()) == 0


def test_a_large_month_is_written_by_several_tasks(spark):
    tables = landing_tables(spark, work_dir(spark, "split"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "20k")
    try:
        rows = spark.range(0, 40_000, 1, 8).select(
            "id", F.lit("AAAA").alias("ticker"), (F.lit(DAY) + F.make_dt_interval(secs=F.col("id") % 900_000)).alias(
                "datetime"), F.lit("1m").alias("timeframe"), *[F.rand(3).alias(c) for c in ("open", "high", "low", "close")],
            F.col("id").alias("volume"))
        add(tables, rows)
    finally:
        spark.conf.unset(size)
    assert tables.read("stock_data").select(F.input_file_name()).distinct().count() > 1


def test_constant_series_have_no_autocorrelation(spark):
    rows = [("A", DAY + dt.timedelta(days=i), 10.1) for i in range(70)]
    df = spark.createDataFrame(rows, "ticker string, datetime timestamp_ntz, close double")
    assert {r.acf for r in stats.acf(df, "close", "ticker", "datetime").collect()} == {None}


def test_a_series_without_values_keeps_its_row(spark):
    df = spark.createDataFrame([("A", DAY, None)], "ticker string, datetime timestamp_ntz, close double")
    assert [(r.ticker, r.adf_stat) for r in adf(df, "close", "ticker", "datetime", "diff").collect()] == [("A", None)]


def test_an_impossible_date_is_null(spark):
    df = spark.createDataFrame([("2024-02-30T00:00:00.000Z",), ("2024-02-29T01:02:03.004Z",)], "date string")
    record = F.create_map(F.lit("date"), F.col("date"))
    found = df.select(F.unix_millis(transforms.field_as_instant(record, "date")).alias("ms")).collect()
    assert [r.ms for r in found] == [None, 1709168523004]
