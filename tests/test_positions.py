"""Chunked windows equal plain per-key windows, also when chunks are tiny and one key is hot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from barlake.operators import positions as P


def rows(spark):
    start = dt.datetime(2020, 1, 1)
    data = []
    for i in range(300):  # one hot key with most rows, across several months
        data.append(("HOT", start + dt.timedelta(days=i), None if i % 11 == 0 else float(i % 17)))
    for i in range(9):
        data.append(("COLD", start + dt.timedelta(days=3 * i), float(i)))
    data.append(("ONE", start, None))
    return spark.createDataFrame(data, "k string, t timestamp_ntz, x double")


def test_positions_match_row_number(spark):
    df = rows(spark)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("t")))
    got = P.with_positions(df, "k", "t").withColumnRenamed(P.POS, "rn")
    assert sorted(want.collect()) == sorted(got.select(*want.columns).collect())


def test_lookback_with_tiny_chunks(spark):
    df = rows(spark)
    plain = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.avg("x").over(plain.rowsBetween(-5, 0)).alias("ma"),
                     F.lag("x", 3).over(plain).alias("lag3"))
    got = P.lookback(df, "k", "t", 5, {"ma": lambda w: F.avg("x").over(w.rowsBetween(-5, 0)),
                                       "lag3": lambda w: F.lag("x", 3).over(w)}, chunk=7)
    assert sorted(want.collect()) == sorted(got.select("k", "t", "ma", "lag3").collect())


def test_fills_with_tiny_chunks(spark):
    from barlake.operators.series import fill_forward_back, interpolate_linear
    df = rows(spark).withColumn("d", F.to_date("t")).drop("t")
    big = fill_forward_back(df, ["x"], "k", "d").select("k", "d", "x")
    small = fill_forward_back(df, ["x"], "k", "d", chunk=7).select("k", "d", "x")
    assert sorted(big.collect()) == sorted(small.collect())
    big = interpolate_linear(df, "x", "k", "d").select("k", "d", "x")
    small = interpolate_linear(df, "x", "k", "d", chunk=7).select("k", "d", "x")
    assert sorted(big.collect()) == sorted(small.collect())
    assert big.where("k = 'ONE'").first().x is None


def test_decomposition_with_tiny_chunks(spark):
    import math
    from barlake.operators.series import seasonal_decompose
    data = [("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(math.sin(i / 4.0) + i * 0.01))
            for i in range(95)]
    df = spark.createDataFrame(data, "k string, d date, x double")
    cols = ["k", "d", "trend", "seasonal", "resid"]
    big = seasonal_decompose(df, "x", "k", "d", 30).select(*cols)
    small = seasonal_decompose(df, "x", "k", "d", 30, chunk=20).select(*cols)
    def norm(rows):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)
    assert norm(big.collect()) == norm(small.collect())
