"""Small hand-built inputs with known answers, including odd rows (nulls, repeats, ties)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barlake.functions.calendar import is_weekend, prev_business_day, target_day
from barlake.functions.records import json_object
from barlake.functions.text import parse_percent, parse_price, parse_volume, symbol_from_list
from barlake.operators import stats as S
from barlake.operators import transforms as T
from barlake.operators.bars import first_by, rollup_daily
from barlake.operators.quality import Check, failed_checks
from barlake.operators.series import (fill_forward_back, interpolate_linear, seasonal_decompose,
                                      with_moving_averages)

D = dt.datetime


def series_df(spark, values, start=D(2024, 1, 1)):
    rows = [("A", start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ticker string, datetime timestamp_ntz, close double")


def column(df, name, order="datetime"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_moving_average_partial_and_full(spark):
    df = series_df(spark, [1.0, None, 3.0, 5.0, 7.0])
    part = with_moving_averages(df, "close", (3,))
    assert column(part, "ma3") == [1, 1, 2, 4, 5]
    full = with_moving_averages(df, "close", (3,), full=True)
    assert column(full, "ma3") == [None, None, None, None, 5]


def test_interpolation_by_day(spark):
    rows = [("A", dt.date(2024, 1, d), v) for d, v in [(4, 1.0), (5, 2.0), (6, 9.0), (7, None),
                                                        (8, None), (9, 4.0)]]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = column(interpolate_linear(df, "close", "ticker", "date"), "close", "date")
    assert [round(x, 4) for x in got] == [1, 2, 9, 7.3333, 5.6667, 4]
    rows = [("A", dt.date(2024, 1, d), v) for d, v in [(1, None), (2, 1.0), (3, None), (4, 3.0),
                                                        (5, None)]]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    assert column(interpolate_linear(df, "close", "ticker", "date"), "close", "date") == [None, 1, 2, 3, 3]


def test_fill_forward_then_back(spark):
    rows = [("A", dt.date(2024, 1, d), v) for d, v in [(3, None), (4, 1.0), (5, 2.0), (8, None),
                                                        (9, 4.0)]]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    assert column(fill_forward_back(df, ["close"], "ticker", "date"), "close", "date") == [1, 1, 2, 2, 4]


def test_text_parsers(spark):
    df = spark.createDataFrame([("1,234.5", "-1.5%", v) for v in ["1.5M", "2K", "1,200", "1B", "-", None]],
                               "p string, c string, v string")
    rows = df.select(parse_price(F.col("p")).alias("p"), parse_percent(F.col("c")).alias("c"),
                     parse_volume(F.col("v")).alias("v")).collect()
    assert {r["p"] for r in rows} == {1234.5} and {r["c"] for r in rows} == {-1.5}
    assert [r["v"] for r in rows] == [1500000, 2000, 1200, None, None, None]


def test_symbol_list_cleanup(spark):
    # Made-up symbol file lines, including a byte-order mark, padding, case and blanks.
    df = spark.createDataFrame([("﻿aapl",), (" MSFT ",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(symbol_from_list(F.col("t"))).collect()] == ["AAPL", "MSFT", None, None]


def test_business_days(spark):
    days = [dt.date(2024, 1, 6), dt.date(2024, 1, 7), dt.date(2024, 1, 8)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(is_weekend(F.col("d")), prev_business_day(F.col("d"))).collect()
    assert [r[0] for r in rows] == [True, True, False]
    assert {r[1] for r in rows} == {dt.date(2024, 1, 5)}
    assert target_day(dt.date(2026, 6, 27)) == dt.date(2026, 6, 26)
    assert target_day(dt.date(2026, 6, 24)) == dt.date(2026, 6, 24)


def test_daily_rollup_open_rules(spark):
    rows = [("A", D(2024, 1, 2, 9, 30), 10.0, 12.0, 9.0, 11.0, 100),
            ("A", D(2024, 1, 2, 9, 31), 8.0, 13.0, 7.0, 12.0, 50)]
    df = spark.createDataFrame(rows, "ticker string, datetime timestamp_ntz, open double, high double, "
                                     "low double, close double, volume bigint")
    r = rollup_daily(df).first()
    assert (r.open, r.high, r.low, r.close, r.volume) == (8, 13, 7, 12, 150)
    assert rollup_daily(df, "first").first().open == 10


def test_first_write_wins(spark):
    df = spark.createDataFrame([(1, "A", D(2024, 1, 2), 10.0), (2, "A", D(2024, 1, 2), 11.0)],
                               "id long, ticker string, datetime timestamp_ntz, close double")
    assert first_by(df, ["ticker", "datetime"], "id").first().close == 10.0


def test_acf_and_pacf_small(spark):
    df = series_df(spark, [1.0, 2.0, 3.0, 4.0, 5.0])
    acf = S.acf(df, "close", "ticker", "datetime", 40)
    r = {row.lag: row.acf for row in acf.collect()}
    assert round(r[1], 10) == 0.4 and round(r[2], 10) == -0.1
    p = S.durbin_levinson(__import__("numpy").array([1, 0.4, -0.1]), 2)
    assert math.isclose(p[2], (-0.1 - 0.16) / (1 - 0.16))


def test_decomposition_sums_to_input(spark):
    import numpy as np
    vals = [float(10 + np.sin(2 * np.pi * i / 30) + 0.01 * i) for i in range(90)]
    df = series_df(spark, vals)
    out = seasonal_decompose(df, "close", "ticker", "datetime", 30).collect()
    for r in out:
        if r.trend is not None:
            assert math.isclose(r.trend + r.seasonal + r.resid, r.close, rel_tol=1e-9)


def test_adf_rejects_random_walk_less_than_noise():
    import numpy as np
    rng = np.random.default_rng(0)
    noise = S.adf_test(rng.normal(size=400))
    walk = S.adf_test(np.cumsum(rng.normal(size=400)))
    assert noise["p_value"] < 0.01 < walk["p_value"]
    assert S.adf_test(np.ones(50)) is None and S.adf_test(np.arange(5.0)) is None


def test_check_violations_null_passes(spark):
    df = spark.createDataFrame([("a", None), ("b", 0.0), ("c", -1.0)], "k string, price double")
    out = failed_checks(df, "t", ["k"], [Check("t", "price", "price >= 0")]).collect()
    assert [(r.key_value, r.failed) for r in out] == [("c", ["price"])]


def test_record_transforms(spark):
    df = spark.createDataFrame([('{"date": 1704067200000}',), ('{"other": 1}',), ('{"date": null}',)],
                               "value string")
    rec = json_object(F.col("value"))
    shifted = df.select(T.field_as_epoch_ms(T.epoch_shift("date", 32_400_000)(rec), "date").alias("d"),
                        T.field_as_epoch_ms(T.field_replace("date")(rec), "date").alias("r"),
                        T.has_field(rec, "date").alias("p")).collect()
    assert [r.d for r in shifted] == [1704034800000, None, None]
    assert [r.r for r in shifted] == [9999999999999, None, 9999999999999]
    one = T.chain([("epoch_shift", {"field": "date", "amount": 5})])(rec)
    assert df.select(T.field_as_epoch_ms(one, "date")).first()[0] == 1704067199995


def test_struct_time_shift_truncates(spark):
    df = spark.createDataFrame([(D(2024, 7, 1, 23, 37, 3, 265200),)], "date timestamp")
    out = df.select(T.shift_struct_time(F.struct("date"), "date")["date"].alias("d")).first().d
    assert out == D(2024, 7, 1, 14, 37, 3, 265000)


@pytest.mark.parametrize("n", [0, 1])
def test_empty_and_one_row_series(spark, n):
    df = series_df(spark, [5.0] * n) if n else spark.createDataFrame(
        [], "ticker string, datetime timestamp_ntz, close double")
    assert with_moving_averages(df, "close", (3,)).count() == n
    assert S.acf(df, "close", "ticker", "datetime").where(F.col("lag") > 0).count() == 0


def test_keep_last_and_concat(spark):
    from barlake.operators.series import concat_series
    df = spark.createDataFrame([(1, "A", D(2024, 1, 2), 10.0), (2, "A", D(2024, 1, 2), 11.0)],
                               "id long, ticker string, datetime timestamp_ntz, close double")
    assert first_by(df, ["ticker", "datetime"], "id", keep="last").first().close == 11.0
    both = concat_series(df, df.drop("close"))
    assert both.count() == 4 and both.where("close IS NULL").count() == 2
