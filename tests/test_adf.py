"""The distributed ADF (cross-product sums over partitions) equals the per-series solve."""

from __future__ import annotations

import datetime as dt

import numpy as np

from barlake.operators import adf as A
from barlake.operators import stats as S
from barlake.operators.bars import daily_series
from barlake.sources.tables import read_table


def compare(a, b):
    got = {r.ticker: r for r in a.collect()}
    want = {r.ticker: r for r in b.collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        for c in ("adf_stat", "p_value", "lags_used", "nobs", "crit_1", "crit_5", "crit_10"):
            x, y = getattr(w, c), getattr(g, c)
            assert (x is None) == (y is None), (k, c)
            if x is not None:
                assert abs(x - y) <= 1e-7 * max(1.0, abs(x)), (k, c, x, y)


def test_distributed_adf_on_dirty_tables(spark, odd):
    bars = daily_series(read_table(spark, odd, "stock_data"))
    forced = A.adf(bars, "close", "ticker", "datetime", "close")
    compare(forced, S.adf(bars, "close", "ticker", "datetime", "close"))


def test_distributed_adf_on_planted_series(spark):
    rng = np.random.default_rng(7)
    start = dt.datetime(2000, 1, 1)
    rows = [("WALK", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(np.cumsum(rng.normal(size=1500)))]
    rows += [("NOISE", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(rng.normal(size=300))]
    rows += [("FLAT", start + dt.timedelta(days=i), 1.0) for i in range(30)]
    rows += [("SHORT", start + dt.timedelta(days=i), float(i % 3)) for i in range(6)]
    df = spark.createDataFrame(rows, "ticker string, datetime timestamp_ntz, close double")
    forced = A.adf(df, "close", "ticker", "datetime", "close")
    compare(forced, S.adf(df, "close", "ticker", "datetime", "close"))
