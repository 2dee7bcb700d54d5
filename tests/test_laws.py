"""Jobs without reference SQL, checked by their laws on the smallest tables."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import functions as F

from barlake.functions.records import connect_record, wrap_envelope
from barlake.operators.bars import daily_series
from barlake.plans import connect, landing, series
from barlake.sources.tables import read_table


def test_envelope_wraps_and_unwraps(spark, small):
    rows = connect.envelope_codec(spark, small)
    record = F.struct("date_id", F.unix_millis("date").alias("date"), "timeframe")
    wrapped = rows.select("offset", "date_id", "date", "timeframe", wrap_envelope(record).alias("v"))
    back = wrapped.select("offset", "date_id", "date", "timeframe",
                          connect_record(F.lit("pg-dim_date"), F.col("v"), ["pg-dim_date"]).alias("r"))
    bad = back.where((F.col("r")["date_id"].cast("int") != F.col("date_id"))
                     | ~F.col("r")["timeframe"].eqNullSafe(F.col("timeframe"))
                     | ~F.timestamp_millis(F.col("r")["date"].cast("long")).eqNullSafe(F.col("date")))
    assert bad.count() == 0


def test_approximate_quartiles_rank_error(spark, small):
    approx = {r.ticker: r for r in landing.box_stats_approx(spark, small).collect()}
    closes = (daily_series(read_table(spark, small, "stock_data")).where("close IS NOT NULL")
              .groupBy("ticker").agg(F.sort_array(F.collect_list("close")).alias("xs")).collect())
    for r in closes:
        xs, a = np.array(r.xs), approx[r.ticker]
        assert a.n == len(xs) and a.q1 <= a.median <= a.q3
        for p, q in ((0.25, a.q1), (0.5, a.median), (0.75, a.q3)):
            ranks = np.nonzero(xs == q)[0] + 1
            assert np.min(np.abs(ranks - p * len(xs))) <= 0.01 * len(xs) + 1


def test_pacf_follows_acf(spark, small):
    acf = {(r.ticker, r.lag): r.acf for r in series.acf(spark, small).collect()}
    for r in series.pacf(spark, small).where("lag IN (1, 2)").collect():
        r1, r2 = acf[(r.ticker, 1)], acf[(r.ticker, 2)]
        want = r1 if r.lag == 1 else (r2 - r1 ** 2) / (1 - r1 ** 2)
        assert math.isclose(r.pacf, want, rel_tol=1e-9, abs_tol=1e-12)


def test_decomposition_law_on_data(spark, small):
    out = series.seasonal_decompose(spark, small).where("trend IS NOT NULL")
    bad = out.where(F.abs(F.col("trend") + F.col("seasonal") + F.col("resid") - F.col("observed")) > 1e-9)
    assert out.count() > 0 and bad.count() == 0


def test_stationarity_rows(spark, small):
    out = series.stationarity_report(spark, small).collect()
    assert {r.series for r in out} == {"close", "diff"}
    for r in out:
        if r.adf_stat is not None:
            assert 0 <= r.p_value <= 1 and r.crit_1 < r.crit_5 < r.crit_10
            assert r.nobs > r.lags_used
