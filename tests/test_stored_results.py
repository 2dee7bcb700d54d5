"""Results that jobs store for later: model weights, violating rows, columns of new fields."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from barlake.operators import models as ML
from barlake.plans import snowflake
from barlake.session import work_dir


def test_a_series_without_training_rows_gets_null_predictions(spark):
    rows = spark.createDataFrame([("A", 1, 1.0, 2.0), ("B", 1, 1.0, None)], "ticker string, day int, open double, price double")
    forests = ML.fit_forests(rows, ["ticker"], "day", ["open"], "price")
    found = ML.predict_forests(forests, rows.drop("price"), ["ticker"], ["open"])
    assert {r.ticker: r.y_pred for r in found.collect()} == {"A": 2.0, "B": None}


def test_violating_rows_are_kept_whole(spark, odd, monkeypatch):
    folders = []
    monkeypatch.setattr(snowflake, "work_dir", lambda s, n: folders.append(work_dir(s, n)) or folders[-1])
    report = snowflake.snowflake_quality_report(spark, odd)
    stored = spark.read.parquet(f"{folders[0]}/fact_stock_market")
    assert {"transaction_id", "price", "stock_id", "rules"} <= set(stored.columns)
    counted = report.where("table_name = 'fact_stock_market'").agg(F.sum("n_violations")).first()[0]
    assert counted == stored.select(F.explode("rules")).count()
