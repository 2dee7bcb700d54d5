"""Rollups to intervals and sessions, trusted bars and the feed report on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from barlake.operators.bars import rollup_intervals, with_faults
from barlake.plans import landing
from barlake.session import work_dir
from barlake.sources.standing import StandingTables
from tests.oracle import canon

BARS = "id long, ticker string, datetime timestamp_ntz, timeframe string, open double, high double, low double, " \
       "close double, volume long"
DAY = dt.datetime(2026, 3, 2)


def at(hour, minute, second=0):
    return DAY.replace(hour=hour, minute=minute, second=second)


def test_hours_start_at_half_past_and_take_first_and_last_values(spark):
    minutes = spark.createDataFrame([
        (1, "AAAA", at(9, 30), "1m", None, 5.0, 4.0, 4.5, 10), (2, "AAAA", at(10, 29, 59), "1m", 4.6, 6.0, 4.1, None, None),
        (3, "AAAA", at(10, 30), "1m", 7.0, 7.0, 7.0, 7.0, 1)], BARS)
    found = {(r.timeframe, r.datetime): r for r in rollup_intervals(minutes).collect()}
    assert {k for k in found if k[0] == "1h"} == {("1h", at(9, 30)), ("1h", at(10, 30))}
    assert {k[1] for k in found if k[0] == "5m"} == {at(9, 30), at(10, 25), at(10, 30)}
    assert {k[1] for k in found if k[0] == "15m"} == {at(9, 30), at(10, 15), at(10, 30)}
    hour = found["1h", at(9, 30)]
    assert (hour.open, hour.high, hour.low, hour.close, hour.volume) == (None, 6.0, 4.0, None, 10)


def test_rows_merge_by_key_and_leave_other_slices_alone(spark):
    tables = StandingTables(spark, work_dir(spark, "merge"), {"t": "k int, v string"}, {"t": "k div 10"})
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k int, v string")
    for batch in (rows((1, "a"), (2, "b"), (11, "c")), rows((2, "B"), (3, "d")), rows((2, "B"), (3, "d"))):
        before = dict(tables.current().parts.get("t", []))
        change = tables.change()
        change.merge("t", batch, ["k"])
        change.publish()
    assert sorted(map(tuple, tables.read("t").collect())) == [(1, "a"), (2, "B"), (3, "d"), (11, "c")]
    assert dict(tables.current().parts["t"])["1"] == before["1"]


def test_a_sound_repeat_replaces_an_unsound_bar(spark, tmp_path):
    nan = float("nan")
    rows = [(1, "aaaa ", DAY, None, 2.0, 1.0, 3.0, 2.0, 5), (2, "AAAA", DAY, "1d", 2.0, 3.0, 1.0, nan, None),
            (3, "AAAA", DAY, "1d", 2.0, 3.0, 1.0, 2.0, 7), (4, " ", DAY, "1d", 1.0, 1.0, 1.0, 1.0, 1),
            (5, "BBBB", None, "1d", 1.0, 1.0, 1.0, 1.0, -1), (6, "BBBB", at(9, 31), None, None, None, None, None, None),
            (7, "CCCC", DAY, "1d", -1.0, 1.0, -1.0, 2.0, 1)]
    bars = spark.createDataFrame(rows, BARS)
    faults = {r.id: r.reasons for r in with_faults(bars).collect()}
    assert faults == {1: ["high below low", "open outside range", "close outside range"], 2: [], 3: [], 4: ["no ticker"],
                      5: ["no time", "negative volume"], 6: [], 7: ["close outside range", "negative price"]}
    bars.write.parquet(f"{tmp_path}/in/stock_data.parquet")
    base = work_dir(spark, "trusted")
    made = landing.trusted_bars(spark, f"{tmp_path}/in", base)
    assert [tuple(r) for r in made.orderBy("id").collect()] == [
        (2, "AAAA", DAY, "1d", 2.0, 3.0, 1.0, None, None), (6, "BBBB", at(9, 31), "1m", None, None, None, None, None)]
    made.write.parquet(f"{tmp_path}/again/stock_data.parquet")
    assert canon(landing.trusted_bars(spark, f"{tmp_path}/again").collect()) == canon(made.collect())


def test_sessions_add_up_to_all_minute_bars(spark, odd):
    found = landing.session_rollup(spark, odd)
    minutes = landing.minute_bars(spark.read.parquet(f"{odd}/extended_bars.parquet"))
    assert found.agg(F.sum("n_bars")).first()[0] == minutes.count()
    assert found.where("session not in ('regular', 'outside')").isEmpty()


def test_interval_volumes_add_up(spark, odd):
    volumes = landing.interval_bars(spark, odd).groupBy("ticker").pivot("timeframe").agg(F.sum("volume")).collect()
    assert volumes and all(r["5m"] == r["15m"] == r["1h"] for r in volumes)
