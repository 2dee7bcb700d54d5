"""Standing tables and the jobs that change them: interrupted, repeated and successive runs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barlake.operators import quality
from barlake.operators.revisions import merge_revisions
from barlake.operators.star_sync import standing_star, star_bars, sync_star
from barlake.operators.ingest import compact_day, land_batch
from barlake.plans import  series, snowflake, star
from barlake.session import work_dir
from barlake.sources.landing import landing_tables
from barlake.sources.standing import ConflictError, StandingTables
from tests.oracle import canon

BARS = "id long, ticker string, datetime timestamp_ntz, timeframe string, open double, high double, low double, " \
       "close double, volume long"
DAY = dt.datetime(2024, 1, 31)


def bar(i, ticker="AAAA", at=DAY, close=1.5, timeframe="1d", volume=10):
    return i, ticker, at, timeframe, 1.0, 2.0, 0.5, close, volume


def rows(df):
    return canon(df.collect())


def test_a_change_is_seen_whole_or_not_at_all(spark):
    landing = landing_tables(spark, work_dir(spark, "standing"))
    assert landing.read("stock_data").count() == 0
    change = landing.change()
    change.append("stock_data", spark.createDataFrame([bar(1), bar(2, at=DAY + dt.timedelta(days=1))], BARS))
    assert landing.read("stock_data").count() == 0 and landing.saved("seen") is None
    late = landing.change()
    change.publish(seen=7)
    assert landing.read("stock_data").count() == 2 and landing.saved("seen") == 7
    late.append("stock_data", spark.createDataFrame([bar(3)], BARS))
    with pytest.raises(ConflictError):
        late.publish()
    before = landing.current()
    change = landing.change()
    change.replace("stock_data", spark.createDataFrame([bar(4, close=9.0)], BARS), [dt.date(2024, 1, 1)])
    change.publish()
    assert sorted(r.id for r in landing.read("stock_data").collect()) == [2, 4]
    assert [r.id for r in landing.read("stock_data", [dt.date(2024, 2, 1)]).collect()] == [2]
    assert set(map(tuple, before.parts["stock_data"])) & set(map(tuple, landing.current().parts["stock_data"]))
    assert sorted(r.id for r in landing.read("stock_data", entry=before).collect()) == [1, 2]
    landing.reset()
    assert landing.read("stock_data").count() == 0 and landing.saved("seen") is None


def test_a_failed_star_load_adds_nothing_and_can_be_repeated(spark, monkeypatch):
    tables = standing_star(spark, work_dir(spark, "star"))
    landing = spark.createDataFrame([bar(1), bar(2), bar(3, "bbbb "), bar(5, None), bar(6, "BBBB", None)], BARS)
    with monkeypatch.context() as broken:
        broken.setattr(StandingTables, "_publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            sync_star(landing, tables)
    assert tables.read("fact_stock").count() == 0 and tables.saved("offset") is None
    assert sync_star(landing, tables) == (5, 6, 2, 1, 2, 2)
    assert sync_star(landing, tables) == (0, 6, 0, 0, 0, 2)
    more = landing.union(spark.createDataFrame([bar(7, close=8.0), bar(9, "CCCC")], BARS))
    assert sync_star(more, tables) == (2, 9, 1, 0, 1, 3)
    assert {(r.ticker, r.close) for r in star_bars(tables).collect()} == {("AAAA", 1.5), ("BBBB", 1.5), ("CCCC", 1.5)}
    assert sync_star(landing.limit(0), standing_star(spark, work_dir(spark, "star"))) == (0, None, 0, 0, 0, 0)


def test_the_synced_star_equals_a_full_load(spark, odd):
    base = work_dir(spark, "star")
    last = star.incremental_star_sync(spark, odd, base).collect()[-1]
    full = rows(star.star_replay_load(spark, odd))
    assert rows(star_bars(standing_star(spark, base))) == full and last.total_facts == len(full)
    again = star.incremental_star_sync(spark, odd, base).collect()
    assert all(r.rows_read == 0 and r.total_facts == len(full) for r in again)


def test_revisions_touch_their_months_only(spark):
    tables = landing_tables(spark, work_dir(spark, "landing"))
    march = dt.datetime(2024, 3, 1, 9, 30)
    change = tables.change()
    change.append("stock_data", spark.createDataFrame(
        [bar(1, " aaaa"), bar(2), bar(3, at=march), bar(4, "BBBB", close=None), bar(5, None)], BARS))
    change.publish()
    files = dict(map(tuple, tables.current().parts["stock_data"]))
    feed = "offset long, " + BARS.split(", ", 1)[1]
    sent = spark.createDataFrame([bar(1, close=3.0), bar(8, close=4.0, volume=None), bar(9, at=march), bar(2, "BBBB"),
                                  bar(3, "NEVR")], feed)
    found = merge_revisions(sent, tables)
    assert sorted((r.id, r.ticker, r.close, r.volume) for r in found.collect()) == [(1, "AAAA", 4.0, 10), (4, "BBBB", 1.5, 10)]
    stored = {r.id: (r.ticker, r.close) for r in tables.read("stock_data").collect()}
    assert stored == {1: (" aaaa", 4.0), 2: ("AAAA", 1.5), 3: ("AAAA", 1.5), 4: ("BBBB", 1.5), 5: (None, 1.5)}
    now = dict(map(tuple, tables.current().parts["stock_data"]))
    assert now["2024-03-01"] == files["2024-03-01"] and now["2024-01-01"] != files["2024-01-01"]
    assert merge_revisions(sent, tables).count() == 0 and tables.current().number == 2


def test_refusals_carry_over_and_leave_no_violation(spark, odd):
    base = work_dir(spark, "warehouse")
    trades = snowflake.snowflake_constrained_load(spark, odd, base)
    warehouse = snowflake.trade_warehouse(spark, base)
    tables = {name: warehouse.read(name) for name in snowflake.TABLES}
    for name, df in tables.items():
        fks = [(fk, tables[fk.parent]) for fk in snowflake.FOREIGN_KEYS if fk.child == name]
        marked = quality.annotate_rules(df, name, snowflake.PRIMARY_KEYS[name], snowflake.not_null_columns(name), fks,
                                        snowflake.CHECKS)
        assert marked.where(F.size("rules") > 0).count() == 0, name
        every = spark.read.parquet(f"{odd}/{name}.parquet").distinct().count()
        refused = warehouse.read(f"refused_{name}")
        assert df.count() + refused.count() == every and refused.where("size(reasons) = 0").count() == 0
    assert trades.count() > 0 and warehouse.read(snowflake.FACT, [2023]).count() > 0
    bad = [r[0] for r in warehouse.read("refused_dim_exchanges").select("exchange_id").collect() if r[0]]
    assert trades.where(F.col("exchange_id").isin(bad)).count() == 0


def test_only_daily_bars_are_exported(spark, tmp_path):
    five = DAY + dt.timedelta(hours=5)
    spark.createDataFrame([bar(1, close=7.0, timeframe="1m"), bar(2), bar(3, at=five), bar(4, "BBBB", timeframe="1h"),
                           bar(5, "CCCC", timeframe=None)], BARS).write.parquet(f"{tmp_path}/stock_data.parquet")
    found = star.feature_export(spark, str(tmp_path)).collect()
    assert {(r.ticker, r.datetime, r.close) for r in found} == {
        ("AAAA", DAY, 1.5), ("AAAA", five, 1.5), ("CCCC", DAY, 1.5)}


def test_every_ticker_has_two_unit_root_rows(spark):
    noise = random.Random(3)
    bars = [bar(i, "LONG", DAY + dt.timedelta(days=i), noise.random()) for i in range(40)] + [bar(90, "ONCE")]
    bars += [bar(100 + i, "WAVE", DAY + dt.timedelta(days=i), float(i * i % 11)) for i in range(40)]
    found = {(r.ticker, r.series): r.adf_stat for r in series.unit_roots(spark.createDataFrame(bars, BARS)).collect()}
    assert len(found) == 6 and None not in (found["LONG", "close"], found["LONG", "diff"])
    assert found["ONCE", "close"] is None and found["ONCE", "diff"] is None


def messages(spark, *bars):
    """Feed messages made up for the test; a bar without a time is rejected."""
    value = '{"Ticker":"%s","Datetime":"%s","Open":1.0,"High":2.0,"Low":0.5,"Close":%s,"Volume":10}'
    return spark.createDataFrame([(o, value % (t, at, close)) for o, t, at, close in bars], "offset long, value string")


def test_batches_of_two_feeds_land_in_one_table(spark, monkeypatch):
    tables = landing_tables(spark, work_dir(spark, "landing"))
    one = messages(spark, (5, "AAAA", "2024-03-01 09:30:00", 1.5), (6, "AAAA", "2024-03-01 09:31:00", 1.6), (7, "X", "", 1))
    two = messages(spark, (5, "BBBB", "2024-03-01 09:30:00", 2.5), (9, "AAAA", "2024-03-01 09:30:00", 9.9))
    with monkeypatch.context() as broken:
        broken.setattr(StandingTables, "_publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            land_batch(one, tables)
    assert all(tables.read(t).count() == 0 for t in tables.schemas)
    assert [land_batch(b, tables).count() for b in (one, two, one)] == [2, 1, 0]
    ids = [r.id for r in tables.read("stock_data").collect()]
    assert len(set(ids)) == 3 and tables.read("quarantine").count() == 2
    progress = {r.ticker: r.last_processed_time.minute for r in tables.read("ticker_status").collect()}
    assert progress == {"AAAA": 31, "BBBB": 30}


def test_a_published_stream_batch_adds_nothing_when_replayed(spark):
    tables = landing_tables(spark, work_dir(spark, "landing"))
    batch = messages(spark, (5, "AAAA", "2024-03-01 09:30:00", 1.5), (7, "X", "", 1))
    assert [land_batch(batch, tables, 0).count() for _ in range(2)] == [1, 0]
    assert tables.read("quarantine").count() == 1 and tables.current().number == 1


def test_a_reader_keeps_its_month_while_a_day_is_compacted(spark):
    tables = landing_tables(spark, work_dir(spark, "landing"))
    minutes = [bar(i, at=DAY + dt.timedelta(hours=9, minutes=i), timeframe="1m") for i in range(1, 4)]
    change = tables.change()
    change.append("stock_data", spark.createDataFrame([*minutes, bar(4, "BBBB")], BARS))
    change.publish()
    before = tables.read("stock_data")
    compact_day(tables, DAY.date())
    assert before.count() == 4
    found = {(r.ticker, r.datetime, r.volume): r.id for r in tables.read("stock_data").collect()}
    assert found == {("AAAA", DAY, 30): 5, ("BBBB", DAY, 10): 4}
    compact_day(tables, DAY.date())
    assert tables.current().number == 2
