"""Loading twice equals loading once; compaction twice equals once; streams equal batches."""

from __future__ import annotations

import datetime as dt

from barlake.operators import cdc as C
from barlake.operators import warehouse as W
from barlake.session import work_dir
from barlake.sources.tables import read_table


def test_star_load_twice_changes_nothing(spark, small):
    paths = W.StarPaths.under(work_dir(spark, "test_star"))
    bars = W.landing_bars(read_table(spark, small, "stock_data"))
    W.load_star(spark, bars, paths)
    counts = [spark.read.parquet(p).count() for p in vars(paths).values()]
    W.load_star(spark, bars, paths)
    assert counts == [spark.read.parquet(p).count() for p in vars(paths).values()]
    assert spark.read.parquet(paths.dim_price).count() == spark.read.parquet(paths.fact_stock).count()


def test_changes_apply_in_log_order_whenever_they_arrive(spark, odd):
    events = read_table(spark, odd, "change_events")
    log = C.change_tables(spark, work_dir(spark, "test_cdc"))
    C.append_changes(C.latest_changes(events), log)
    once = sorted(C.current_rows(log.read("changes")).collect())
    size = log.read("changes").count()
    late = C.latest_changes(events.where("source.lsn % 2 = 0"))  # partly older than what is stored
    C.append_changes(late, log)
    assert log.read("changes").count() == size + late.count()
    assert once == sorted(C.current_rows(log.read("changes")).collect())
    C.compact_changes(log)
    assert log.read("changes").count() == size
    C.append_changes(late, log, 4)
    C.append_changes(late, log, 4)
    assert log.read("changes").count() == size + late.count()
    assert once == sorted(C.current_rows(log.read("changes")).collect())


def test_date_dimension_per_timeframe_keeps_own_timeframes(spark):
    import datetime as dt
    # Two bars of different timeframes at the same instant, and a later one.
    t0 = dt.datetime(2024, 1, 2, 10, 0)
    rows = [(1, "A", t0, "1h", 1.0, 1.0, 1.0, 1.0, 10), (2, "B", t0, "1m", 2.0, 2.0, 2.0, 2.0, 20),
            (3, "A", t0 + dt.timedelta(hours=1), "1h", 3.0, 3.0, 3.0, 3.0, 30)]
    bars = spark.createDataFrame(rows, "id long, ticker string, datetime timestamp_ntz, timeframe string, "
                                       "open double, high double, low double, close double, volume bigint")
    shared = W.StarPaths.under(work_dir(spark, "test_star_shared"))
    W.load_star(spark, bars, shared)
    assert {r.timeframe for r in W.read_star(spark, shared).where("ticker = 'B'").collect()} == {"1h"}
    own = W.StarPaths.under(work_dir(spark, "test_star_own"))
    W.load_star(spark, bars, own, date_per_timeframe=True)
    got = {(r.ticker, r.timeframe) for r in W.read_star(spark, own).collect()}
    assert got == {("A", "1h"), ("B", "1m")} and W.read_star(spark, own).count() == 3
    W.load_star(spark, bars, own, date_per_timeframe=True)
    assert W.read_star(spark, own).count() == 3
