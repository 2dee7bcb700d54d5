"""Quotes against bars: one made-up case for each status."""

from __future__ import annotations

import datetime as dt

from barlake.plans.quotes import reconcile


def test_every_status(spark):
    day = lambda n: dt.date(2024, 3, n)
    quotes = [("AAAA ", day(1), 10.0), ("aaaa", day(1), 10.0), ("AAAA", day(4), 11.0), ("AAAA", day(5), 12.0),
              ("AAAA", day(5), 13.0), ("AAAA", day(6), None), ("AAAA", day(7), 14.0), ("AAAA", day(8), 15.0),
              ("AAAA", day(12), 9.0), ("AAAA", None, 1.0), ("BBBB", day(1), 3.0)]
    bars = [("AAAA", 1, 10.01), ("AAAA", 4, 11.02), ("AAAA", 5, 12.0), ("AAAA", 6, 13.0), ("AAAA", 8, None),
            ("AAAA", 11, 8.0), ("AAAA", 12, 9.0), ("AAAA", 13, 9.0), ("CCCC", 1, 3.0)]
    found = reconcile(
        spark.createDataFrame(quotes, "ticker string, date date, price double"),
        spark.createDataFrame([(t, dt.datetime(2024, 3, n), c) for t, n, c in bars],
                              "ticker string, datetime timestamp_ntz, close double"), 0.015).collect()
    assert {(r.ticker, r.date.day): r.status for r in found} == {
        ("AAAA", 1): "match", ("AAAA", 4): "differs", ("AAAA", 5): "unclear", ("AAAA", 6): "unclear",
        ("AAAA", 7): "no_bar", ("AAAA", 8): "unclear", ("AAAA", 11): "no_quote", ("AAAA", 12): "match",
        ("BBBB", 1): "no_bar"}
    assert len(found) == 9
