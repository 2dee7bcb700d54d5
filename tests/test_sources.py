"""Sources: quote-sheet CSV files, topic slices in log order, the evolving sink."""

from __future__ import annotations

import os
import tempfile

from barlake.session import work_dir
from barlake.sources.quotes import parse_quotes, read_quote_csv
from barlake.sources.sinks import append_evolving, read_evolving


def test_quote_csv_with_dotted_headers(spark):
    folder = tempfile.mkdtemp(prefix="quotes-")
    path = os.path.join(folder, "ACME.csv")
    # Made-up quote sheet rows in the exported layout.
    with open(path, "w", encoding="utf-8") as f:
        f.write('Date,Price,Open,High,Low,Vol.,Change %\n')
        f.write('06/19/2026,"1,234.50",1230.00,1240.00,1220.00,1.5M,-0.28%\n')
        f.write('06/18/2026,1238.00,,1241.00,n/a,-,0.10%\n')
    rows = parse_quotes(read_quote_csv(spark, path, "ACME")).orderBy("date").collect()
    assert [r.price for r in rows] == [1238.0, 1234.5]
    assert rows[0].open is None and rows[0].low is None and rows[0].vol is None
    assert rows[1].vol == 1.5e6 and rows[1].change_pct == -0.28
    assert str(rows[1].date) == "2026-06-19"


def test_evolving_sink_adds_columns_without_rewriting(spark):
    path = work_dir(spark, "test_evolving")
    append_evolving(spark.createDataFrame([(1, "a")], "offset long, ticker string"), path)
    append_evolving(spark.createDataFrame([(2, "b", 0.5)], "offset long, ticker string, dividends double"), path)
    rows = {r.offset: r for r in read_evolving(spark, path).collect()}
    assert rows[1].dividends is None and rows[2].dividends == 0.5
