"""Compare a Spark result with a DuckDB query over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (native Python values) of ``sql`` over the tables in ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _cell(v) -> str:
    if v is None:
        return "∅"
    if isinstance(v, float):
        if math.isnan(v):
            return "∅"
        return f"{v + 0.0:.8g}"  # -0.0 and 0.0 print alike
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _cell(v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        text = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return text.replace("+00:00", "")
    if v is pd.NaT or v is pd.NA:
        return "∅"
    return str(v)


def canon(rows) -> list[tuple]:
    return sorted(tuple(_cell(v) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return canon([tuple(r) for r in df.collect()])


def duck_rows(rows: list[tuple]) -> list[tuple]:
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v for v in r))
    return canon(out)


def assert_same(df, root: str, sql: str, columns: list[str] | None = None) -> None:
    """Spark rows equal DuckDB rows (floats to 8 significant digits, order ignored)."""
    names, expected = duck(root, sql)
    got_df = df.select(*(columns or df.columns))
    assert list(got_df.columns) == names, (got_df.columns, names)
    got = spark_rows(got_df)
    want = duck_rows(expected)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
