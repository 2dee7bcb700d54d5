"""The landing table of bars and what belongs to it, as standing tables.

``stock_data`` holds the bars, kept by month; ``ticker_status`` the time up to
which each ticker is processed; ``quarantine`` the messages that are no bars;
``landed`` which message each landed bar came from.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barlake.schemas import LANDING_SCHEMA, QUARANTINE_SCHEMA, STATUS_SCHEMA
from barlake.sources.standing import Change, StandingTables
from barlake.sources.tables import read_table

LANDING_TABLES = {
    "stock_data": LANDING_SCHEMA, "ticker_status": STATUS_SCHEMA, "quarantine": QUARANTINE_SCHEMA,
    "landed": StructType([StructField("id", LongType()), StructField("seq", LongType())])}
BY_MONTH = {"stock_data": "trunc(datetime, 'month')"}


def month_of(ts):
    return F.trunc(F.to_date(ts), "month")


def landing_tables(spark: SparkSession, base: str) -> StandingTables:
    """The landing tables under ``base``; new ones are empty."""
    return StandingTables(spark, base, LANDING_TABLES, BY_MONTH)


def fill_new(tables: StandingTables, root: str, names: Iterable[str]) -> StandingTables:
    """Fill those of the named tables that never held anything from the table folder ``root``."""
    change = tables.change()
    new = [name for name in names if name not in change.start.parts]
    for name in new:
        columns = [F.col(f.name).cast(f.dataType) for f in tables.schemas[name].fields]
        change.append(name, read_table(tables.spark, root, name).select(*columns))
    if new:
        change.publish()
    return tables


def last_id(change: Change) -> int:
    """The greatest id ever given to a landed bar: saved with each change, found in the table once."""
    if "last_id" in change.start.saved:
        return change.start.saved["last_id"]
    return max_id(change.read("stock_data"))


def max_id(rows: DataFrame) -> int:
    """Largest id in use (0 for an empty table); one aggregate value."""
    return int(rows.agg(F.max("id")).first()[0] or 0)
