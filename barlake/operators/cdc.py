"""Applying captured row changes (snapshot, create, update, delete) to rebuild a table.

For each record id the change with the greatest log sequence number wins; a
change without a log position ranks below every change with one, and ties
fall back to capture time, then delivery offset (repeated deliveries are
identical, so this only orders changes that lack a log position).
The target is a log: a batch only adds its own changes, each with the after
image, its ``lsn`` and a delete flag.  Readers take the latest change of each
id, so an older change arriving later never overrides a newer one, and a delete
blocks older updates.  Compaction, at any time, drops what newer changes replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import epoch_ms_to_wallclock
from barlake.sources.standing import StandingTables

ROW = ["id", "ticker", "datetime", "open", "high", "low", "close", "volume"]
STATE = ("id bigint, lsn struct<has_lsn: boolean, lsn: bigint, ts_ms: bigint, event_offset: bigint>, deleted boolean, "
         "ticker string, datetime timestamp_ntz, open double, high double, low double, close double, volume bigint")


def change_order():
    """Sort key of a change: has a log position, the position, capture time, delivery offset."""
    lsn = F.col("source.lsn")
    return F.struct(lsn.isNotNull().alias("has_lsn"), F.coalesce(lsn, F.lit(0)).alias("lsn"),
                    F.coalesce(F.col("ts_ms"), F.lit(-(2 ** 62))).alias("ts_ms"),
                    F.col("event_offset").alias("event_offset"))


def latest_changes(events: DataFrame) -> DataFrame:
    """Per record id, the non-tombstone change ranking highest, as a state row."""
    changes = events.where(F.col("op").isNotNull()).withColumn("_o", change_order())
    best = changes.groupBy("record_id").agg(
        F.max_by(F.struct("op", "after"), F.col("_o")).alias("_c"), F.max("_o").alias("lsn"))
    a = F.col("_c.after")
    return best.select(
        F.col("record_id").alias("id"), F.col("lsn"), (F.col("_c.op") == "d").alias("deleted"),
        a["ticker"].alias("ticker"), epoch_ms_to_wallclock(a["datetime"]).alias("datetime"),
        a["open"].alias("open"), a["high"].alias("high"), a["low"].alias("low"),
        a["close"].alias("close"), a["volume"].alias("volume"))


def change_tables(spark: SparkSession, base: str) -> StandingTables:
    """The change log under ``base``."""
    return StandingTables(spark, base, {"changes": STATE})


def append_changes(changes: DataFrame, tables: StandingTables, batch: int | None = None) -> None:
    """Add one batch of latest changes to the log; nothing that is stored gets read or rewritten.

    Batches of a stream are numbered: one that was published before adds nothing.
    """
    change = tables.change()
    if batch is None or batch > change.start.saved.get("batch", -1):
        change.append("changes", changes)
        change.publish(**({} if batch is None else {"batch": batch}))


def resolved(log: DataFrame) -> DataFrame:
    """The highest-ranking change of every id; among equals any, since they are the same."""
    values = F.struct(*[c for c in log.columns if c != "id"])
    return log.groupBy("id").agg(F.max_by(values, "lsn").alias("c")).select("id", "c.*")


def compact_changes(tables: StandingTables) -> None:
    """Rewrite the log with one change for each id, deletes included, since older updates may still arrive."""
    change = tables.change()
    change.replace("changes", resolved(change.read("changes")))
    change.publish()


def current_rows(log: DataFrame) -> DataFrame:
    """The visible table: the latest change of every id, unless it is a delete."""
    return resolved(log).where(~F.col("deleted")).select(*ROW)


def version_history(events: DataFrame) -> DataFrame:
    """Every version of each record: ``id, from_lsn, to_lsn, changed_at`` and the row's values.

    A change opens a version and ends the one before it; a delete only ends
    one.  ``to_lsn`` is null while a version holds.  Of repeated deliveries the
    first counts.  Changes without a log position have no place in the history.
    """
    lsn = F.col("source.lsn")
    changes = events.where(F.col("op").isNotNull() & lsn.isNotNull()).groupBy("record_id", lsn.alias("from_lsn")).agg(
        F.min_by(F.struct("op", F.col("source.ts_ms").alias("ts_ms"), "after"), "event_offset").alias("c"))
    spans = changes.withColumn("to_lsn", F.lead("from_lsn").over(Window.partitionBy("record_id").orderBy("from_lsn")))
    after = F.col("c.after")
    values = [epoch_ms_to_wallclock(after[c]).alias(c) if c == "datetime" else after[c].alias(c) for c in ROW[1:]]
    return spans.where(F.col("c.op") != "d").select(
        F.col("record_id").alias("id"), "from_lsn", "to_lsn", F.timestamp_millis(F.col("c.ts_ms")).alias("changed_at"),
        *values)
