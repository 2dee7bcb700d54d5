"""Changes to the landing tables: landing feed bars, and compacting finished days.

Each change is published whole: bars, quarantine, progress and ids move together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.text import norm_ticker
from barlake.operators.bars import first_by, minute_bars, rollup_daily
from barlake.operators.feed import advance_progress, decode_feed
from barlake.schemas import LANDING_SCHEMA
from barlake.session import work_dir
from barlake.sources.landing import last_id, max_id, month_of
from barlake.sources.standing import StandingTables

LANDED = ["seq", "ticker", "datetime", "timeframe", "open", "high", "low", "close", "volume"]


def new_bars(valid: DataFrame, existing: DataFrame, keep: str = "first") -> DataFrame:
    """Bars whose (ticker, datetime) is not landed yet; among repeats the lowest offset wins
    (``keep="last"``: the latest revision in the batch wins).  Landed keys are never replaced."""
    first = first_by(valid.select("offset", *LANDED[1:]), ["ticker", "datetime"], "offset", keep=keep)
    first = first.withColumnRenamed("offset", "seq")
    keys = (existing.where(F.col("ticker").isNotNull() & F.col("datetime").isNotNull())
                    .select(norm_ticker(F.col("ticker")).alias("ticker"), "datetime"))
    return first.join(keys, ["ticker", "datetime"], "left_anti").select(*LANDED)


def touched_months(bars: DataFrame) -> list:
    """Months holding the batch's bars (a calendar-bounded list), for partition pruning."""
    return sorted(r[0] for r in bars.select(month_of(F.col("datetime"))).distinct().collect()
                  if r[0] is not None)


def land_batch(messages: DataFrame, tables: StandingTables, batch: int | None = None) -> DataFrame:
    """Land one batch of feed messages; returns the bars that this adds, by message offset (``seq``).

    New bars get ids above all that were ever given out.  Rejected messages go
    to the quarantine with a reason.  Progress moves forward to the landed bars,
    never back.  All of it becomes visible at once, so a failed batch can simply
    be repeated.  Batches of a stream are numbered: one that was published
    before adds nothing.  Existing keys are read only from the months that the
    batch touches.
    """
    spark, change = tables.spark, tables.change()
    if batch is not None and batch <= change.start.saved.get("batch", -1):
        return spark.createDataFrame([], "seq long, " + ", ".join(
            f"{c} {LANDING_SCHEMA[c].dataType.simpleString()}" for c in LANDED[1:]))
    path = work_dir(spark, "landing_batch")
    decoded = decode_feed(messages)
    # Only rejected messages keep their text (for the quarantine); valid ones are typed bars.
    decoded = decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    decoded.select("offset", "value", "reason", *LANDED[1:]).write.parquet(f"{path}/decoded")
    decoded = spark.read.parquet(f"{path}/decoded")
    valid = decoded.where(F.col("reason").isNull())
    new_bars(valid, change.read("stock_data", touched_months(valid))).write.parquet(f"{path}/new")
    landed = spark.read.parquet(f"{path}/new")
    used, (least, most) = last_id(change), landed.agg(F.min("seq"), F.max("seq")).first()
    if least is not None:
        rows = landed.withColumn("id", F.col("seq") - least + used + 1)
        change.append("stock_data", rows)
        change.append("landed", rows)
        change.replace("ticker_status", advance_progress(change.read("ticker_status"), landed))
        used += most - least + 1
    change.append("quarantine", decoded.where(F.col("reason").isNotNull()))
    change.publish(last_id=used, **({} if batch is None else {"batch": batch}))
    return landed


def compact_day(tables: StandingTables, day: dt.date, open_rule: str = "min") -> None:
    """Replace ``day``'s minute bars (and any daily bar) of each ticker by one daily bar.

    Only the day's month is read and rewritten, and readers see it before or
    after, never in between.  Tickers without minute bars that day keep their
    rows; new bars get new ids.  Running it again changes nothing.
    """
    change, month = tables.change(), day.replace(day=1)
    rows = change.read("stock_data", [month])
    on_day = F.to_date("datetime") == F.lit(day)
    path = work_dir(tables.spark, "daily_bars")
    rollup_daily(minute_bars(rows.where(on_day)), open_rule).write.parquet(path)
    daily = tables.spark.read.parquet(path)
    if daily.isEmpty():
        return
    replaced = on_day & F.col("_t").isNotNull()
    kept = rows.join(daily.select(F.col("ticker").alias("_t")), norm_ticker(F.col("ticker")) == F.col("_t"), "left")
    kept = kept.where(~replaced | replaced.isNull()).drop("_t")
    number = F.row_number().over(Window.orderBy("ticker"))  # one row a ticker
    fresh = daily.withColumn("id", number.cast("long") + last_id(change)).select(*kept.columns)
    written = change.replace("stock_data", kept.unionByName(fresh), [month])
    change.publish(last_id=max(last_id(change), max_id(written)))
