"""Correction of landed bars whose values a feed later revised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.bars import VALUE_COLUMNS, first_by, keyed_bars
from barlake.session import work_dir
from barlake.sources.landing import month_of
from barlake.sources.standing import StandingTables


def merge_revisions(bars: DataFrame, tables: StandingTables) -> DataFrame:
    """Give landed bars the values of their latest version in ``bars``; returns the bars that this changes.

    ``bars`` holds decoded feed bars with their ``offset``; the highest one per
    ticker and time is the latest version.  Of landed rows with the same ticker
    and time, the one with the lowest id is the bar.  A null in the latest
    version keeps the landed value.  Only months with a changed bar are
    rewritten, and all of them are switched at once.  Merging the same bars
    again changes nothing.
    """
    change, key = tables.change(), ["ticker", "datetime"]
    latest = first_by(bars.select("offset", *key, *VALUE_COLUMNS), key, "offset", keep="last")
    landed = first_by(keyed_bars(change.read("stock_data")).select("id", *key, *VALUE_COLUMNS), key, "id")
    both = landed.alias("l").join(latest.alias("n"), key)
    differs = F.lit(False)
    for c in VALUE_COLUMNS:
        differs = differs | (F.col(f"n.{c}").isNotNull() & ~F.col(f"n.{c}").eqNullSafe(F.col(f"l.{c}")))
    stage = work_dir(tables.spark, "revised_bars")
    both.where(differs).select("l.id", *key, *[F.coalesce(f"n.{c}", f"l.{c}").alias(c) for c in VALUE_COLUMNS]
                               ).write.parquet(stage)
    revised = tables.spark.read.parquet(stage)
    months = [r[0] for r in revised.select(month_of(F.col("datetime"))).distinct().collect()]
    if months:
        new = revised.select("id", F.struct(*VALUE_COLUMNS).alias("new"))
        rows = change.read("stock_data", months).join(new, "id", "left").withColumns({
            c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in VALUE_COLUMNS})
        change.replace("stock_data", rows, months)
        change.publish()
    return revised
