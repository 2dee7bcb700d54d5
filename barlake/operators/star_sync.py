"""A standing star schema that follows a growing landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import warehouse as W
from barlake.operators.bars import first_by
from barlake.schemas import DIM_DATE_SCHEMA, DIM_PRICE_SCHEMA, DIM_STOCK_SCHEMA, FACT_STOCK_SCHEMA
from barlake.session import work_dir
from barlake.sources.landing import month_of
from barlake.sources.standing import StandingTables


STAR_TABLES = {"dim_stock": DIM_STOCK_SCHEMA, "dim_date": DIM_DATE_SCHEMA, "dim_price": DIM_PRICE_SCHEMA,
               "fact_stock": FACT_STOCK_SCHEMA}
STAR_SLICES = dict.fromkeys(["dim_date", "dim_price", "fact_stock"], "month")


def standing_star(spark: SparkSession, base: str) -> StandingTables:
    """The star under ``base``: empty when new, else as the last load left it."""
    return StandingTables(spark, base, STAR_TABLES, STAR_SLICES)


def star_bars(star: StandingTables) -> DataFrame:
    """The standing star joined back into bars, all tables as of one moment."""
    now = star.current()
    return W.join_star(*(star.read(t, entry=now) for t in ("fact_stock", "dim_stock", "dim_date", "dim_price")))


def sync_star(landing: DataFrame, star: StandingTables) -> tuple[int, int | None, int, int, int, int]:
    """Load the landing rows added since the last run; what the star holds is never replaced.

    All new rows and the greatest id read are published together.  A run that
    fails before that leaves star and offset as they were, and the next run reads
    the same rows again.  Returns the rows read, the saved offset, the new rows of
    the stock, date and fact tables, and the facts held afterwards.
    """
    spark, change = landing.sparkSession, star.change()
    offset = change.start.saved.get("offset")
    rows = landing if offset is None else landing.where(F.col("id") > offset)
    read, top = rows.agg(F.count("*"), F.max("id")).first()
    if not read:
        return 0, offset, 0, 0, 0, star.read("fact_stock").count()
    stage = work_dir(spark, "new_bars")
    first_by(W.landing_bars(rows), ["ticker", "datetime"], "id").write.parquet(stage)
    bars = spark.read.parquet(stage).withColumns({
        "month": month_of(F.col("datetime")), "stock_id": W.stock_key(F.col("ticker")),
        "date_id": W.date_key(F.col("datetime")), "price_id": W.price_key(F.col("ticker"), F.col("datetime"))})
    months = W.months_of(bars, "datetime")
    stocks = change.append("dim_stock", bars.select("stock_id", "ticker").distinct().join(
        change.read("dim_stock"), "stock_id", "left_anti"))
    dates = first_by(bars.select("id", "date_id", F.col("datetime").alias("date"), "timeframe", "month"), ["date_id"],
                     "id")
    dates = change.append("dim_date", dates.join(change.read("dim_date", months), "date_id", "left_anti"))
    facts = bars.join(change.read("fact_stock", months), ["stock_id", "date_id"], "left_anti")
    change.append("dim_price", facts)
    facts = change.append("fact_stock", facts)
    added = stocks.count(), dates.count(), facts.count()
    change.publish(offset=top)
    return read, top, *added, star.read("fact_stock").count()
