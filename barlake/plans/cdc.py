"""Jobs that rebuild the captured landing table from its change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import cdc as C
from barlake.session import work_dir
from barlake.sources.tables import read_table


def cdc_table_apply(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Current state of the captured table after adding all change events to the log under ``base``."""
    tables = C.change_tables(spark, base or work_dir(spark, "cdc_apply"))
    C.append_changes(C.latest_changes(read_table(spark, root, "change_events")), tables)
    return C.current_rows(tables.read("changes"))


CDC_TABLE_APPLY_SQL = """
WITH c AS (
  SELECT * FROM change_events WHERE op IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id
                             ORDER BY source.lsn DESC NULLS LAST, ts_ms DESC NULLS LAST, event_offset DESC) = 1)
SELECT record_id AS id, after.ticker AS ticker,
       CAST(make_timestamp(after.datetime * 1000) AS TIMESTAMP) AS datetime,
       after.open AS open, after.high AS high, after.low AS low, after.close AS close,
       after.volume AS volume
FROM c WHERE op <> 'd'"""


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each captured bar, with the span of log positions in which it held."""
    path = work_dir(spark, "bar_versions")
    C.version_history(read_table(spark, root, "change_events")).write.parquet(path)
    return spark.read.parquet(path)


BAR_VERSION_HISTORY_SQL = """
WITH e AS (
  SELECT * FROM change_events WHERE op IS NOT NULL AND source.lsn IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id, source.lsn ORDER BY event_offset) = 1),
v AS (SELECT *, lead(source.lsn) OVER (PARTITION BY record_id ORDER BY source.lsn) AS to_lsn FROM e)
SELECT record_id AS id, source.lsn AS from_lsn, to_lsn, make_timestamptz(source.ts_ms * 1000) AS changed_at,
       after.ticker AS ticker, CAST(make_timestamp(after.datetime * 1000) AS TIMESTAMP) AS datetime,
       after.open AS open, after.high AS high, after.low AS low, after.close AS close, after.volume AS volume
FROM v WHERE op <> 'd'"""
