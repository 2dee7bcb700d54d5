"""Named Parquet tables kept one file (or folder) per table in a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))
