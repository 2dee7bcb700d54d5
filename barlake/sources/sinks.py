"""Keyless append sinks for Parquet tables whose columns grow over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_evolving(df: DataFrame, path: str) -> None:
    """Append rows; the table is created on first write and new columns are added by new files.

    Old files are never rewritten; readers merge the file schemas, so rows
    written before a column existed read it as null.
    """
    df.write.mode("append").parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)
