"""Physical layout of tables: range partitions with rejects, clustering, partition statistics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def yearly_ranges(first: int, last: int) -> list[tuple[int, dt.datetime, dt.datetime]]:
    """Half-open ranges [Y-01-01, Y+1-01-01) labelled by year, for ``first``..``last``."""
    return [(y, dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)) for y in range(first, last + 1)]


def range_label(ts: Column, ranges: Sequence[tuple[int, dt.datetime, dt.datetime]]) -> Column:
    """Label of the half-open range holding ``ts``; null when none does (no default partition)."""
    expr = None
    for label, lo, hi in ranges:
        hit = (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr


def write_range_partitions(df: DataFrame, ts: str, ranges, path: str, rejects: str,
                           part: str = "partition_year") -> None:
    """Write rows into one partition folder per range; rows outside every range go to ``rejects``."""
    labelled = df.withColumn(part, range_label(F.col(ts), ranges))
    (labelled.where(F.col(part).isNotNull()).hint("rebalance", part).write.mode("errorifexists")
             .partitionBy(part).parquet(path))
    labelled.where(F.col(part).isNull()).drop(part).write.mode("errorifexists").parquet(rejects)


def _ranges(df: DataFrame, columns: Sequence[str], bits: int) -> tuple[DataFrame, list[Column]]:
    """``df`` and, for each column, the number of the equally filled range that its value lies in.

    Cut points of numbers and times come from approximate quantiles.  Text has
    none: there the rows of each value are counted and summed in order, which
    suits columns with few different values, such as keys of a dimension.
    """
    kinds = {c: df.schema[c].dataType.typeName() for c in columns}
    number = {c: F.col(c).cast("timestamp").cast("double") if k.startswith("timestamp") else F.col(c).cast("double")
              for c, k in kinds.items() if k != "string"}
    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = df.select(*[v.alias(c) for c, v in number.items()]).approxQuantile(list(number), steps, 2.0 ** -(bits + 3))
    passed = lambda v, at: F.size(F.filter(F.array(*map(F.lit, sorted(set(at)))), lambda cut: cut <= v))
    numbers = {c: passed(v, at) if at else F.lit(0) for (c, v), at in zip(number.items(), cuts)}
    for c in [c for c in columns if c not in number]:
        counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("_value")).count()
        before = F.sum("count").over(Window.orderBy("_value")) - F.col("count")
        share = before / F.sum("count").over(Window.partitionBy())
        places = counts.select("_value", F.floor(share * 2**bits).cast("int").alias(f"_range_{c}"))
        df = df.join(places, F.col(c) == F.col("_value"), "left").drop("_value")
        numbers[c] = F.col(f"_range_{c}")
    return df, [F.greatest(F.coalesce(numbers[c], F.lit(0)), F.lit(0)) for c in columns]


def clustered_write(df: DataFrame, path: str, cluster_by: Sequence[str], bloom: Sequence[str] = (),
                    rows_per_file: int = 1_000_000, least_files: int = 1, bits: int = 5) -> None:
    """Rewrite ``df`` so that a filter on any one of the columns can skip most files.

    Rows are sorted along a curve through the ranges of all columns at once: the
    bits of their range numbers take turns in the sort key.  So each file
    covers a narrow range of every column, which its statistics tell.
    """
    files = max(least_files, -(-df.count() // rows_per_file))
    placed, ranges = _ranges(df, cluster_by, bits)
    curve = F.lit(0)
    for bit in range(bits):
        for i, at in enumerate(ranges):
            curve = curve + F.shiftleft(F.shiftright(at, bit).bitwiseAND(1), bit * len(ranges) + len(ranges) - 1 - i)
    placed = placed.withColumn("_curve", curve).repartitionByRange(files, "_curve").sortWithinPartitions(
        "_curve", *cluster_by)
    writer = placed.select(df.columns).write.mode("errorifexists")
    for c in bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def partition_stats(spark: SparkSession, path: str, part: str) -> DataFrame:
    """Rows and stored bytes per partition value; each file's size counted once."""
    rows = spark.read.parquet(path).select(part, F.col("_metadata.file_path").alias("_f"),
                                           F.col("_metadata.file_size").alias("_s"))
    per_file = rows.groupBy(part, "_f").agg(F.count(F.lit(1)).alias("_n"), F.max("_s").alias("_s"))
    return per_file.groupBy(part).agg(F.sum("_n").alias("row_count"), F.sum("_s").alias("total_bytes"))


def read_time_range(spark: SparkSession, path: str, ts: str, start: dt.datetime, end: dt.datetime,
                    part: str = "partition_year") -> DataFrame:
    """Rows of a year-partitioned table with ``start <= ts < end``.

    The matching year partitions are named explicitly, so only their files are
    listed and read; the time predicate itself is pushed to the Parquet scan.
    """
    years = list(range(start.year, (end - dt.timedelta(microseconds=1)).year + 1))
    rows = spark.read.parquet(path).where(F.col(part).isin(years))
    return rows.where((F.col(ts) >= F.lit(start).cast("timestamp_ntz"))
                      & (F.col(ts) < F.lit(end).cast("timestamp_ntz")))
